"""Table sinks: whole-table snapshots, append-only logs and stored views.

A snapshot write never overwrites the files a table currently reads.  Each run writes a
fresh version folder and only then points the catalog table at it, so a run that stops
part way leaves every table as it was, and a re-run writes the same tables again.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

VERSIONS = "key string, path string, written bigint"


def open_folder(uri: str):
    """The Arrow file system of a folder and the folder's path in it, for use inside tasks."""
    import urllib.parse

    from pyarrow import fs

    parsed = urllib.parse.urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), urllib.parse.unquote(parsed.path)
    if parsed.scheme in ("s3a", "s3n"):  # Hadoop's names for what Arrow calls s3
        uri = "s3" + uri[len(parsed.scheme):]
    return fs.FileSystem.from_uri(uri)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row ``(name, content)`` as the file ``folder/name``, byte for byte.

    Returns ``(name, length)`` of the written files.  Tasks write the files as they compute these
    rows; a repeated task writes the same bytes again.
    """
    def write(batches):
        filesystem, base = open_folder(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with filesystem.open_output_stream(f"{base}/{name}") as out:
                    out.write(content.as_buffer())
            lengths = pc.binary_length(batch["content"]).cast("int64")
            yield pa.RecordBatch.from_arrays([batch["name"], lengths], names=["name", "length"])

    return files.select("name", "content").mapInArrow(write, "name string, length bigint")


def write_version(df: DataFrame, folder: str, key: str) -> str:
    """Write ``df`` below ``folder`` under a key; returns the path of the rows.

    From then on, what was under the key before is no longer read.  The rows go to a folder of their own, which is entered in a list once they are complete.  So a
    stopped write leaves the earlier rows valid, and repeating it repeats nothing.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    entry = df.sparkSession.createDataFrame([(key, path, time.time_ns())], VERSIONS)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return path


def current_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of the rows last written under each key, in the order of the keys."""
    spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{folder}/versions")
    rows = spark.read.schema(VERSIONS).parquet(f"{folder}/versions").groupBy("key").agg(F.max_by("path", "written").alias("path"))
    return {r["key"]: r["path"] for r in rows.orderBy("key").collect()}


def ensure_database(spark: SparkSession, database: str, root: str | None = None) -> None:
    """Create the database if it does not exist, under ``root`` when given."""
    where = f" LOCATION '{root.rstrip('/')}/{database}.db'" if root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def write_snapshot(df: DataFrame, database: str, table: str, root: str) -> str:
    """Replace ``database.table`` in full with the rows of ``df``; returns the new location.

    The rows go to ``<root>/<database>/<table>/v-<uuid>`` first; the table is repointed
    only after that write committed.
    """
    spark = df.sparkSession
    ensure_database(spark, database, root)
    location = f"{root.rstrip('/')}/{database}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}") and spark.table(name).dtypes == df.dtypes:
        # Same shape: repoint in place, so readers never find the table missing.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        # With its schema given, Spark need not read it from the files again.
        spark.catalog.createTable(name, path=location, source="parquet", schema=StructType([StructField(f.name, f.dataType) for f in df.schema]))
    return location


def append_rows(df: DataFrame, database: str, table: str, root: str) -> None:
    """Append rows to ``database.table`` (created on first use); earlier rows stay."""
    spark = df.sparkSession
    ensure_database(spark, database, root)
    location = f"{root.rstrip('/')}/{database}/{table}"
    df.write.mode("append").parquet(location)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}`")


def publish_view(spark: SparkSession, database: str, name: str, sql: str, root: str | None = None) -> None:
    """Store ``sql`` as the view ``database.name``, creating the database (under ``root``) if needed."""
    ensure_database(spark, database, root)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql}")
