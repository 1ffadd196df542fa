"""The fact table kept current from sync to sync, at the cost of what changed.

Figures lie in buckets by series, each a partition of one catalog table.  After a sync, only
buckets of series in files that came, changed or went are worked out anew, from lines that were
parsed once, when their file landed.  A bucket whose figures turn out the same stays as stored;
others are written to a new folder, which their partition then points to.  So readers never miss a
bucket, and after a stop the same refresh can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrefinery.plans import sync
from tsrefinery.plans.observations import KEY, current_from_parsed, parse_observations
from tsrefinery.sources.landed import DATA_COLUMNS, scan_tsv_declared
from tsrefinery.sources.sinks import current_versions, ensure_database, write_version

#: Parts of the table that are replaced on their own.
BUCKETS = 64
#: Files that a bucket is written as, so that one with a very long series is not one task's work.
FILES = 8
FIGURE = ("value", "footnote_codes")
#: The table's property that says which sync it reflects.
SYNCED = "tsrefinery.synced_us"


def _data_files(spark: SparkSession, landing: str, at: int | None) -> DataFrame:
    """Names and landing moments of the data files that a sync left."""
    files = sync.landed_manifest(spark, landing, at).filter(F.col("name").startswith("pq.data."))
    return files.select(F.col("name").alias("file_name"), "landed_us")


def _lines(spark: SparkSession, landing: str, files: DataFrame, folder: str) -> DataFrame | None:
    """Parsed lines of all files ever landed, after adding those of ``files`` that are new."""
    known = current_versions(spark, folder)
    landed: dict[int, list[str]] = {}
    for row in files.collect():
        landed.setdefault(row["landed_us"], []).append(row["file_name"])
    for micros in landed.keys() - {int(key) for key in known}:
        paths = [f"{landing}/files/landed_us={micros}/{name}" for name in landed[micros]]
        raw = scan_tsv_declared(spark, paths, DATA_COLUMNS)
        raw = raw.withColumnsRenamed({"source_file": "file_name", "source_modified_at": "landed_at"})
        parsed = parse_observations(raw).dropna(subset=KEY).withColumn("landed_us", F.lit(micros))
        bucket = F.pmod(F.xxhash64("series_id"), F.lit(BUCKETS)).cast("int")
        # Sorted by bucket, so that reading a few buckets skips the row groups of others.
        write_version(parsed.withColumn("bucket", bucket).sortWithinPartitions("bucket"), folder, str(micros))
    known = current_versions(spark, folder)
    return spark.read.parquet(*known.values()) if known else None


def refresh_current_fact(spark: SparkSession, landing: str, at: int, released: Column, database: str, root: str) -> None:
    """Bring ``database.current_fact`` to the figures of the files that the sync ``at`` left in ``landing``.

    Besides key and figure the table has first_seen_at, the ``released`` moment since which every
    refresh has had the key, and changed_at, that of the last one that added the key or changed its
    figure.  A refresh that the table already reflects changes nothing.
    """
    table, folder = f"`{database}`.`current_fact`", f"{root}/current_fact"
    ensure_database(spark, database, root)
    kind = spark.range(1).select(released).schema[0].dataType.simpleString()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (series_id string, year int, period string, value double, footnote_codes string, "
        f"first_seen_at {kind}, changed_at {kind}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{folder}/none'"
    )
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    before = int(properties.get(SYNCED, -1))
    if at <= before:
        return

    files = _data_files(spark, landing, at)
    old_files = _data_files(spark, landing, before) if before >= 0 else files.limit(0)
    lines = _lines(spark, landing, files, f"{folder}/lines")
    if lines is not None:
        moved = files.exceptAll(old_files).union(old_files.exceptAll(files))
        touched = [r[0] for r in lines.join(moved, ["file_name", "landed_us"], "left_semi").select("bucket").distinct().collect()]
        in_touched = F.col("bucket").isin(touched)
        live = lines.filter(in_touched).join(files, ["file_name", "landed_us"], "left_semi")
        changes = _compare(spark.table(table).filter(in_touched), current_from_parsed(live), released)
        path = f"{folder}/{uuid.uuid4().hex}"
        spread = F.pmod(F.xxhash64("year", "period"), F.lit(FILES))
        changes.repartition("bucket", spread).write.partitionBy("bucket", "gone").parquet(path)
        _point_to_changed(spark, table, path)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SYNCED}' = '{at}')")


def _compare(stored: DataFrame, figures: DataFrame, released: Column) -> DataFrame:
    """The new rows of some buckets, with whether each is new or changed; rows that vanished are ``gone``."""
    old = stored.select(*KEY, F.struct(*FIGURE).alias("old"), "first_seen_at", "changed_at")
    new = figures.select(*KEY, F.struct(*FIGURE).alias("new"))
    same = F.col("old").eqNullSafe(F.col("new"))
    return old.join(new, [*KEY], "full_outer").select(
        *KEY, *[F.coalesce("new", "old")[name].alias(name) for name in FIGURE],
        F.coalesce("first_seen_at", released).alias("first_seen_at"),
        F.when(same, F.col("changed_at")).otherwise(released).alias("changed_at"),
        (~same).alias("changed"), F.col("new").isNull().alias("gone"),
        F.pmod(F.xxhash64("series_id"), F.lit(BUCKETS)).cast("int").alias("bucket"),
    )


def _point_to_changed(spark: SparkSession, table: str, path: str) -> None:
    """Let the partitions of buckets with any change read their new rows."""
    if not (written := spark.read.parquet(path)).columns:
        return
    buckets = written.groupBy("bucket").agg(F.bool_or("changed").alias("changed"), F.bool_and("gone").alias("empty"))
    for row in buckets.filter("changed").collect():
        partition = f"PARTITION (bucket = {row['bucket']})"
        if row["empty"]:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
            continue
        location = f"LOCATION '{path}/bucket={row['bucket']}/gone=false'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} {location}")
        spark.sql(f"ALTER TABLE {table} {partition} SET {location}")
