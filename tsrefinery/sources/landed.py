"""Readers of the landing zone: tab-separated data files, lookup files and JSON documents.

Landed files keep what the remote folder published.  Data and catalogue files are read
with a declared all-string schema bound by position; the first line of each file is its header
and skipped, whatever it says.
Quoting is off, so a quote is an ordinary character, fields split at every tab, spaces
are kept and an empty field is NULL.  Lookup files are named by their own header line.
Population documents are whole-file JSON objects with a ``data`` array of records.

Each reader also exposes the source file name and its modification time (the landing
moment) through Spark's hidden ``_metadata`` column, so lineage costs no extra pass.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, TimestampType, VariantType

from tsrefinery.session import run_dir, side_by_side
from tsrefinery.sources.sinks import open_folder

DATA_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
SERIES_COLUMNS = (
    "series_id", "sector_code", "class_code", "measure_code", "duration_code", "seasonal", "base_year",
    "footnote_codes", "begin_year", "begin_period", "end_year", "end_period",
)
HISTORY_FILE = "pq.series.history"
POPULATION_FIELDS = {
    "id_nation": "string", "nation": "string", "id_year": "bigint", "year": "string", "population": "double",
    "slug_nation": "string",
}
# Publishers write a field as `id_nation` or `ID Nation`, so records are read as maps.  Their values are
# variants: for a number read as a string, Spark goes back to the file, once for every value.
POPULATION_DOCUMENT = StructType([StructField("data", ArrayType(MapType(StringType(), VariantType())))])


class HeaderDriftError(ValueError):
    """A data file's header does not name the declared columns in order."""


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _load(spark: SparkSession, kind: str, paths: Sequence[str]) -> DataFrame:
    """The files at ``paths`` in Spark's format ``kind``.

    For a pattern of names in one folder the folder is listed once.  Given the pattern itself, Spark
    would list each file that fits it in a task of its own.
    """
    folder, _, name = paths[0].rpartition("/")
    if len(paths) == 1 and folder and re.search(r"[*?\[{]", name) and not re.search(r"[*?\[{]", folder):
        files = spark.read.option("pathGlobFilter", name)
        if not files.format("binaryFile").load(folder).select("path").isEmpty():
            return files.format(kind).load(folder)
    return spark.read.format(kind).load(list(paths))  # fails if no file fits


def _first_lines(batches):
    """For each file path in the batches, its first line (read from the start of the file only)."""
    import urllib.parse

    import pandas as pd

    def first_line(uri: str) -> str | None:
        filesystem, path = open_folder(uri)
        chunks = []
        with filesystem.open_input_stream(path) as stream:
            while True:
                chunk = stream.read(1 << 16)
                if not chunk:
                    break
                chunks.append(chunk)
                if b"\n" in chunk or b"\r" in chunk:
                    break
        data = b"".join(chunks)
        if not data:
            return None
        return data.splitlines()[0].decode("utf-8", errors="replace")

    for batch in batches:
        yield pd.DataFrame({
            "file_name": [urllib.parse.unquote(u.rstrip("/").rsplit("/", 1)[-1]) for u in batch["path"]],
            "header": [first_line(u) for u in batch["path"]],
        })


def tsv_header_report(spark: SparkSession, paths: str | Sequence[str], declared: Sequence[str]) -> DataFrame:
    """Per file: its header fields, their number and whether the trimmed names equal ``declared``.

    Spark lists the files (the binary source with its content column pruned, so nothing
    is read), and each task opens its files and reads only up to the first line break, so
    the check costs one small read per file however large the files are.
    """
    files = _load(spark, "binaryFile", _paths(paths)).select("path")
    first = files.mapInPandas(_first_lines, "file_name string, header string")
    fields = F.split(F.col("header"), "\t", -1)
    expected = F.array(*[F.lit(c) for c in declared])
    return first.select(
        "file_name",
        fields.alias("fields"),
        F.size(fields).cast("int").alias("columns"),
        (F.transform(fields, lambda x: F.trim(x)) == expected).alias("header_ok"),
    )


def landing_time() -> Column:
    """When a file landed: what its folder ``landed_us=<microseconds>`` says, else when it was modified."""
    # Evaluated for every line: a cast that fails costs far more than looking for the folder first.
    folder = F.regexp_extract("_metadata.file_path", r"/landed_us=(\d+)/", 1)
    micros = F.when(F.contains("_metadata.file_path", F.lit("/landed_us=")), folder.try_cast("bigint"))
    return F.coalesce(F.timestamp_micros(micros), F.col("_metadata.file_modification_time"))


def _without_first_lines(batches):
    """Leave out the first line of each file; a task gets the lines of a file's part in order, part after part."""
    import pyarrow as pa
    import pyarrow.compute as pc

    last = None
    for batch in batches:
        part = batch["part"]
        before = pa.concat_arrays([pa.array([last], part.type), part[:-1]]) if len(part) else part
        same = pc.fill_null(pc.equal(part, before), False)
        last = part[-1] if len(part) else last
        # Only the part at the start of a file has a number.
        yield batch.filter(pc.or_(same, pc.is_null(part))).drop_columns(["part"])


def _split_lines(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str]) -> DataFrame:
    """Each data line of TSV files as string columns by position; an empty field is NULL.

    Lines are read as text, since Spark's CSV reader drops lines that hold only blank fields, and
    files stay splittable: the header is the first line of the part that begins at byte 0.
    """
    source = "source_file string, source_modified_at timestamp"
    if not _paths(paths):
        return spark.createDataFrame([], ", ".join([*(f"`{name}` string" for name in names), source]))
    lines = _load(spark, "text", [*dict.fromkeys(_paths(paths))]).select(
        "value",
        F.col("_metadata.file_name").alias("source_file"),
        landing_time().alias("source_modified_at"),
        F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64("_metadata.file_path")).alias("part"),
    )
    lines = lines.mapInArrow(_without_first_lines, f"value string, {source}")
    fields = F.split("value", "\t", -1)
    columns = [F.nullif(F.get(fields, F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(names)]
    return lines.select(*columns, "source_file", "source_modified_at")


def scan_tsv_declared(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Read headed TSV files as declared string columns bound by position, untrimmed.

    Every data line is a row.  Extra fields of a line are ignored and missing ones are NULL.
    With ``strict`` the headers are checked first (names compared after trimming) and a mismatch
    raises :class:`HeaderDriftError` with the number of files and the first of their names.
    """
    if strict:
        bad = tsv_header_report(spark, paths, columns).filter(~F.col("header_ok"))
        if n := bad.count():
            names = [r[0] for r in bad.select("file_name").orderBy("file_name").limit(100).collect()]
            raise HeaderDriftError(f"header of {n} files does not match {list(columns)}, first: {', '.join(names)}")
    return _split_lines(spark, paths, columns)


def scan_catalogue(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Catalogue lines with the moment each landed.

    A catalogue lands when its file does.  A catalogue history, a file named ``pq.series.history*``, holds
    lines that landed at many moments; its field after the declared ones says when, in microseconds.
    """
    lines = scan_tsv_declared(spark, paths, (*SERIES_COLUMNS, "landed_us"))
    own = F.when(F.startswith("source_file", F.lit(HISTORY_FILE)), F.timestamp_micros(F.col("landed_us").try_cast("bigint")))
    return lines.select(*SERIES_COLUMNS, F.coalesce(own, "source_modified_at").alias("landed_at"))


def scan_tsv_lookups(
    spark: SparkSession, files: Mapping[str, str | Sequence[str]], columns: Mapping[str, Sequence[str]] | None = None
) -> dict[str, DataFrame]:
    """Read each ``{table: path}`` lookup file as strings named by its header (names trimmed).

    A table without a file is empty and has its names in ``columns``.
    """
    def scan(table: str, path: str | Sequence[str]) -> DataFrame:
        headers = tsv_header_report(spark, path, [""]).select("fields").orderBy("file_name").head(1) if _paths(path) else []
        names = _distinct_names(headers[0]["fields"] or [""]) if headers else (columns or {}).get(table, ("code", "text"))
        return _split_lines(spark, path, names).select(*names)

    return dict(zip(files, side_by_side([functools.partial(scan, table, path) for table, path in files.items()])))


def _distinct_names(fields: Sequence[str]) -> list[str]:
    """Trimmed header fields as column names; nameless and repeated ones are numbered by their place."""
    names: list[str] = []
    for k, field in enumerate(fields):
        name = field.strip()
        taken = {n.lower() for n in names}
        names.append(name if name and name.lower() not in taken else f"{name or '_c'}{k}")
    return names


def lookups_long_form(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lookup tables in long form ``(file, code, text)``: first and second column by position."""
    parts = [
        df.select(F.lit(name).alias("file"), F.col(df.columns[0]).alias("code"),
                  (F.col(df.columns[1]) if len(df.columns) > 1 else F.lit(None).cast("string")).alias("text"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_json_documents(spark: SparkSession, paths: str | Sequence[str], schema: StructType = POPULATION_DOCUMENT) -> DataFrame:
    """Whole-file JSON documents, one row each, read with a declared schema (no inference pass)."""
    if not _paths(paths):
        source = [StructField("source_file", StringType()), StructField("source_modified_at", TimestampType())]
        return spark.createDataFrame([], StructType([*schema, *source]))
    df = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(_paths(paths))
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        landing_time().alias("source_modified_at"),
    )


def read_population_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Population records of the fetched documents, with the document they came from."""
    records = scan_json_documents(spark, paths).select("source_file", "source_modified_at", F.explode("data").alias("record"))
    plain = F.transform_keys("record", lambda key, _: F.replace(F.lower(key), F.lit(" "), F.lit("_")))
    fields = [F.try_element_at("plain", F.lit(name)).cast("string").try_cast(kind).alias(name) for name, kind in POPULATION_FIELDS.items()]
    return records.withColumn("plain", plain).select("source_file", "source_modified_at", *fields)


def scan_text_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Each file as one text row ``(file_name, content)``."""
    df = spark.read.format("binaryFile").load(_paths(paths))
    return df.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.decode("content", "UTF-8").alias("content")
    )


def count_json_records(docs: DataFrame, json_col: str = "content", field: str = "data") -> DataFrame:
    """Length of each document's record array (0 for an empty array)."""
    return docs.withColumn("records", F.json_array_length(F.get_json_object(F.col(json_col), f"$.{field}")).cast("bigint"))


def _list_folders(batches, root: str):
    """What lies directly in each folder, given relative to ``root``: path, whether it is a folder, and length."""
    import pyarrow as pa
    from pyarrow import fs

    filesystem, base = open_folder(root)
    base = base.rstrip("/")
    names = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("length", pa.int64())])
    for batch in batches:
        for folder in batch["path"].to_pylist():
            found = filesystem.get_file_info(fs.FileSelector(f"{base}{folder}"))
            kinds = [info.type == fs.FileType.Directory for info in found]
            paths = [f"{folder}/{info.base_name}" for info in found]
            yield pa.RecordBatch.from_arrays([paths, kinds, [None if kind else info.size for kind, info in zip(kinds, found)]], schema=names)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (empty files and ``_``-names included): path relative to it, name and length.

    Tasks list one folder each, one level of the tree after the other, so neither the files nor
    the calls that list them pass through the driver.  Nothing is read but the listing.
    """
    work, level = run_dir(spark, "listing"), 0
    folders = spark.createDataFrame([("",)], "path string")
    while not folders.isEmpty():
        listed = folders.repartition("path").mapInArrow(functools.partial(_list_folders, root=root), "path string, is_folder boolean, length bigint")
        listed.write.parquet(f"{work}/level={level}")
        folders = spark.read.parquet(f"{work}/level={level}").filter("is_folder").select("path")
        level += 1
    return spark.read.parquet(work).filter("not is_folder").select("path", F.substring_index("path", "/", -1).alias("name"), "length")
