"""Change history of landed data: revisions, snapshot differences, merges and versions.

Landed files are batches: a batch re-sends observation keys with possibly revised
values, and a full republication (a file named ``*.AllData``) replaces everything.  The
catalogue is re-landed too, so series attributes have versions with validity intervals.

Every operation is keyed.  Windows are partitioned by an observation key or a series
id, so one partition holds at most one row per landed batch, however many rows the
tables hold; per-batch values are reduced with a grouped aggregate first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsrefinery.operators import latest_per_key
from tsrefinery.plans.catalog import trimmed_series
from tsrefinery.plans.observations import (
    CURRENT_OBSERVATIONS_SQL,
    KEY,
    PARSED_OBSERVATIONS_SQL,
    current_observations,
    keyed_observations,
)
from tsrefinery.sources.sinks import current_versions, write_version

FACT_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes", "landed_at")
#: A stored fact row also says which file set it.
STORED_COLUMNS = (*FACT_COLUMNS, "file_name")
#: Rows that a partition holds at most, more or less, while they are sorted.
PARTITION_ROWS = 1_000_000

# Merge order of the keyed fact: later landing wins, then the greater value (NULL last),
# then the smaller footnote text (NULL first) and file name.  A total order on rows makes merging
# associative and idempotent, so batches can be re-applied or applied in any grouping.
def merge_order() -> list[Column]:
    """Order of competing rows of one key in the merged fact; the first wins."""
    return [
        F.col("landed_at").desc(),
        F.col("value").desc_nulls_last(),
        F.col("footnote_codes").asc_nulls_first(),
        F.col("file_name").asc_nulls_first(),
    ]


def batch_values(raw: DataFrame) -> DataFrame:
    """One value per key and batch ``(landed_at, file_name)``: the greatest, NULL only if all are.

    Nearly every row is a batch of its own, so rows are sorted by key and batch rather than kept in a
    hash table, and partitions grow in number, not in size, with the table.
    """
    rows = keyed_observations(raw).select(*KEY, "landed_at", "file_name", "value")
    parts = raw.count() // PARTITION_ROWS + 1
    many = parts > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = rows.repartition(parts, *KEY) if many else rows.repartition(*KEY)
    return latest_per_key(by_key, (*KEY, "landed_at", "file_name"), [F.col("value").desc_nulls_last()])


def observation_revisions(raw: DataFrame) -> DataFrame:
    """Every batch in which a key's value changed, with the previous and new value.

    Batches of a key are ordered by ``(landed_at, file_name)``; NULL compares as a value,
    and a key's first batch is not a revision.
    """
    per_batch = batch_values(raw)
    w = Window.partitionBy(*KEY).orderBy("landed_at", "file_name")
    with_prev = per_batch.select(
        *KEY,
        "file_name",
        "landed_at",
        F.lag("value").over(w).alias("previous_value"),
        "value",
        F.row_number().over(w).alias("batch_no"),
    )
    changed = (F.col("batch_no") > 1) & ~F.col("previous_value").eqNullSafe(F.col("value"))
    return with_prev.filter(changed).drop("batch_no")


def latest_files(raw: DataFrame, suffix: str | None = None, n: int = 2) -> DataFrame:
    """The ``n`` files with the latest landing (ties: greatest name), optionally by name suffix.

    The file list is one row per file, so this stays small however large the files are.
    """
    files = raw.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    if suffix is not None:
        files = files.filter(F.col("file_name").endswith(suffix))
    return files.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).limit(n)


def snapshot_diff(raw: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Keys added, removed or changed from file ``file_a`` to file ``file_b``.

    One scan reads both files and one grouped aggregate gives each key its value in
    either file (greatest, NULL last) and whether it occurs there, so no join is needed;
    unchanged keys are left out.
    """
    rows = keyed_observations(raw.filter(F.col("file_name").isin(file_a, file_b)))
    in_a, in_b = F.col("file_name") == file_a, F.col("file_name") == file_b
    per_key = rows.groupBy(*KEY).agg(
        F.max(F.when(in_a, F.col("value"))).alias("old_value"),
        F.max(F.when(in_b, F.col("value"))).alias("new_value"),
        F.max(in_a).alias("in_a"),
        F.max(in_b).alias("in_b"),
    )
    change = (
        F.when(~F.col("in_a"), "added")
        .when(~F.col("in_b"), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    return per_key.select(*KEY, change.alias("change"), "old_value", "new_value").filter(F.col("change").isNotNull())


def replace_fact_snapshot(raw: DataFrame, full_file: str | None, full_landed_at: str | None) -> DataFrame:
    """The fact after the full republication ``full_file`` replaced everything before it.

    Rows of that file and of files landed strictly later count; all earlier rows are
    discarded, so keys missing from the full file are deleted unless re-sent later.
    With no full file every row counts.  The landing time is given as text, as Spark writes
    it, and cast to the column's own type, so no time zone of this machine comes in; being a
    literal, it reaches the Parquet scan as a pushed filter.
    """
    rows = raw
    if full_file is not None:
        landed = F.lit(full_landed_at).cast(raw.schema["landed_at"].dataType)
        rows = raw.filter((F.col("file_name") == full_file) | (F.col("landed_at") > landed))
    return current_observations(rows).select("series_id", "year", "period", "value", "landed_at")


def fact_rows(raw: DataFrame) -> DataFrame:
    """Raw lines as keyed fact rows ready to merge: parsed, keys present, one per key."""
    return latest_per_key(keyed_observations(raw), KEY, merge_order()).select(*STORED_COLUMNS)


def changed_rows(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of a batch that change a keyed fact table: those of new keys, and those that beat the stored row.

    A batch row wins only when it landed later (or at the same moment with a greater value).
    Only stored rows of the batch's keys take part in the comparison.
    """
    incoming = fact_rows(batch)
    touched = fact.select(*STORED_COLUMNS).join(incoming.select(*KEY), list(KEY), "left_semi")
    both = incoming.withColumn("incoming", F.lit(True)).unionByName(touched.withColumn("incoming", F.lit(False)))
    best = latest_per_key(both, KEY, [*merge_order(), F.col("incoming")])  # of equal rows the stored one
    return best.filter("incoming").select(*STORED_COLUMNS)


class StoredFact:
    """The keyed fact kept in a folder: rows that changed it, names of merged files and of withdrawn ones.

    The fact is the best row of each key that no withdrawn file set.  Each change appends rows first and the
    file's name last, so after a stop it can be made again.
    """

    def __init__(self, raw: DataFrame, folder: str):
        self.rows, self.merged, self.withdrawn = (f"{folder}/{part}" for part in ("rows", "merged_files", "withdrawn_files"))
        self.read, nothing = raw.sparkSession.read, raw.limit(0)
        self.schema = fact_rows(nothing).schema
        fact_rows(nothing).write.mode("ignore").parquet(self.rows)
        for names in (self.merged, self.withdrawn):
            nothing.select("file_name").write.mode("ignore").parquet(names)

    def names(self, of: str) -> DataFrame:
        return self.read.schema("file_name string").parquet(of).distinct()

    def stored(self) -> DataFrame:
        return self.read.schema(self.schema).parquet(self.rows).join(self.names(self.withdrawn), "file_name", "left_anti").select(*STORED_COLUMNS)

    def fact(self) -> DataFrame:
        return latest_per_key(self.stored(), KEY, merge_order())


def merge_new_files(raw: DataFrame, folder: str) -> DataFrame:
    """Merge the files of ``raw`` that the fact kept in ``folder`` has not seen, and return the fact.

    The merge order is total, so merging all new files together gives the same table as
    merging them one by one.  Only changed rows are written.  Withdrawn files stay out.
    """
    store = StoredFact(raw, folder)
    seen = store.names(store.merged)
    new = raw.join(seen.union(store.names(store.withdrawn)), "file_name", "left_anti")
    changes = fact_rows(new) if seen.isEmpty() else changed_rows(store.stored(), new)
    changes.write.mode("append").parquet(store.rows)
    new.select("file_name").filter("file_name is not null").distinct().write.mode("append").parquet(store.merged)
    return store.fact()


def withdraw_file(raw: DataFrame, folder: str, file_name: str) -> DataFrame:
    """Take a landed file back from the fact kept in ``folder`` for good, and return the fact.

    Figures that the file had set get the rows that the other merged files of ``raw`` have for them,
    or vanish.  Later merges leave the file out.
    """
    store = StoredFact(raw, folder)
    lost = store.fact().filter(F.col("file_name") == file_name).select(*KEY)
    others = raw.filter(F.col("file_name") != file_name).join(store.names(store.merged), "file_name", "left_semi")
    others = others.join(store.names(store.withdrawn), "file_name", "left_anti")
    fact_rows(others).join(lost, list(KEY), "left_semi").select(*STORED_COLUMNS).write.mode("append").parquet(store.rows)
    raw.sparkSession.createDataFrame([(file_name,)], "file_name string").write.mode("append").parquet(store.withdrawn)
    return store.fact()


def withdraw_batch(raw: DataFrame, file_name: str) -> DataFrame:
    """What changes in the current figures when the landed file ``file_name`` is taken back.

    Figures that the file had set return to what the other files say (``restored``) or vanish
    (``deleted``); those that a later file had overwritten stay as they are and are not listed.
    Both states come from one aggregate per key, so the rows are read and shuffled once.
    """
    row = F.struct("landed_at", "value")
    others = ~F.col("file_name").eqNullSafe(F.lit(file_name))
    keys = keyed_observations(raw).groupBy(*KEY).agg(
        F.max(row).alias("before"), F.max(F.when(others, row)).alias("after")
    )
    return keys.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *KEY,
        F.when(F.col("after").isNull(), "deleted").otherwise("restored").alias("action"),
        F.col("before.value").alias("old_value"),
        F.col("after.value").alias("new_value"),
        F.col("after.landed_at").alias("new_landed_at"),
    )


def series_versions(series: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Catalogue rows reduced to one per series and landing moment, in landing order."""
    rows = trimmed_series(series)
    order: list[Column] = [
        F.col("measure_code").asc_nulls_last(),
        F.col("sector_code").asc_nulls_last(),
        F.col("seasonal_code").asc_nulls_last(),
    ] + [F.col(a).asc_nulls_last() for a in attributes]
    return latest_per_key(rows, ["series_id", "landed_at"], order)


SCD2_ATTRIBUTES = ("sector_code", "class_code", "measure_code", "duration_code", "seasonal_code", "base_year", "end_year")


def series_scd2(series: DataFrame) -> DataFrame:
    """Series catalogue history as type-2 validity intervals, one row per version.

    A version starts at a series' first row and at every row whose tracked attributes
    differ from the previous row's (NULL compared as a value); unchanged re-sends
    extend the open version.
    """
    return _validity(series_versions(series, SCD2_ATTRIBUTES))


def _validity(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("landed_at")
    changed = F.row_number().over(w) == 1
    for a in SCD2_ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = rows.withColumn("is_start", changed).filter("is_start")
    return starts.select(
        "series_id",
        *SCD2_ATTRIBUTES,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_scd2(history: DataFrame, series: DataFrame) -> DataFrame:
    """Merge later landings of the catalogue into a type-2 history table.

    ``history`` has the columns of :func:`series_scd2` and ``series`` raw catalogue rows.  Rows that
    landed after a series' open version began are put behind it: a change closes that version
    and opens a new one, an unchanged re-send changes nothing, a new series opens its first
    version.  Closed versions pass through untouched, and merging a landing again changes nothing.
    """
    columns = ["series_id", *SCD2_ATTRIBUTES, "landed_at"]
    current = history.filter("is_current").withColumnRenamed("valid_from", "landed_at").select(*columns)
    began = current.select("series_id", F.col("landed_at").alias("began"))
    incoming = series_versions(series, SCD2_ATTRIBUTES).join(began, "series_id", "left")
    incoming = incoming.filter("began is null or landed_at > began").select(*columns)
    merged = _validity(current.unionByName(incoming))
    return history.filter("not is_current").select(*merged.columns).unionByName(merged)


def merge_catalogue(series: DataFrame, folder: str) -> DataFrame:
    """Merge the catalogue's landings into the history kept in ``folder``, and return the history."""
    spark = series.sparkSession
    if stored := current_versions(spark, folder):
        merged = merge_scd2(spark.read.parquet(stored["history"]), series)
    else:
        merged = series_scd2(series)
    return spark.read.parquet(write_version(merged, folder, "history"))


# -- reference SQL (DuckDB dialect, over the raw tables) ------------------------------------

OBSERVATION_REVISIONS_SQL = "WITH " + PARSED_OBSERVATIONS_SQL + """,
b AS (SELECT series_id, year, period, landed_at, file_name, max(value) AS value FROM keyed GROUP BY ALL),
w AS (
  SELECT *, lag(value) OVER k AS previous_value, row_number() OVER k AS n
  FROM b WINDOW k AS (PARTITION BY series_id, year, period ORDER BY landed_at, file_name)
)
SELECT series_id, year, period, file_name, landed_at, previous_value, value
FROM w WHERE n > 1 AND previous_value IS DISTINCT FROM value
"""

# The two latest 'AllData' files (older first), else the two latest files.
SNAPSHOT_DIFF_SQL = "WITH " + PARSED_OBSERVATIONS_SQL + """,
files AS (SELECT file_name, max(landed_at) AS t FROM observations GROUP BY 1),
full_files AS (SELECT * FROM files WHERE file_name LIKE '%AllData'),
pool AS (SELECT * FROM full_files WHERE (SELECT count(*) FROM full_files) >= 2
         UNION ALL SELECT * FROM files WHERE (SELECT count(*) FROM full_files) < 2),
pick AS (SELECT file_name, row_number() OVER (ORDER BY t DESC, file_name DESC) AS r FROM pool),
a AS (SELECT series_id, year, period, max(value) AS v FROM keyed
      WHERE file_name = (SELECT file_name FROM pick WHERE r = 2) GROUP BY ALL),
bb AS (SELECT series_id, year, period, max(value) AS v FROM keyed
       WHERE file_name = (SELECT file_name FROM pick WHERE r = 1) GROUP BY ALL)
SELECT coalesce(a.series_id, bb.series_id) AS series_id, coalesce(a.year, bb.year) AS year,
       coalesce(a.period, bb.period) AS period,
       CASE WHEN a.series_id IS NULL THEN 'added' WHEN bb.series_id IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       a.v AS old_value, bb.v AS new_value
FROM a FULL OUTER JOIN bb ON a.series_id = bb.series_id AND a.year = bb.year AND a.period = bb.period
WHERE a.series_id IS NULL OR bb.series_id IS NULL OR a.v IS DISTINCT FROM bb.v
"""

REPLACE_FACT_SNAPSHOT_SQL = CURRENT_OBSERVATIONS_SQL.replace(
    "FROM observations\n)",
    """FROM observations
  WHERE NOT EXISTS (SELECT 1 FROM observations WHERE file_name LIKE '%AllData')
     OR file_name = (SELECT file_name FROM observations WHERE file_name LIKE '%AllData'
                     ORDER BY landed_at DESC, file_name DESC LIMIT 1)
     OR landed_at > (SELECT max(landed_at) FROM observations WHERE file_name = (
                       SELECT file_name FROM observations WHERE file_name LIKE '%AllData'
                       ORDER BY landed_at DESC, file_name DESC LIMIT 1))
)""",
    1,
) + "SELECT series_id, year, period, value, landed_at FROM current_obs"

UPSERT_FACT_BATCH_SQL = CURRENT_OBSERVATIONS_SQL + (
    "SELECT series_id, year, period, value, footnote_codes, landed_at FROM current_obs"
)

# Takes back the file landed last.
WITHDRAW_BATCH_SQL = "WITH " + PARSED_OBSERVATIONS_SQL + """,
bad AS (SELECT file_name FROM observations ORDER BY landed_at DESC, file_name DESC LIMIT 1),
ranked AS (
  SELECT *, file_name IN (FROM bad) AS is_bad,
         row_number() OVER (PARTITION BY series_id, year, period ORDER BY landed_at DESC, value DESC NULLS LAST) AS n,
         row_number() OVER (PARTITION BY series_id, year, period, file_name IN (FROM bad)
                            ORDER BY landed_at DESC, value DESC NULLS LAST) AS m
  FROM keyed
),
b AS (FROM ranked WHERE n = 1),
a AS (FROM ranked WHERE m = 1 AND NOT is_bad)
SELECT b.series_id, b.year, b.period, CASE WHEN a.series_id IS NULL THEN 'deleted' ELSE 'restored' END AS action,
       b.value AS old_value, a.value AS new_value, a.landed_at AS new_landed_at
FROM b LEFT JOIN a ON a.series_id = b.series_id AND a.year = b.year AND a.period = b.period
WHERE a.series_id IS NULL OR a.value IS DISTINCT FROM b.value OR a.landed_at <> b.landed_at
"""

SERIES_SCD2_SQL = """
WITH t AS (
  SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code, trim(class_code, ' ') AS class_code,
         trim(measure_code, ' ') AS measure_code, trim(duration_code, ' ') AS duration_code,
         trim(seasonal, ' ') AS seasonal_code, trim(base_year, ' ') AS base_year, trim(end_year, ' ') AS end_year, landed_at
  FROM series WHERE series_id IS NOT NULL
),
one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, landed_at
                                 ORDER BY measure_code NULLS LAST, sector_code NULLS LAST, seasonal_code NULLS LAST,
                                          class_code NULLS LAST, duration_code NULLS LAST, base_year NULLS LAST,
                                          end_year NULLS LAST) AS rn
    FROM t) WHERE rn = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1
            OR (sector_code, class_code, measure_code, duration_code, seasonal_code, base_year, end_year)
               IS DISTINCT FROM
               (lag(sector_code) OVER w, lag(class_code) OVER w, lag(measure_code) OVER w,
                lag(duration_code) OVER w, lag(seasonal_code) OVER w, lag(base_year) OVER w, lag(end_year) OVER w)
            AS is_start
  FROM one WINDOW w AS (PARTITION BY series_id ORDER BY landed_at)
)
SELECT series_id, sector_code, class_code, measure_code, duration_code, seasonal_code, base_year, end_year,
       landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY series_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY series_id ORDER BY landed_at) IS NULL AS is_current
FROM marked WHERE is_start
"""
