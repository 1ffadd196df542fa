"""Releases of the remote folder: the sync and refresh that follow each one, and what it changed.

The publisher's history has one row per published file version ``(file_id, name, published_at,
last_modified, content)``; a version without content withdraws the file.  At any moment the folder
holds the latest version of each name.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsrefinery.functions import parse_decimal, parse_digits_int, strip_spaces
from tsrefinery.plans import refresh, serving, sync
from tsrefinery.plans.current_fact import refresh_current_fact
from tsrefinery.plans.observations import KEY
from tsrefinery.sources.landed import DATA_COLUMNS, SERIES_COLUMNS
from tsrefinery.sources.sinks import current_versions, write_version

RUN_COUNTS = ("listed_files", "new_files", "updated_files", "unchanged_files", "removed_files", "fetched_bytes")


def release_moments(published: DataFrame) -> list[str]:
    """The moments at which the folder changed, ascending, as Spark writes them."""
    rows = published.select("published_at").distinct().orderBy("published_at")
    return [r[0] for r in rows.select(F.col("published_at").cast("string")).collect()]


def moment(published: DataFrame, text: str) -> Column:
    """A release moment in the type of the history's own column, whatever the time zone of this machine."""
    return F.lit(text).cast(published.schema["published_at"].dataType)


def folder_at(published: DataFrame, at: Column) -> DataFrame:
    """Files in the folder at a moment, without their content: name, file_id, last_modified."""
    version = F.struct("published_at", "file_id", "last_modified", F.col("content").isNotNull().alias("exists"))
    latest = published.filter(F.col("published_at") <= at).groupBy("name").agg(F.max(version).alias("version"))
    return latest.filter("version.exists").select("name", "version.file_id", "version.last_modified")


def sync_releases(spark: SparkSession, published: DataFrame, landing: str) -> Iterator[tuple[Column, int]]:
    """Sync a landing zone after each release in turn; gives the moment, also in microseconds since 1970.

    Releases before the landing zone's last sync are given again without a sync.
    """
    last = sync.sync_runs(spark, landing).agg(F.max("at")).first()[0]
    texts = release_moments(published)
    moments = [moment(published, text) for text in texts]
    numbers = spark.range(1).select(F.array(*[F.unix_micros(at.cast("timestamp")) for at in moments]).alias("micros")).first()
    for at, micros in zip(moments, numbers["micros"]):
        if last is None or micros > last:
            folder = folder_at(published, at)

            def fetch(names: DataFrame, folder: DataFrame = folder) -> DataFrame:
                wanted = folder.join(names, "name", "left_semi").select("name", "file_id")
                return published.select("file_id", "content").join(wanted, "file_id").select("name", "content")

            sync.run_sync(spark, landing, folder, folder, fetch, micros)
        yield at, micros


def sync_run_log(spark: SparkSession, published: DataFrame, landing: str) -> DataFrame:
    """What the sync after each release fetched, left alone and removed, from the landing zone's own records."""
    for _ in sync_releases(spark, published, landing):
        pass
    kind = published.schema["published_at"].dataType
    return sync.sync_runs(spark, landing).select(F.timestamp_micros("at").cast(kind).alias("released_at"), *RUN_COUNTS)


def sync_and_refresh(spark: SparkSession, published: DataFrame, layout: refresh.Layout) -> DataFrame:
    """After each release, sync the landing zone, rebuild all tables from it and answer the best-year question.

    The runs build on each other: a run fetches only what its release changed, and figures of
    files that vanished are gone from the tables.  Returns the answers of all runs.  Releases
    that were answered before are left as they are, so a stopped or repeated call goes on after them.
    """
    answers = f"{layout.warehouse}/best_year_by_release"
    done = current_versions(spark, answers)
    for at, micros in sync_releases(spark, published, layout.landing):
        if str(micros) in done:
            continue
        run = dataclasses.replace(layout, files=tuple(sync.landed_paths_of(spark, layout.landing, micros)))
        refresh.refresh_bronze(spark, run)
        refresh.refresh_silver(spark, run)
        refresh.refresh_gold(spark, run)
        star = [spark.table(f"`{run.star_db}`.`{name}`") for name in ("fact_observations", "dim_series")]
        write_version(serving.best_year(*star).select(at.alias("released_at"), "*"), answers, str(micros))
    kind = published.schema["published_at"].dataType.simpleString()
    schema = f"released_at {kind}, series_id string, series_label string, year int, summed_value double"
    return spark.read.schema(schema).parquet(*paths) if (paths := current_versions(spark, answers).values()) else spark.createDataFrame([], schema)


def incremental_refresh(spark: SparkSession, published: DataFrame, layout: refresh.Layout) -> DataFrame:
    """Current figures after the last release, each with the releases that first had and last changed it.

    The stored fact table is brought up to date after every release in turn.
    """
    for at, micros in sync_releases(spark, published, layout.landing):
        refresh_current_fact(spark, layout.landing, micros, at, layout.star_db, layout.warehouse)
    return spark.table(f"`{layout.star_db}`.`current_fact`").drop("bucket")


def _lines(published: DataFrame, prefix: str, columns: tuple[str, ...], moments: Column) -> DataFrame:
    """Data lines of the files with ``prefix``, each with the releases in whose folder it lay.

    ``current`` is true for such a release and false for the one after it, for which the line
    belongs to the state before.
    """
    following = F.lead("published_at").over(Window.partitionBy("name").orderBy("published_at", "file_id"))
    spans = published.select("file_id", "name", "published_at").filter(F.col("name").startswith(prefix)).select(
        "file_id", following.alias("until"))
    lain = F.filter(
        F.transform(moments, lambda at, number: F.named_struct(F.lit("at"), at, F.lit("number"), number)),
        lambda m: (m["at"] >= F.col("published_at")) & (F.col("until").isNull() | (m["at"] < F.col("until"))),
    )
    sides = F.flatten(F.transform(lain, lambda m: F.array(
        F.named_struct(F.lit("release"), m["number"], F.lit("current"), F.lit(True)),
        F.named_struct(F.lit("release"), m["number"] + 1, F.lit("current"), F.lit(False)),
    )))
    files = published.select("file_id", "published_at", "content").join(spans, "file_id")
    lines = files.select(
        "published_at", sides.alias("sides"), F.posexplode(F.split(F.col("content").cast("string"), "\r?\n"))
    ).filter("pos > 0")  # the first line is the header
    fields = F.split("col", "\t", -1)
    parts = [F.nullif(F.get(fields, F.lit(k)), F.lit("")).alias(name) for k, name in enumerate(columns)]
    return lines.select("published_at", "sides", *parts)


def release_changes(published: DataFrame) -> DataFrame:
    """Per release and series: figures added, revised and withdrawn, and what became of its catalogue entry.

    Every line counts for the releases whose folder held it and, as the state before, for the
    ones after those, so both states of a key meet in one aggregate.  The first release has
    nothing before it and gives no rows.
    """
    texts = release_moments(published)
    if len(texts) < 2:
        texts = []
    kind = published.schema["published_at"].dataType.simpleString()
    moments = F.array(*[moment(published, t) for t in texts]).cast(f"array<{kind}>")
    compared = F.col("release").between(1, len(texts) - 1)

    figures = _lines(published, "pq.data.", DATA_COLUMNS, moments).select(
        strip_spaces("series_id").alias("series_id"), parse_digits_int("year").alias("year"),
        strip_spaces("period").alias("period"), F.struct("published_at", parse_decimal("value").alias("value")).alias("row"),
        F.inline("sides"),
    ).dropna(subset=KEY).filter(compared)
    states = figures.groupBy("release", *KEY).agg(
        F.max(F.when(~F.col("current"), F.col("row"))).alias("old"), F.max(F.when(F.col("current"), F.col("row"))).alias("new")
    )
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    counts = states.groupBy("release", "series_id").agg(
        F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(both & ~F.col("old.value").eqNullSafe(F.col("new.value"))).alias("revised"),
        F.count_if(F.col("new").isNull()).alias("withdrawn"),
    )

    line = F.array(*[F.coalesce(strip_spaces(c), F.lit("")) for c in SERIES_COLUMNS])
    entries = _lines(published, "pq.series.", SERIES_COLUMNS, moments).select(
        strip_spaces("series_id").alias("series_id"), line.alias("line"), F.inline("sides")
    ).filter(compared & (F.col("series_id") != ""))
    sets = entries.groupBy("release", "series_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("current"), F.col("line")))).alias("old"),
        F.sort_array(F.collect_set(F.when(F.col("current"), F.col("line")))).alias("new"),
    )
    fate = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "dropped").when(F.col("old") != F.col("new"), "changed")

    changes = counts.join(sets.select("release", "series_id", fate.alias("catalogue")), ["release", "series_id"], "full_outer")
    changes = changes.fillna(0, ["added", "revised", "withdrawn"])
    return changes.filter((F.col("added") + F.col("revised") + F.col("withdrawn") > 0) | F.col("catalogue").isNotNull()).select(
        F.get(moments, F.col("release")).alias("released_at"), "series_id", "added", "revised", "withdrawn", "catalogue"
    )
