"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Every job reads the Parquet tables under ``root`` (see :mod:`tsrefinery.sources.tables`)
and returns a lazy DataFrame; nothing is collected.  Jobs that write (refresh, sync,
streaming) put their output under the shared checkpoint folder.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrefinery.plans import catalog, history, indicators, observations, population, quality, refresh, releases, serving
from tsrefinery.plans import statistics, sync
from tsrefinery.session import run_dir, shared_dir
from tsrefinery.sources.tables import read_table

HEADLINE_SERIES = "PQS0100010000000"
AS_OF = "2025-06-30 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _dim(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return catalog.build_series_dimension(
        _t(spark, root, "series"), _t(spark, root, "measures"), _t(spark, root, "sectors"),
        _t(spark, root, "code_lists"), as_of,
    )


# -- cleaned tables -----------------------------------------------------------------

def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned observation table: one trimmed, typed row per series, year and period."""
    return observations.clean_observations(_t(spark, root, "observations"))


def clean_population(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned national population: one row per year."""
    return population.clean_population(_t(spark, root, "population"))


def clean_series(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned series catalogue rows."""
    return catalog.clean_series(_t(spark, root, "series"))


def clean_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned measure, sector and seasonal lookups in long form."""
    return catalog.clean_lookups(_t(spark, root, "measures"), _t(spark, root, "sectors"), _t(spark, root, "code_lists"))


def build_series_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Labelled series dimension."""
    return _dim(spark, root)


# -- serving answers ----------------------------------------------------------------

def population_stats(spark: SparkSession, root: str, lo: int = 2013, hi: int = 2018) -> DataFrame:
    """Mean and sample deviation of national population over ``[lo, hi]``."""
    return serving.population_stats(population.current_population(_t(spark, root, "population")), lo, hi)


def series_best_year(spark: SparkSession, root: str) -> DataFrame:
    """Best year of every series with its label."""
    fact = observations.clean_observations(_t(spark, root, "observations"))
    return serving.best_year(fact, _dim(spark, root))


def series_with_population(
    spark: SparkSession, root: str, series_id: str = HEADLINE_SERIES, period: str = "Q01"
) -> DataFrame:
    """One series and period by year with the national population.

    A raw id or period that trims to the wanted one contains it, so the scan gets an extra
    ``contains`` filter, which Parquet evaluates against column dictionaries to skip row
    groups without the series before any parsing.
    """
    raw = _t(spark, root, "observations").filter(
        F.col("series_id").contains(series_id) & F.col("period").contains(period)
    )
    fact = observations.clean_observations(raw)
    pop = population.current_population(_t(spark, root, "population"))
    return serving.series_with_population(fact, pop, series_id, period)


def _star_views(spark: SparkSession, root: str) -> dict[str, str]:
    """Register the star inputs of the serving SQL as temporary views; returns their names."""
    names = {"fact": "tsr_fact_observations", "dim": "tsr_dim_series", "population": "tsr_ref_population"}
    observations.clean_observations(_t(spark, root, "observations")).createOrReplaceTempView(names["fact"])
    _dim(spark, root).createOrReplaceTempView(names["dim"])
    population.current_population(_t(spark, root, "population")).createOrReplaceTempView(names["population"])
    return names


def population_stats_sql(spark: SparkSession, root: str) -> DataFrame:
    """SQL form of :func:`population_stats`."""
    return serving.sql_population_stats(spark, _star_views(spark, root)["population"])


def series_best_year_sql(spark: SparkSession, root: str) -> DataFrame:
    """SQL form of :func:`series_best_year`."""
    v = _star_views(spark, root)
    return serving.sql_series_best_year(spark, v["fact"], v["dim"])


def series_with_population_sql(spark: SparkSession, root: str) -> DataFrame:
    """SQL form of :func:`series_with_population`."""
    v = _star_views(spark, root)
    return serving.sql_series_with_population(spark, v["fact"], v["population"], HEADLINE_SERIES, "Q01")


def best_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of series whose best year is each year."""
    return serving.best_year_counts(series_best_year(spark, root))


# -- observation facts ----------------------------------------------------------------

def latest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every key with the batch it came from."""
    return observations.latest_observations(_t(spark, root, "observations"))


def quarterly_sums(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly sums and counts per series and year."""
    return observations.quarterly_sums(_t(spark, root, "observations"))


def annual_average_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Annual figures against the mean of their quarters."""
    return observations.annual_average_consistency(_t(spark, root, "observations"))


def observation_footnotes(spark: SparkSession, root: str) -> DataFrame:
    """Footnote codes of current observations with their texts."""
    return observations.observation_footnotes(_t(spark, root, "observations"), _t(spark, root, "code_lists"))


# -- population ------------------------------------------------------------------------

def latest_population(spark: SparkSession, root: str) -> DataFrame:
    """Latest population per nation and year."""
    return population.latest_population(_t(spark, root, "population"))


def population_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing years inside the national population's span."""
    return population.population_gaps(_t(spark, root, "population"))


def population_stats_by_nation(spark: SparkSession, root: str) -> DataFrame:
    """Population mean and deviation per nation over 2013-2018."""
    return population.population_stats_by_nation(_t(spark, root, "population"))


def population_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear population trend and next-year forecast per nation."""
    return population.population_trend_forecast(_t(spark, root, "population"))


# -- catalogue -------------------------------------------------------------------------

def unmatched_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue codes missing from their lookup."""
    return catalog.unmatched_lookup_codes(
        _t(spark, root, "series"), _t(spark, root, "measures"), _t(spark, root, "sectors"), _t(spark, root, "code_lists")
    )


def label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Labels shared by several series."""
    return catalog.label_collisions(_dim(spark, root))


def sector_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sector tree resolved to parent, depth, root and path."""
    return catalog.sector_hierarchy_paths(_t(spark, root, "sectors"))


def sector_series_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Series per sector including sub-sectors."""
    return catalog.sector_series_rollup(_dim(spark, root), _t(spark, root, "sectors"))


# -- star model pieces -------------------------------------------------------------------

def _fact(spark: SparkSession, root: str) -> DataFrame:
    return observations.clean_observations(_t(spark, root, "observations"))


def _pop(spark: SparkSession, root: str) -> DataFrame:
    return population.current_population(_t(spark, root, "population"))


def fact_with_population(spark: SparkSession, root: str) -> DataFrame:
    """Every current observation with its year's national population."""
    return serving.fact_with_population(_fact(spark, root), _pop(spark, root))


def enriched_fact(spark: SparkSession, root: str) -> DataFrame:
    """Current observations with label, code texts, period name and population."""
    periods = catalog.code_list_texts(_t(spark, root, "code_lists"), "period", "period", "period_text")
    return serving.enriched_fact(_fact(spark, root), _dim(spark, root), periods, _pop(spark, root))


def sector_measure_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Annual figures summarised per sector, measure and year."""
    return serving.sector_measure_year_summary(_fact(spark, root), _dim(spark, root))


def series_dimension_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The series dimension as it stood at ``as_of``."""
    return _dim(spark, root, as_of)


def best_year_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The best-year report as it read at ``as_of``, before later revisions and catalogue changes."""
    obs = _t(spark, root, "observations").filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    return serving.best_year(observations.clean_observations(obs), _dim(spark, root, as_of))


# -- quality checks ------------------------------------------------------------------------

def bronze_expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file and key rule, passing and failing raw rows."""
    return quality.bronze_expectation_report(_t(spark, root, "observations"))


def drop_failing_observations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw rows passing every key rule, unchanged; how many rows fail each rule is written to ``folder``/report."""
    kept, report = quality.drop_failing_observations(_t(spark, root, "observations"))
    report.write.parquet(f"{folder or run_dir(spark, 'dropped')}/report")
    return kept


def cast_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows trimmed and typed, unreadable numbers as NULL."""
    return quality.cast_observations(_t(spark, root, "observations"))


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Texts that do not parse as numbers, per file and column."""
    return quality.cast_failure_report(_t(spark, root, "observations"))


def quarantine_observations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Raw rows that break a rule, labelled with the rules.

    They are written to ``folder``/quarantine, the others to ``folder``/clean (a fresh folder under
    the shared one by default).
    """
    folder = folder or run_dir(spark, "quarantine")
    clean, bad = quality.quarantine_observations(_t(spark, root, "observations"))
    clean.write.parquet(f"{folder}/clean")
    bad.write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def duplicate_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated inside a file and whether the repeats disagree."""
    return quality.duplicate_key_conflicts(_t(spark, root, "observations"))


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per landed data file."""
    return quality.file_quality_report(_t(spark, root, "observations"))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observed series missing from the catalogue."""
    return quality.orphan_observations(_t(spark, root, "observations"), _t(spark, root, "series"))


def series_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared against observed year span per catalogue series."""
    return quality.series_coverage_check(_t(spark, root, "observations"), _t(spark, root, "series"))


# -- history ---------------------------------------------------------------------------------

def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every batch in which an observation's value changed."""
    return history.observation_revisions(_t(spark, root, "observations"))


def default_snapshot_pair(spark: SparkSession, root: str) -> tuple[str, str]:
    """The two latest full republications (older first), else the two latest files."""
    raw = _t(spark, root, "observations")
    picked = history.latest_files(raw, ".AllData").collect()
    if len(picked) < 2:
        picked = history.latest_files(raw).collect()
    names = [r["file_name"] for r in picked]
    if len(names) == 1:
        names = names * 2
    return names[1], names[0]


def snapshot_diff(spark: SparkSession, root: str, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Keys added, removed or changed between two landed files."""
    if file_a is None or file_b is None:
        file_a, file_b = default_snapshot_pair(spark, root)
    return history.snapshot_diff(_t(spark, root, "observations"), file_a, file_b)


def replace_fact_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the latest full republication, with later batches merged on top."""
    raw = _t(spark, root, "observations")
    full = history.latest_files(raw, ".AllData", 1).withColumn("landed_at", F.col("landed_at").cast("string")).collect()
    if not full:
        return history.replace_fact_snapshot(raw, None, None)
    return history.replace_fact_snapshot(raw, full[0]["file_name"], full[0]["landed_at"])


def withdraw_batch(spark: SparkSession, root: str, file_name: str | None = None, folder: str | None = None) -> DataFrame:
    """Take a faulty landed file (by default the latest) back and return the corrections of the current figures.

    The fact table in ``folder``, which :func:`upsert_fact_batch` merges files into, is corrected,
    and later merges leave the file out; by default the table starts in a fresh folder.
    """
    raw = _t(spark, root, "observations")
    if file_name is None:
        latest = history.latest_files(raw, n=1).select("file_name").first()
        file_name = latest[0] if latest else None
    if file_name is not None:
        folder = folder or run_dir(spark, "fact")
        history.merge_new_files(raw, folder)
        history.withdraw_file(raw, folder, file_name)
    return history.withdraw_batch(raw, file_name)


def series_scd2(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Validity intervals of every series catalogue version, merged into the history in ``folder``."""
    return history.merge_catalogue(_t(spark, root, "series"), folder or run_dir(spark, "catalogue_history"))


# -- sync ------------------------------------------------------------------------------------

def _listed(spark: SparkSession, root: str) -> DataFrame:
    return sync.listed_names(_t(spark, root, "listing_pages"))


def extract_listing_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sorted file names linked from the current listing pages."""
    return sync.extract_listing_names(_t(spark, root, "listing_pages"))


def plan_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Skip or fetch per listed remote file."""
    return sync.plan_fetch(
        _listed(spark, root), _t(spark, root, "remote_files"), _t(spark, root, "manifest_entries"),
        _t(spark, root, "landed_files"),
    )


def plan_removals(spark: SparkSession, root: str) -> DataFrame:
    """Tracked files the remote folder no longer lists."""
    return sync.plan_removals(_listed(spark, root), _t(spark, root, "manifest_entries"), _t(spark, root, "landed_files"))


def advance_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest after a sync."""
    manifest = _t(spark, root, "manifest_entries")
    return sync.advance_manifest(manifest, plan_fetch(spark, root), plan_removals(spark, root))


def land_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landing zone after a sync, with stand-in payloads for fetched files."""
    plan = plan_fetch(spark, root)
    fetched = plan.filter(F.col("action") == "fetch").select(
        "name", sync.stand_in_payload(F.col("name"), F.col("remote_version")).alias("content")
    )
    landed = _t(spark, root, "landed_files")
    population_doc = spark.range(1).select(F.encode(F.lit("population"), "UTF-8").alias("content"))
    return sync.land_payloads(landed, fetched, plan_removals(spark, root), population_doc)


def landing_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sync action and next manifest entry of every known name."""
    return sync.landing_sync(
        _listed(spark, root), _t(spark, root, "remote_files"), _t(spark, root, "manifest_entries"),
        _t(spark, root, "landed_files"),
    )


def sync_restart(spark: SparkSession, root: str) -> DataFrame:
    """The plan of a re-run after a stop between landing payloads and writing the manifest."""
    return sync.sync_restart(
        _listed(spark, root), _t(spark, root, "remote_files"), _t(spark, root, "manifest_entries"),
        _t(spark, root, "landed_files"),
    )


def listing_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per listing page, links caught and missed by the strict name pattern."""
    return sync.listing_link_audit(_t(spark, root, "listing_pages"))


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each release of the remote folder changed, per series."""
    return releases.release_changes(_t(spark, root, "published_files"))


def sync_and_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Best years as answered after the sync and refresh that follow each release of the remote folder."""
    folder = folder or run_dir(spark, "releases")
    layout = refresh.Layout(f"{folder}/landing", f"{folder}/warehouse", "release_raw", "release_cleaned", "release_star")
    return releases.sync_and_refresh(spark, _t(spark, root, "published_files"), layout)


def sync_run_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What the sync after each release of the remote folder fetched, left alone and removed."""
    return releases.sync_run_log(spark, _t(spark, root, "published_files"), f"{folder or run_dir(spark, 'releases')}/landing")


def incremental_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Current figures with their first and latest release, from a fact table that each release updates in part."""
    folder = folder or run_dir(spark, "releases")
    database = f"current_{zlib.crc32(folder.encode()):08x}"  # one for each folder
    layout = refresh.Layout(f"{folder}/landing", f"{folder}/warehouse", star_db=database)
    return releases.incremental_refresh(spark, _t(spark, root, "published_files"), layout)


# -- merges and serving views that write -------------------------------------------------------

def upsert_fact_batch(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the landed files into the keyed fact table in ``folder`` and return the table.

    Given the same ``folder`` again, only files landed since are merged; by default the table
    starts in a fresh folder under the shared one.
    """
    fact = history.merge_new_files(_t(spark, root, "observations"), folder or run_dir(spark, "fact"))
    return fact.select(*history.FACT_COLUMNS)


def warehouse_layout(spark: SparkSession, landing: str | None = None) -> refresh.Layout:
    """The default layout: tables under ``<shared>/tsrefinery/warehouse``."""
    base = f"{shared_dir(spark)}/tsrefinery"
    return refresh.Layout(landing=landing or f"{base}/landing", warehouse=f"{base}/warehouse")


def _publish(spark: SparkSession, root: str) -> refresh.Layout:
    layout = warehouse_layout(spark)
    refresh.write_star_from_tables(
        spark, layout, _t(spark, root, "observations"), _t(spark, root, "series"), _t(spark, root, "measures"),
        _t(spark, root, "sectors"), _t(spark, root, "code_lists"), _t(spark, root, "population"),
    )
    return layout


def publish_serving_views(spark: SparkSession, root: str) -> DataFrame:
    """Write the star tables and store the three answer queries as views over them."""
    layout = _publish(spark, root)
    return refresh.publish_serving_views(spark, layout, HEADLINE_SERIES)


def serving_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each published serving view."""
    layout = _publish(spark, root)
    refresh.publish_serving_views(spark, layout, HEADLINE_SERIES)
    return refresh.serving_view_counts(spark, layout)


# -- statistics ---------------------------------------------------------------------------------

def series_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of each series' annual figures."""
    return statistics.series_trend_slope(_t(spark, root, "observations"))


def approx_distinct_series_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct series per landed file."""
    return statistics.approx_distinct_series_per_file(_t(spark, root, "observations"))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each series' current values."""
    return statistics.approx_value_quantiles(_t(spark, root, "observations"))


def approx_top_revised_series(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most revised series."""
    return statistics.top_revised_series(history.observation_revisions(_t(spark, root, "observations")), 20)


def sample_observations_per_series(spark: SparkSession, root: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``k`` current observations of every series, seeded."""
    return statistics.sample_per_series(_t(spark, root, "observations"), k, seed)


def value_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Observations and revisions scored against each series' normal quarter-to-quarter moves."""
    return statistics.value_anomaly_model(_t(spark, root, "observations"))


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next four quarters of every series from trend and quarter effects."""
    return statistics.series_forecast(_t(spark, root, "observations"))


def series_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Series grouped by the shape of their history, with measure and sector codes."""
    return statistics.series_clustering(_t(spark, root, "observations"), _t(spark, root, "series"))


def series_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out error of the forecast model per series, beside a naive last-value forecast."""
    return statistics.series_forecast_accuracy(_t(spark, root, "observations"))


def anomaly_flags_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Anomalous revisions per landed file."""
    return statistics.anomaly_flags_by_file(statistics.value_anomaly_model(_t(spark, root, "observations")))


def series_annual_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year growth of every series' annual figure."""
    return statistics.series_annual_growth(_t(spark, root, "observations"))


# -- economic readings ----------------------------------------------------------------------------

def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly figures of unadjusted series without their seasonal pattern."""
    return indicators.seasonal_adjustment(_t(spark, root, "observations"), _t(spark, root, "series"))


def recession_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every run of at least two quarterly falls of every series."""
    return indicators.recession_spells(_t(spark, root, "observations"))


def leading_indicators(spark: SparkSession, root: str, headline: str = HEADLINE_SERIES) -> DataFrame:
    """Series that move ahead of the headline series, and by how many quarters."""
    return indicators.leading_indicators(_t(spark, root, "observations"), headline)


def first_figure_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Size and direction of the revisions of first published figures, per series."""
    return indicators.first_figure_reliability(_t(spark, root, "observations"))
