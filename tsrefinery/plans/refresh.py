"""The refresh pipeline: landed files to raw, cleaned and star tables, then serving views.

* raw (ten tables): data and catalogue files by declared position, seven lookups by
  their header, population records; every row kept, key rules only counted;
* cleaned (six tables): trimmed, typed, de-duplicated, rows failing key rules dropped
  and the drops reported;
* star (three tables): the labelled series dimension, the observation fact and the
  yearly population;
* serving: three stored views over the star tables, evaluated when read.

Each table is replaced whole through :func:`tsrefinery.sources.sinks.write_snapshot`,
which writes a new version before repointing the table, so a stopped run leaves the
previous tables in place and re-running gives the tables of one clean run.  Reports are
computed from the stored tables, so they describe exactly what was written.
"""

from __future__ import annotations

import datetime as _dt
import fnmatch
import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tsrefinery.functions import is_digits, strip_spaces
from tsrefinery.plans import catalog, observations, population, serving
from tsrefinery.session import side_by_side
from tsrefinery.sources import landed, sinks

LOOKUP_FILES = ("measure", "sector", "seasonal", "class", "duration", "period", "footnote")
#: Columns of the lookups that have more than code and text, for a landing zone without their files.
LOOKUP_COLUMNS = {
    "raw_measure": ("measure_code", "measure_text", "display_level", "selectable", "sort_sequence"),
    "raw_sector": ("sector_code", "sector_name", "display_level", "selectable", "sort_sequence"),
}
RAW_TABLES = ("raw_data", "raw_series", *[f"raw_{x}" for x in LOOKUP_FILES], "raw_population")
CLEAN_TABLES = ("clean_data", "clean_series", "clean_measure", "clean_sector", "clean_seasonal", "clean_population")
STAR_TABLES = ("dim_series", "fact_observations", "ref_population")
VIEWS = ("population_stats", "series_best_year", "series_with_population")


@dataclass(frozen=True)
class Layout:
    """Where a deployment keeps its landing zone, table files and databases."""

    landing: str
    warehouse: str
    raw_db: str = "ts_raw"
    cleaned_db: str = "ts_cleaned"
    star_db: str = "ts_star"
    serving_db: str = "ts_serving"
    audit_db: str = "ts_audit"
    # Files to read, as a sync left them; without them, all files in the landing zone's folders.
    files: tuple[str, ...] | None = None

    @property
    def data_dir(self) -> str:
        return f"{self.landing.rstrip('/')}/ts/pq"

    @property
    def population_dir(self) -> str:
        return f"{self.landing.rstrip('/')}/population"

    def landed(self, folder: str, pattern: str) -> list[str]:
        """Paths, or one path pattern, of the landed files whose name fits ``pattern``."""
        if self.files is None:
            return [f"{folder}/{pattern}"]
        return [f for f in self.files if fnmatch.fnmatchcase(f.rsplit("/", 1)[-1], pattern)]


def _table(spark: SparkSession, db: str, name: str) -> DataFrame:
    return spark.table(f"`{db}`.`{name}`")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _write_layer(spark: SparkSession, tables: Mapping[str, DataFrame], layout: Layout, db: str, layer: str,
                 written: dict | None) -> None:
    """Write the tables of one layer, which don't read each other, at the same time."""
    def write(name: str, df: DataFrame) -> _dt.datetime:
        sinks.write_snapshot(df, db, name, layout.warehouse)
        return _now()

    sinks.ensure_database(spark, db, layout.warehouse)
    done = side_by_side([functools.partial(write, name, df) for name, df in tables.items()])
    if written is not None:
        written.update({name: (layer, at) for name, at in zip(tables, done)})


def _row_counts(spark: SparkSession, tables: Sequence[tuple[str, str]]) -> list[int]:
    """Row count of each ``(database, table)`` (Parquet footers answer these counts)."""
    return side_by_side([_table(spark, db, name).count for db, name in tables])


# -- raw ------------------------------------------------------------------------------------

def read_raw(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The ten raw tables as lazy reads of the landing zone."""
    data = landed.scan_tsv_declared(spark, layout.landed(layout.data_dir, "pq.data.*"), landed.DATA_COLUMNS)
    series = landed.scan_catalogue(spark, layout.landed(layout.data_dir, "pq.series*"))
    files = {f"raw_{x}": layout.landed(layout.data_dir, f"pq.{x}") for x in LOOKUP_FILES}
    lookups = landed.scan_tsv_lookups(spark, files, LOOKUP_COLUMNS)
    pop = landed.read_population_records(spark, layout.landed(layout.population_dir, "*.json"))
    out = {
        "raw_data": data.withColumnRenamed("source_file", "file_name").withColumnRenamed("source_modified_at", "landed_at"),
        "raw_series": series,
        **lookups,
        "raw_population": pop.withColumnRenamed("source_modified_at", "fetched_at"),
    }
    return out


RAW_RULES = {
    "raw_data": {"valid_series_id": "series_id", "valid_year": "year", "valid_period": "period"},
    "raw_series": {"valid_series_id": "series_id"},
    "raw_population": {"valid_year": "year", "valid_population": "population"},
}


def _observe(df: DataFrame, name: str, failures: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach row and rule-failure counters that Spark fills in while the table is written."""
    ob = Observation(name)
    counters = [F.count(F.lit(1)).alias("rows"), *[F.count_if(cond).alias(rule) for rule, cond in failures.items()]]
    return df.observe(ob, *counters), ob


def refresh_bronze(spark: SparkSession, layout: Layout, written: dict | None = None) -> DataFrame:
    """Write the ten raw tables; report passed and failed rows of each warn-only rule.

    The counts are observed while each table is written, so the rules cost no extra pass.
    """
    observed = {
        name: _observe(df, name, {r: F.col(c).isNull() for r, c in RAW_RULES.get(name, {}).items()})
        for name, df in read_raw(spark, layout).items()
    }
    _write_layer(spark, {name: df for name, (df, _ob) in observed.items()}, layout, layout.raw_db, "raw", written)
    metrics = {name: observed[name][1].get for name in RAW_RULES}
    report = [(t, r, metrics[t]["rows"] - metrics[t][r], metrics[t][r]) for t, rules in RAW_RULES.items() for r in rules]
    return spark.createDataFrame(report, "table_name string, rule string, passed bigint, failed bigint")


# -- cleaned ----------------------------------------------------------------------------------

def _clean_lookup(df: DataFrame, code: str, text: str) -> DataFrame:
    return df.select(strip_spaces(df.columns[0]).alias(code), strip_spaces(df.columns[1]).alias(text))


def build_cleaned(spark: SparkSession, layout: Layout) -> tuple[dict[str, DataFrame], dict[str, Observation]]:
    """The six cleaned tables from the raw ones, with counters of the rows each rule drops.

    The counters are filled in when the tables are written.
    """
    raw = {t: _table(spark, layout.raw_db, t) for t in RAW_TABLES}
    parsed, ob_data = _observe(
        observations.parse_observations(raw["raw_data"]), "clean_data",
        {"valid_series_id": F.col("series_id").isNull(), "valid_year": F.col("year").isNull(),
         "valid_period": F.col("period").isNull()},
    )
    series, ob_series = _observe(raw["raw_series"], "clean_series", {"valid_series_id": F.col("series_id").isNull()})
    in_nation = F.coalesce(F.col("nation") == F.lit(population.NATION), F.lit(False))
    pop, ob_pop = _observe(
        raw["raw_population"], "clean_population",
        {"valid_year": in_nation & ~F.coalesce(is_digits(strip_spaces("year")), F.lit(False)),
         "valid_population": in_nation & F.col("population").isNull()},
    )
    tables = {
        "clean_data": observations.current_from_parsed(parsed).select(
            "series_id", "year", "period", "value", "footnote_codes"),
        "clean_series": catalog.clean_series(series),
        "clean_measure": _clean_lookup(raw["raw_measure"], "measure_code", "measure_text"),
        "clean_sector": _clean_lookup(raw["raw_sector"], "sector_code", "sector_name"),
        "clean_seasonal": _clean_lookup(raw["raw_seasonal"], "seasonal_code", "seasonal_text"),
        "clean_population": population.clean_population(pop),
    }
    return tables, {"clean_data": ob_data, "clean_series": ob_series, "clean_population": ob_pop}


CLEAN_RULES = {
    "clean_data": ("valid_series_id", "valid_year", "valid_period"),
    "clean_series": ("valid_series_id",),
    "clean_population": ("valid_year", "valid_population"),
}


def refresh_silver(spark: SparkSession, layout: Layout, written: dict | None = None) -> DataFrame:
    """Write the six cleaned tables; report rows dropped per rule and each table's final size."""
    tables, counters = build_cleaned(spark, layout)
    _write_layer(spark, tables, layout, layout.cleaned_db, "cleaned", written)
    sizes = dict(zip(CLEAN_TABLES, _row_counts(spark, [(layout.cleaned_db, t) for t in CLEAN_TABLES])))
    rows = [(t, r, counters[t].get[r], sizes[t]) for t, rules in CLEAN_RULES.items() for r in rules]
    rows += [(t, "none", 0, sizes[t]) for t in ("clean_measure", "clean_sector", "clean_seasonal")]
    return spark.createDataFrame(rows, "table_name string, rule string, failed bigint, rows_out bigint")


# -- star -------------------------------------------------------------------------------------

def build_star(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The three star tables: the dimension from the catalogue and lookups, fact and population."""
    raw_series = _table(spark, layout.raw_db, "raw_series")
    measures = _table(spark, layout.raw_db, "raw_measure")
    sectors = _table(spark, layout.raw_db, "raw_sector")
    seasonal = _table(spark, layout.raw_db, "raw_seasonal")
    code_lists = seasonal.select(F.lit("seasonal").alias("list_name"), F.col(seasonal.columns[0]).alias("code"),
                                 F.col(seasonal.columns[1]).alias("text"))
    dim = catalog.build_series_dimension(raw_series, measures, sectors, code_lists)
    # Sorted by key inside each file, so Parquet row-group statistics let a query for one
    # series skip the rest of the fact.
    fact = (
        _table(spark, layout.cleaned_db, "clean_data")
        .select("series_id", "year", "period", "value", "footnote_codes")
        .sortWithinPartitions(*observations.KEY)
    )
    ref = _table(spark, layout.cleaned_db, "clean_population").select("year", "population")
    return {"dim_series": dim, "fact_observations": fact, "ref_population": ref}


STAR_KEYS = {"dim_series": ("series_id",), "fact_observations": observations.KEY, "ref_population": ("year",)}


def refresh_gold(spark: SparkSession, layout: Layout, written: dict | None = None) -> DataFrame:
    """Write the three star tables; report each table's rows and distinct keys."""
    _write_layer(spark, build_star(spark, layout), layout, layout.star_db, "star", written)
    parts = [
        _table(spark, layout.star_db, t).agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(*[F.col(k) for k in keys]).alias("key_count"),
        )
        for t, keys in STAR_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- whole runs -------------------------------------------------------------------------------

def full_refresh(spark: SparkSession, layout: Layout, written: dict | None = None) -> DataFrame:
    """Rebuild all nineteen tables in order; one row per table with its layer and row count."""
    written = {} if written is None else written
    refresh_bronze(spark, layout, written)
    refresh_silver(spark, layout, written)
    refresh_gold(spark, layout, written)
    return table_counts(spark, layout)


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count of every stored table."""
    dbs = {"raw": (layout.raw_db, RAW_TABLES), "cleaned": (layout.cleaned_db, CLEAN_TABLES),
           "star": (layout.star_db, STAR_TABLES)}
    stored = [(layer, db, t) for layer, (db, tables) in dbs.items() for t in tables]
    counts = _row_counts(spark, [(db, t) for _layer, db, t in stored])
    rows = [(layer, t, n) for (layer, _db, t), n in zip(stored, counts)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def load_audit(spark: SparkSession, layout: Layout) -> DataFrame:
    """Run a full refresh and append one audit row per written table to ``audit.load_audit``.

    Returns this run's audit rows; rows of earlier runs stay in the audit table.
    """
    written: dict[str, tuple[str, _dt.datetime]] = {}
    counts = {r["table_name"]: r["row_count"] for r in full_refresh(spark, layout, written).collect()}
    rows = [(t, counts[t], at) for t, (_layer, at) in written.items()]
    audit = spark.createDataFrame(rows, "table_name string, row_count bigint, loaded_at timestamp")
    sinks.append_rows(audit, layout.audit_db, "load_audit", layout.warehouse)
    return audit


# -- serving ----------------------------------------------------------------------------------

def publish_serving_views(spark: SparkSession, layout: Layout, series_id: str, period: str = "Q01",
                          lo: int = 2013, hi: int = 2018) -> DataFrame:
    """Store the three answer queries as views over the star tables; one row per view with its columns."""
    star = {t: f"`{layout.star_db}`.`{t}`" for t in STAR_TABLES}
    q = serving.sql_literal
    sqls = {
        "population_stats": serving.POPULATION_STATS_SQL.format(population=star["ref_population"], lo=int(lo), hi=int(hi)),
        "series_best_year": serving.series_best_year_sql_text(star["fact_observations"], star["dim_series"]),
        "series_with_population": serving.SERIES_WITH_POPULATION_SQL.format(
            fact=star["fact_observations"], population=star["ref_population"], series_id=q(series_id), period=q(period)
        ),
    }
    for name, sql in sqls.items():
        sinks.publish_view(spark, layout.serving_db, name, sql, layout.warehouse)
    rows = [(v, ",".join(_table(spark, layout.serving_db, v).columns)) for v in VIEWS]
    return spark.createDataFrame(rows, "view_name string, columns string")


def serving_view_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Row count of each published serving view (the views are evaluated as they are read)."""
    parts = [
        _table(spark, layout.serving_db, v).agg(F.lit(v).alias("view_name"), F.count(F.lit(1)).alias("row_count"))
        for v in VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_star_from_tables(spark: SparkSession, layout: Layout, obs: DataFrame, series: DataFrame,
                           measures: DataFrame, sectors: DataFrame, code_lists: DataFrame, pop: DataFrame) -> None:
    """Write the star tables straight from raw tables (no landing files needed)."""
    sinks.write_snapshot(catalog.build_series_dimension(series, measures, sectors, code_lists),
                         layout.star_db, "dim_series", layout.warehouse)
    sinks.write_snapshot(observations.clean_observations(obs), layout.star_db, "fact_observations", layout.warehouse)
    sinks.write_snapshot(population.current_population(pop).select("year", "population"),
                         layout.star_db, "ref_population", layout.warehouse)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, in one pass over both."""
    if a.dtypes != b.dtypes:
        return False
    both = a.withColumn("__n", F.lit(1)).unionAll(b.withColumn("__n", F.lit(-1)))
    return both.groupBy(*[f"`{c}`" for c in a.columns]).agg(F.sum("__n").alias("__n")).filter("__n <> 0").isEmpty()


def compare_runs(spark: SparkSession, a: Layout, b: Layout) -> DataFrame:
    """Per table of two runs: row count of the first and whether both hold exactly the same rows."""
    def compare(db_a: str, db_b: str, name: str) -> tuple[str, int, bool]:
        x, y = _table(spark, db_a, name), _table(spark, db_b, name)
        return name, x.count(), _same_rows(x, y)

    dbs = ((a.raw_db, b.raw_db, RAW_TABLES), (a.cleaned_db, b.cleaned_db, CLEAN_TABLES), (a.star_db, b.star_db, STAR_TABLES))
    rows = side_by_side([functools.partial(compare, x, y, t) for x, y, tables in dbs for t in tables])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same_as_clean_run boolean")
