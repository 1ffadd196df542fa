"""Population reference data: every fetch repeats the whole document, later fetches revise.

The current figure of a ``(nation, year)`` is the record of the latest fetch, ties going
to the greater population.  Records with a NULL population are removed *before* the
pick, so a NULL never hides a usable figure of the same year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrefinery.functions import is_digits, strip_spaces
from tsrefinery.operators import filter_range, latest_per_key, mean_stddev

NATION = "United States"


def _fetch_order() -> list:
    """Later fetch first, then the greater population."""
    return [F.col("fetched_at").desc(), F.col("population").desc()]


def _usable(raw: DataFrame) -> DataFrame:
    year = strip_spaces("year")
    return raw.filter(is_digits(year) & F.col("population").isNotNull()).withColumn("year_int", year.try_cast("int"))


def current_population(raw: DataFrame, nation: str = NATION) -> DataFrame:
    """One row per year for one nation (matched exactly): year int, population bigint, nation."""
    rows = _usable(raw.filter(F.col("nation") == F.lit(nation)))
    best = latest_per_key(rows, ["year_int"], _fetch_order())
    return best.select(
        F.col("year_int").alias("year"),
        F.col("population").cast("bigint").alias("population"),
        F.col("nation"),
    )


def clean_population(raw: DataFrame, nation: str = NATION) -> DataFrame:
    """The cleaned population table (same rows as :func:`current_population`)."""
    return current_population(raw, nation)


def latest_population(raw: DataFrame) -> DataFrame:
    """Latest known population per nation id and year across all fetched documents."""
    rows = _usable(raw.filter(F.col("id_nation").isNotNull()))
    best = latest_per_key(rows, ["id_nation", "year_int"], _fetch_order())
    return best.select(
        F.col("id_nation").alias("nation_id"),
        "nation",
        F.col("year_int").alias("year"),
        F.col("population").cast("bigint").alias("population"),
        "fetched_at",
    )


def population_stats(pop: DataFrame, lo: int = 2013, hi: int = 2018) -> DataFrame:
    """Mean and sample deviation of yearly population over ``[lo, hi]``; always one row.

    ``pop`` is a per-year table such as :func:`current_population`.
    """
    return mean_stddev(filter_range(pop, "year", lo, hi), "population")


def population_stats_by_nation(raw: DataFrame, lo: int = 2013, hi: int = 2018) -> DataFrame:
    """Per nation id: years in range, mean and sample deviation of its population."""
    latest = filter_range(latest_population(raw), "year", lo, hi)
    return latest.groupBy("nation_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("population").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
    )


def population_gaps(raw: DataFrame, nation: str = NATION) -> DataFrame:
    """Years between the first and last known national figure that have no figure.

    The span comes from one global min/max aggregate; the candidate years are generated
    from it and the known years are removed with an anti-join, so no task sees the table
    in order.
    """
    pop = current_population(raw, nation).select("year")
    span = pop.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).filter(F.col("lo").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return years.join(pop, "year", "left_anti")


def population_trend_forecast(raw: DataFrame) -> DataFrame:
    """Least-squares population trend per nation and the forecast for the year after its last.

    The fit uses Spark's ``regr_*`` aggregates, which combine partially per task, so a
    nation with many records still aggregates in parallel.
    """
    latest = latest_population(raw).withColumn("x", F.col("year").cast("double")).withColumn(
        "y", F.col("population").cast("double")
    )
    fit = latest.groupBy("nation_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.expr("regr_slope(y, x)").alias("slope"),
        F.expr("regr_intercept(y, x)").alias("intercept"),
        (F.max("year") + 1).alias("next_year"),
    )
    return fit.filter(F.col("years") >= 2).select(
        "nation_id",
        "years",
        "slope",
        "intercept",
        F.col("next_year").cast("int").alias("next_year"),
        (F.col("intercept") + F.col("slope") * F.col("next_year")).alias("forecast"),
    )


# -- reference SQL (DuckDB dialect, over the raw ``population`` table) ----------------------

CURRENT_POPULATION_CTE = """
cur_pop AS (
  SELECT year, population, nation FROM (
    SELECT TRY_CAST(trim(year, ' ') AS INTEGER) AS year, CAST(trunc(population) AS BIGINT) AS population, nation,
           row_number() OVER (PARTITION BY TRY_CAST(trim(year, ' ') AS INTEGER)
                              ORDER BY fetched_at DESC, population DESC) AS rn
    FROM population
    WHERE nation = 'United States' AND regexp_full_match(trim(year, ' '), '[0-9]+') AND population IS NOT NULL)
  WHERE rn = 1
)"""

LATEST_POPULATION_CTE = """
latest_pop AS (
  SELECT nation_id, nation, year, population, fetched_at FROM (
    SELECT id_nation AS nation_id, nation, TRY_CAST(trim(year, ' ') AS INTEGER) AS year,
           CAST(trunc(population) AS BIGINT) AS population, fetched_at,
           row_number() OVER (PARTITION BY id_nation, TRY_CAST(trim(year, ' ') AS INTEGER)
                              ORDER BY fetched_at DESC, population DESC) AS rn
    FROM population
    WHERE id_nation IS NOT NULL AND regexp_full_match(trim(year, ' '), '[0-9]+') AND population IS NOT NULL)
  WHERE rn = 1
)"""

CLEAN_POPULATION_SQL = "WITH " + CURRENT_POPULATION_CTE + " SELECT * FROM cur_pop"

LATEST_POPULATION_SQL = "WITH " + LATEST_POPULATION_CTE + " SELECT * FROM latest_pop"

POPULATION_STATS_SQL = "WITH " + CURRENT_POPULATION_CTE + """
SELECT avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM cur_pop WHERE year BETWEEN 2013 AND 2018
"""

POPULATION_STATS_BY_NATION_SQL = "WITH " + LATEST_POPULATION_CTE + """
SELECT nation_id, count(*) AS years, avg(population) AS mean_population, stddev_samp(population) AS stddev_population
FROM latest_pop WHERE year BETWEEN 2013 AND 2018 GROUP BY nation_id
"""

POPULATION_GAPS_SQL = "WITH " + CURRENT_POPULATION_CTE + """
SELECT CAST(y AS INTEGER) AS year
FROM (SELECT unnest(range(min(year), max(year) + 1)) AS y FROM cur_pop HAVING count(*) > 0)
WHERE y NOT IN (SELECT year FROM cur_pop)
"""

POPULATION_TREND_FORECAST_SQL = "WITH " + LATEST_POPULATION_CTE + """
SELECT nation_id, count(*) AS years, regr_slope(population, year) AS slope,
       regr_intercept(population, year) AS intercept, CAST(max(year) + 1 AS INTEGER) AS next_year,
       regr_intercept(population, year) + regr_slope(population, year) * (max(year) + 1) AS forecast
FROM latest_pop GROUP BY nation_id HAVING count(DISTINCT year) >= 2
"""
