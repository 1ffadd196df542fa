"""Economic readings of the quarterly figures: seasons, recessions, leads and revisions.

All but the revisions start from the current quarterly figures, numbered by calendar quarter, so
that a missing quarter is seen as a gap and never bridged.  Windows are partitioned by series: one
series has four figures a year however often its files are re-sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tsrefinery.plans.catalog import current_series
from tsrefinery.plans.observations import (
    CURRENT_OBSERVATIONS_SQL,
    KEY,
    PARSED_OBSERVATIONS_SQL,
    QUARTERS,
    current_observations,
    keyed_observations,
)


def by_quarter() -> WindowSpec:
    """The figures of a series in calendar order."""
    return Window.partitionBy("series_id").orderBy("quarter")


def quarterly_figures(raw: DataFrame) -> DataFrame:
    """Current quarterly figures that have a value, with ``quarter``, the count of quarters since year 0."""
    quarter = F.col("year").cast("bigint") * 4 + F.substring("period", 3, 1).cast("int") - 1
    figures = current_observations(raw).filter(F.col("period").isin(*QUARTERS) & F.col("value").isNotNull())
    return figures.select(*KEY, "value", quarter.alias("quarter"))


def value_at(offset: int) -> Column:
    """The series' value ``offset`` calendar quarters away, NULL if there is none."""
    return F.max("value").over(by_quarter().rangeBetween(offset, offset))


def seasonal_adjustment(raw: DataFrame, series: DataFrame) -> DataFrame:
    """Figures of series published without seasonal adjustment, with their trend and adjusted value.

    The trend is the centred mean over a year.  A quarter's effect is its mean distance from the
    trend, less the mean of the four effects; a series in which one of the quarters never has a
    trend gets no adjusted values.
    """
    unadjusted = current_series(series).filter(F.col("seasonal_code") == "U").select("series_id")
    trend = (value_at(-2) / 2 + value_at(-1) + F.col("value") + value_at(1) + value_at(2) / 2) / 4
    rows = quarterly_figures(raw).join(unadjusted, "series_id", "left_semi").withColumn("trend", trend)

    distance = F.col("value") - F.col("trend")
    effects = {q: F.avg(F.when(F.col("period") == q, distance)).over(Window.partitionBy("series_id")) for q in QUARTERS}
    rows = rows.withColumns({f"effect_{q}": effect for q, effect in effects.items()})
    mean = sum((F.col(f"effect_{q}") for q in QUARTERS), F.lit(0.0)) / len(QUARTERS)
    own = F.coalesce(*[F.when(F.col("period") == q, F.col(f"effect_{q}")) for q in QUARTERS])
    return rows.select(*KEY, "value", "trend", (F.col("value") - (own - mean)).alias("adjusted_value"))


def recession_spells(raw: DataFrame) -> DataFrame:
    """Runs of two or more quarterly falls in a row, with their first and last quarter and their depth.

    Each figure that is no fall opens a group, which the falls right after it join.  So a group
    is one spell and its opening figure is the peak.
    """
    rows = quarterly_figures(raw).withColumn("fall", F.coalesce(F.col("value") < value_at(-1), F.lit(False)))
    rows = rows.withColumns({
        "spell": F.count_if(~F.col("fall")).over(by_quarter().rowsBetween(Window.unboundedPreceding, 0)),
        "last_quarter": F.max("quarter").over(Window.partitionBy("series_id")),
    })
    fall = F.when(F.col("fall"), F.struct("quarter", "year", "period", "value"))
    spells = rows.groupBy("series_id", "spell").agg(
        F.min(fall).alias("first"),
        F.max(fall).alias("last"),
        F.count_if("fall").cast("int").alias("quarters"),
        F.max(F.when(~F.col("fall"), F.col("value"))).alias("peak_value"),
        F.max("last_quarter").alias("last_quarter"),
    )
    return spells.filter("quarters >= 2").select(
        "series_id",
        F.col("first.year").alias("start_year"),
        F.col("first.period").alias("start_period"),
        F.col("last.year").alias("end_year"),
        F.col("last.period").alias("end_period"),
        "quarters",
        "peak_value",
        F.col("last.value").alias("trough_value"),
        (F.col("last.quarter") == F.col("last_quarter")).alias("ongoing"),
    )


def leading_indicators(raw: DataFrame, headline: str, max_lead: int = 8, min_pairs: int = 12) -> DataFrame:
    """For every other series, how many quarters ahead its changes correlate best with the headline's.

    Leads with fewer than ``min_pairs`` pairs, or with a side that never varies, do not count.
    Correlations equal to nine decimals go to the smaller lead.
    """
    change = F.round(F.col("value") - value_at(-1), 9)
    changes = quarterly_figures(raw).withColumn("change", change).filter("change is not null")
    later = changes.filter(F.col("series_id") == headline).select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lead))).alias("lead"), F.col("change").alias("later"), "quarter"
    )
    later = later.select("lead", "later", (F.col("quarter") - F.col("lead")).alias("quarter"))
    # One row per lead and quarter of a single series: small enough to send everywhere.
    pairs = changes.filter(F.col("series_id") != headline).join(F.broadcast(later), "quarter")
    # `corr` fails where a side never varies, since it divides by that side's deviation.
    deviations = F.stddev_pop("change") * F.stddev_pop("later")
    by_lead = pairs.groupBy("series_id", "lead").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop("change", "later"), deviations).alias("correlation"),
        ((F.min("change") < F.max("change")) & (F.min("later") < F.max("later"))).alias("varies"),
    ).filter((F.col("pairs") >= min_pairs) & F.col("varies"))
    strength = F.round(F.abs("correlation"), 9)
    best = by_lead.groupBy("series_id").agg(
        F.max(F.struct(strength, -F.col("lead"), "lead", "correlation", "pairs")).alias("best")
    )
    return best.select("series_id", "best.lead", "best.correlation", "best.pairs")


def first_figure_reliability(raw: DataFrame) -> DataFrame:
    """Per series, how far the last published value of a figure lies from the first one.

    Figures published at one moment only say nothing about revisions and do not count.
    """
    rows = keyed_observations(raw).filter(F.col("value").isNotNull())
    figures = rows.groupBy(*KEY).agg(
        F.min(F.struct("landed_at", -F.col("value"))).alias("first"),  # the greatest of the first moment
        F.max(F.struct("landed_at", "value")).alias("last"),
    ).filter("first.landed_at < last.landed_at")
    revision = F.col("last.value") + F.col("first.col2")
    return figures.select("series_id", revision.alias("revision")).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("figures"),
        F.count_if(F.col("revision") != 0).alias("revised"),
        F.avg("revision").alias("mean_revision"),
        F.avg(F.abs("revision")).alias("mean_absolute_revision"),
        F.stddev_samp("revision").alias("stddev_revision"),
    )


# -- reference SQL (DuckDB dialect, over the raw tables) ------------------------------------

QUARTERLY_FIGURES_SQL = CURRENT_OBSERVATIONS_SQL + """,
q AS (
  SELECT series_id, year, period, value, year::BIGINT * 4 + period[3:3]::INT - 1 AS t
  FROM current_obs WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') AND value IS NOT NULL
)"""

SEASONAL_ADJUSTMENT_SQL = QUARTERLY_FIGURES_SQL + """,
cat AS (
  SELECT trim(series_id, ' ') AS series_id, trim(seasonal, ' ') AS s,
         row_number() OVER (PARTITION BY trim(series_id, ' ') ORDER BY landed_at DESC, trim(measure_code, ' ') NULLS LAST,
                            trim(sector_code, ' ') NULLS LAST, trim(seasonal, ' ') NULLS LAST) AS rn
  FROM series WHERE series_id IS NOT NULL
),
u AS (SELECT q.* FROM q JOIN cat USING (series_id) WHERE rn = 1 AND s = 'U'),
tr AS (
  SELECT u.*, (a.value / 2 + b.value + u.value + c.value + d.value / 2) / 4 AS trend
  FROM u LEFT JOIN u a ON a.series_id = u.series_id AND a.t = u.t - 2
         LEFT JOIN u b ON b.series_id = u.series_id AND b.t = u.t - 1
         LEFT JOIN u c ON c.series_id = u.series_id AND c.t = u.t + 1
         LEFT JOIN u d ON d.series_id = u.series_id AND d.t = u.t + 2
),
raw_effect AS (SELECT series_id, period, avg(value - trend) AS e FROM tr WHERE trend IS NOT NULL GROUP BY ALL),
effect AS (
  SELECT series_id, period, e - avg(e) OVER (PARTITION BY series_id) AS e, count(*) OVER (PARTITION BY series_id) AS n
  FROM raw_effect
)
SELECT tr.series_id, year, tr.period, value, trend, value - e AS adjusted_value
FROM tr LEFT JOIN effect ON effect.series_id = tr.series_id AND effect.period = tr.period AND n = 4
"""

RECESSION_SPELLS_SQL = QUARTERLY_FIGURES_SQL + """,
falls AS (
  SELECT q.*, p.value AS before FROM q JOIN q p ON p.series_id = q.series_id AND p.t = q.t - 1 AND q.value < p.value
),
runs AS (SELECT *, t - row_number() OVER (PARTITION BY series_id ORDER BY t) AS run FROM falls)
SELECT series_id, arg_min(year, t) AS start_year, arg_min(period, t) AS start_period,
       arg_max(year, t) AS end_year, arg_max(period, t) AS end_period, count(*)::INT AS quarters,
       arg_min(before, t) AS peak_value, arg_max(value, t) AS trough_value,
       max(t) = (SELECT max(t) FROM q WHERE q.series_id = runs.series_id) AS ongoing
FROM runs GROUP BY series_id, run HAVING count(*) >= 2
"""

LEADING_INDICATORS_SQL = QUARTERLY_FIGURES_SQL + """,
d AS (
  SELECT q.series_id, q.t, round(q.value - p.value, 9) AS change
  FROM q JOIN q p ON p.series_id = q.series_id AND p.t = q.t - 1
),
by_lead AS (
  SELECT x.series_id, y.t - x.t AS lead, count(*) AS pairs, corr(x.change, y.change) AS correlation
  FROM d x JOIN d y ON y.t - x.t BETWEEN 0 AND 8
  WHERE y.series_id = 'PQS0100010000000' AND x.series_id <> 'PQS0100010000000'
  GROUP BY ALL
  HAVING count(*) >= 12 AND min(x.change) < max(x.change) AND min(y.change) < max(y.change)
)
SELECT series_id, lead::INT AS lead, correlation, pairs FROM by_lead
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(abs(correlation), 9) DESC, lead) = 1
"""

FIRST_FIGURE_RELIABILITY_SQL = "WITH " + PARSED_OBSERVATIONS_SQL + """,
moments AS (
  SELECT series_id, year, period, landed_at, max(value) AS value FROM keyed WHERE value IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT series_id, arg_max(value, landed_at) - arg_min(value, landed_at) AS revision
  FROM moments GROUP BY series_id, year, period HAVING count(*) >= 2
)
SELECT series_id, count(*) AS figures, count(*) FILTER (WHERE revision <> 0) AS revised, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_absolute_revision, stddev_samp(revision) AS stddev_revision
FROM r GROUP BY series_id
"""
