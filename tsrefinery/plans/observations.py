"""Observation parsing and the current-observation rule.

Landed data files re-send the same ``(series_id, year, period)`` key in many batches.
The *current* observation of a key is the row of the latest landed batch; among rows of
the same moment the greatest value wins (NULL last), then the smallest footnote text
(NULL first), then the smallest file name.  The pick is a ``row_number() = 1`` window on
the key, which Spark turns into a partial top-1 before the shuffle, so duplicates are
removed map-side.  The hot headline series spreads over thousands of keys, so the key
shuffle stays balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrefinery.functions import parse_decimal, parse_digits_int, parse_signed_int, strip_spaces
from tsrefinery.operators import latest_per_key

KEY = ("series_id", "year", "period")
QUARTERS = ("Q01", "Q02", "Q03", "Q04")
PERIODS = ("Q01", "Q02", "Q03", "Q04", "Q05")

# Reference SQL (DuckDB dialect, over the raw ``observations`` table) for the parsing and
# current-observation rules; the oracle queries of this module build on it.
PARSED_OBSERVATIONS_SQL = r"""
parsed AS (
  SELECT file_name,
         trim(series_id, ' ') AS series_id,
         CASE WHEN regexp_full_match(trim(year, ' '), '[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
         trim(period, ' ') AS period,
         CASE WHEN regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value, ' ') AS DOUBLE) END AS value,
         trim(footnote_codes, ' ') AS footnote_codes,
         landed_at
  FROM observations
),
keyed AS (
  SELECT * FROM parsed WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
)"""

CURRENT_OBSERVATIONS_SQL = "WITH " + PARSED_OBSERVATIONS_SQL + r""",
current_obs AS (
  SELECT series_id, year, period, value, footnote_codes, file_name, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, year, period
                                 ORDER BY landed_at DESC, value DESC NULLS LAST,
                                          footnote_codes ASC NULLS FIRST, file_name ASC NULLS FIRST) AS rn
    FROM keyed) WHERE rn = 1
)
"""

LATEST_OBSERVATIONS_SQL = CURRENT_OBSERVATIONS_SQL + "SELECT * FROM current_obs"

CLEAN_OBSERVATIONS_SQL = CURRENT_OBSERVATIONS_SQL + (
    "SELECT series_id, year, period, value, footnote_codes FROM current_obs"
)

CAST_OBSERVATIONS_SQL = "WITH " + PARSED_OBSERVATIONS_SQL.replace(
    "regexp_full_match(trim(year, ' '), '[0-9]+')", "regexp_full_match(trim(year, ' '), '[+-]?[0-9]+')"
) + " SELECT * REPLACE (trim(file_name, ' ') AS file_name) FROM parsed"

QUARTERLY_SUMS_SQL = CURRENT_OBSERVATIONS_SQL + """
SELECT series_id, year, sum(value) AS summed_value, CAST(count(*) AS INTEGER) AS quarters,
       CAST(count(value) AS INTEGER) AS valued_quarters
FROM current_obs WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
GROUP BY series_id, year
"""

ANNUAL_AVERAGE_CONSISTENCY_SQL = CURRENT_OBSERVATIONS_SQL + """
SELECT series_id, year, max(value) FILTER (WHERE period = 'Q05') AS annual_value,
       avg(value) FILTER (WHERE period <> 'Q05') AS quarter_mean,
       max(value) FILTER (WHERE period = 'Q05') - avg(value) FILTER (WHERE period <> 'Q05') AS difference
FROM current_obs
WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') AND value IS NOT NULL
GROUP BY series_id, year
HAVING count(*) = 5
"""

OBSERVATION_FOOTNOTES_SQL = CURRENT_OBSERVATIONS_SQL + """,
codes AS (
  SELECT DISTINCT series_id, year, period, trim(c, ' ') AS footnote_code
  FROM (SELECT series_id, year, period, unnest(string_split(footnote_codes, ',')) AS c
        FROM current_obs WHERE footnote_codes IS NOT NULL)
  WHERE trim(c, ' ') <> ''
),
texts AS (
  SELECT trim(code, ' ') AS footnote_code, min(text) AS footnote_text
  FROM code_lists WHERE list_name = 'footnote' AND code IS NOT NULL GROUP BY 1
)
SELECT c.series_id, c.year, c.period, c.footnote_code, t.footnote_text
FROM codes c LEFT JOIN texts t USING (footnote_code)
"""

def current_order() -> list[Column]:
    """Order in which a key's rows compete; the first row is the current one."""
    return [
        F.col("landed_at").desc(),
        F.col("value").desc_nulls_last(),
        F.col("footnote_codes").asc_nulls_first(),
        F.col("file_name").asc_nulls_first(),
    ]


def parse_observations(raw: DataFrame, signed_year: bool = False) -> DataFrame:
    """Trim and type raw observation rows; unreadable numbers become NULL, nothing is dropped.

    The year must be digits only, or digits with an optional sign when ``signed_year``.
    """
    return raw.select(
        "file_name",
        strip_spaces("series_id").alias("series_id"),
        (parse_signed_int("year") if signed_year else parse_digits_int("year")).alias("year"),
        strip_spaces("period").alias("period"),
        parse_decimal("value").alias("value"),
        strip_spaces("footnote_codes").alias("footnote_codes"),
        "landed_at",
    )


def keyed_observations(raw: DataFrame) -> DataFrame:
    """Parsed rows with all three key columns present."""
    # Trimming keeps NULL and non-NULL apart, so the id and period tests run on the raw
    # columns, where Parquet can apply them; only the year needs parsing first.
    present = raw.filter(F.col("series_id").isNotNull() & F.col("period").isNotNull())
    return parse_observations(present).filter(F.col("year").isNotNull())


def current_from_parsed(parsed: DataFrame) -> DataFrame:
    """The current row per key of already parsed rows (see :func:`current_observations`)."""
    keyed = parsed.filter(F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("period").isNotNull())
    cur = latest_per_key(keyed, KEY, current_order())
    return cur.select("series_id", "year", "period", "value", "footnote_codes", "file_name", "landed_at")


def current_observations(raw: DataFrame) -> DataFrame:
    """One row per key: the latest landed value (see module docstring for ties).

    Columns: series_id, year, period, value, footnote_codes, file_name, landed_at.
    """
    cur = latest_per_key(keyed_observations(raw), KEY, current_order())
    return cur.select("series_id", "year", "period", "value", "footnote_codes", "file_name", "landed_at")


def latest_observations(raw: DataFrame) -> DataFrame:
    """Current value of every observation key across all landed batches."""
    return current_observations(raw)


def clean_observations(raw: DataFrame) -> DataFrame:
    """The cleaned observation table: trimmed, typed, one row per key, keys never NULL."""
    return current_observations(raw).select("series_id", "year", "period", "value", "footnote_codes")


def quarterly_sums(raw: DataFrame) -> DataFrame:
    """Per series and year: sum of the quarterly values, quarters reported and quarters valued."""
    cur = current_observations(raw).filter(F.col("period").isin(*QUARTERS))
    return cur.groupBy("series_id", "year").agg(
        F.sum("value").alias("summed_value"),
        F.count(F.lit(1)).cast("int").alias("quarters"),
        F.count("value").cast("int").alias("valued_quarters"),
    )


def annual_average_consistency(raw: DataFrame) -> DataFrame:
    """Annual figure (Q05) beside the mean of the same year's four quarters.

    Only years with non-NULL current values for all five periods appear.  A single
    grouped aggregate with conditional columns replaces a pivot and a self-join.
    """
    cur = current_observations(raw).filter(F.col("period").isin(*PERIODS) & F.col("value").isNotNull())
    agg = cur.groupBy("series_id", "year").agg(
        F.max(F.when(F.col("period") == "Q05", F.col("value"))).alias("annual_value"),
        F.count_if(F.col("period").isin(*QUARTERS)).alias("nq"),
        F.count_if(F.col("period") == "Q05").alias("na"),
        F.sum(F.when(F.col("period").isin(*QUARTERS), F.col("value"))).alias("qsum"),
    )
    full = agg.filter((F.col("nq") == 4) & (F.col("na") == 1))
    return full.select(
        "series_id",
        "year",
        "annual_value",
        (F.col("qsum") / 4.0).alias("quarter_mean"),
        (F.col("annual_value") - F.col("qsum") / 4.0).alias("difference"),
    )


def observation_footnotes(raw: DataFrame, code_lists: DataFrame) -> DataFrame:
    """One row per current observation and footnote code, with the footnote text."""
    cur = current_observations(raw).filter(F.col("footnote_codes").isNotNull())
    # Split, trim and de-duplicate inside the row (no shuffle), then explode.
    parts = F.array_distinct(
        F.filter(F.transform(F.split("footnote_codes", ","), lambda p: F.trim(p)), lambda p: p != "")
    )
    codes = cur.select(*KEY, F.explode(parts).alias("footnote_code"))
    texts = (
        code_lists.filter(F.col("list_name") == "footnote")
        .select(strip_spaces("code").alias("footnote_code"), F.col("text"))
        .filter(F.col("footnote_code").isNotNull())
        .groupBy("footnote_code")
        .agg(F.min("text").alias("footnote_text"))
    )
    return codes.join(texts, "footnote_code", "left").select(*KEY, "footnote_code", "footnote_text")
