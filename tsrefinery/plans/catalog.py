"""Series catalogue, code lookups and the labelled series dimension.

The catalogue file is re-landed over time, so a series may have several versions.  The
*current* catalogue row of a trimmed series id is the one with the latest ``landed_at``;
rows landed at the same moment are ordered by ``(measure_code, sector_code, seasonal)``
after trimming, NULL last.  Lookups are small fixed code lists; a code listed twice
keeps its row with the smallest ``sort_sequence`` (code lists: the smallest text).

Joins of the growing dimension against the lookups are plain left joins: Spark
broadcasts the fixed lookups by size, and the dimension itself is never forced to a
broadcast, since it grows with the catalogue.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsrefinery.functions import label_from, strip_spaces
from tsrefinery.operators import latest_per_key

SERIES_CODES = ("sector_code", "class_code", "measure_code", "duration_code")
DIM_COLUMNS = (
    "series_id",
    "series_label",
    "sector_code",
    "sector_name",
    "measure_code",
    "measure_text",
    "seasonal_code",
    "seasonal_text",
    "class_code",
    "duration_code",
)


def trimmed_series(series: DataFrame) -> DataFrame:
    """All catalogue columns trimmed, ``seasonal`` renamed ``seasonal_code``; NULL ids dropped."""
    cols = [c for c in series.columns if c != "landed_at"]
    out = series.select(
        *[strip_spaces(c).alias("seasonal_code" if c == "seasonal" else c) for c in cols],
        *(["landed_at"] if "landed_at" in series.columns else []),
    )
    return out.filter(F.col("series_id").isNotNull())


def clean_series(series: DataFrame) -> DataFrame:
    """The cleaned catalogue: one row per input row with an id, repeats and versions kept."""
    return trimmed_series(series).select("series_id", *SERIES_CODES, "seasonal_code")


def current_series(series: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Current catalogue row per trimmed series id, optionally as it stood at ``as_of``."""
    rows = trimmed_series(series)
    if as_of is not None:
        rows = rows.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    order = [
        F.col("landed_at").desc(),
        F.col("measure_code").asc_nulls_last(),
        F.col("sector_code").asc_nulls_last(),
        F.col("seasonal_code").asc_nulls_last(),
        F.col("class_code").asc_nulls_last(),
        F.col("duration_code").asc_nulls_last(),
        F.col("base_year").asc_nulls_last(),
        F.col("begin_year").asc_nulls_last(),
        F.col("end_year").asc_nulls_last(),
    ]
    return latest_per_key(rows, ["series_id"], order)


def _by_sort_sequence(df: DataFrame, code: str, text: str) -> DataFrame:
    rows = df.select(
        strip_spaces(code).alias("code"),
        strip_spaces(text).alias("text"),
        F.col("sort_sequence").try_cast("int").alias("sort_key"),
    ).filter(F.col("code").isNotNull())
    order = [F.col("sort_key").asc_nulls_last(), F.col("text").asc_nulls_last()]
    return latest_per_key(rows, ["code"], order).select("code", "text")


def measure_lookup(measures: DataFrame) -> DataFrame:
    """``measure_code -> measure_text``, one row per trimmed code."""
    return _by_sort_sequence(measures, "measure_code", "measure_text").toDF("measure_code", "measure_text")


def sector_lookup(sectors: DataFrame) -> DataFrame:
    """``sector_code -> sector_name``, one row per trimmed code."""
    return _by_sort_sequence(sectors, "sector_code", "sector_name").toDF("sector_code", "sector_name")


def code_list_lookup(code_lists: DataFrame, list_name: str, code: str = "code", text: str = "text") -> DataFrame:
    """One code list as ``(code, text)``: trimmed codes, the smallest non-NULL trimmed text."""
    rows = code_lists.filter(F.col("list_name") == list_name).select(
        strip_spaces("code").alias(code), strip_spaces("text").alias(text)
    )
    return rows.filter(F.col(code).isNotNull()).groupBy(code).agg(F.min(text).alias(text))


def code_list_texts(code_lists: DataFrame, list_name: str, code: str, text: str) -> DataFrame:
    """One code list as ``(code, text)`` by trimmed code, keeping the text as written (smallest)."""
    rows = code_lists.filter(F.col("list_name") == list_name).select(strip_spaces("code").alias(code), F.col("text"))
    return rows.filter(F.col(code).isNotNull()).groupBy(code).agg(F.min("text").alias(text))


def clean_lookups(measures: DataFrame, sectors: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Long form ``(lookup, code, text)`` of the measure, sector and seasonal lists, trimmed."""
    m = measures.select(F.lit("measure").alias("lookup"), strip_spaces("measure_code").alias("code"),
                        strip_spaces("measure_text").alias("text"))
    s = sectors.select(F.lit("sector").alias("lookup"), strip_spaces("sector_code").alias("code"),
                       strip_spaces("sector_name").alias("text"))
    c = code_lists.filter(F.col("list_name") == "seasonal").select(
        F.lit("seasonal").alias("lookup"), strip_spaces("code").alias("code"), strip_spaces("text").alias("text")
    )
    return m.unionByName(s).unionByName(c)


def build_series_dimension(
    series: DataFrame,
    measures: DataFrame,
    sectors: DataFrame,
    code_lists: DataFrame,
    as_of: _dt.datetime | str | None = None,
) -> DataFrame:
    """One row per series: its codes, their texts and ``measure - sector - seasonal`` label."""
    cur = current_series(series, as_of)
    seasonal = code_list_lookup(code_lists, "seasonal", "seasonal_code", "seasonal_text")
    dim = (
        cur.join(measure_lookup(measures), "measure_code", "left")
        .join(sector_lookup(sectors), "sector_code", "left")
        .join(seasonal, "seasonal_code", "left")
    )
    dim = dim.withColumn("series_label", label_from("measure_text", "sector_name", "seasonal_text"))
    return dim.select(*DIM_COLUMNS)


def unmatched_lookup_codes(series: DataFrame, measures: DataFrame, sectors: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Codes used by current catalogue rows with no entry in their lookup, and how many series use them."""
    cur = current_series(series)
    entries = (
        measures.select(F.lit("measure").alias("lookup"), strip_spaces("measure_code").alias("code"))
        .unionByName(sectors.select(F.lit("sector").alias("lookup"), strip_spaces("sector_code").alias("code")))
        .unionByName(
            code_lists.filter(F.col("list_name") == "seasonal").select(
                F.lit("seasonal").alias("lookup"), strip_spaces("code").alias("code")
            )
        )
        .filter(F.col("code").isNotNull())
        .distinct()
    )
    used = cur.select(
        F.explode(
            F.array(
                F.struct(F.lit("measure").alias("lookup"), F.col("measure_code").alias("code")),
                F.struct(F.lit("sector").alias("lookup"), F.col("sector_code").alias("code")),
                F.struct(F.lit("seasonal").alias("lookup"), F.col("seasonal_code").alias("code")),
            )
        ).alias("u")
    ).select("u.lookup", "u.code").filter(F.col("code").isNotNull())
    counts = used.groupBy("lookup", "code").agg(F.count(F.lit(1)).alias("series"))
    return counts.join(entries, ["lookup", "code"], "left_anti")


def label_collisions(dim: DataFrame) -> DataFrame:
    """Labels (not NULL, not empty) shared by two or more series of a dimension."""
    named = dim.filter(F.col("series_label").isNotNull() & (F.col("series_label") != ""))
    counts = named.groupBy("series_label").agg(F.count_distinct("series_id").alias("series_count"))
    return counts.filter(F.col("series_count") >= 2)


def sector_tree(sectors: DataFrame) -> DataFrame:
    """Resolve the implied sector hierarchy into parent, depth, root and path.

    A sector's parent is the nearest earlier row (by ``sort_sequence``) with a smaller
    ``display_level``.  The sector list is a fixed code list of a few dozen rows, so the
    parent scan is one ordered window over it; ancestors are then resolved by pointer
    jumping with one small self-join per hierarchy level.
    """
    rows = sectors.select(
        strip_spaces("sector_code").alias("sector_code"),
        strip_spaces("sector_name").alias("sector_name"),
        F.col("display_level").try_cast("int").alias("level"),
        F.col("sort_sequence").try_cast("int").alias("sort_key"),
    ).filter(F.col("sector_code").isNotNull())
    nodes = latest_per_key(rows, ["sector_code"], [F.col("sort_key").asc_nulls_last(), F.col("sector_name")])
    levels = [r[0] for r in nodes.select("level").distinct().filter(F.col("level").isNotNull()).collect()]

    # Nearest earlier row with a smaller level: for each level value L in use, remember the
    # latest earlier row whose level is below L, and read it for rows at level L.
    w = Window.orderBy(F.col("sort_key").asc_nulls_last(), "sector_code").rowsBetween(Window.unboundedPreceding, -1)
    parent = F.lit(None).cast("string")
    for lv in sorted(levels):
        below = F.last(F.when(F.col("level") < lv, F.col("sector_code")), ignorenulls=True).over(w)
        parent = F.when(F.col("level") == lv, below).otherwise(parent)
    # A row without a sort position has no earlier rows, so it is a root.
    tree = nodes.withColumn("parent_code", F.when(F.col("sort_key").isNotNull(), parent))

    links = tree.select(F.col("sector_code").alias("anc"), F.col("parent_code").alias("anc_parent"))
    cur = tree.select(
        "sector_code", "sector_name", "parent_code", F.col("parent_code").alias("anc"), F.array("sector_code").alias("chain")
    )
    for _ in range(max(len(levels) - 1, 0)):
        cur = (
            cur.join(links, "anc", "left")
            .withColumn("chain", F.when(F.col("anc").isNotNull(), F.concat(F.array("anc"), "chain")).otherwise(F.col("chain")))
            .withColumn("anc", F.col("anc_parent"))
            .drop("anc_parent")
        )
    return cur.select(
        "sector_code",
        "sector_name",
        "parent_code",
        (F.size("chain") - 1).cast("int").alias("depth"),
        F.col("chain")[0].alias("root_code"),
        F.array_join("chain", "/").alias("path"),
        "chain",
    )


def sector_hierarchy_paths(sectors: DataFrame) -> DataFrame:
    """Each sector's name, parent, depth, root and ``root/.../sector`` path."""
    return sector_tree(sectors).drop("chain")


def sector_series_rollup(dim: DataFrame, sectors: DataFrame) -> DataFrame:
    """Series per sector of the tree, own and including every sector below it."""
    tree = sector_tree(sectors)
    own = dim.groupBy("sector_code").agg(F.count(F.lit(1)).alias("n"))
    own_in_tree = tree.select("sector_code").join(own, "sector_code", "left").fillna(0, ["n"])
    # Every sector contributes its own count to itself and each of its ancestors.
    contrib = tree.select("sector_code", F.explode("chain").alias("ancestor")).join(own_in_tree, "sector_code")
    totals = contrib.groupBy("ancestor").agg(F.sum("n").alias("total_series"))
    return own_in_tree.join(totals, own_in_tree.sector_code == totals.ancestor).select(
        "sector_code", F.col("n").cast("bigint").alias("own_series"), F.col("total_series").cast("bigint")
    )


# -- reference SQL (DuckDB dialect, over the raw tables) ------------------------------------

# Current catalogue row per trimmed id, the three de-duplicated lookups and the labelled
# dimension, as CTEs (``cat``, ``m``, ``s``, ``z``, ``dim``) to be placed after ``WITH``.
SERIES_DIMENSION_CTES = """
cat AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code, trim(class_code, ' ') AS class_code,
           trim(measure_code, ' ') AS measure_code, trim(duration_code, ' ') AS duration_code,
           trim(seasonal, ' ') AS seasonal_code, trim(base_year, ' ') AS base_year, trim(begin_year, ' ') AS begin_year,
           trim(end_year, ' ') AS end_year,
           row_number() OVER (PARTITION BY trim(series_id, ' ')
                              ORDER BY landed_at DESC, trim(measure_code, ' ') NULLS LAST, trim(sector_code, ' ') NULLS LAST,
                                       trim(seasonal, ' ') NULLS LAST, trim(class_code, ' ') NULLS LAST,
                                       trim(duration_code, ' ') NULLS LAST, trim(base_year, ' ') NULLS LAST,
                                       trim(begin_year, ' ') NULLS LAST, trim(end_year, ' ') NULLS LAST) AS rn
    FROM series WHERE series_id IS NOT NULL) WHERE rn = 1
),
m AS (
  SELECT code AS measure_code, text AS measure_text FROM (
    SELECT trim(measure_code, ' ') AS code, trim(measure_text, ' ') AS text,
           row_number() OVER (PARTITION BY trim(measure_code, ' ')
                              ORDER BY TRY_CAST(sort_sequence AS INTEGER) NULLS LAST, trim(measure_text, ' ') NULLS LAST) AS rn
    FROM measures WHERE measure_code IS NOT NULL) WHERE rn = 1
),
s AS (
  SELECT code AS sector_code, text AS sector_name FROM (
    SELECT trim(sector_code, ' ') AS code, trim(sector_name, ' ') AS text,
           row_number() OVER (PARTITION BY trim(sector_code, ' ')
                              ORDER BY TRY_CAST(sort_sequence AS INTEGER) NULLS LAST, trim(sector_name, ' ') NULLS LAST) AS rn
    FROM sectors WHERE sector_code IS NOT NULL) WHERE rn = 1
),
z AS (
  SELECT trim(code, ' ') AS seasonal_code, min(trim(text, ' ')) AS seasonal_text
  FROM code_lists WHERE list_name = 'seasonal' AND code IS NOT NULL GROUP BY 1
),
dim AS (
  SELECT c.series_id, concat_ws(' - ', m.measure_text, s.sector_name, z.seasonal_text) AS series_label,
         c.sector_code, s.sector_name, c.measure_code, m.measure_text, c.seasonal_code, z.seasonal_text,
         c.class_code, c.duration_code
  FROM cat c LEFT JOIN m USING (measure_code) LEFT JOIN s USING (sector_code) LEFT JOIN z USING (seasonal_code)
)"""

BUILD_SERIES_DIMENSION_SQL = "WITH " + SERIES_DIMENSION_CTES + "\nSELECT * FROM dim"

CLEAN_SERIES_SQL = """
SELECT trim(series_id, ' ') AS series_id, trim(sector_code, ' ') AS sector_code, trim(class_code, ' ') AS class_code,
       trim(measure_code, ' ') AS measure_code, trim(duration_code, ' ') AS duration_code, trim(seasonal, ' ') AS seasonal_code
FROM series WHERE series_id IS NOT NULL
"""

CLEAN_LOOKUPS_SQL = """
SELECT 'measure' AS lookup, trim(measure_code, ' ') AS code, trim(measure_text, ' ') AS text FROM measures
UNION ALL SELECT 'sector', trim(sector_code, ' '), trim(sector_name, ' ') FROM sectors
UNION ALL SELECT 'seasonal', trim(code, ' '), trim(text, ' ') FROM code_lists WHERE list_name = 'seasonal'
"""

UNMATCHED_LOOKUP_CODES_SQL = "WITH " + SERIES_DIMENSION_CTES + """
SELECT 'measure' AS lookup, measure_code AS code, count(*) AS series FROM cat
WHERE measure_code IS NOT NULL AND measure_code NOT IN (SELECT trim(measure_code, ' ') FROM measures
                                                        WHERE measure_code IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'sector', sector_code, count(*) FROM cat
WHERE sector_code IS NOT NULL AND sector_code NOT IN (SELECT trim(sector_code, ' ') FROM sectors
                                                      WHERE sector_code IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'seasonal', seasonal_code, count(*) FROM cat
WHERE seasonal_code IS NOT NULL AND seasonal_code NOT IN (SELECT trim(code, ' ') FROM code_lists
                                                          WHERE list_name = 'seasonal' AND code IS NOT NULL)
GROUP BY 1, 2
"""

LABEL_COLLISIONS_SQL = "WITH " + SERIES_DIMENSION_CTES + """
SELECT series_label, count(DISTINCT series_id) AS series_count FROM dim
WHERE series_label IS NOT NULL AND series_label <> ''
GROUP BY 1 HAVING count(DISTINCT series_id) >= 2
"""

SERIES_DIMENSION_AS_OF_SQL = BUILD_SERIES_DIMENSION_SQL.replace(
    "FROM series WHERE series_id IS NOT NULL",
    "FROM series WHERE series_id IS NOT NULL AND landed_at <= TIMESTAMP '2025-06-30 00:00:00'",
)

# The sector tree by recursion: parent is the nearest earlier row with a smaller level.
SECTOR_TREE_CTES = """
nodes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT trim(sector_code, ' ') AS sector_code, trim(sector_name, ' ') AS sector_name,
           TRY_CAST(display_level AS INTEGER) AS lvl, TRY_CAST(sort_sequence AS INTEGER) AS seq,
           row_number() OVER (PARTITION BY trim(sector_code, ' ')
                              ORDER BY TRY_CAST(sort_sequence AS INTEGER) NULLS LAST, trim(sector_name, ' ')) AS rn
    FROM sectors WHERE sector_code IS NOT NULL) WHERE rn = 1
),
parents AS (
  SELECT n.sector_code, n.sector_name,
         (SELECT p.sector_code FROM nodes p WHERE p.seq < n.seq AND p.lvl < n.lvl
          ORDER BY p.seq DESC LIMIT 1) AS parent_code
  FROM nodes n
),
RECURSIVE_MARKER"""

SECTOR_HIERARCHY_PATHS_SQL = "WITH RECURSIVE " + SECTOR_TREE_CTES.replace("RECURSIVE_MARKER", """
walk AS (
  SELECT sector_code, parent_code AS anc, sector_code AS path, 0 AS depth, sector_code AS root_code
  FROM parents
  UNION ALL
  SELECT w.sector_code, p.parent_code, p.sector_code || '/' || w.path, w.depth + 1, p.sector_code
  FROM walk w JOIN parents p ON w.anc = p.sector_code
)""") + """
SELECT p.sector_code, p.sector_name, p.parent_code, CAST(w.depth AS INTEGER) AS depth, w.root_code, w.path
FROM parents p JOIN walk w ON w.sector_code = p.sector_code AND w.anc IS NULL
"""

SECTOR_SERIES_ROLLUP_SQL = "WITH RECURSIVE " + SERIES_DIMENSION_CTES + "," + SECTOR_TREE_CTES.replace(
    "RECURSIVE_MARKER",
    """
up AS (
  SELECT sector_code AS leaf, sector_code AS node FROM parents
  UNION ALL
  SELECT u.leaf, p.parent_code FROM up u JOIN parents p ON u.node = p.sector_code WHERE p.parent_code IS NOT NULL
),
own AS (SELECT sector_code, count(*) AS n FROM dim GROUP BY sector_code)""",
) + """
SELECT p.sector_code, coalesce(o.n, 0) AS own_series,
       (SELECT coalesce(sum(o2.n), 0) FROM up u JOIN own o2 ON o2.sector_code = u.leaf WHERE u.node = p.sector_code)
         AS total_series
FROM parents p LEFT JOIN own o USING (sector_code)
"""
