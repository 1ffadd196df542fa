"""Incremental sync of a remote folder into the landing zone, as joins over small tables.

A sync compares four inputs, all with one row per file name or page:

* the fetched listing pages of the remote folder (HTML);
* the remote state: each listed name with its ``Last-Modified`` version;
* the manifest kept by the previous sync: name and the version seen when fetched;
* the landing zone: the files now present, with their bytes.

The decisions are relational: a file is skipped when its version is unchanged (or both
versions are missing) *and* it is present; tracked files no longer listed are removed;
the next manifest keeps everything else.  The HTTP client that fetches the payloads is
outside the library: :func:`run_sync` carries out a sync with a function that fetches names.
The manifest is written last, so a run that stops early re-fetches rather than forgets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsrefinery.sources.sinks import current_versions, write_files, write_version

# Links to files of the series family in the folder listing: case-sensitive upper-case
# HREF, a directory part before the name, and a name that is not a directory.
LISTING_PATTERN = r'HREF="[^"]*/pq\.([^"/]+)"'
# Any link, with 'href' in any case.
ANY_LINK_PATTERN = r'(?i)href="[^"]*"'
NAME_PREFIX = "pq."
LANDING_PREFIX = "/landing/ts/pq/"
POPULATION_PATH = "/landing/population/population.json"


def current_listing_pages(pages: DataFrame) -> DataFrame:
    """The latest successfully fetched page (status 200) of every listing url."""
    ok = pages.filter(F.col("status_code") == 200)
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return ok.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r")


def extract_listing_names(
    pages: DataFrame, html_col: str = "html", pattern: str = LISTING_PATTERN, prefix: str = NAME_PREFIX
) -> DataFrame:
    """Distinct file names linked from the current listing pages, sorted by name (byte order)."""
    names = current_listing_pages(pages).select(
        F.explode(F.regexp_extract_all(F.col(html_col), F.lit(pattern), 1)).alias("captured")
    )
    return names.select(F.concat(F.lit(prefix), "captured").alias("name")).distinct().orderBy("name")


def listed_names(pages: DataFrame) -> DataFrame:
    """Listed names without an ordering requirement (for joins)."""
    names = current_listing_pages(pages).select(
        F.explode(F.regexp_extract_all("html", F.lit(LISTING_PATTERN), 1)).alias("captured")
    )
    return names.select(F.concat(F.lit(NAME_PREFIX), "captured").alias("name")).distinct()


def landed_paths(landed: DataFrame) -> DataFrame:
    """Paths present in the landing zone."""
    return landed.select("path").distinct()


def plan_fetch(listed: DataFrame, remote: DataFrame, manifest: DataFrame, landed: DataFrame,
               landing_prefix: str = LANDING_PREFIX) -> DataFrame:
    """Per listed name: remote and manifest versions, whether it is landed, and skip or fetch.

    A missing version equals a missing one, so a landed file whose server sends no version
    and that has no manifest entry is never fetched again.
    """
    present = landed_paths(landed).select(F.col("path").alias("__path"), F.lit(True).alias("__landed"))
    rows = (
        listed.select("name")
        .join(remote.select("name", F.col("last_modified").alias("remote_version")), "name", "left")
        .join(manifest.select("name", F.col("version").alias("manifest_version")), "name", "left")
        .withColumn("__path", F.concat(F.lit(landing_prefix), "name"))
        .join(present, "__path", "left")
    )
    is_landed = F.coalesce("__landed", F.lit(False))
    action = F.when(F.col("remote_version").eqNullSafe(F.col("manifest_version")) & is_landed, "skip").otherwise("fetch")
    return rows.select("name", "remote_version", "manifest_version", is_landed.alias("landed"), action.alias("action"))


def plan_removals(listed: DataFrame, manifest: DataFrame, landed: DataFrame, prefix: str = NAME_PREFIX,
                  landing_prefix: str = LANDING_PREFIX) -> DataFrame:
    """Tracked names with the prefix that are no longer listed, with their landing path."""
    gone = manifest.select("name").filter(F.col("name").startswith(prefix)).join(listed, "name", "left_anti")
    present = landed_paths(landed).select(F.col("path"), F.lit(True).alias("__landed"))
    out = gone.withColumn("path", F.concat(F.lit(landing_prefix), "name")).join(present, "path", "left")
    return out.select("name", "path", F.coalesce("__landed", F.lit(False)).alias("landed"))


def advance_manifest(manifest: DataFrame, plan: DataFrame, removals: DataFrame) -> DataFrame:
    """The next manifest: fetched names take their remote version, removed names go, the rest stay."""
    fetched = plan.filter(F.col("action") == "fetch").select("name", F.col("remote_version").alias("version"))
    kept = manifest.select("name", "version").join(fetched.select("name"), "name", "left_anti").join(
        removals.select("name"), "name", "left_anti"
    )
    return kept.unionByName(fetched)


def stand_in_payload(name: F.Column, version: F.Column) -> F.Column:
    """Bytes standing in for a fetched remote file: ``name|version`` in UTF-8."""
    return F.encode(F.concat(name, F.lit("|"), F.coalesce(version, F.lit(""))), "UTF-8")


def land_payloads(landed: DataFrame, fetched: DataFrame, removals: DataFrame, population: DataFrame,
                  landing_prefix: str = LANDING_PREFIX, population_path: str = POPULATION_PATH) -> DataFrame:
    """The next landing zone as ``(path, length, content)``.

    ``fetched`` holds ``(name, content)`` of every fetched file and ``population`` one
    ``content`` row for the population document, which is fetched on every run.  Fetched
    payloads replace old bytes, removed paths go, everything else stays unchanged.  The
    result is a new snapshot: the old landing stays intact until it is written.
    """
    new_files = fetched.select(F.concat(F.lit(landing_prefix), "name").alias("path"), "content").unionByName(
        population.select(F.lit(population_path).alias("path"), "content")
    )
    old = landed.select("path", "content").join(new_files.select("path"), "path", "left_anti").join(
        removals.select("path"), "path", "left_anti"
    )
    out = old.unionByName(new_files)
    return out.select("path", F.octet_length("content").cast("bigint").alias("length"), "content")


def landing_sync(listed: DataFrame, remote: DataFrame, manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Per known name: the sync action and its entry in the next manifest."""
    plan = plan_fetch(listed, remote, manifest, landed)
    removals = plan_removals(listed, manifest, landed)
    nxt = advance_manifest(manifest, plan, removals).select(
        "name", F.col("version").alias("next_version"), F.lit(True).alias("tracked")
    )
    names = listed.select("name").unionByName(manifest.select("name")).unionByName(landed.select("name")).distinct()
    actions = plan.select("name", "action").unionByName(removals.select("name", F.lit("remove").alias("action")))
    out = names.join(actions, "name", "left").join(nxt, "name", "left")
    return out.select(
        "name",
        F.coalesce("action", F.lit("none")).alias("action"),
        "next_version",
        F.coalesce("tracked", F.lit(False)).alias("tracked"),
    )


def sync_restart(listed: DataFrame, remote: DataFrame, manifest: DataFrame, landed: DataFrame,
                 landing_prefix: str = LANDING_PREFIX) -> DataFrame:
    """The plan of a second run after a first run landed its payloads but never wrote the manifest."""
    first = plan_fetch(listed, remote, manifest, landed, landing_prefix)
    now_landed = landed.select("path").unionByName(
        first.filter(F.col("action") == "fetch").select(F.concat(F.lit(landing_prefix), "name").alias("path"))
    )
    return plan_fetch(listed, remote, manifest, now_landed, landing_prefix).select("name", "action")


def listing_link_audit(pages: DataFrame) -> DataFrame:
    """Per listing page: links, strict matches, file links the strict pattern misses, distinct names.

    Everything is computed inside the row with array functions; no shuffle.  A page without HTML has 0 of each.
    """
    html = F.coalesce("html", F.lit(""))
    links = F.regexp_extract_all(html, F.lit(ANY_LINK_PATTERN), 0)
    strict = F.regexp_extract_all(html, F.lit(LISTING_PATTERN), 0)
    names = F.regexp_extract_all(html, F.lit(LISTING_PATTERN), 1)

    def target(link: F.Column) -> F.Column:
        return F.regexp_extract(link, r'(?i)href="([^"]*)"', 1)

    def missed(link: F.Column) -> F.Column:
        t = target(link)
        last = F.substring_index(t, "/", -1)
        is_file = last.startswith(NAME_PREFIX) & ~t.endswith("/")
        return is_file & ~link.rlike("^" + LISTING_PATTERN + "$")

    return pages.select(
        "page_id",
        "status_code",
        F.size(links).cast("bigint").alias("links"),
        F.size(strict).cast("bigint").alias("strict_matches"),
        F.size(F.filter(links, missed)).cast("bigint").alias("missed"),
        F.size(F.array_distinct(names)).cast("bigint").alias("distinct_names"),
    )


# -- reference SQL (DuckDB dialect, over the raw tables) ------------------------------------

LISTED_NAMES_SQL = r"""
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM listing_pages WHERE status_code = 200) WHERE rn = 1
),
listed AS (
  SELECT DISTINCT 'pq.' || m AS name
  FROM (SELECT unnest(regexp_extract_all(html, 'HREF="[^"]*/pq\.([^"/]+)"', 1)) AS m FROM pages)
)"""

EXTRACT_LISTING_NAMES_SQL = "WITH " + LISTED_NAMES_SQL.split("WITH ", 1)[1] + " SELECT name FROM listed ORDER BY name"

PLAN_FETCH_SQL = LISTED_NAMES_SQL + """,
plan AS (
  SELECT l.name, r.last_modified AS remote_version, m.version AS manifest_version,
         EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || l.name) AS landed
  FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
)
SELECT *, CASE WHEN remote_version IS NOT DISTINCT FROM manifest_version AND landed THEN 'skip' ELSE 'fetch' END
          AS action
FROM plan
"""

PLAN_REMOVALS_SQL = LISTED_NAMES_SQL + """
SELECT m.name, '/landing/ts/pq/' || m.name AS path,
       EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || m.name) AS landed
FROM manifest_entries m
WHERE starts_with(m.name, 'pq.') AND m.name NOT IN (SELECT name FROM listed)
"""

ADVANCE_MANIFEST_SQL = LISTED_NAMES_SQL + """,
fx AS (
  SELECT l.name, r.last_modified AS remote_version
  FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
  WHERE NOT (r.last_modified IS NOT DISTINCT FROM m.version
             AND EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || l.name))
)
SELECT name, remote_version AS version FROM fx
UNION ALL
SELECT name, version FROM manifest_entries
WHERE name NOT IN (SELECT name FROM fx)
  AND NOT (starts_with(name, 'pq.') AND name NOT IN (SELECT name FROM listed))
"""

LISTING_LINK_AUDIT_SQL = r"""
WITH l AS (
  SELECT page_id, status_code,
         regexp_extract_all(html, '(?i)href="[^"]*"') AS links,
         regexp_extract_all(html, 'HREF="[^"]*/pq\.([^"/]+)"') AS strict,
         regexp_extract_all(html, 'HREF="[^"]*/pq\.([^"/]+)"', 1) AS names
  FROM (SELECT * REPLACE (coalesce(html, '') AS html) FROM listing_pages)
)
SELECT page_id, status_code, len(links) AS links, len(strict) AS strict_matches,
       len(list_filter(links, lambda x:
           starts_with(string_split(regexp_extract(x, '(?i)href="([^"]*)"', 1), '/')[-1], 'pq.')
           AND NOT ends_with(regexp_extract(x, '(?i)href="([^"]*)"', 1), '/')
           AND NOT regexp_full_match(x, 'HREF="[^"]*/pq\.([^"/]+)"'))) AS missed,
       len(list_distinct(names)) AS distinct_names
FROM l
"""


class ListingFetchError(RuntimeError):
    """A listing page was never fetched successfully; syncing without it could drop tracked files."""


def checked_listing(pages: DataFrame) -> DataFrame:
    """Listed names, once every listing url has a page to take them from."""
    urls = pages.groupBy("url").agg(F.max(F.col("status_code") == 200).alias("fetched"))
    missing = urls.filter(~F.coalesce("fetched", F.lit(False)))
    if n := missing.count():
        raise ListingFetchError(f"no listing page for {n} urls, one of them {missing.first()['url']}")
    return listed_names(pages)


RUN_RECORD = (
    "run bigint, at bigint, listed_files bigint, new_files bigint, updated_files bigint, unchanged_files bigint, "
    "removed_files bigint, fetched_bytes bigint"
)
MANIFEST = "name string, version string, landed_us bigint, length bigint"


def sync_runs(spark: SparkSession, landing: str) -> DataFrame:
    """One record per finished sync of a landing zone, also of those that left no file in it.

    ``run`` counts the runs and ``at`` is the moment of each in microseconds since 1970.  The
    numbers are of files of the series family: those listed (new, updated and unchanged ones
    together), those removed, and the bytes fetched.
    """
    folder = f"{landing}/runs"
    spark.createDataFrame([], RUN_RECORD).write.mode("ignore").parquet(folder)
    return spark.read.schema(RUN_RECORD).parquet(folder)


def _last_run(spark: SparkSession, landing: str) -> tuple[int, int | None]:
    """Number and moment of the last finished sync; 0 and None before the first."""
    last = sync_runs(spark, landing).orderBy(F.desc("run")).select("run", "at").head(1)
    return tuple(last[0]) if last else (0, None)


def landed_manifest(spark: SparkSession, landing: str, at: int | None = None) -> DataFrame:
    """The files of a landing zone after the sync ``at``, or else its last one.

    One row per file: name, version, length and landed_us, when it was fetched.
    """
    runs = sync_runs(spark, landing)
    run = (runs if at is None else runs.filter(F.col("at") == at)).agg(F.max("run")).first()[0]
    return _manifest_of(spark, landing, run)


def _manifest_of(spark: SparkSession, landing: str, run: int | None) -> DataFrame:
    if not run:
        return spark.createDataFrame([], MANIFEST)
    return spark.read.schema(MANIFEST).parquet(current_versions(spark, f"{landing}/manifests")[str(run)])


def landed_paths_of(spark: SparkSession, landing: str, at: int | None = None) -> list[str]:
    """Paths of the files that a sync (by default the last one) left in the landing zone, for Spark's readers."""
    files = landed_manifest(spark, landing, at).select("landed_us", "name").collect()
    return [f"{landing}/files/landed_us={f['landed_us']}/{f['name']}" for f in files]


def run_sync(spark: SparkSession, landing: str, listed: DataFrame, remote: DataFrame,
             fetch: Callable[[DataFrame], DataFrame], at: int) -> None:
    """Bring the landing zone in the folder ``landing`` in line with the remote folder.

    ``listed`` has the names in the remote folder and ``remote`` their ``last_modified``;
    ``fetch`` maps names to ``(name, content)``.  New and changed files of the series family and
    all other listed documents are fetched and written byte for byte under ``at``, the
    microseconds since 1970 of this run.  Unchanged files stay where they are.  The manifest says
    which files the landing zone holds, so vanished files leave it with their entry; nothing is
    overwritten or deleted.  A file that ``fetch`` gives no content for stays as it was.

    The run's record is written last and makes its manifest the valid one: after a stop, the same
    files are fetched again.  Repeating the last run, that is its ``at``, does nothing.
    """
    last, last_at = _last_run(spark, landing)
    if last_at == at:
        return
    before = _manifest_of(spark, landing, last)
    present = before.select(F.concat(F.lit(LANDING_PREFIX), "name").alias("path"))
    plan = plan_fetch(listed, remote, before, present)
    wanted = (F.col("action") == "fetch") | ~F.col("name").startswith(NAME_PREFIX)
    written = write_files(fetch(plan.filter(wanted).select("name")), f"{landing}/files/landed_us={at}")

    old = before.select("name", F.struct("version", "landed_us", "length").alias("old"))
    new = written.select("name", F.col("length").alias("fetched"))
    now = F.struct(F.col("remote_version").alias("version"), F.lit(at).cast("bigint").alias("landed_us"), F.col("fetched").alias("length"))
    entries = plan.join(old, "name", "left").join(new, "name", "left").select(
        "name", F.when(F.col("fetched").isNotNull(), now).otherwise(F.col("old")).alias("entry")
    )
    entries = entries.filter("entry is not null").select("name", "entry.*")
    after = spark.read.schema(MANIFEST).parquet(write_version(entries.coalesce(1), f"{landing}/manifests", str(last + 1)))
    both = old.join(after.withColumn("landed", F.lit(True)), "name", "full_outer").filter(F.col("name").startswith(NAME_PREFIX))
    listed_now, known, fetched = F.col("landed").isNotNull(), F.col("old").isNotNull(), F.col("landed_us") == at
    counts = both.agg(
        F.count_if(listed_now), F.count_if(fetched & ~known), F.count_if(fetched & known), F.count_if(listed_now & ~fetched),
        F.count_if(~listed_now), F.coalesce(F.sum(F.when(fetched, F.col("length"))), F.lit(0)),
    ).first()
    record = spark.createDataFrame([(last + 1, at, *counts)], RUN_RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{landing}/runs")


LANDING_SYNC_SQL = LISTED_NAMES_SQL + """,
fx AS (
  SELECT l.name, r.last_modified AS remote_version,
         CASE WHEN r.last_modified IS NOT DISTINCT FROM m.version
                   AND EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || l.name)
              THEN 'skip' ELSE 'fetch' END AS action
  FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
),
removed AS (
  SELECT name FROM manifest_entries WHERE starts_with(name, 'pq.') AND name NOT IN (SELECT name FROM listed)
),
nxt AS (
  SELECT name, remote_version AS version FROM fx WHERE action = 'fetch'
  UNION ALL
  SELECT name, version FROM manifest_entries
  WHERE name NOT IN (SELECT name FROM fx WHERE action = 'fetch') AND name NOT IN (SELECT name FROM removed)
),
names AS (
  SELECT name FROM listed UNION SELECT name FROM manifest_entries UNION SELECT name FROM landed_files
)
SELECT n.name,
       coalesce(fx.action, CASE WHEN n.name IN (SELECT name FROM removed) THEN 'remove' END, 'none') AS action,
       nxt.version AS next_version, nxt.name IS NOT NULL AS tracked
FROM names n LEFT JOIN fx USING (name) LEFT JOIN nxt USING (name)
"""

SYNC_RESTART_SQL = LISTED_NAMES_SQL + """,
first AS (
  SELECT l.name,
         CASE WHEN r.last_modified IS NOT DISTINCT FROM m.version
                   AND EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || l.name)
              THEN 'skip' ELSE 'fetch' END AS action
  FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
),
now_landed AS (
  SELECT path FROM landed_files UNION SELECT '/landing/ts/pq/' || name FROM first WHERE action = 'fetch'
)
SELECT l.name,
       CASE WHEN r.last_modified IS NOT DISTINCT FROM m.version
                 AND EXISTS (SELECT 1 FROM now_landed f WHERE f.path = '/landing/ts/pq/' || l.name)
            THEN 'skip' ELSE 'fetch' END AS action
FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
"""

LAND_PAYLOADS_SQL = LISTED_NAMES_SQL + """,
fx AS (
  SELECT l.name, r.last_modified AS remote_version
  FROM listed l LEFT JOIN remote_files r USING (name) LEFT JOIN manifest_entries m USING (name)
  WHERE NOT (r.last_modified IS NOT DISTINCT FROM m.version
             AND EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/ts/pq/' || l.name))
),
removed AS (
  SELECT '/landing/ts/pq/' || name AS path FROM manifest_entries
  WHERE starts_with(name, 'pq.') AND name NOT IN (SELECT name FROM listed)
),
new_files AS (
  SELECT '/landing/ts/pq/' || name AS path, encode(name || '|' || coalesce(remote_version, '')) AS content FROM fx
  UNION ALL
  SELECT '/landing/population/population.json', encode('population')
)
SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM new_files
UNION ALL
SELECT path, CAST(octet_length(content) AS BIGINT), content FROM landed_files
WHERE path NOT IN (SELECT path FROM new_files) AND path NOT IN (SELECT path FROM removed)
"""
