"""Hand-made rows for the rules that the generated tables exercise only by chance."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tsrefinery.plans import catalog, indicators, observations, population, sync
from tsrefinery.sources import landed

T0 = dt.datetime(2024, 1, 1)
OBS_SCHEMA = "file_name string, series_id string, year string, period string, value string, footnote_codes string, landed_at timestamp"


def obs(spark, rows):
    return spark.createDataFrame([("f1", *r, None, T0) if len(r) == 4 else r for r in rows], OBS_SCHEMA)


def series_rows(spark, rows):
    schema = ("series_id string, sector_code string, class_code string, measure_code string, duration_code string, "
              "seasonal string, base_year string, footnote_codes string, begin_year string, begin_period string, "
              "end_year string, end_period string, landed_at timestamp")
    full = [(sid, sec, None, mea, None, sea, None, None, None, None, None, None, T0) for sid, sec, mea, sea in rows]
    return spark.createDataFrame(full, schema)


def lookups(spark):
    measures = spark.createDataFrame([("01", "Employment", "0", "T", "1"), ("03", "Hours", "0", "T", "2")],
                                     "measure_code string, measure_text string, display_level string, selectable string, sort_sequence string")
    sectors = spark.createDataFrame([("3000", "Manufacturing", "0", "T", "1")],
                                    "sector_code string, sector_name string, display_level string, selectable string, sort_sequence string")
    code_lists = spark.createDataFrame([("seasonal", "S", "Adjusted")], "list_name string, code string, text string")
    return measures, sectors, code_lists


def test_population_stats_counts_each_year_once(spark):
    rows = [("2013", 100.0), ("2013", 100.0), ("2014", 110.0), ("2015", 120.0), ("2016", 130.0), ("2017", 140.0),
            ("2018", 150.0), ("2019", 999.0), ("2020", None)]
    pop = spark.createDataFrame(
        [("N1", "United States", None, y, p, None, T0) for y, p in rows] + [("N2", "Elsewhere", None, "2012", 7.0, None, T0)],
        "id_nation string, nation string, id_year bigint, year string, population double, slug_nation string, fetched_at timestamp",
    )
    cur = population.current_population(pop)
    assert cur.count() == 7
    (row,) = population.population_stats(cur, 2013, 2018).collect()
    assert row["mean_population"] == 125.0
    assert math.isclose(row["stddev_population"], math.sqrt(350))
    (empty,) = population.population_stats(cur, 1900, 1901).collect()
    assert empty["mean_population"] is None and empty["stddev_population"] is None


def test_null_population_never_hides_a_figure(spark):
    later = T0 + dt.timedelta(days=1)
    pop = spark.createDataFrame(
        [("N1", "United States", None, "2015", 5.0, None, T0), ("N1", "United States", None, "2015", None, None, later)],
        "id_nation string, nation string, id_year bigint, year string, population double, slug_nation string, fetched_at timestamp",
    )
    assert [tuple(r) for r in population.current_population(pop).collect()] == [(2015, 5, "United States")]


def test_sync_truth_table(spark):
    listed = spark.createDataFrame([(n,) for n in ["pr.same", "pr.changed", "pr.new", "pr.lost", "pr.unversioned",
                                                   "pr.versionlost"]], "name string")
    remote = spark.createDataFrame([("pr.same", "v1"), ("pr.changed", "v2"), ("pr.new", "v1"), ("pr.lost", "v1"),
                                    ("pr.unversioned", None), ("pr.versionlost", None)], "name string, last_modified string")
    manifest = spark.createDataFrame([("pr.same", "v1"), ("pr.changed", "v1"), ("pr.lost", "v1"), ("pr.versionlost", "v1"),
                                      ("pr.gone", "v1"), ("other.txt", "v1")], "name string, version string")
    landed_names = ["pr.same", "pr.changed", "pr.unversioned", "pr.versionlost", "pr.gone", "pr.untracked", "other.txt"]
    landed_df = spark.createDataFrame([(f"/l/{n}", n) for n in landed_names], "path string, name string")
    plan = sync.plan_fetch(listed, remote, manifest, landed_df, landing_prefix="/l/")
    actions = {r["name"]: r["action"] for r in plan.collect()}
    assert actions == {"pr.same": "skip", "pr.changed": "fetch", "pr.new": "fetch", "pr.lost": "fetch",
                       "pr.unversioned": "skip", "pr.versionlost": "fetch"}
    removals = sync.plan_removals(listed, manifest, landed_df, prefix="pr.", landing_prefix="/l/")
    assert [r["name"] for r in removals.collect()] == ["pr.gone"]
    nxt = {r["name"]: r["version"] for r in sync.advance_manifest(manifest, plan, removals).collect()}
    assert nxt == {"pr.same": "v1", "pr.changed": "v2", "pr.new": "v1", "pr.lost": "v1", "pr.versionlost": None,
                   "other.txt": "v1"}


def test_listing_pattern_takes_only_upper_case_file_links(spark):
    html = ('<A HREF="/d/pq.a">a</A><A HREF="/d/pq.a">a</A><a href="/d/pq.b">b</a>'
            '<A HREF="pq.c">c</A><A HREF="/d/pq.d/">d</A>')
    pages = spark.createDataFrame([(1, "u", T0, 200, html), (2, "v", T0, 503, '<A HREF="/d/pq.z">'), (3, "w", T0, 503, None)],
                                  "page_id bigint, url string, fetched_at timestamp, status_code int, html string")
    assert [r["name"] for r in sync.extract_listing_names(pages).collect()] == ["pq.a"]
    audit = {r["page_id"]: (r["links"], r["strict_matches"], r["missed"], r["distinct_names"])
             for r in sync.listing_link_audit(pages).collect()}
    assert audit[1] == (5, 2, 2, 1) and audit[3] == (0, 0, 0, 0)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_tsv_reader_binds_by_position_and_strict_mode_catches_drift(spark, tmp_path):
    # Made-up files for the test: padded header, a stray quote, an inserted column.
    good = tmp_path / "pq.data.1"
    drift = tmp_path / "pq.data.2"
    _write(str(good), ' series_id \tyear\tperiod\tvalue\tfootnote_codes\nA  \t1995\tQ01\t  1\t\n"B\t1996\tQ02\t\t x\n')
    _write(str(drift), "series_id\tnote\tyear\tperiod\tvalue\tfootnote_codes\nC\t\t1997\tQ03\t3\t\n")
    rows = landed.scan_tsv_declared(spark, str(good), landed.DATA_COLUMNS, strict=True).select(*landed.DATA_COLUMNS)
    assert sorted(tuple(r) for r in rows.collect()) == [("\"B", "1996", "Q02", None, " x"), ("A  ", "1995", "Q01", "  1", None)]
    shifted = landed.scan_tsv_declared(spark, str(drift), landed.DATA_COLUMNS).select(*landed.DATA_COLUMNS).collect()
    assert tuple(shifted[0]) == ("C", None, "1997", "Q03", "3")
    with pytest.raises(landed.HeaderDriftError):
        landed.scan_tsv_declared(spark, [str(good), str(drift)], landed.DATA_COLUMNS, strict=True)
    report = {r["file_name"]: (r["columns"], r["header_ok"])
              for r in landed.tsv_header_report(spark, str(tmp_path / "pq.data.*"), landed.DATA_COLUMNS).collect()}
    assert report == {"pq.data.1": (5, True), "pq.data.2": (6, False)}


def test_json_documents_with_declared_schema(spark, tmp_path):
    _write(str(tmp_path / "a.json"), json.dumps({"data": [
        {"id_nation": "N", "nation": "United States", "id_year": 2013, "year": "2013", "population": 1.0,
         "slug_nation": "us"},
        {"id_nation": "N", "nation": "United States", "id_year": 2013, "year": "2013", "population": None,
         "slug_nation": "us"}]}, indent=2))
    _write(str(tmp_path / "b.json"), '{"data": []}')
    recs = landed.read_population_records(spark, str(tmp_path / "*.json"))
    assert recs.count() == 2
    counts = {r["file_name"]: r["records"]
              for r in landed.count_json_records(landed.scan_text_documents(spark, str(tmp_path / "*.json"))).collect()}
    assert counts == {"a.json": 2, "b.json": 0}


def test_no_python_in_plans_and_top_one_limited_before_shuffle(spark, data_root):
    from tsrefinery import jobs

    root = os.path.join(data_root, "sf0.001")
    plan = jobs.series_best_year(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    latest = jobs.latest_observations(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in latest
    one = jobs.series_with_population(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(series_id" in one
    stats = jobs.population_stats(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(nation,United States)" in stats


def test_approximate_answers_stay_within_their_bounds(spark, data_root):
    from tsrefinery import jobs

    root = os.path.join(data_root, "sf0.01")
    approx = {r["file_name"]: r["distinct_series"] for r in jobs.approx_distinct_series_per_file(spark, root).collect()}
    raw = spark.read.parquet(os.path.join(root, "observations.parquet"))
    exact = {r[0]: r[1] for r in raw.groupBy("file_name").agg(F.count_distinct(F.trim("series_id"))).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    cur = observations.current_observations(raw).filter(F.col("value").isNotNull())
    q = jobs.approx_value_quantiles(spark, root).collect()
    values = {}
    for r in cur.select("series_id", "value").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in q:
        vs = sorted(values[r["series_id"]])
        n = len(vs)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert any(abs(k - target) <= tol for k in ranks), (r["series_id"], col)


def test_sample_is_seeded_and_bounded(spark, data_root):
    from tsrefinery import jobs

    root = os.path.join(data_root, "sf0.01")
    a = jobs.sample_observations_per_series(spark, root, 10, 5)
    b = jobs.sample_observations_per_series(spark, root, 10, 5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    raw = spark.read.parquet(os.path.join(root, "observations.parquet"))
    n = {r[0]: r[1] for r in observations.current_observations(raw).groupBy("series_id").count().collect()}
    k = {r[0]: r[1] for r in a.groupBy("series_id").count().collect()}
    assert k == {s: min(10, c) for s, c in n.items()}


def test_merge_is_idempotent_and_late_batches_lose(spark, tmp_path):
    from tsrefinery.plans import history

    later = T0 + dt.timedelta(days=2)
    # Made-up batches for the test: a newer batch, then a late one that landed earlier.
    new = spark.createDataFrame([("b2", "S", "2000", "Q01", "5", "n", later), ("b2", "S", "2000", "Q02", "1", None, later)],
                                OBS_SCHEMA)
    late = spark.createDataFrame([("b1", "S", "2000", "Q01", "9", None, T0), ("b1", "S", "2001", "Q01", "2", None, T0)],
                                 OBS_SCHEMA)
    folder = str(tmp_path / "fact")
    history.merge_new_files(new, folder)
    fact = history.merge_new_files(new.unionByName(late), folder)
    want = {("S", 2000, "Q01"): 5.0, ("S", 2000, "Q02"): 1.0, ("S", 2001, "Q01"): 2.0}
    assert {(r[0], r[1], r[2]): r["value"] for r in fact.collect()} == want
    stored = spark.read.parquet(f"{folder}/rows")
    assert stored.count() == 3  # of the late file only the new key was written
    assert history.changed_rows(stored, new).isEmpty() and history.changed_rows(stored, late).isEmpty()
    history.merge_new_files(new.unionByName(late), folder)
    assert spark.read.parquet(f"{folder}/rows").count() == 3


def test_scd2_merge_one_landing_at_a_time_equals_full_history(spark):
    from tsrefinery.plans import history

    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    # Made-up catalogue landings for the test: a change, a re-send, a NULL code, a new series.
    landings = [
        [("A", "3000", "01", "S"), ("B", "3000", "02", "S")],
        [("A", "3000", "01", "S"), ("B", "4000", "02", "S")],
        [("A", "3000", None, "S")],
        [("A", "3000", None, "S"), ("C", "5000", "03", "U"), ("B", "4000", "02", "S")],
    ]

    def rows(day, items):
        df = series_rows(spark, items)
        return df.withColumn("landed_at", F.lit(day).cast("timestamp_ntz"))

    frames = [rows(d, items) for d, items in zip(days, landings)]
    everything = frames[0]
    for f in frames[1:]:
        everything = everything.unionByName(f)
    full = history.series_scd2(everything)
    acc = history.series_scd2(frames[0])
    for f in frames[1:]:
        acc = history.merge_scd2(acc, f)
    assert sorted(map(tuple, acc.select(*full.columns).collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    assert len(full.filter("series_id = 'A'").collect()) == 2


def test_observed_expectations_count_during_the_write(spark, tmp_path):
    from tsrefinery.operators import expect_or_drop, expect_or_drop_observed

    raw = obs(spark, [("A", "2000", "Q01", "1"), (None, "2000", "Q01", "1"), ("B", None, None, "2")])
    rules = {"valid_series_id": "series_id IS NOT NULL", "valid_year": "year IS NOT NULL"}
    kept, ob = expect_or_drop_observed(raw, rules)
    kept.write.parquet(str(tmp_path / "kept"))
    assert ob.get == {"rows": 3, "failed_valid_series_id": 1, "failed_valid_year": 1}
    same, report = expect_or_drop(raw, rules)
    assert same.count() == spark.read.parquet(str(tmp_path / "kept")).count() == 1
    assert {r["rule"]: (r["passed"], r["failed"]) for r in report.collect()} == {
        "valid_series_id": (2, 1), "valid_year": (2, 1)}


def test_command_line_lists_jobs_and_runs_one(spark, data_root, tmp_path):
    from tsrefinery.__main__ import available_jobs, main

    names = available_jobs()
    assert {"series_best_year", "population_stats", "landing_sync"} <= set(names)
    assert main(["population_stats", "--tables", os.path.join(data_root, "sf0.001"), "--out", str(tmp_path / "o")]) == 0
    assert spark.read.parquet(str(tmp_path / "o")).count() == 1


def test_upsert_resumes_after_a_stop(spark, data_root, tmp_path):
    from tsrefinery import jobs
    from tsrefinery.plans import history

    root = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(root, "observations.parquet"))
    early = raw.where("crc32(file_name) % 2 = 0")
    folder = str(tmp_path / "fact")
    # The run stops while it writes: some changed rows are there, no file counts as merged.
    history.fact_rows(early).where("year % 2 = 0").write.parquet(f"{folder}/rows")
    resumed = history.merge_new_files(early, folder)
    assert_same_rows(resumed, history.fact_rows(early))
    # More files land, early and late ones, and the same folder is used again.
    assert_same_rows(jobs.upsert_fact_batch(spark, root, folder), jobs.latest_observations(spark, root).select(*history.FACT_COLUMNS))


def test_rule_jobs_write_their_tables(spark, data_root, tmp_path):
    from tsrefinery import jobs

    root = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(root, "observations.parquet"))
    bad = jobs.quarantine_observations(spark, root, str(tmp_path / "q"))
    clean = spark.read.parquet(str(tmp_path / "q" / "clean"))
    assert bad.count() > 0 and clean.count() + bad.count() == raw.count()
    assert clean.where("series_id is null or trim(series_id) = '' or year is null or period is null").isEmpty()
    kept = jobs.drop_failing_observations(spark, root, str(tmp_path / "d"))
    report = spark.read.parquet(str(tmp_path / "d" / "report"))
    failures = {r["rule"]: r["failed"] for r in report.collect()}
    assert failures["valid_year"] == raw.where("year is null").count()
    assert kept.count() == raw.where("series_id is not null and year is not null and period is not null").count()


def assert_same_rows(got, want):
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()), key=repr)


def test_landed_files_keep_lines_of_blank_fields(spark, tmp_path):
    # Made-up files: only the header line is not data.
    data = tmp_path / "pq.data.1.Current"
    data.write_text("series_id\tyear\tperiod\tvalue\tfootnote_codes\nA\t2000\tQ01\t1\t\n\t\t\t\t\n  \t \t\t\t\nB\t2001\tQ02\t2\tr")
    rows = landed.scan_tsv_declared(spark, str(data), landed.DATA_COLUMNS).select(*landed.DATA_COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("A", "2000", "Q01", "1", None), (None,) * 5, ("  ", " ", None, None, None), ("B", "2001", "Q02", "2", "r")], key=str
    )
    lookup = tmp_path / "pq.measure"
    lookup.write_text(" measure_code \tmeasure_text\n01\tHours\n\t\n")
    table = landed.scan_tsv_lookups(spark, {"measures": str(lookup)})["measures"]
    assert table.columns == ["measure_code", "measure_text"] and table.count() == 2


def test_exactly_the_first_line_of_each_file_is_skipped(spark, tmp_path):
    # Made-up files: other header names, data that looks like a header, a blank first line, only a header, nothing.
    texts = {
        "a": "Serie\tJahr\tZeit\tWert\tNote\nseries_id\t2000\tQ01\t1\t\nA\tyear\tQ01\t1\t\n",
        "b": "series_id\tyear\tperiod\tvalue\tfootnote_codes\n" * 3,
        "c": "\n\nB\t2001\tQ02\t2\t\n",
        "d": "series_id\tyear\tperiod\tvalue\tfootnote_codes",
        "e": "",
        "f": "first\n" + "".join(f"F{k}\t2000\tQ01\t{k}\tx\n" for k in range(3000)),
    }
    for name, text in texts.items():
        (tmp_path / f"pq.data.{name}").write_text(text)
    want = sorted((f"pq.data.{name}", line) for name, text in texts.items() for line in text.split("\n")[1:] if line or name == "c")
    want.remove(("pq.data.c", ""))  # what follows the last line end is no line
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for limit in (size, "5000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
            rows = landed.scan_tsv_declared(spark, str(tmp_path / "pq.*"), landed.DATA_COLUMNS)
            got = [(r["source_file"], "\t".join("" if r[c] is None else r[c] for c in landed.DATA_COLUMNS)) for r in rows.collect()]
            assert sorted((name, line.rstrip("\t")) for name, line in got) == sorted((name, line.rstrip("\t")) for name, line in want)
        assert rows.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_lookup_lines_may_look_like_their_header(spark, tmp_path):
    # Made-up lookup files.
    (tmp_path / "pq.class").write_text("code\ttext\nB\ttext\ncode\ttext\n")
    (tmp_path / "pq.odd").write_text("code\tCODE\t\nB\ttext\tx\n")
    tables = landed.scan_tsv_lookups(spark, {"a": str(tmp_path / "pq.class"), "b": str(tmp_path / "pq.odd"), "c": []}, {"c": ["x", "y"]})
    assert sorted(map(tuple, tables["a"].collect())) == [("B", "text"), ("code", "text")]
    assert tables["b"].columns == ["code", "CODE1", "_c2"] and [*map(tuple, tables["b"].collect())] == [("B", "text", "x")]
    assert tables["c"].columns == ["x", "y"] and tables["c"].count() == 0


def test_listing_a_tree_of_folders(spark, tmp_path):
    # Made-up files at several depths: empty, hidden from Spark's readers, with odd names.
    files = {"/a.txt": "x", "/ts/pq/pq.data.1": "abc", "/ts/pq/_manifest.json": "{}", "/ts/pq/deep/er/empty": "", "/ts/sp ace+%41.txt": "é"}
    for path, text in files.items():
        _write(f"{tmp_path}/zone{path}", text)
    os.makedirs(tmp_path / "zone/nothing/here")
    for root in (f"{tmp_path}/zone", f"file://{tmp_path}/zone/"):
        got = {r["path"]: (r["name"], r["length"]) for r in landed.list_files(spark, root).collect()}
        assert got == {path: (path.rsplit("/", 1)[-1], len(text.encode())) for path, text in files.items()}


def test_a_withdrawn_file_stays_out_of_the_stored_fact(spark, tmp_path):
    from tsrefinery.plans import history

    later, latest = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    # Made-up files: the faulty one overwrites a figure, adds one, and is itself overwritten once.
    good = [("good", "S", "2000", "Q01", "1", None, T0), ("good", "S", "2000", "Q02", "2", None, T0)]
    bad = [("bad", "S", "2000", "Q01", "9", None, later), ("bad", "S", "2000", "Q03", "9", None, later), ("bad", "S", "2000", "Q02", "9", None, later)]
    after = [("new", "S", "2000", "Q02", "3", None, latest)]
    folder = str(tmp_path / "fact")

    def figures(fact):
        return {r["period"]: r["value"] for r in fact.collect()}

    history.merge_new_files(spark.createDataFrame(good + bad, OBS_SCHEMA), folder)
    everything = spark.createDataFrame(good + bad + after, OBS_SCHEMA)
    assert figures(history.merge_new_files(everything, folder)) == {"Q01": 9.0, "Q02": 3.0, "Q03": 9.0}
    for _ in range(2):
        assert figures(history.withdraw_file(everything, folder, "bad")) == {"Q01": 1.0, "Q02": 3.0}
        assert figures(history.merge_new_files(everything, folder)) == {"Q01": 1.0, "Q02": 3.0}
    assert figures(history.withdraw_file(everything, folder, "new")) == {"Q01": 1.0, "Q02": 2.0}


def test_catalogue_history_is_merged_from_landing_to_landing(spark, data_root, tmp_path):
    from tsrefinery.plans import history

    series = spark.read.parquet(os.path.join(data_root, "sf0.001", "series.parquet"))
    middle = series.selectExpr("percentile_approx(unix_micros(timestamp(landed_at)), array(0.3, 0.6))").first()[0]
    for until in (*middle, 1 << 62, 1 << 62):
        merged = history.merge_catalogue(series.where(f"unix_micros(timestamp(landed_at)) <= {until}"), str(tmp_path))
    assert_same_rows(merged, history.series_scd2(series))


def test_leading_indicators_skip_series_that_never_vary(spark):
    # Made-up figures: STEADY grows by 1 each quarter, AHEAD moves a quarter before HEAD.
    moves = [(k * k * 7) % 11 for k in range(31)]
    levels = {"HEAD": moves[:-1], "AHEAD": moves[1:], "STEADY": [1] * 30}
    rows = [(sid, str(2000 + k // 4), f"Q0{k % 4 + 1}", str(sum(steps[: k + 1]))) for sid, steps in levels.items() for k in range(30)]
    found = indicators.leading_indicators(obs(spark, rows), "HEAD").collect()
    assert [(r.series_id, r.lead, round(r.correlation, 9), r.pairs) for r in found] == [("AHEAD", 1, 1.0, 28)]


def test_reading_a_folder_of_files_lists_it_once(spark, tmp_path):
    for k in range(40):
        (tmp_path / f"pq.data.{k}").write_text(f"series_id\tyear\nS{k}\t2000\n")
    (tmp_path / "pq.other").write_text("series_id\tyear\nNO\t2000\n")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        rows = landed.scan_tsv_declared(spark, f"{tmp_path}/pq.data.*", ["series_id", "year"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert sum(status.getStageInfo(s).numTasks for s in stages) < 40
    assert sorted(r.series_id for r in rows.collect()) == sorted(f"S{k}" for k in range(40))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landed.scan_tsv_declared(spark, f"{tmp_path}/pq.none.*", ["series_id"]).collect()


def test_revisions_are_sorted_in_partitions_that_grow_in_number(spark, monkeypatch):
    from tsrefinery.plans import history

    monkeypatch.setattr(history, "PARTITION_ROWS", 10)
    rows = [(f"f{b}", f"S{s}", "2000", "Q01", str(v), None, f"2024-01-0{b} 00:00:00")
            for s in range(100) for b, v in ((1, s), (1, s - 1), (2, s), (3, s + 1), (3, "-"))]
    raw = spark.createDataFrame(rows, "file_name string, series_id string, year string, period string, value string, "
                                      "footnote_codes string, landed_at string").withColumn("landed_at", F.to_timestamp("landed_at"))
    found = history.observation_revisions(raw)
    assert found.rdd.getNumPartitions() == 51
    assert sorted((r["series_id"], r["file_name"], r["previous_value"], r["value"]) for r in found.collect()) == sorted(
        (f"S{s}", "f3", float(s), float(s + 1)) for s in range(100))


def test_catalogue_history_says_when_each_line_landed(spark, tmp_path):
    fields = "\t".join(landed.SERIES_COLUMNS)
    line = "\t".join(["S1", *["x"] * 11])
    (tmp_path / "pq.series.history.0").write_text(f"{fields}\tlanded_us\n{line}\t1700000000000001\n{line}\t1700000000000002\n{line}\t\n")
    (tmp_path / "pq.series").write_text(f"{fields}\n{line}\t1700000000000003\n")  # a field too many is no moment
    for name in ("pq.series.history.0", "pq.series"):
        os.utime(tmp_path / name, (1_600_000_000, 1_600_000_000))
    found = landed.scan_catalogue(spark, f"{tmp_path}/pq.series*")
    assert found.columns == [*landed.SERIES_COLUMNS, "landed_at"]
    micros = found.select(F.unix_micros("landed_at").alias("at"), "end_period").orderBy("at").collect()
    assert [tuple(r) for r in micros] == [
        (1_600_000_000_000_000, "x"), (1_600_000_000_000_000, "x"), (1_700_000_000_000_001, "x"), (1_700_000_000_000_002, "x")]


def test_population_documents_are_read_once(spark, tmp_path):
    # Made up for the test: publishers write either form of the names, and numbers with or without quotes.
    data = [{"ID Nation": "N1", "Nation": "One", "ID Year": k, "Year": str(k), "Population": k + 0.5, "slug_nation": None} for k in range(5000)]
    path = tmp_path / "population-1.json"
    path.write_text(json.dumps({"data": data}))

    def bytes_read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    found = landed.read_population_records(spark, str(path)).drop("source_file", "source_modified_at").collect()
    assert bytes_read() - before < 3 * path.stat().st_size
    assert sorted(tuple(r) for r in found) == [("N1", "One", k, str(k), k + 0.5, None) for k in range(5000)]
