"""Syncs, refreshes and reports that follow the releases of the remote folder."""

from __future__ import annotations

import datetime as dt
import os
import re
import threading

import duckdb
import pytest

from tsrefinery import jobs
from tsrefinery.plans import refresh, sync
from tsrefinery.plans import releases as release_jobs
from tsrefinery.sources import sinks


def folders(root: str) -> list[tuple[dt.datetime, dict[str, tuple[dt.datetime, str]]]]:
    """Plain Python: per release, the files then in the folder with their moment and text."""
    rows = duckdb.connect().execute(
        f"SELECT published_at, name, content FROM '{root}/published_files.parquet' ORDER BY published_at, file_id").fetchall()
    out = []
    for moment in sorted({r[0] for r in rows}):
        latest = {name: (at, content) for at, name, content in rows if at <= moment}
        out.append((moment, {n: (at, c.decode()) for n, (at, c) in latest.items() if c is not None}))
    return out


def lines(files: dict, prefix: str):
    for name, (at, text) in files.items():
        if name.startswith(prefix):
            for line in text.split("\n")[1:]:
                yield at, [f.strip(" ") if f else None for f in line.split("\t")] + [None] * 12


def figures(files: dict) -> dict:
    best = {}
    for at, (series, year, period, value, *_) in lines(files, "pq.data."):
        if series is None or period is None or not re.fullmatch("[0-9]+", year or ""):
            continue
        number = float(value) if re.fullmatch(r"[+-]?[0-9]*\.?[0-9]+", value or "") else None
        key, row = (series, int(year), period), (at, number is not None, number or 0.0)
        best[key] = max(best.get(key, row), row)
    return {k: v if known else None for k, (_, known, v) in best.items()}


def catalogue(files: dict) -> dict:
    out = {}
    for _, fields in lines(files, "pq.series."):
        if fields[0]:
            out.setdefault(fields[0], set()).add(tuple(f or "" for f in fields[:12]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_changes_equal_a_comparison_of_whole_folders(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    want, states = set(), folders(root)
    for (_, before), (moment, after) in zip(states, states[1:]):
        old, new, was, now = figures(before), figures(after), catalogue(before), catalogue(after)
        for series in {k[0] for k in old | new} | set(was | now):
            a = {k: v for k, v in old.items() if k[0] == series}
            b = {k: v for k, v in new.items() if k[0] == series}
            x, y = was.get(series), now.get(series)
            fate = None if x == y else "added" if not x else "dropped" if not y else "changed"
            counts = len(b.keys() - a.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()), len(a.keys() - b.keys())
            if fate or any(counts):
                want.add((moment, series, *counts, fate))
    got = [tuple(r) for r in jobs.release_changes(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_best_years_after_each_release_come_from_the_files_then_landed(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    got = {}
    for r in jobs.sync_and_refresh(spark, root, str(tmp_path)).collect():
        got.setdefault(r["released_at"], {})[r["series_id"]] = (r["year"], r["summed_value"])
    for moment, files in folders(root):
        totals = {}
        for (series, year, period), value in figures(files).items():
            if period in ("Q01", "Q02", "Q03", "Q04"):
                totals.setdefault((series, year), []).extend([] if value is None else [value])
        best = {}
        for (series, year), values in totals.items():
            row = (bool(values), round(sum(values), 9), year)
            best[series] = max(best.get(series, row), row)
        assert {s: y for s, (y, _) in got[moment].items()} == {s: y for s, (_, _, y) in best.items()}
        assert all(got[moment][s][1] == pytest.approx(total) for s, (known, total, _) in best.items() if known)
    # A repeated call answers nothing anew and leaves out nothing.
    again = jobs.sync_and_refresh(spark, root, str(tmp_path)).select("released_at", "series_id", "year").collect()
    assert sorted(again) == sorted((at, series, year) for at, rows in got.items() for series, (year, _) in rows.items())
    # What landed is what was published, byte for byte.
    last = folders(root)[-1][1]
    landed = {p.rsplit("/", 1)[-1]: open(p, encoding="utf-8", newline="").read() for p in sync.landed_paths_of(spark, f"{tmp_path}/landing")}
    assert landed == {name: text for name, (_, text) in last.items()}


def test_sync_fetches_changes_only_and_forgets_vanished_files(spark, tmp_path):
    landing, asked = str(tmp_path), []

    def run(at, **files):
        remote = spark.createDataFrame([(n.replace("_", "."), v) for n, v in files.items()], "name string, last_modified string")

        def fetch(names):
            asked.append(sorted(r["name"] for r in names.collect()))
            return names.selectExpr("name", f"encode(name || {at}, 'UTF-8') AS content")

        sync.run_sync(spark, landing, remote, remote, fetch, at)
        return {p.rsplit("/", 1)[-1]: open(p).read() for p in sync.landed_paths_of(spark, landing)}

    first = run(1, pq_a="v1", pq_b=None, pq_c="v1", population_json="v1")
    assert first == {"pq.a": "pq.a1", "pq.b": "pq.b1", "pq.c": "pq.c1", "population.json": "population.json1"}
    second = run(2, pq_a="v2", pq_b=None, population_json="v1")
    assert second == {"pq.a": "pq.a2", "pq.b": "pq.b1", "population.json": "population.json2"}
    assert run(3, pq_a="v2", pq_b=None) == {"pq.a": "pq.a2", "pq.b": "pq.b1"}
    assert run(4) == {}
    assert run(4, pq_a="v3") == {}  # the run is over already
    assert run(5, pq_a="v2") == {"pq.a": "pq.a5"}
    assert asked == [["population.json", "pq.a", "pq.b", "pq.c"], ["population.json", "pq.a"], [], [], ["pq.a"]]
    records = [tuple(r) for r in sync.sync_runs(spark, landing).orderBy("run").collect()]
    assert records == [(1, 1, 3, 3, 0, 0, 0, 15), (2, 2, 2, 0, 1, 1, 1, 5), (3, 3, 2, 0, 0, 2, 0, 0), (4, 4, 0, 0, 0, 0, 2, 0), (5, 5, 1, 1, 0, 0, 0, 5)]
    assert {p.rsplit("/", 1)[-1] for p in sync.landed_paths_of(spark, landing, at=2)} == {"pq.a", "pq.b", "population.json"}


def test_a_file_that_cannot_be_fetched_stays_as_it_was(spark, tmp_path):
    landing = str(tmp_path)
    for at, answers in ((1, "name <> 'pq.b'"), (2, "name = 'pq.b'"), (3, "true")):
        remote = spark.createDataFrame([("pq.a", f"v{at}"), ("pq.b", "v1")], "name string, last_modified string")
        sync.run_sync(spark, landing, remote, remote, lambda n: n.filter(answers).selectExpr("name", "encode(name, 'UTF-8') AS content"), at)
        entries = {r.name: (r.version, r.landed_us) for r in sync.landed_manifest(spark, landing).collect()}
        assert entries == [{"pq.a": ("v1", 1)}, {"pq.a": ("v1", 1), "pq.b": ("v1", 2)}, {"pq.a": ("v3", 3), "pq.b": ("v1", 2)}][at - 1]


def full_figures(files: dict) -> dict:
    """Plain Python: key to value and footnotes of the current figures."""
    best = {}
    for at, (series, year, period, value, notes, *_) in lines(files, "pq.data."):
        if series is None or period is None or not re.fullmatch("[0-9]+", year or ""):
            continue
        number = float(value) if re.fullmatch(r"[+-]?[0-9]*\.?[0-9]+", value or "") else None
        key, rank = (series, int(year), period), (at, number is not None, number or 0.0)
        old_rank, (_, old_notes) = best.get(key, ((dt.datetime.min,), (None, None)))
        if rank > old_rank or rank == old_rank and (notes is not None, notes or "") < (old_notes is not None, old_notes or ""):
            best[key] = (rank, (number, notes))
    return {key: figure for key, (_, figure) in best.items()}


def dated_figures(states) -> dict:
    """Plain Python: figures after all releases with the moments that first had and last changed them."""
    dated = {}
    for moment, files in states:
        now = full_figures(files)
        dated = {key: (*figure, *((dated[key][2], moment if dated[key][:2] != figure else dated[key][3]) if key in dated else (moment, moment)))
                 for key, figure in now.items()}
    return dated


def test_the_stored_fact_follows_each_release(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    want = {(*key, *rest) for key, rest in dated_figures(folders(root)).items()}
    for _ in range(2):
        assert {tuple(r) for r in jobs.incremental_refresh(spark, root, str(tmp_path)).collect()} == want


def test_only_buckets_with_changes_are_written(spark, tmp_path):
    # Made-up releases: two series, one revised, one moved to another file, all withdrawn, one back.
    header = "series_id\tyear\tperiod\tvalue\tfootnote_codes\n"
    a, a2, b = "A\t2000\tQ01\t1\t\n", "A\t2000\tQ01\t2\t\n", "B\t2000\tQ01\t1\tx\n"
    releases = [{"pq.data.1": a + b}, {"pq.data.1": a2 + b}, {"pq.data.1": a2, "pq.data.2": b}, {"pq.data.1": None, "pq.data.2": None}, {"pq.data.2": b}]
    rows = [(n * 10 + k, name, dt.datetime(2025, 1, n + 1), str(n), None if text is None else (header + text).encode())
            for n, files in enumerate(releases) for k, (name, text) in enumerate(files.items())]
    schema = "file_id bigint, name string, published_at timestamp, last_modified string, content binary"
    layout = refresh.Layout(f"{tmp_path}/landing", f"{tmp_path}/warehouse", star_db="follow_test")
    seen = []
    for count in range(1, 6):
        published = spark.createDataFrame(rows, schema).filter(f"published_at < '2025-01-0{count + 1}'")
        table = release_jobs.incremental_refresh(spark, published, layout)
        figures = {r.series_id: (r.value, r.first_seen_at.day, r.changed_at.day) for r in table.collect()}
        files = {r[0].rsplit("/bucket=")[0] for r in table.selectExpr("_metadata.file_path").collect()}
        seen.append((figures, len(files)))
    assert seen == [({"A": (1.0, 1, 1), "B": (1.0, 1, 1)}, 1), ({"A": (2.0, 1, 2), "B": (1.0, 1, 1)}, 2),
                    ({"A": (2.0, 1, 2), "B": (1.0, 1, 1)}, 2), ({}, 0), ({"B": (1.0, 5, 5)}, 1)]


def test_a_listing_url_without_any_good_page_stops_the_sync(spark):
    columns = "page_id bigint, url string, fetched_at timestamp, status_code int, html string"
    at, link = dt.datetime(2025, 1, 1), '<A HREF="/d/pq.a">'
    pages = spark.createDataFrame([(1, "u", at, 200, link), (2, "u", at + dt.timedelta(1), 503, "")], columns)
    assert [r["name"] for r in sync.checked_listing(pages).collect()] == ["pq.a"]
    with pytest.raises(sync.ListingFetchError, match="1 urls"):
        sync.checked_listing(pages.unionByName(spark.createDataFrame([(3, "v", at, 503, "")], columns)))


def test_tables_of_a_layer_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    star = spark.createDataFrame([("A", 2001, "Q01"), ("A", 2001, "Q01"), ("B", 2001, "Q01")], "series_id string, year int, period string")
    all_started, write = threading.Barrier(len(refresh.STAR_TABLES), timeout=60), sinks.write_snapshot

    def write_together(*table):
        all_started.wait()
        return write(*table)

    monkeypatch.setattr(sinks, "write_snapshot", write_together)
    monkeypatch.setattr(refresh, "build_star", lambda *_: dict.fromkeys(refresh.STAR_TABLES, star))
    written, layout = {}, refresh.Layout(f"{tmp_path}/landing", f"{tmp_path}/warehouse", star_db="together_test")
    got = {tuple(r) for r in refresh.refresh_gold(spark, layout, written).collect()}
    assert got == {("dim_series", 3, 2), ("fact_observations", 3, 2), ("ref_population", 3, 1)}
    assert {t: layer for t, (layer, _at) in written.items()} == dict.fromkeys(refresh.STAR_TABLES, "star")


def test_runs_are_compared_by_how_often_rows_occur_and_all_tables_at_once(spark, monkeypatch):
    rows = "id string, value double"
    tables = {"raw": [("A", 1.0), ("A", 1.0), ("B", None)], "raw_2": [("B", None), ("A", 1.0), ("A", 1.0)],
              "cleaned": [("A", 1.0), ("A", 1.0), ("B", None)], "cleaned_2": [("A", 1.0), ("B", None), ("B", None)],
              "star": [("A", 1.0)], "star_2": [("A", None)]}
    tables = {db: spark.createDataFrame(content, rows) for db, content in tables.items()}
    count = len(refresh.RAW_TABLES + refresh.CLEAN_TABLES + refresh.STAR_TABLES)
    all_started = threading.Barrier(count, timeout=60)

    def table(_spark, db, _name):
        all_started.wait()
        return tables[db]

    monkeypatch.setattr(refresh, "_table", table)
    runs = [refresh.Layout("", "", raw_db=f"raw{n}", cleaned_db=f"cleaned{n}", star_db=f"star{n}") for n in ("", "_2")]
    got = {r["table_name"]: (r["row_count"], r["same_as_clean_run"]) for r in refresh.compare_runs(spark, *runs).collect()}
    assert got == dict.fromkeys(refresh.RAW_TABLES, (3, True)) | dict.fromkeys(refresh.CLEAN_TABLES, (3, False)) | dict.fromkeys(
        refresh.STAR_TABLES, (1, False))
