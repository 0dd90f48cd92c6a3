"""Writing jobs (round trips through a fresh folder) and the offline crawler."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq

from cinelake import queries as q
from cinelake.plans import jobs, trusted
from cinelake.sources import api, tables
from tests.conftest import data_dir, normalized


def test_snapshot_overwrites_only_its_day(spark, scratch_dir):
    root = data_dir("sf0.001")
    lines = tables.landed_movie_lines(spark, root)
    days = jobs.landing_days(lines)
    snap, quar = os.path.join(scratch_dir, "snap"), os.path.join(scratch_dir, "quar")
    for d in days[:2]:
        assert jobs.run_trusted_movies(lines, snap, quar, d)
    before = spark.read.parquet(os.path.join(snap, f"dt={days[0]}")).count()
    assert jobs.run_trusted_movies(lines, snap, quar, days[1])
    assert spark.read.parquet(os.path.join(snap, f"dt={days[0]}")).count() == before
    assert not jobs.run_trusted_movies(lines, snap, quar, "2030-01-01")
    assert not os.path.exists(os.path.join(snap, "dt=2030-01-01"))


def test_current_catalog_resumes(spark, scratch_dir):
    root = data_dir("sf0.001")
    lines = tables.landed_movie_lines(spark, root)
    snap = os.path.join(scratch_dir, "snap")
    jobs.run_backfill(lines, snap, os.path.join(scratch_dir, "quar"), os.path.join(scratch_dir, "prog"))
    days = jobs.landing_days(lines)
    state = os.path.join(scratch_dir, "current")
    jobs.run_current_catalog(spark, snap, state, until=days[0])
    cur = jobs.run_current_catalog(spark, snap, state)
    assert normalized(cur.collect()) == normalized(q.current_film_catalog(spark, root).collect())
    again = jobs.run_current_catalog(spark, snap, state)
    assert normalized(again.collect()) == normalized(cur.collect())


def test_crawl_and_fetch_offline(spark):
    def fetch(kind, params):
        if kind == "listing":
            year, page = params["year"], params["page"]
            if year == 1986 and page == 3:
                return 500, None
            total = 2 if year == 1987 else 50
            return 200, json.dumps({"page": page, "total_pages": total, "results": [{"id": year * 100 + page}]})
        if params["id"] % 2:
            return 404, json.dumps({"status_code": 34})
        return 200, json.dumps({"budget": 1, "imdb_id": "tt1", "runtime": 90.0, "revenue": 2})

    walks = api.walk_requests(spark, 1, years=(1985, 1986, 1987), genres=(35,))
    pages = api.crawl_listing_api(walks, fetch, partitions=2).collect()
    per = {}
    for p in pages:
        per.setdefault(p.Ano, []).append((p.page, p.status))
    assert sorted(per[1985]) == [(i, 200) for i in range(1, 11)]
    assert sorted(per[1986]) == [(1, 200), (2, 200), (3, 500)]
    assert sorted(per[1987]) == [(1, 200), (2, 200)]
    listed = spark.createDataFrame([(2,), (3,), (2,)], "id bigint")
    det = api.fetch_film_details_api(listed, fetch, retries=2, backoff=0).collect()
    assert sorted((d.id, d.status) for d in det) == [(2, 200), (3, 404)]
    flaky = {"n": 0}

    def timeouts(kind, params):
        flaky["n"] += 1
        return (0, None) if flaky["n"] < 3 else (200, "{}")

    assert [s for s, _ in api.with_retries(timeouts, retries=3, backoff=0)("detail", {"id": 1})] == [0, 0, 200]


def test_trusted_snapshot_files_are_ordered(spark, scratch_dir):
    root = data_dir("sf0.01")
    lines = tables.landed_movie_lines(spark, root)
    day = jobs.landing_days(lines)[0]
    snap = os.path.join(scratch_dir, "snap")
    jobs.run_trusted_movies(lines, snap, os.path.join(scratch_dir, "quar"), day)
    paths = sorted(glob.glob(os.path.join(snap, f"dt={day}", "v=*", "*", "*.parquet")))
    ids = [i for p in paths for i in pq.read_table(p, columns=["imdb_id"]).column(0).to_pylist()]
    assert ids == sorted(ids) and len(ids) == q.trusted_movies(spark, root, day).count()


def test_film_history_merges_days_incrementally(spark, scratch_dir):
    root = data_dir("sf0.01")
    lines = tables.landed_movie_lines(spark, root)
    days = jobs.landing_days(lines)
    snap = os.path.join(scratch_dir, "snap")
    hist_root = os.path.join(scratch_dir, "history")
    first = lines.where(lines.landing_path.contains(days[0].replace("-", "/")))
    jobs.run_backfill(first, snap, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "p"))
    jobs.run_film_history(spark, snap, hist_root)
    closed_before = glob.glob(os.path.join(hist_root, "merges", "*", "closed", "*.parquet"))
    assert closed_before
    jobs.run_backfill(lines, snap, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "p"))
    hist = jobs.run_film_history(spark, snap, hist_root)
    assert normalized(hist.collect()) == normalized(q.film_history_scd2(spark, root).select(hist.columns).collect())
    # Files of intervals closed earlier are never rewritten.
    assert all(os.path.exists(p) for p in closed_before)
    again = jobs.run_film_history(spark, snap, hist_root)
    assert normalized(again.collect()) == normalized(hist.collect())


def test_repaired_landing_layer_and_clean_credits(spark, scratch_dir):
    root = data_dir("sf0.01")
    lines = tables.landed_movie_lines(spark, root)
    out = os.path.join(scratch_dir, "repaired")
    jobs.run_dedupe_landed_films(lines, out)
    written = spark.read.text(out).count()
    assert written == q.dedupe_landed_films(spark, root).count()
    assert tables.landed_movie_lines(spark, root).count() == lines.count()
    cleaned = jobs.run_trusted_credits_all_artists(tables.credits_raw(spark, root), os.path.join(scratch_dir, "credits"))
    assert cleaned.count() == q.trusted_credits_all_artists(spark, root).count()


def film_lines(day, *films):
    """Lines of made-up films that a landing on ``day`` brought: (id, budget)."""
    path = f"raw/movies/json/{day.replace('-', '/')}/run-1/parte_0.json"
    fields = {"Ano": 1990, "Genre_ID": 35, "title": "t", "popularity": 1.5, "vote_average": 5.0, "vote_count": 50, "adult": False, "runtime": 90}
    return [
        (path, n, json.dumps(fields | {"id": n, "imdb_id": i, "budget": budget, "revenue": 5}), dt.datetime.fromisoformat(day))
        for n, (i, budget) in enumerate(films, 1)
    ]


LINES = "landing_path string, line_no int, line string, landed_at timestamp"


def test_latest_day_without_usable_films_is_empty(spark):
    lines = spark.createDataFrame(film_lines("2024-07-01", ("tt1", 5)) + film_lines("2024-07-02", ("tt1", 0)), LINES)
    assert trusted.latest_day_trusted(lines).count() == 0
    assert trusted.latest_day_trusted(lines.where("landing_path like '%07/01%'")).count() == 1
    assert trusted.latest_day_trusted(lines.limit(0)).columns == list(trusted.TRUSTED_COLUMNS)


def test_each_day_keeps_its_charts(spark, scratch_dir):
    artist = {c: None for c in trusted.CREDIT_TEXT_COLUMNS} | {"genero": "Comedy", "notaMedia": "5.0", "anoLancamento": "1990", "nomeArtista": "Marlo Quenby"}
    credits = spark.createDataFrame([artist | {"id": i} for i in ("tt1", "tt2")], ", ".join(f"{c} string" for c in trusted.CREDIT_TEXT_COLUMNS))
    lines = spark.createDataFrame(film_lines("2024-07-10", ("tt1", 5)) + film_lines("2024-07-20", ("tt2", 7)), LINES)
    budgets = [[r.total_budget for r in jobs.run_daily_refresh(lines, credits, scratch_dir, f"2024-07-{d}").collect()] for d in (10, 20, 10)]
    assert budgets == [[5], [12], [5]]
