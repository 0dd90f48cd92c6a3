"""Chart tables over actor_films, and the box-office cross-check."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.plans import benchmark
from cinelake.sources.box_office import scan_actor_benchmark

AF = "imdb_id string, titulo string, nomeArtista string, ano_lancamento int, genero string, popularidade double, orcamento bigint, receita bigint"


def af_df(spark):
    rows = [
        ("tt1", "A", "Ann", 1990, "Comedy, Drama", 1.0, 10, 100),
        ("tt1", "A", "Bob", 1990, "Comedy, Drama", 1.0, 10, 100),
        ("tt2", "B", "Ann", 1992, "comedy,,Comedy", None, 0, 50),
        ("tt3", "C", "Ann", None, "Comedy", 2.0, 5, 100),
        ("tt4", "D", "Bob", 1991, "", 3.0, 0, 0),
    ]
    return spark.createDataFrame(rows, AF)


# Made-up box-office file for the test: CR-separated records, decimals with a
# trailing space, a quoted name with a comma and a doubled quote.
CONTENT = (
    "Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross\r"
    "Ann,300.00 ,3,100.00 ,A,100.00 \r"
    '"Doe, Bob",20.50 ,2,10.25 ,"""Big"" Day",15.00 \r'
    "Cid,n/a ,x,1.00 ,Z,1.00 "
)


def test_scan_actor_benchmark(spark):
    files = spark.createDataFrame(
        [("f1.csv", dt.datetime(2024, 1, 1), CONTENT), ("f0.csv", dt.datetime(2023, 1, 1), CONTENT.replace("\r", "\n"))],
        "file_name string, received_at timestamp, content string",
    )
    rows = {(r.file_name, r.record_no): r for r in scan_actor_benchmark(files).collect()}
    assert len(rows) == 6
    bob = rows[("f1.csv", 2)]
    assert bob.actor == "Doe, Bob" and float(bob.total_gross) == 20.5 and bob.top_movie == '"Big" Day'
    cid = rows[("f0.csv", 3)]
    assert cid.total_gross is None and cid.number_of_movies is None and float(cid.average_per_movie) == 1.0


def test_reconcile_and_file_changes(spark):
    content_new = CONTENT
    content_old = "Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross\rAnn,300.00 ,3,100.00 ,A,90.00 \rEve,1.00 ,1,1.00 ,E,1.00 "
    files = spark.createDataFrame(
        [("new.csv", dt.datetime(2024, 1, 1), content_new), ("old.csv", dt.datetime(2023, 1, 1), content_old)],
        "file_name string, received_at timestamp, content string",
    )
    bench = scan_actor_benchmark(files)
    af = spark.createDataFrame(
        [("tt1", "A", "Ann", 1990, "Comedy", 1.0, 1, 150_000_000), ("tt2", "B", "Ann", 1990, "Comedy", 1.0, 1, 150_000_000),
         ("tt3", "C", "Ann", 1991, "Comedy", 1.0, 1, 10_000_000), ("tt4", "D", "Zed", 1991, "Comedy", 1.0, 1, 5)],
        AF,
    )
    rec = {r.name: r for r in benchmark.reconcile_actors(af, bench).collect()}
    assert rec["Ann"].status == "match" and rec["Ann"].pipeline_top_movie == "A"
    assert rec["Zed"].status == "only_pipeline" and rec["Cid"].status == "only_benchmark"
    ch = {r.actor: r.status for r in benchmark.benchmark_file_changes(bench).collect()}
    assert ch == {"Ann": "changed", "Eve": "removed", "Doe, Bob": "added", "Cid": "added"}
