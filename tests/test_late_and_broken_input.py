"""Input that arrives late or broken; all of it is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelake.functions.json import parsed_once
from cinelake.operators.graph import connected_components
from cinelake.plans import jobs
from cinelake.sources.box_office import scan_actor_benchmark


def test_text_after_a_json_object_makes_a_line_unreadable(spark):
    good = ['{"id": 1}', ' {"id": 1} ', '{"id": [1, {"a": "},"}]}']
    bad = ['{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1},', '{"id": 1}}', '{"id": 1},0', '{"id": 1', ""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, line string")
    got = [r.ok for r in parsed_once(df).selectExpr("i", "v is not null ok").orderBy("i").collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_short_and_long_box_office_records(spark):
    text = "\r".join(["Actor,Total Gross", ",1.5 ,2,3.0 ,T,4.0 ", "Only Name", '"' + "x" * 50_000 + ', Y",7 '])
    files = spark.createDataFrame([("f", dt.datetime(2024, 1, 1), text)], "file_name string, received_at timestamp, content string")
    a, b, c = scan_actor_benchmark(files).orderBy("record_no").collect()
    assert (a.actor, float(a.total_gross), a.number_of_movies, a.top_movie) == ("", 1.5, 2, "T")
    assert (b.actor, b.total_gross, b.top_movie_gross) == ("Only Name", None, None)
    assert (len(c.actor), float(c.total_gross)) == (50_003, 7.0)


def test_unfinished_components_raise(spark):
    chain = spark.createDataFrame([(i, g) for i in range(12) for g in (i, i + 1)], "node int, group int")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_iter=2)


def test_a_late_day_reaches_the_current_table(spark, scratch_dir):
    from cinelake.plans import trusted
    from cinelake.sources import tables
    from tests.conftest import data_dir

    lines = tables.landed_movie_lines(spark, data_dir("sf0.001"))
    days = jobs.landing_days(lines)
    snapshots = trusted.trusted_snapshots_backfill(lines).cache()

    def land(some: list[str]) -> None:
        rows = snapshots.where(snapshots.dt.cast("string").isin(some))
        rows.write.partitionBy("dt").mode("append").parquet(f"{scratch_dir}/snapshots")

    land(days[1:])
    jobs.run_current_catalog(spark, f"{scratch_dir}/snapshots", f"{scratch_dir}/late")
    land(days[:1])
    late = jobs.run_current_catalog(spark, f"{scratch_dir}/snapshots", f"{scratch_dir}/late")
    fresh = jobs.run_current_catalog(spark, f"{scratch_dir}/snapshots", f"{scratch_dir}/fresh")
    assert sorted(map(repr, late.collect())) == sorted(map(repr, fresh.collect()))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_history_takes_late_days_and_survives_a_stop(spark, scratch_dir):
    rows = [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 2), ("2024-01-04", 3)]
    made = [(d, "tt1", "A", v, v, float(v), dt.date.fromisoformat(d)) for d, v in rows]
    schema = "dt string, imdb_id string, titulo string, orcamento bigint, receita bigint, popularidade double, data_coleta_tmdb date"

    def land(*days: int, root: str = "snapshots") -> None:
        df = spark.createDataFrame([made[i] for i in days], schema)
        df.write.partitionBy("dt", "data_coleta_tmdb").mode("append").parquet(f"{scratch_dir}/{root}")

    def history(name: str):
        return jobs.run_film_history(spark, f"{scratch_dir}/snapshots", f"{scratch_dir}/{name}")

    land(1)
    history("kept")
    land(2)
    history("kept")
    # A merge that was stopped before it was recorded left closed intervals behind.
    spark.range(3).write.parquet(f"{scratch_dir}/kept/merges/m=000002/closed")
    land(3)
    assert _rows(history("kept")) == _rows(history("fresh-1"))
    land(0)
    late = history("kept")
    assert late.count() == 3 and _rows(late) == _rows(history("fresh-2"))
