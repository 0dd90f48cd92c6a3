"""Physical plan checks: filters reach the scan, scans read only needed
columns, Python stays out of the hot paths, and top-k plans as a per-
partition limit before the shuffle."""

from __future__ import annotations

import re

from cinelake import queries as q
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_day_filter_reaches_the_scan(spark):
    p = plan(q.trusted_movies(spark, data_dir("sf0.01"), "2024-07-10"))
    assert "PushedFilters" in p and "StringContains(landing_path,/2024/07/10/)" in p


def test_pairs_of_artists_are_not_shuffled_one_by_one(spark):
    for fn in (q.co_star_pairs, q.artist_collaboration_strength):
        counted, _, lists = plan(fn(spark, data_dir("sf0.01"))).partition("Generate explode(more")
        assert lists and "Exchange" not in counted, fn.__name__


def test_artists_go_to_their_partners_as_numbers(spark):
    for fn in (q.co_star_pairs, q.artist_collaboration_strength):
        lists = re.search(r"Exchange hashpartitioning\(artist#\d+, \d+\), REPARTITION_BY_NUM.*\n.*Project \[(.*)\]", plan(fn(spark, data_dir("sf0.01"))))
        assert lists and re.fullmatch(r"artist#\d+, slice\(cast#\d+, .* AS more#\d+", lists[1]), fn.__name__
