"""Entry points: each function takes a SparkSession and the folder holding the
raw tables and returns the result of one job over them as a DataFrame. Most
only build the plan; the graph, model and refresh jobs run parts of it first.

The trusted-credit and artist parameters default to the dashboard's compared
artists; the underlying DataFrame functions in ``cinelake.plans`` take them
as arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.graph import ensure_checkpoint_dir
from cinelake.plans import benchmark, catalog, crawl, credits, jobs, landing, network, stats, trusted
from cinelake.sources import tables
from cinelake.sources.box_office import scan_actor_benchmark as _scan_benchmark
from cinelake.sources.responses import StoredApi


def _new_folder(spark: SparkSession, purpose: str) -> str:
    """A new path in the session's checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


# ---- landing and trusted ---------------------------------------------------

def landed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return landing.landed_line_quarantine(tables.landed_movie_lines(spark, root))


def landing_duplication_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_duplication_report(tables.landed_movie_lines(spark, root))


def dedupe_landed_films(spark: SparkSession, root: str) -> DataFrame:
    return landing.dedupe_landed_films(tables.landed_movie_lines(spark, root))


def trusted_snapshots_backfill(spark: SparkSession, root: str) -> DataFrame:
    return trusted.trusted_snapshots_backfill(tables.landed_movie_lines(spark, root))


def trusted_movies(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The trusted snapshot of ``day``; by default the latest landing day."""
    lines = tables.landed_movie_lines(spark, root)
    if day is None:
        return trusted.latest_day_trusted(lines)
    return trusted.trusted_movies(lines, day)


def trusted_filter_losses(spark: SparkSession, root: str) -> DataFrame:
    return trusted.filter_losses(tables.landed_movie_lines(spark, root))


def trusted_credits(spark: SparkSession, root: str) -> DataFrame:
    return trusted.trusted_credits(tables.credits_raw(spark, root))


def trusted_credits_all_artists(spark: SparkSession, root: str) -> DataFrame:
    return trusted.trusted_credits_all_artists(tables.credits_raw(spark, root))


def money_overflow_audit(spark: SparkSession, root: str) -> DataFrame:
    return trusted.money_overflow_audit(trusted_snapshots_backfill(spark, root))


# ---- catalogue ----------------------------------------------------------------

def current_film_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.current_film_catalog(trusted_snapshots_backfill(spark, root))


def film_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return catalog.film_history_scd2(trusted_snapshots_backfill(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return catalog.snapshot_diff(trusted_snapshots_backfill(spark, root))


def popularity_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.popularity_changes(trusted_snapshots_backfill(spark, root))


def film_revenue_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.revenue_rank_changes(trusted_snapshots_backfill(spark, root))


# ---- star schema ----------------------------------------------------------------


# ---- charts ----------------------------------------------------------------


# ---- box office ----------------------------------------------------------------

def scan_actor_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return _scan_benchmark(tables.box_office_files(spark, root))


def benchmark_file_changes(spark: SparkSession, root: str) -> DataFrame:
    return benchmark.benchmark_file_changes(scan_actor_benchmark(spark, root))


# ---- crawler responses ----------------------------------------------------


# ---- credits ----------------------------------------------------------------

def credits_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    return credits.credits_repeated_rows(tables.credits_raw(spark, root))


def genre_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    return credits.genre_year_matrix(tables.credits_raw(spark, root))


def artist_career_span(spark: SparkSession, root: str) -> DataFrame:
    return credits.artist_career_span(tables.credits_raw(spark, root))


def artist_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    return credits.artist_genre_mix(tables.credits_raw(spark, root))


def artist_known_for(spark: SparkSession, root: str) -> DataFrame:
    return credits.artist_known_for(tables.credits_raw(spark, root), current_film_catalog(spark, root))


def artist_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return credits.artist_leaderboard(tables.credits_raw(spark, root), current_film_catalog(spark, root))


def catalog_credit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return credits.catalog_credit_coverage(tables.credits_raw(spark, root), current_film_catalog(spark, root))


def rating_agreement(spark: SparkSession, root: str) -> DataFrame:
    return credits.rating_agreement(tables.credits_raw(spark, root), current_film_catalog(spark, root))


def year_agreement(spark: SparkSession, root: str) -> DataFrame:
    return credits.year_agreement(tables.credits_raw(spark, root), current_film_catalog(spark, root))


def credits_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return credits.credits_quality_report(tables.credits_raw(spark, root))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return credits.artist_name_variants(tables.credits_raw(spark, root))


def approx_distinct_artists_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return credits.approx_distinct_artists_by_genre(tables.credits_raw(spark, root))


# ---- artist graph ----------------------------------------------------------------

def co_star_pairs(spark: SparkSession, root: str) -> DataFrame:
    return network.co_star_pairs(tables.credits_raw(spark, root))


def artist_collaboration_strength(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_strength(tables.credits_raw(spark, root))


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return network.collaboration_components(tables.credits_raw(spark, root))


def separation_degrees(spark: SparkSession, root: str) -> DataFrame:
    return network.separation_degrees(tables.credits_raw(spark, root))


def artist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return network.artist_pagerank(tables.credits_raw(spark, root))


# ---- catalogue statistics -------------------------------------------------------

def top_films_per_year(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_films_per_year(current_film_catalog(spark, root))


def roi_by_year(spark: SparkSession, root: str) -> DataFrame:
    return stats.roi_by_year(current_film_catalog(spark, root))


def budget_revenue_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.budget_revenue_correlation(current_film_catalog(spark, root))


def approx_budget_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_budget_quantiles(current_film_catalog(spark, root))


def revenue_model(spark: SparkSession, root: str) -> DataFrame:
    return stats.revenue_model(current_film_catalog(spark, root))


# ---- whole-lake refresh --------------------------------------------------------

def daily_refresh(spark: SparkSession, root: str, day: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Refresh the lake in ``lake_root`` for landing day ``day`` (default: the latest) and
    return the revenue-versus-budget chart it leaves. Without a lake, a new one is
    built in the session's checkpoint folder."""
    lines = tables.landed_movie_lines(spark, root)
    lake_root = lake_root or _new_folder(spark, "lake")
    return jobs.run_daily_refresh(lines, tables.credits_raw(spark, root), lake_root, day or jobs.landing_days(lines)[-1])


def crawl_to_trusted(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Run the chain from crawl to trusted snapshot on the stored responses, into ``lake_root`` or a new
    folder, as the crawl of 15 August 2024 that landed a day later. For the live API, see ``cinelake.plans.crawl``."""
    stored = StoredApi(tables.listing_pages(spark, root), tables.detail_responses(spark, root))
    return crawl.crawl_to_trusted(stored, lake_root or _new_folder(spark, "crawl"), "2024-08-16", "2024-08-15")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return landing.quarantine_summary(tables.landed_movie_lines(spark, root))
