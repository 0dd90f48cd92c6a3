"""Jobs cross-checked against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import pytest

from cinelake import queries as q
from cinelake.plans import catalog, credits, landing, network, stats, trusted
from tests.conftest import data_dir, duckdb_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collaboration_strength_matches_sql(spark, folder):
    from tests.conftest import assert_rows_close

    root = data_dir(folder)
    assert_rows_close(q.artist_collaboration_strength(spark, root).collect(), duckdb_rows(root, network.COLLABORATION_STRENGTH_SQL))


CURRENT_SQL = catalog.current_film_catalog_sql(trusted.TRUSTED_SNAPSHOTS_BACKFILL_SQL)


EXTRA_SQL = {
    **stats.stats_sql(CURRENT_SQL),
    **catalog.history_sql(trusted.TRUSTED_SNAPSHOTS_BACKFILL_SQL),
    **credits.catalog_credits_sql(CURRENT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXTRA_SQL))
def test_catalogue_jobs_match_sql(spark, name, folder):
    from tests.conftest import assert_rows_close

    root = data_dir(folder)
    got = getattr(q, name)(spark, root).collect()
    assert_rows_close(got, duckdb_rows(root, EXTRA_SQL[name]))


MORE_SQL = {
    "landing_duplication_report": landing.LANDING_DUPLICATION_REPORT_SQL,
    "dedupe_landed_films": landing.DEDUPE_LANDED_FILMS_SQL,
    "trusted_filter_losses": trusted.FILTER_LOSSES_SQL,
    "trusted_movies": trusted.TRUSTED_MOVIES_LATEST_SQL,
    "trusted_credits_all_artists": trusted.TRUSTED_CREDITS_ALL_ARTISTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE_SQL))
def test_more_jobs_match_sql(spark, name, folder):
    from tests.conftest import assert_rows_close

    root = data_dir(folder)
    got = getattr(q, name)(spark, root).collect()
    assert_rows_close(got, duckdb_rows(root, MORE_SQL[name]))
