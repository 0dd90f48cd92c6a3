"""Star schema fan-out and IDs, the current film table and snapshot history."""

from __future__ import annotations

import datetime as dt

from cinelake.plans import catalog

D1, D2, D3 = dt.date(2024, 8, 16), dt.date(2024, 8, 29), dt.date(2024, 9, 5)
SNAP = "imdb_id string, titulo string, orcamento bigint, receita bigint, popularidade double, dt date"


def snaps(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def test_current_catalog_latest_non_null(spark):
    cols = "imdb_id string, id_tmdb bigint, titulo string, anoLancamento_tmdb bigint, id_genero bigint, adulto boolean, orcamento bigint, receita bigint, popularidade double, duracao int, votacao_media double, contagem_de_voto int, dt date"
    rows = [
        ("tt1", 1, "Old", 1990, 35, None, 10, 20, 1.0, 90, 6.0, 40, D1),
        ("tt1", 1, "New", 1990, 35, True, None, 25, 2.0, 90, 6.0, 40, D2),
        ("tt1", 1, "Newer", 1990, 35, False, None, 21, 2.0, 90, 6.0, 40, D2),
        ("", 9, "X", 1991, 18, None, None, None, None, None, None, None, D1),
    ]
    df = spark.createDataFrame(rows, cols)
    cur = {r.imdb_id: r for r in catalog.current_film_catalog(df).collect()}
    t = cur["tt1"]
    assert (t.titulo, t.adulto, t.orcamento, t.receita, t.popularidade, t.first_dt, t.last_dt) == ("Newer", True, 10, 25, 2.0, D1, D2)
    assert cur[""].orcamento is None
    state = None
    for d in (D1, D2, D2):
        state = catalog.upsert_catalog(state, df.where(df.dt == d))
    assert sorted(map(tuple, catalog.catalog_from_state(state).collect())) == sorted(map(tuple, catalog.current_film_catalog(df).collect()))


def test_history_diff_and_changes(spark):
    rows = [
        ("tt1", "A", 1, 2, 3.0, D1),
        ("tt1", "A", 1, 2, 3.0, D2),
        ("tt1", "A", 1, 2, 4.0, D3),
        ("tt2", "B", None, 2, 0.0, D1),
        ("tt2", "B", 5, 2, 1.0, D3),
        ("tt3", "C", 1, 1, 1.0, D2),
    ]
    s = snaps(spark, rows)
    h = sorted((r.imdb_id, r.valid_from, r.valid_to, r.is_current) for r in catalog.film_history_scd2(s).collect())
    assert h == [
        ("tt1", D1, D3, False),
        ("tt1", D3, None, True),
        ("tt2", D1, D3, False),
        ("tt2", D3, None, True),
        ("tt3", D2, None, True),
    ]
    diff = {r.imdb_id: r.change for r in catalog.snapshot_diff(s).collect()}
    assert diff == {"tt1": "changed", "tt2": "added", "tt3": "removed"}
    diff12 = {r.imdb_id: r.change for r in catalog.snapshot_diff(s, D1, D2).collect()}
    assert diff12 == {"tt1": "same", "tt2": "removed", "tt3": "added"}
    ch = {(r.imdb_id, r.dt): r for r in catalog.popularity_changes(s).collect()}
    assert ch[("tt2", D3)].prev_dt == D1 and ch[("tt2", D3)].change == 1.0 and ch[("tt2", D3)].pct is None
    assert abs(ch[("tt1", D3)].pct - 100 / 3) < 1e-9
