"""Artist graph jobs against brute-force versions, and credits analytics edges."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np

from cinelake.plans import credits, network

COLS = "id string, tituloPrincipal string, genero string, numeroVotos string, anoLancamento string, notaMedia string, tempoMinutos string, nomeArtista string, personagem string, profissao string, anoNascimento string, titulosMaisConhecidos string"


def credit(film, name, genero="Comedy", year="1990", nota="6.0", known=None, title="T"):
    return (film, title, genero, "10", year, nota, "90", name, None, "actor", "1970", known)


def random_credits(seed=7, films=40, artists=30):
    rnd = random.Random(seed)
    rows = []
    for f in range(films):
        cast = rnd.sample(range(artists), rnd.randint(1, 5))
        for a in cast:
            name = f"Artist {a:02d}"
            if a % 7 == 0:
                name = f" {name} "  # padded copy of the same artist
            rows.append(credit(f"tt{f:07d}", name))
        if f % 9 == 0:
            rows.append(credit(f"tt{f:07d}", None))
            rows.append(credit(f"tt{f:07d}", "   "))
    rows.append(credit("tt9999999", "Loner"))
    return rows


def brute_graph(rows):
    films = defaultdict(set)
    for r in rows:
        name = r[7].strip(" ") if r[7] is not None else None
        if name:
            films[r[0].strip(" ")].add(name)
    nodes = set().union(*films.values())
    adj = {n: set() for n in nodes}
    for cast in films.values():
        for a in cast:
            adj[a] |= cast - {a}
    return films, adj


def test_co_star_pairs_brute_force(spark):
    rows = random_credits()
    films, _ = brute_graph(rows)
    counts = defaultdict(int)
    for cast in films.values():
        for a in cast:
            for b in cast:
                if a < b:
                    counts[(a, b)] += 1
    want = sorted((a, b, n) for (a, b), n in counts.items() if n >= 2)
    got = sorted(tuple(r) for r in network.co_star_pairs(spark.createDataFrame(rows, COLS), m=2).collect())
    assert got == want


def test_components_and_separation_brute_force(spark):
    rows = random_credits(seed=3, films=25, artists=40)
    _, adj = brute_graph(rows)
    df = spark.createDataFrame(rows, COLS)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            for n in adj[todo.popleft()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        label = min(seen)
        for n in seen:
            comp[n] = (label, len(seen))
    got = {r.nomeArtista: (r.component, r.size) for r in network.collaboration_components(df).collect()}
    assert got == comp
    src = "Artist 01"
    hops, todo = {src: 0}, deque([src])
    while todo:
        n = todo.popleft()
        for m in adj[n]:
            if m not in hops:
                hops[m] = hops[n] + 1
                todo.append(m)
    got_h = {r.nomeArtista: r.hops for r in network.separation_degrees(df, src).collect()}
    assert got_h == hops
    assert network.separation_degrees(df, "Nobody").count() == 0


def test_pagerank_matches_linear_solution(spark):
    rows = random_credits(seed=5, films=30, artists=25)
    _, adj = brute_graph(rows)
    names = sorted(adj)
    ix = {n: i for i, n in enumerate(names)}
    n = len(names)
    deg = np.array([len(adj[a]) for a in names], dtype=float)
    m = np.zeros((n, n))
    for a in names:
        for b in adj[a]:
            m[ix[b], ix[a]] = 1.0 / deg[ix[a]]
    dangling = (deg == 0).astype(float)
    # rank = 0.15/N + 0.85 * (M rank + (dangling . rank) / N)
    a_mat = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    want = np.linalg.solve(a_mat, np.full(n, 0.15 / n))
    got = {r.nomeArtista: (r.degree, r.rank) for r in network.artist_pagerank(spark.createDataFrame(rows, COLS)).collect()}
    assert set(got) == set(names)
    for a in names:
        d, r = got[a]
        assert d == deg[ix[a]]
        assert abs(r - want[ix[a]]) <= 1e-4 * want[ix[a]]
    assert abs(sum(r for _, r in got.values()) - 1.0) < 1e-6


def test_career_span_and_genre_mix(spark):
    rows = [
        credit("tt1", "Ann", year="1990", genero="Comedy,Drama"),
        credit("tt2", "Ann", year="1994", genero=None),
        credit("tt2", "Bob", year="1994", genero=" Romance "),
        credit("tt3", "Ann", year="NA"),
        credit("tt4", "Ann", year="1991"),
        credit("tt5", "Cid", year="\\N"),
    ]
    df = spark.createDataFrame(rows, COLS)
    span = {r.nomeArtista: r for r in credits.artist_career_span(df).collect()}
    a = span["Ann"]
    assert (a.films, a.first_year, a.last_year, a.active_years, a.longest_gap) == (4, 1990, 1994, 3, 2)
    c = span["Cid"]
    assert (c.films, c.first_year, c.active_years, c.longest_gap) == (1, None, 0, None)
    mix = {(r.nomeArtista, r.genre): (r.films, r.share) for r in credits.artist_genre_mix(df).collect()}
    assert mix[("Ann", "Romance")] == (1, 0.25)
    assert mix[("Ann", "Comedy")] == (3, 0.75)
    assert mix[("Bob", "Romance")] == (1, 1.0)


def test_quality_report_and_name_variants(spark):
    rows = [
        credit("tt1", "Ana Lee", nota="NA"),
        credit("tt1", " ana  lee", nota=" 6,5"),
        credit("tt1", "An\u00e1 Lee", nota="\t"),
        credit("tt1", "Ana\u0301 Lee", nota=None),
        credit("tt2", "Bo", nota="7"),
    ]
    df = spark.createDataFrame(rows, COLS)
    rep = {r.column_name: r for r in credits.credits_quality_report(df).collect()}
    n = rep["notaMedia"]
    assert (n.rows, n.nulls, n.blanks, n.padded, n.markers, n.numeric_bad) == (5, 1, 1, 2, 1, 1)
    assert rep["nomeArtista"].padded == 1 and rep["id"].numeric_bad is None
    v = {r.normalized: (tuple(r.spellings), r.rows) for r in credits.artist_name_variants(df).collect()}
    assert v["ana lee"] == ((" ana  lee", "Ana Lee"), 2)
    assert v["an\u00e1 lee"] == (("Ana\u0301 Lee", "An\u00e1 Lee"), 2)


def test_checkpoint_folder_comes_from_the_session(spark):
    from cinelake.operators.graph import ensure_checkpoint_dir

    assert ensure_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_casts_in_several_parts_lose_no_pair(spark, monkeypatch):
    rows = [credit(f"tt{i % 3}", f"Artist {i % 11}") for i in range(66)]
    usual = sorted(map(tuple, network.co_star_pairs(spark.createDataFrame(rows, COLS), m=2).collect()))
    monkeypatch.setattr(network, "CAST", 2)
    assert len(usual) == 55
    assert sorted(map(tuple, network.co_star_pairs(spark.createDataFrame(rows, COLS), m=2).collect())) == usual


def test_odd_credits_count_the_same_in_partnerships(spark, monkeypatch):
    """Missing ids are no common film, though they count as one film of each artist; repeated rows change nothing."""
    rows = [credit(f"tt{i}", name) for i in range(7) for name in ("Ana", " Ana", "Bo", "Bo ")[: 4 - i % 2]]
    rows += [credit(None, name) for name in ("Ana", "Bo", "Cy", "Di")] + [credit("tt0", "Cy"), credit("tt0", "Di"), credit("tt9", None), credit("tt9", " ")]
    rows += [credit("", name) for name in ("Cy", "Di", "Di")]
    want = [("Ana", "Bo", 7, 8, 8, 7 / 8), ("Cy", "Di", 2, 3, 3, 2 / 3)]
    for cast in (network.CAST, 1):
        monkeypatch.setattr(network, "CAST", cast)
        got = network.collaboration_strength(spark.createDataFrame(rows + rows, COLS)).collect()
        assert [(*r[:5], round(r[5], 9)) for r in sorted(got)] == [(*w[:5], round(w[5], 9)) for w in want]
    assert network.collaboration_strength(spark.createDataFrame([], COLS)).count() == 0


def test_artists_are_numbered_apart_and_those_with_most_films_first(spark, monkeypatch):
    monkeypatch.setattr(network, "GROUPS", 3)
    films = [(f"tt{i}", f"Artist {a}") for a in range(40) for i in range(a + 1)]
    rows = network._numbered(spark.createDataFrame(films, "id string, nomeArtista string"), 5).collect()
    assert len({r["artist"] for r in rows}) == len(rows) == 36
    for group in range(3):
        films = [r["films"] for r in sorted(rows, key=lambda r: r["artist"]) if r["artist"] % 3 == group]
        assert films == sorted(films, reverse=True)


def test_odd_credits_count_the_same_in_pairs(spark):
    """Missing ids are no common film; padded names, repeated rows and several characters in one film change nothing."""
    rows = [credit(f"tt{i}", name) for i in range(3) for name in ("Bo", " Bo", "ana", "Ána")] + [credit(None, name) for name in ("Bo", "ana", "Cy")]
    rows += [credit(" ", name) for name in ("Bo", "Cy")] + [credit("", "Cy"), credit("tt1", "Cy"), credit("tt2", None), credit("tt2", "")]
    df = spark.createDataFrame(rows + rows, COLS)
    assert sorted(map(tuple, network.co_star_pairs(df, m=2).collect())) == [("Bo", "Cy", 2), ("Bo", "ana", 3), ("Bo", "Ána", 3), ("ana", "Ána", 3)]
    assert sorted(map(tuple, network.co_star_pairs(df, m=3).collect())) == [("Bo", "ana", 3), ("Bo", "Ána", 3), ("ana", "Ána", 3)]
