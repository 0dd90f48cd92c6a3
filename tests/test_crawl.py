"""The crawl chain: stored responses against plain Python, and the requests a live crawl makes."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest

from cinelake import queries as q
from cinelake.plans import crawl
from cinelake.sources import tables
from cinelake.sources.responses import LiveApi
from tests.conftest import data_dir


def plainly(pages, details):
    """Ids and figures of the films that the chain should keep, walked request by request."""
    stored = {}
    for r in sorted((r for r in pages if r.status == 200), key=lambda r: (r.fetched_at, r.request_id)):
        stored[r.Ano, r.Genre_ID, r.page] = r.body
    found = {}
    for r in sorted((r for r in details if r.status == 200), key=lambda r: (r.fetched_at, r.request_id)):
        found[r.id] = r.body
    films = {}
    for year in range(1985, 2002):
        for page in range(1, 11):
            if (year, 35, page) not in stored:
                break
            body = json.loads(stored[year, 35, page] or "{}")
            for film in body.get("results") or []:
                if film.get("id") is not None:
                    films.setdefault(film["id"], (year, film))
            if body.get("total_pages") is not None and body["total_pages"] <= page:
                break
    kept = []
    for i, (year, film) in films.items():
        d = json.loads(found.get(i) or "{}")
        money = [int(d.get(k) or 0) for k in ("budget", "revenue", "runtime")]
        if money[0] > 0 and money[1] > 0 and money[2] >= 80 and (film.get("vote_count") or 0) >= 30 and d.get("imdb_id") is not None:
            kept.append((i, year, film.get("title"), film.get("popularity"), *money, d["imdb_id"]))
    return sorted(kept)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_responses_give_the_snapshot(spark, scratch_dir, name):
    root = data_dir(name)
    want = plainly(tables.listing_pages(spark, root).collect(), tables.detail_responses(spark, root).collect())
    for _ in range(2):  # a rerun into the same lake changes nothing
        found = q.crawl_to_trusted(spark, root, scratch_dir)
        rows = [(r.id_tmdb, r.anoLancamento_tmdb, r.titulo, r.popularidade, r.orcamento, r.receita, r.duracao, r.imdb_id) for r in found.collect()]
        assert sorted(rows) == want and len(want) > 0
    assert {str(r.data_coleta_tmdb) for r in found.collect()} == {"2024-08-15"}
    landed = glob.glob(os.path.join(scratch_dir, "raw/movies/json/2024/08/16/*/*.json"))
    assert landed and all(sum(1 for _ in open(f, encoding="utf-8")) <= 100 for f in landed)


def test_no_request_is_made_twice(spark, scratch_dir):
    """Canned responses about made-up films; requests are noted in a file, since they are made in other processes."""
    notes, broken = os.path.join(scratch_dir, "requests"), os.path.join(scratch_dir, "broken")

    def fetch(kind, params):
        with open(notes, "a") as f:
            f.write(json.dumps([kind, params]) + "\n")
        if kind == "listing":
            film = {"id": params["year"] * 100 + params["page"], "title": 'a "b"\n c', "popularity": 1.5, "vote_count": 99, "vote_average": 5.0}
            return 200, json.dumps({"total_pages": 3, "results": [film]})
        if os.path.exists(broken):
            raise RuntimeError("the crawl stops here")
        return 200, json.dumps({"budget": 10, "revenue": 20, "runtime": 90, "imdb_id": f"tt{params['id']}"})

    source = LiveApi(spark, fetch, retries=0, tasks=2)
    args = (source, os.path.join(scratch_dir, "lake"), "2024-08-16", "2024-08-15", 1, (1985, 1986))
    open(broken, "w").close()
    with pytest.raises(Exception, match="the crawl stops here"):
        crawl.crawl_to_trusted(*args)
    os.rename(broken, broken + " no more")
    found = crawl.crawl_to_trusted(*args)
    assert found.count() == 6 and {r.titulo for r in found.collect()} == {'a "b"\n c'}
    with open(notes) as f:
        asked = Counter(line for line in f if '"listing"' in line)
    assert len(asked) == 6 and set(asked.values()) == {1}
    with open(notes) as f:
        before = f.read()
    assert crawl.crawl_to_trusted(*args).count() == 6
    with open(notes) as f:
        assert f.read() == before
