"""More jobs against plain-Python versions of their rules on the stored tables."""

from __future__ import annotations

import csv
import io
import math
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal, InvalidOperation

from cinelake import queries as q
from cinelake.sources import tables
from tests.conftest import data_dir, normalized


def _dec(v):
    t = v.rstrip(" ").strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    try:
        return float(Decimal(t).quantize(Decimal("0.01")))
    except InvalidOperation:
        return None


def brute_benchmark(files):
    out = []
    for f in files:
        records = [r for r in re.split(r"\r\n|\r|\n", f.content)]
        for no, rec in enumerate(records):
            if no == 0 or rec == "":
                continue
            fields = next(csv.reader(io.StringIO(rec)))
            fields = [x.strip(" ") for x in fields] + [None] * 6
            n = fields[2]
            out.append(
                (
                    f.file_name,
                    no,
                    fields[0],
                    _dec(fields[1]),
                    int(n) if n is not None and re.fullmatch(r"[+-]?[0-9]+", n) else None,
                    _dec(fields[3]),
                    fields[4],
                    _dec(fields[5]),
                )
            )
    return out


def test_scan_actor_benchmark_brute_force(spark):
    for folder in ("sf0.01", "odd"):
        root = data_dir(folder)
        files = tables.box_office_files(spark, root).collect()
        got = q.scan_actor_benchmark(spark, root).select(
            "file_name", "record_no", "actor", "total_gross", "number_of_movies", "average_per_movie", "top_movie", "top_movie_gross"
        )
        assert normalized(got.collect()) == normalized(brute_benchmark(files))


def test_benchmark_file_changes_brute_force(spark):
    root = data_dir("sf0.01")
    files = sorted(tables.box_office_files(spark, root).collect(), key=lambda f: f.received_at)
    recs = brute_benchmark(files)
    new = {r[2]: r for r in recs if r[0] == files[-1].file_name}
    old = {r[2]: r for r in recs if r[0] == files[-2].file_name}
    want = []
    for a in set(new) | set(old):
        n, o = new.get(a), old.get(a)
        if o is None:
            s = "added"
        elif n is None:
            s = "removed"
        elif (n[4], n[3], n[6], n[7]) != (o[4], o[3], o[6], o[7]):
            s = "changed"
        else:
            s = "same"
        want.append((a, s, o[3] if o else None, n[3] if n else None))
    assert normalized(q.benchmark_file_changes(spark, root).collect()) == normalized(want)


def test_approximate_jobs_stay_within_their_bounds(spark):
    root = data_dir("sf0.01")
    credits = tables.credits_raw(spark, root).collect()
    exact = defaultdict(set)
    for r in credits:
        name = (r.nomeArtista or "").strip(" ")
        if not name:
            continue
        for g in (r.genero or "").split(","):
            g = g.strip()
            if g:
                exact[g].add(name)
    got = {r.genre: r.approx_artists for r in q.approx_distinct_artists_by_genre(spark, root).collect()}
    assert set(got) == set(exact)
    for g, names in exact.items():
        assert abs(got[g] - len(names)) <= 0.05 * len(names)
    cat = q.current_film_catalog(spark, root).collect()
    budgets = defaultdict(list)
    for r in cat:
        if r.orcamento is not None and r.orcamento > 0 and r.anoLancamento_tmdb is not None:
            budgets[r.anoLancamento_tmdb].append(r.orcamento)
    for r in q.approx_budget_quantiles(spark, root).collect():
        vals = sorted(budgets[r.anoLancamento_tmdb])
        assert r.films == len(vals)
        tol = max(1, 0.01 * len(vals))
        for qv, got_v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qv * len(vals))
            positions = [i + 1 for i, v in enumerate(vals) if v == got_v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_name_variants_and_quality_brute_force(spark):
    root = data_dir("odd")
    rows = tables.credits_raw(spark, root).collect()
    spell = defaultdict(set)
    count = defaultdict(int)
    for r in rows:
        if r.nomeArtista is None:
            continue
        n = unicodedata.normalize("NFC", re.sub(r"\s+", " ", r.nomeArtista.strip())).casefold()
        if n:
            spell[n].add(r.nomeArtista)
            count[n] += 1
    want = [(n, tuple(sorted(s)), count[n]) for n, s in spell.items() if len(s) > 1]
    got = [(r.normalized, tuple(r.spellings), r.rows) for r in q.artist_name_variants(spark, root).collect()]
    assert normalized(got) == normalized(want)
    report = {r.column_name: r for r in q.credits_quality_report(spark, root).collect()}
    for col in ("genero", "notaMedia", "nomeArtista", "anoLancamento"):
        vals = [getattr(r, col) for r in rows]
        nn = [v for v in vals if v is not None]
        assert report[col].nulls == len(vals) - len(nn)
        assert report[col].blanks == sum(1 for v in nn if "".join(v.split()) == "")
        assert report[col].padded == sum(1 for v in nn if v != v.strip())
        assert report[col].markers == sum(1 for v in nn if v.strip() in ("NA", "\\N"))
