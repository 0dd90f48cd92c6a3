"""Raw landed lines: quarantine reasons, typing, filters and the trusted snapshot."""

from __future__ import annotations

import datetime as dt
import json

from cinelake.plans import landing, trusted

PATH = "raw/movies/json/2024/08/16/run-7/parte_{k}.json"
T0 = dt.datetime(2024, 8, 16, 12, 0)


def line(**over):
    rec = {
        "Ano": 1990,
        "Genre_ID": 35,
        "id": 1,
        "title": "A Film",
        "release_date": "1990-01-01",
        "popularity": 1.5,
        "vote_average": 6.0,
        "vote_count": 30,
        "adult": False,
        "budget": 10,
        "imdb_id": "tt0000001",
        "runtime": 80,
        "revenue": 20,
    }
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not Ellipsis})


def lines_df(spark, texts, k=0):
    rows = [(PATH.format(k=k), i + 1, t, T0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "landing_path string, line_no int, line string, landed_at timestamp")


def test_quarantine_reasons(spark):
    # Made-up lines for the test, some deliberately corrupted.
    texts = [
        line(),
        line()[:-5],  # truncated
        "[1, 2]",
        line(budget="12"),  # a number written as text
        line(adult="yes"),
        line(title=5),
        line(revenue=None, imdb_id=None),  # JSON null is allowed
        line(extra={"x": 1}),  # keys beyond the record are ignored
    ]
    q = landing.landed_line_quarantine(lines_df(spark, texts)).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in q] == [(2, "not_json"), (3, "not_json"), (4, "bad_type"), (5, "bad_type"), (6, "bad_type")]
    assert all(r.landing_date == dt.date(2024, 8, 16) for r in q)


def test_trusted_filters_and_types(spark):
    texts = [
        line(id=1),
        line(id=2, budget=None),
        line(id=3, budget=-1),
        line(id=4, budget=0),
        line(id=5, vote_count=29),
        line(id=6, runtime=79.9),
        line(id=7, runtime=80.0, budget=90.0),
        line(id=8, imdb_id=None),
        line(id=9, imdb_id=""),
        line(id=10, revenue=2_200_000_000),
        line(id=11, imdb_id=...),
        line(id=1),  # a repeated line stays
    ]
    rows = trusted.trusted_movies(lines_df(spark, texts), "2024-08-16").collect()
    ids = sorted(r.id_tmdb for r in rows)
    assert ids == [1, 1, 7, 9, 10]
    by_id = {r.id_tmdb: r for r in rows}
    assert by_id[7].duracao == 80 and by_id[7].orcamento == 90
    assert by_id[10].receita == 2_200_000_000
    assert by_id[9].imdb_id == ""
    assert by_id[1].data_coleta_tmdb == dt.date(2024, 8, 16)


def test_trusted_other_day_gives_nothing(spark):
    assert trusted.trusted_movies(lines_df(spark, [line()]), "2024-08-17").count() == 0


def test_collection_date_parameter(spark):
    r = trusted.trusted_movies(lines_df(spark, [line()]), "2024-08-16", "2024-08-15").first()
    assert r.data_coleta_tmdb == dt.date(2024, 8, 15)


def test_landing_duplication_report_flags_cumulative_runs(spark):
    a, b, c = line(id=1), line(id=2), line(id=3)
    rows = []
    for k, texts in enumerate([[a], [a, b], [a, b, c]]):
        rows += [(PATH.format(k=k), i + 1, t, T0) for i, t in enumerate(texts)]
    # A second run whose files do not repeat each other.
    other = "raw/movies/json/2024/08/16/run-8/parte_{k}.json"
    rows += [(other.format(k=0), 1, a, T0), (other.format(k=1), 1, b, T0)]
    df = spark.createDataFrame(rows, "landing_path string, line_no int, line string, landed_at timestamp")
    rep = {r.run: r for r in landing.landing_duplication_report(df).collect()}
    r7 = rep["run-7"]
    assert (r7.files, r7.lines, r7.distinct_lines, r7.films, r7.repeated_lines, r7.cumulative) == (3, 6, 3, 3, 3, True)
    assert rep["run-8"].cumulative is False
    dedup = landing.dedupe_landed_films(df).where("run = 'run-7'").orderBy("id").collect()
    assert [(r.id, r.landing_path.endswith("parte_0.json") or r.id > 1) for r in dedup] == [(1, True), (2, True), (3, True)]
    assert [r.line_no for r in dedup] == [1, 2, 3]


def test_trusted_credits_rules(spark):
    cols = "id string, tituloPrincipal string, genero string, numeroVotos string, anoLancamento string, notaMedia string, tempoMinutos string, nomeArtista string, personagem string, profissao string, anoNascimento string, titulosMaisConhecidos string"

    def rec(genero, nota, name):
        return ("tt1", "T", genero, "10", "1990", nota, "90", name, None, "actor", "1970", "tt2")

    rows = [
        rec("Action,Comedy", "6.5", "Marlo Quenby"),
        rec("comedy", "6.5", "Marlo Quenby"),
        rec(None, "6.5", "Marlo Quenby"),
        rec("Comedy", "0.5", " Marlo Quenby "),
        rec("Comedy", "0.0", "Marlo Quenby"),
        rec("Comedy", "NA", "Marlo Quenby"),
        rec("Comedy", "", "Marlo Quenby"),
        rec("Comedy", "6,5", "Marlo Quenby"),
        rec("Comedy", "6.5", "\tMarlo Quenby"),
        rec("Comedy", "6.5", "MARLO QUENBY"),
        rec("Comedy", "6.5", "Tavisa Varnholt"),
        rec("Comedy", "6.5", "Tavisa Varnholt"),
    ]
    out = trusted.trusted_credits(spark.createDataFrame(rows, cols)).collect()
    got = sorted((r.genero, r.notaMedia, r.nomeArtista) for r in out)
    assert got == sorted(
        [
            ("Action,Comedy", "6.5", "Marlo Quenby"),
            ("Comedy", "0.5", "Marlo Quenby"),
            ("Comedy", "6.5", "Tavisa Varnholt"),
            ("Comedy", "6.5", "Tavisa Varnholt"),
        ]
    )


def test_money_overflow_wraps_like_32_bits(spark):
    rows = [("tt1", dt.date(2024, 8, 16), "B", 10, 2_200_000_000), ("tt1", dt.date(2024, 8, 16), "A", 10, 2_200_000_000), ("tt2", dt.date(2024, 8, 16), "C", 10, 5)]
    df = spark.createDataFrame(rows, "imdb_id string, dt date, titulo string, orcamento bigint, receita bigint")
    out = trusted.money_overflow_audit(df).collect()
    assert len(out) == 1
    assert out[0].titulo == "B" and out[0].receita_32 == 2_200_000_000 - 4_294_967_296


def test_quarantine_summary_counts_reasons(spark):
    texts = [line(), line()[:-3], "[]", line(title=1), line()]
    rows = {(r.reason): r for r in landing.quarantine_summary(lines_df(spark, texts)).collect()}
    assert rows["not_json"].lines == 2 and rows["bad_type"].lines == 1
    assert rows["not_json"].share == 2 / 5 and rows["bad_type"].runs == 1


def test_plain_numbers_reject_line_breaks(spark):
    from cinelake.functions.text import decimal_text, integer_text

    df = spark.createDataFrame([("12",), ("12\n",), ("1.5",), ("1.5\n",), (" 3",)], "t string")
    got = [(r.i, r.d) for r in df.select(integer_text("t").alias("i"), decimal_text("t").alias("d")).collect()]
    assert got == [(12, 12.0), (None, None), (None, 1.5), (None, None), (None, None)]
