"""Trusted layer: typed, renamed and quality-filtered films and credits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import decimal_text, integer_text, trim_spaces
from cinelake.plans.landing import LANDED_LINES_SQL, WELL_TYPED_SQL, parse_landed_lines, path_landing_date, readable_films

# Raw film field -> trusted column name.
TRUSTED_NAMES = {
    "Ano": "anoLancamento_tmdb",
    "Genre_ID": "id_genero",
    "id": "id_tmdb",
    "title": "titulo",
    "popularity": "popularidade",
    "vote_average": "votacao_media",
    "vote_count": "contagem_de_voto",
    "adult": "adulto",
    "budget": "orcamento",
    "runtime": "duracao",
    "revenue": "receita",
}

# Column order of a trusted snapshot.
TRUSTED_COLUMNS = (
    "anoLancamento_tmdb",
    "id_genero",
    "adulto",
    "orcamento",
    "id_tmdb",
    "popularidade",
    "receita",
    "duracao",
    "titulo",
    "votacao_media",
    "contagem_de_voto",
    "imdb_id",
    "data_coleta_tmdb",
)

# Quality floors of the trusted films: money must be positive, and a film
# needs at least 30 votes and 80 minutes.
MIN_VOTES = 30
MIN_RUNTIME = 80

# The two artists the dashboard compares, and the genre word it keeps.
COMPARED_ARTISTS = ("Marlo Quenby", "Tavisa Varnholt")
COMEDY = "Comedy"

CREDIT_TEXT_COLUMNS = (
    "id",
    "tituloPrincipal",
    "genero",
    "numeroVotos",
    "anoLancamento",
    "notaMedia",
    "tempoMinutos",
    "nomeArtista",
    "personagem",
    "profissao",
    "anoNascimento",
    "titulosMaisConhecidos",
)

TRUSTED_CREDIT_COLUMNS = (
    "id",
    "genero",
    "numeroVotos",
    "anoLancamento",
    "notaMedia",
    "titulosMaisConhecidos",
    "nomeArtista",
)


def _as_date(d: str | _dt.date | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(str(d)).cast("date")


def trusted_from_parsed(parsed: DataFrame, collected_on: Column | None = None) -> DataFrame:
    """Typed, renamed and filtered trusted rows from parsed readable lines.

    Keeps every qualifying line, repeated lines included. The collection
    date defaults to each line's landing day; ``landing_date`` is carried as
    the last column so callers can partition by it.
    """
    f = F.col("f")
    good = parsed.where(
        f["reason"].isNull()
        & (f["budget"] > 0)
        & (f["revenue"] > 0)
        & (f["vote_count"] >= MIN_VOTES)
        & (f["runtime"] >= MIN_RUNTIME)
        & f["imdb_id"].isNotNull()
    )
    collected = F.col("landing_date") if collected_on is None else collected_on
    return good.select(
        f["Ano"].alias("anoLancamento_tmdb"),
        f["Genre_ID"].alias("id_genero"),
        f["adult"].alias("adulto"),
        f["budget"].alias("orcamento"),
        f["id"].alias("id_tmdb"),
        f["popularity"].alias("popularidade"),
        f["revenue"].alias("receita"),
        f["runtime"].try_cast("int").alias("duracao"),
        f["title"].alias("titulo"),
        f["vote_average"].alias("votacao_media"),
        f["vote_count"].try_cast("int").alias("contagem_de_voto"),
        f["imdb_id"].alias("imdb_id"),
        collected.alias("data_coleta_tmdb"),
        F.col("landing_date"),
    )


def filter_losses(lines: DataFrame) -> DataFrame:
    """Per landing day and quality rule, the readable film lines, those that fail the rule, and those that fail no other:
    what dropping the rule would let in. A null value fails its rule."""
    f = F.col("f")
    rules = {
        "budget": f["budget"] > 0,
        "revenue": f["revenue"] > 0,
        "vote_count": f["vote_count"] >= MIN_VOTES,
        "runtime": f["runtime"] >= MIN_RUNTIME,
        "imdb_id": f["imdb_id"].isNotNull(),
    }
    failed = {rule: (~F.coalesce(ok, F.lit(False))).cast("int") for rule, ok in rules.items()}
    rows = readable_films(lines).where("landing_date is not null").select("landing_date", *(v.alias(rule) for rule, v in failed.items()))
    rows = rows.withColumn("n", sum((F.col(rule) for rule in rules), F.lit(0)))
    counts = [F.struct(F.lit(r).alias("rule"), F.sum(r).alias("failed"), F.sum(F.when(F.col("n") == 1, F.col(r)).otherwise(0)).alias("failed_only")) for r in rules]
    days = rows.groupBy("landing_date").agg(F.count("*").alias("lines"), F.array(*counts).alias("rules"))
    return days.select("landing_date", "lines", F.inline("rules")).select("landing_date", "rule", "lines", "failed", "failed_only")


def day_path_fragment(day: str | _dt.date) -> str:
    d = _dt.date.fromisoformat(str(day))
    return f"/{d.year:04d}/{d.month:02d}/{d.day:02d}/"


def trusted_movies(
    lines: DataFrame, day: str | _dt.date, collected_on: str | _dt.date | None = None
) -> DataFrame:
    """The trusted snapshot of one landing day ``day``.

    The path filter reaches the Parquet scan, so only that day's lines are
    parsed; the exact date check after parsing guards against look-alike
    paths.
    """
    day_date = _dt.date.fromisoformat(str(day))
    c = _as_date(collected_on if collected_on is not None else day_date)
    parsed = parse_landed_lines(lines.where(F.col("landing_path").contains(day_path_fragment(day_date))))
    parsed = parsed.where(F.col("landing_date") == _as_date(day_date))
    return trusted_from_parsed(parsed, c).select(*TRUSTED_COLUMNS)


def trusted_snapshots_backfill(lines: DataFrame) -> DataFrame:
    """Trusted rows of every landing day in one pass, each with ``dt`` = its day
    and the collection date equal to the day."""
    return trusted_from_parsed(parse_landed_lines(lines)).select(
        *TRUSTED_COLUMNS, F.col("landing_date").alias("dt")
    )


def trusted_credits(
    credits: DataFrame, artists: tuple[str, ...] = COMPARED_ARTISTS, genre: str = COMEDY
) -> DataFrame:
    """Rated credits of the compared artists on films of ``genre``.

    Values lose U+0020 padding only; a null genre becomes ``''``; the genre
    match is case-sensitive anywhere in the text; names must match exactly;
    the rating must be a plain decimal number above 0. Repeated rows stay.
    """
    t = credits.select(*[trim_spaces(c).alias(c) for c in TRUSTED_CREDIT_COLUMNS])
    t = t.withColumn("genero", F.coalesce(F.col("genero"), F.lit("")))
    return t.where(
        F.col("genero").contains(genre)
        & F.col("nomeArtista").isin(*artists)
        & (decimal_text("notaMedia") > 0)
    ).select(*TRUSTED_CREDIT_COLUMNS)


def trusted_credits_all_artists(credits: DataFrame) -> DataFrame:
    """The whole credits file trimmed, deduplicated and typed, for every artist.

    Deduplication runs on the trimmed text before typing, so ``'7'`` and
    ``' 7'`` count as one record.
    """
    trimmed = credits.select(*[trim_spaces(c).alias(c) for c in CREDIT_TEXT_COLUMNS]).distinct()
    return trimmed.select(
        "id",
        "tituloPrincipal",
        "genero",
        integer_text("numeroVotos", "bigint").alias("numeroVotos"),
        integer_text("anoLancamento", "int").alias("anoLancamento"),
        decimal_text("notaMedia").alias("notaMedia"),
        integer_text("tempoMinutos", "int").alias("tempoMinutos"),
        "nomeArtista",
        "personagem",
        "profissao",
        integer_text("anoNascimento", "int").alias("anoNascimento"),
        "titulosMaisConhecidos",
    )


def money_overflow_audit(snapshots: DataFrame) -> DataFrame:
    """Trusted films whose money exceeds 32 bits, with what a 32-bit cast
    would have made of the revenue (two's-complement wrap-around)."""
    limit = 2147483647
    over = snapshots.where((F.col("orcamento") > limit) | (F.col("receita") > limit))
    r = F.col("receita")
    wrapped = F.pmod(r + F.lit(2147483648), F.lit(4294967296)) - F.lit(2147483648)
    return (
        over.groupBy("imdb_id", "dt", "orcamento", "receita")
        .agg(F.max("titulo").alias("titulo"))
        .select("imdb_id", "dt", "titulo", "orcamento", "receita", wrapped.cast("int").alias("receita_32"))
    )


def latest_day_trusted(lines: DataFrame) -> DataFrame:
    """The trusted snapshot of the latest landing day in the paths of ``lines``, empty if none of its films qualifies.
    Finding the day reads the paths alone."""
    day = lines.agg(F.max(path_landing_date())).first()[0]
    return trusted_movies(lines, day) if day else trusted_snapshots_backfill(lines).where("false").drop("dt")


# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----

# Rated comedy credits of the two compared artists, values trimmed of spaces.
TRUSTED_CREDITS_SQL = r"""
WITH t AS (
  SELECT trim(id, ' ') AS id, coalesce(trim(genero, ' '), '') AS genero, trim(numeroVotos, ' ') AS numeroVotos,
         trim(anoLancamento, ' ') AS anoLancamento, trim(notaMedia, ' ') AS notaMedia,
         trim(titulosMaisConhecidos, ' ') AS titulosMaisConhecidos, trim(nomeArtista, ' ') AS nomeArtista
  FROM credits_raw
)
SELECT * FROM t
WHERE contains(genero, 'Comedy')
  AND nomeArtista IN ('Marlo Quenby', 'Tavisa Varnholt')
  AND regexp_full_match(notaMedia, '[+-]?[0-9]+(\.[0-9]*)?')
  AND CAST(notaMedia AS DOUBLE) > 0
"""

# The trusted rows of every landing day, with dt = the day (collection date = the day).
TRUSTED_SNAPSHOTS_BACKFILL_SQL = f"""
WITH l AS ({LANDED_LINES_SQL}),
good AS (SELECT * FROM l WHERE is_object AND {WELL_TYPED_SQL}),
typed AS (
  SELECT CAST(trunc(CAST(json_extract(obj, '$.Ano') AS DOUBLE)) AS BIGINT) AS anoLancamento_tmdb,
         CAST(trunc(CAST(json_extract(obj, '$.Genre_ID') AS DOUBLE)) AS BIGINT) AS id_genero,
         CAST(json_extract(obj, '$.adult') AS BOOLEAN) AS adulto,
         CAST(trunc(CAST(json_extract(obj, '$.budget') AS DOUBLE)) AS BIGINT) AS orcamento,
         CAST(trunc(CAST(json_extract(obj, '$.id') AS DOUBLE)) AS BIGINT) AS id_tmdb,
         CAST(json_extract(obj, '$.popularity') AS DOUBLE) AS popularidade,
         CAST(trunc(CAST(json_extract(obj, '$.revenue') AS DOUBLE)) AS BIGINT) AS receita,
         CAST(trunc(CAST(json_extract(obj, '$.runtime') AS DOUBLE)) AS INTEGER) AS duracao,
         json_extract_string(obj, '$.title') AS titulo,
         CAST(json_extract(obj, '$.vote_average') AS DOUBLE) AS votacao_media,
         CAST(trunc(CAST(json_extract(obj, '$.vote_count') AS DOUBLE)) AS INTEGER) AS contagem_de_voto,
         json_extract_string(obj, '$.imdb_id') AS imdb_id,
         landing_date AS data_coleta_tmdb,
         landing_date AS dt
  FROM good
)
SELECT * FROM typed
WHERE orcamento > 0 AND receita > 0 AND contagem_de_voto >= 30 AND duracao >= 80 AND imdb_id IS NOT NULL
"""


# The trusted snapshot of the latest landing day.
TRUSTED_MOVIES_LATEST_SQL = f"""
WITH s AS ({TRUSTED_SNAPSHOTS_BACKFILL_SQL})
SELECT * EXCLUDE (dt) FROM s WHERE dt = (SELECT max(landing_date) FROM ({LANDED_LINES_SQL}))
"""

# The whole credits file trimmed of spaces, deduplicated, then typed.
TRUSTED_CREDITS_ALL_ARTISTS_SQL = r"""
WITH t AS (
  SELECT DISTINCT trim(id, ' ') AS id, trim(tituloPrincipal, ' ') AS tituloPrincipal, trim(genero, ' ') AS genero,
         trim(numeroVotos, ' ') AS numeroVotos, trim(anoLancamento, ' ') AS anoLancamento,
         trim(notaMedia, ' ') AS notaMedia, trim(tempoMinutos, ' ') AS tempoMinutos,
         trim(nomeArtista, ' ') AS nomeArtista, trim(personagem, ' ') AS personagem,
         trim(profissao, ' ') AS profissao, trim(anoNascimento, ' ') AS anoNascimento,
         trim(titulosMaisConhecidos, ' ') AS titulosMaisConhecidos
  FROM credits_raw
)
SELECT id, tituloPrincipal, genero,
       CASE WHEN regexp_full_match(numeroVotos, '[+-]?[0-9]+') THEN TRY_CAST(numeroVotos AS BIGINT) END AS numeroVotos,
       CASE WHEN regexp_full_match(anoLancamento, '[+-]?[0-9]+') THEN TRY_CAST(anoLancamento AS INTEGER) END AS anoLancamento,
       CASE WHEN regexp_full_match(notaMedia, '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(notaMedia AS DOUBLE) END AS notaMedia,
       CASE WHEN regexp_full_match(tempoMinutos, '[+-]?[0-9]+') THEN TRY_CAST(tempoMinutos AS INTEGER) END AS tempoMinutos,
       nomeArtista, personagem, profissao,
       CASE WHEN regexp_full_match(anoNascimento, '[+-]?[0-9]+') THEN TRY_CAST(anoNascimento AS INTEGER) END AS anoNascimento,
       titulosMaisConhecidos
FROM t
"""

# Readable film lines of each landing day that fail each quality rule, and that fail it alone.
FILTER_LOSSES_SQL = f"""
WITH l AS ({LANDED_LINES_SQL}),
v AS (
  SELECT landing_date,
         NOT coalesce(trunc(CAST(json_extract(obj, '$.budget') AS DOUBLE)) > 0, false) AS budget,
         NOT coalesce(trunc(CAST(json_extract(obj, '$.revenue') AS DOUBLE)) > 0, false) AS revenue,
         NOT coalesce(trunc(CAST(json_extract(obj, '$.vote_count') AS DOUBLE)) >= {MIN_VOTES}, false) AS vote_count,
         NOT coalesce(trunc(CAST(json_extract(obj, '$.runtime') AS DOUBLE)) >= {MIN_RUNTIME}, false) AS runtime,
         json_extract_string(obj, '$.imdb_id') IS NULL AS imdb_id
  FROM l WHERE is_object AND {WELL_TYPED_SQL} AND landing_date IS NOT NULL
),
n AS (SELECT *, budget::INT + revenue::INT + vote_count::INT + runtime::INT + imdb_id::INT AS n FROM v)
""" + " UNION ALL ".join(
    f"SELECT landing_date, '{r}' AS rule, count(*) AS lines, count(*) FILTER ({r}) AS failed, count(*) FILTER ({r} AND n = 1) AS failed_only FROM n GROUP BY landing_date"
    for r in ("budget", "revenue", "vote_count", "runtime", "imdb_id")
)
