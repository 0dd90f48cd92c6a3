"""Analytics over the whole credits file: data quality, artists, genres and
the agreement between the credits file and the API catalogue.

Credit ids and artist names are cleaned of U+0020 padding; rows with a null
or empty name are not artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.text import (
    DECIMAL_PATTERN,
    collapse_white,
    decimal_text,
    integer_text,
    nonempty,
    split_genres,
    trim_spaces,
    trim_white,
)
from cinelake.functions.unicode import nfc_casefold
from cinelake.plans.trusted import CREDIT_TEXT_COLUMNS

NUMERIC_CREDIT_COLUMNS = ("numeroVotos", "anoLancamento", "notaMedia", "tempoMinutos", "anoNascimento")


def artist_films(credits: DataFrame) -> DataFrame:
    """Distinct (id, nomeArtista) pairs with cleaned ids and names."""
    return (
        credits.select(trim_spaces("id").alias("id"), nonempty(trim_spaces("nomeArtista")).alias("nomeArtista"))
        .where(F.col("nomeArtista").isNotNull())
        .distinct()
    )


def credits_repeated_rows(credits: DataFrame) -> DataFrame:
    """Records stored more than once, exactly as stored, with their copies."""
    return (
        credits.groupBy(*CREDIT_TEXT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def genre_year_matrix(credits: DataFrame) -> DataFrame:
    """Distinct films per genre and release year over the whole credits file."""
    rows = credits.select(
        trim_spaces("id").alias("id"),
        integer_text(trim_spaces("anoLancamento"), "int").alias("year"),
        "genero",
    ).where(F.col("year").isNotNull())
    rows = rows.distinct()
    return (
        rows.select("id", "year", F.explode(split_genres("genero")).alias("genre"))
        .groupBy("genre", "year")
        .agg(F.countDistinct("id").alias("films"))
    )


def artist_career_span(credits: DataFrame) -> DataFrame:
    """Per artist: films, first and last year, active years and longest pause.

    The pause uses the artist's sorted distinct years, a set bounded by the
    calendar, so it needs no window over the artist's rows.
    """
    rows = credits.select(
        trim_spaces("id").alias("id"),
        nonempty(trim_spaces("nomeArtista")).alias("nomeArtista"),
        integer_text(trim_spaces("anoLancamento"), "int").alias("year"),
    ).where(F.col("nomeArtista").isNotNull())
    per = rows.groupBy("nomeArtista").agg(
        F.countDistinct("id").alias("films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_set("year")).alias("years"),
    )
    ys = F.col("years")
    n = F.size(ys)
    gaps = F.zip_with(F.slice(ys, 2, n), F.slice(ys, 1, n), lambda b, a: b - a - 1)
    return per.select(
        "nomeArtista",
        "films",
        "first_year",
        "last_year",
        n.cast("bigint").alias("active_years"),
        F.when(n >= 2, F.array_max(F.filter(gaps, lambda g: g.isNotNull()))).cast("int").alias("longest_gap"),
    )


def film_genres(credits: DataFrame) -> DataFrame:
    """Distinct (id, genre): a film's genres over all its rows."""
    return credits.select(
        trim_spaces("id").alias("id"), F.explode(split_genres("genero")).alias("genre")
    ).distinct()


def artist_genre_mix(credits: DataFrame) -> DataFrame:
    """Per artist and genre: distinct films and their share of the artist's films."""
    pairs = artist_films(credits)
    totals = pairs.groupBy("nomeArtista").agg(F.count(F.lit(1)).alias("_total"))
    per = pairs.join(film_genres(credits), "id").groupBy("nomeArtista", "genre").agg(
        F.count(F.lit(1)).alias("films")
    )
    return per.join(totals, "nomeArtista").select(
        "nomeArtista", "genre", "films", (F.col("films") / F.col("_total")).alias("share")
    )


def artist_known_for(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each artist's best-known title IDs with their title and catalogue presence."""
    known_text = trim_spaces("titulosMaisConhecidos")
    rows = credits.select(
        nonempty(trim_spaces("nomeArtista")).alias("nomeArtista"), known_text.alias("k")
    ).where(F.col("nomeArtista").isNotNull() & F.col("k").isNotNull() & (F.col("k") != F.lit("\\N")))
    parts = F.filter(F.transform(F.split("k", ","), lambda p: F.btrim(p, F.lit(" "))), lambda p: p != F.lit(""))
    known = rows.select("nomeArtista", F.explode(parts).alias("imdb_id")).distinct()
    titles = credits.groupBy(trim_spaces("id").alias("imdb_id")).agg(
        F.max(trim_spaces("tituloPrincipal")).alias("titulo")
    )
    in_cat = catalog.select("imdb_id").distinct().withColumn("in_catalog", F.lit(True))
    return (
        known.join(titles, "imdb_id", "left")
        .join(in_cat, "imdb_id", "left")
        .select("nomeArtista", "imdb_id", "titulo", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))
    )


def artist_leaderboard(credits: DataFrame, catalog: DataFrame, k: int = 100) -> DataFrame:
    """All credited artists ranked by total revenue of their catalogue films."""
    films = catalog.select("imdb_id", "receita", "orcamento", "popularidade")
    j = artist_films(credits).join(films, F.col("id") == F.col("imdb_id"))
    per = j.groupBy("nomeArtista").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum(F.coalesce("receita", F.lit(0))).alias("total_revenue"),
        F.sum(F.coalesce("orcamento", F.lit(0))).alias("total_budget"),
        F.coalesce(F.sum("popularidade"), F.lit(0.0)).alias("total_popularity"),
    )
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("nomeArtista"))
    return (
        per.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("rank", "nomeArtista", "films", "total_revenue", "total_budget", "total_popularity")
    )


def catalog_credit_coverage(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Films in the catalogue, the credits file or both, with credit counts."""
    c = credits.select(trim_spaces("id").alias("imdb_id"), nonempty(trim_spaces("nomeArtista")).alias("n"))
    per = c.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("credit_rows"), F.countDistinct("n").alias("artists")
    ).withColumn("in_credits", F.lit(True))
    cat = catalog.select("imdb_id").distinct().withColumn("in_catalog", F.lit(True))
    j = cat.join(per, "imdb_id", "full").where(F.col("imdb_id") != "")
    return j.select(
        "imdb_id",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_credits", F.lit(False)).alias("in_credits"),
        F.coalesce("credit_rows", F.lit(0)).cast("bigint").alias("credit_rows"),
        F.coalesce("artists", F.lit(0)).cast("bigint").alias("artists"),
    )


def rating_agreement(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """The API's mean vote against the credits rating of films in both."""
    r = credits.groupBy(trim_spaces("id").alias("imdb_id")).agg(
        F.max(decimal_text(trim_spaces("notaMedia"))).alias("nota_media")
    ).where(F.col("nota_media").isNotNull())
    cat = catalog.select("imdb_id", "votacao_media").where(F.col("votacao_media").isNotNull())
    diff = F.col("votacao_media") - F.col("nota_media")
    return cat.join(r, "imdb_id").select(
        "imdb_id", "votacao_media", "nota_media", diff.alias("diff"), F.abs(diff).alias("abs_diff")
    )


def year_agreement(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """The requested release year of each catalogue film against the credits year."""
    y = credits.groupBy(trim_spaces("id").alias("imdb_id")).agg(
        F.max(integer_text(trim_spaces("anoLancamento"), "bigint")).alias("credits_year")
    )
    cat = catalog.select("imdb_id", F.col("anoLancamento_tmdb").alias("request_year"))
    return cat.join(y, "imdb_id", "left").select(
        "imdb_id", "request_year", "credits_year", (F.col("request_year") == F.col("credits_year")).alias("agree")
    )


def credits_quality_report(credits: DataFrame) -> DataFrame:
    """Per column of the raw credits: nulls, blanks, padding, missing-value
    markers and unparsable numbers. One scan; the per-column counts are
    unpivoted from a single global aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CREDIT_TEXT_COLUMNS:
        v = F.col(c)
        t = trim_white(v)
        blank = v.isNotNull() & (F.regexp_replace(v, r"(?U)\s", "") == "")
        marker = t.isin("NA", "\\N")
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"{c}__nulls"),
            F.count(F.when(blank, 1)).alias(f"{c}__blanks"),
            F.count(F.when(v.rlike(r"(?U)^\s|\s$"), 1)).alias(f"{c}__padded"),
            F.count(F.when(marker, 1)).alias(f"{c}__markers"),
        ]
        if c in NUMERIC_CREDIT_COLUMNS:
            bad = v.isNotNull() & ~blank & ~marker & ~t.rlike(DECIMAL_PATTERN)
            aggs.append(F.count(F.when(bad, 1)).alias(f"{c}__numeric_bad"))
    totals = credits.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__blanks").alias("blanks"),
            F.col(f"{c}__padded").alias("padded"),
            F.col(f"{c}__markers").alias("markers"),
            (F.col(f"{c}__numeric_bad") if c in NUMERIC_CREDIT_COLUMNS else F.lit(None).cast("bigint")).alias(
                "numeric_bad"
            ),
        )
        for c in CREDIT_TEXT_COLUMNS
    ]
    return totals.select("rows", F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        "rows",
        "e.nulls",
        "e.blanks",
        "e.padded",
        "e.markers",
        "e.numeric_bad",
    )


def artist_name_variants(credits: DataFrame) -> DataFrame:
    """Artists written in several raw spellings that differ only by white
    space, case or Unicode form. Spellings are reduced to distinct values
    before the Unicode step, which runs once per distinct spelling."""
    spellings = credits.where(F.col("nomeArtista").isNotNull()).groupBy("nomeArtista").agg(
        F.count(F.lit(1)).alias("n")
    )
    keyed = spellings.select("nomeArtista", "n", nfc_casefold(collapse_white("nomeArtista")).alias("normalized"))
    per = keyed.where(F.col("normalized") != "").groupBy("normalized").agg(
        F.array_sort(F.collect_list("nomeArtista")).alias("spellings"),
        F.sum("n").alias("rows"),
    )
    return per.where(F.size("spellings") > 1)


def approx_distinct_artists_by_genre(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct artists per genre with HyperLogLog++ (``rsd`` is
    the relative standard deviation)."""
    rows = credits.select(
        nonempty(trim_spaces("nomeArtista")).alias("n"), F.explode(split_genres("genero")).alias("genre")
    ).where(F.col("n").isNotNull())
    return rows.groupBy("genre").agg(F.approx_count_distinct("n", rsd).cast("double").alias("approx_artists"))

# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----

# Records stored more than once, exactly as stored.
CREDITS_REPEATED_ROWS_SQL = """
SELECT id, tituloPrincipal, genero, numeroVotos, anoLancamento, notaMedia, tempoMinutos,
       nomeArtista, personagem, profissao, anoNascimento, titulosMaisConhecidos,
       count(*) AS copies
FROM credits_raw
GROUP BY ALL
HAVING count(*) >= 2
"""

# Distinct films per genre and year across the credits file.
GENRE_YEAR_MATRIX_SQL = """
WITH rows AS (
  SELECT trim(id, ' ') AS id, CAST(trim(anoLancamento, ' ') AS INTEGER) AS year, genero
  FROM credits_raw
  WHERE regexp_full_match(trim(anoLancamento, ' '), '[+-]?[0-9]+')
), parts AS (
  SELECT id, year, regexp_replace(unnest(string_split(genero, ',')), '^\\s+|\\s+$', '', 'g') AS genre
  FROM rows WHERE genero IS NOT NULL
)
SELECT genre, year, count(DISTINCT id) AS films FROM parts WHERE genre <> '' GROUP BY ALL
"""

# Per artist: films, first and last year, active years and the longest pause.
ARTIST_CAREER_SPAN_SQL = r"""
WITH r AS (
  SELECT trim(id, ' ') AS id, nullif(trim(nomeArtista, ' '), '') AS n,
         CASE WHEN regexp_full_match(trim(anoLancamento, ' '), '[+-]?[0-9]+')
              THEN CAST(trim(anoLancamento, ' ') AS INTEGER) END AS y
  FROM credits_raw
), named AS (
  SELECT * FROM r WHERE n IS NOT NULL
), years AS (
  SELECT DISTINCT n, y FROM named WHERE y IS NOT NULL
), gaps AS (
  SELECT n, max(y - prev - 1) AS gap
  FROM (SELECT n, y, lag(y) OVER (PARTITION BY n ORDER BY y) AS prev FROM years)
  GROUP BY n
)
SELECT named.n AS nomeArtista, count(DISTINCT id) AS films, min(y) AS first_year, max(y) AS last_year,
       count(DISTINCT y) AS active_years, any_value(gaps.gap) AS longest_gap
FROM named LEFT JOIN gaps USING (n)
GROUP BY named.n
"""

# Per artist and genre: distinct films with that genre and their share.
ARTIST_GENRE_MIX_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT trim(id, ' ') AS id, trim(nomeArtista, ' ') AS n
  FROM credits_raw WHERE nullif(trim(nomeArtista, ' '), '') IS NOT NULL
), film_genres AS (
  SELECT DISTINCT id, genre FROM (
    SELECT trim(id, ' ') AS id, regexp_replace(unnest(string_split(genero, ',')), '^\s+|\s+$', '', 'g') AS genre
    FROM credits_raw WHERE genero IS NOT NULL
  ) WHERE genre <> ''
), totals AS (
  SELECT n, count(*) AS total FROM pairs GROUP BY n
)
SELECT p.n AS nomeArtista, g.genre, count(*) AS films, count(*) / any_value(t.total) AS share
FROM pairs p JOIN film_genres g USING (id) JOIN totals t USING (n)
GROUP BY p.n, g.genre
"""


def catalog_credits_sql(catalog_sql: str) -> dict[str, str]:
    """SQL of the jobs that compare the credits file with the catalogue."""
    names = """
SELECT trim(id, ' ') AS id, nullif(trim(nomeArtista, ' '), '') AS n FROM credits_raw
"""
    return {
        "catalog_credit_coverage": f"""
WITH cat AS (SELECT DISTINCT imdb_id FROM ({catalog_sql})),
cr AS (SELECT id AS imdb_id, count(*) AS credit_rows, count(DISTINCT n) AS artists FROM ({names}) GROUP BY id)
SELECT coalesce(cat.imdb_id, cr.imdb_id) AS imdb_id, cat.imdb_id IS NOT NULL AS in_catalog,
       cr.imdb_id IS NOT NULL AS in_credits, coalesce(cr.credit_rows, 0) AS credit_rows,
       coalesce(cr.artists, 0) AS artists
FROM cat FULL OUTER JOIN cr ON cat.imdb_id = cr.imdb_id
WHERE coalesce(cat.imdb_id, cr.imdb_id) <> ''
""",
        "rating_agreement": f"""
WITH r AS (
  SELECT trim(id, ' ') AS imdb_id,
         max(CASE WHEN regexp_full_match(trim(notaMedia, ' '), '[+-]?[0-9]+(\\.[0-9]*)?')
                  THEN CAST(trim(notaMedia, ' ') AS DOUBLE) END) AS nota_media
  FROM credits_raw GROUP BY 1
)
SELECT c.imdb_id, c.votacao_media, r.nota_media, c.votacao_media - r.nota_media AS diff,
       abs(c.votacao_media - r.nota_media) AS abs_diff
FROM ({catalog_sql}) c JOIN r ON c.imdb_id = r.imdb_id
WHERE c.votacao_media IS NOT NULL AND r.nota_media IS NOT NULL
""",
        "year_agreement": f"""
WITH y AS (
  SELECT trim(id, ' ') AS imdb_id,
         max(CASE WHEN regexp_full_match(trim(anoLancamento, ' '), '[+-]?[0-9]+')
                  THEN CAST(trim(anoLancamento, ' ') AS BIGINT) END) AS credits_year
  FROM credits_raw GROUP BY 1
)
SELECT c.imdb_id, c.anoLancamento_tmdb AS request_year, y.credits_year,
       c.anoLancamento_tmdb = y.credits_year AS agree
FROM ({catalog_sql}) c LEFT JOIN y ON c.imdb_id = y.imdb_id
""",
        "artist_leaderboard": f"""
WITH p AS (SELECT DISTINCT id, n FROM ({names}) WHERE n IS NOT NULL),
per AS (
  SELECT p.n AS nomeArtista, count(*) AS films, CAST(sum(coalesce(c.receita, 0)) AS BIGINT) AS total_revenue,
         CAST(sum(coalesce(c.orcamento, 0)) AS BIGINT) AS total_budget,
         coalesce(sum(c.popularidade), 0.0) AS total_popularity
  FROM p JOIN ({catalog_sql}) c ON c.imdb_id = p.id GROUP BY p.n
), r AS (SELECT row_number() OVER (ORDER BY total_revenue DESC, nomeArtista) AS rank, * FROM per)
SELECT rank, nomeArtista, films, total_revenue, total_budget, total_popularity FROM r WHERE rank <= 100
""",
        "artist_known_for": f"""
WITH rows AS (
  SELECT nullif(trim(nomeArtista, ' '), '') AS n, trim(titulosMaisConhecidos, ' ') AS k FROM credits_raw
), known AS (
  SELECT DISTINCT n AS nomeArtista, trim(unnest(string_split(k, ',')), ' ') AS imdb_id
  FROM rows WHERE n IS NOT NULL AND k IS NOT NULL AND k <> '\\N'
), titles AS (
  SELECT trim(id, ' ') AS imdb_id, max(trim(tituloPrincipal, ' ')) AS titulo FROM credits_raw GROUP BY 1
), cat AS (SELECT DISTINCT imdb_id FROM ({catalog_sql}))
SELECT k.nomeArtista, k.imdb_id, t.titulo, cat.imdb_id IS NOT NULL AS in_catalog
FROM known k LEFT JOIN titles t ON k.imdb_id = t.imdb_id LEFT JOIN cat ON k.imdb_id = cat.imdb_id
WHERE k.imdb_id <> ''
""",
    }
