"""Film catalogue over the dated trusted snapshots: the current table, daily
states, validity-interval history, day-to-day diffs and popularity moves."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns of the current film table, after imdb_id.
CATALOG_VALUE_COLUMNS = (
    "id_tmdb",
    "titulo",
    "anoLancamento_tmdb",
    "id_genero",
    "adulto",
    "orcamento",
    "receita",
    "popularidade",
    "duracao",
    "votacao_media",
    "contagem_de_voto",
)

STATE_COLUMNS = ("orcamento", "receita", "popularidade")


def _seen(c: str, dt: str = "dt"):
    """``struct(d, v)``: the column's value tagged with its day, null when the value is null."""
    return F.when(F.col(c).isNotNull(), F.struct(F.col(dt).alias("d"), F.col(c).alias("v")))


def catalog_state(snapshots: DataFrame) -> DataFrame:
    """Per imdb_id, each column as ``struct(d, v)``: its value from the latest
    day on which it is non-null, the largest value on ties. ``max`` over the
    struct is mergeable, so Spark combines map-side before the shuffle."""
    return snapshots.groupBy("imdb_id").agg(
        *[F.max(_seen(c)).alias(c) for c in CATALOG_VALUE_COLUMNS],
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def catalog_from_state(state: DataFrame) -> DataFrame:
    """The current film table from a catalog state: the values without their days."""
    return state.select("imdb_id", *[F.col(c)["v"].alias(c) for c in CATALOG_VALUE_COLUMNS], "first_dt", "last_dt")


def upsert_catalog(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Merge one day's snapshot rows into a catalog state, keyed by imdb_id.

    The merge is the same "latest day, then largest value" maximum, which is
    associative, commutative and idempotent: applying a day twice, or
    resuming after a stop, gives the same state.
    """
    day = catalog_state(day_rows)
    if state is None:
        return day
    return day.unionByName(state).groupBy("imdb_id").agg(
        *[F.max(c).alias(c) for c in CATALOG_VALUE_COLUMNS],
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
    )


def current_film_catalog(snapshots: DataFrame) -> DataFrame:
    """One row per imdb_id holding each column's latest known value.

    Equal to applying the days in ascending order as upserts by imdb_id
    (:func:`upsert_catalog`), computed as one aggregation over all days.
    """
    return catalog_from_state(catalog_state(snapshots))


def film_states(snapshots: DataFrame) -> DataFrame:
    """A film's state on each day it has rows: the largest non-null budget,
    revenue and popularity among that day's rows."""
    return snapshots.groupBy("imdb_id", "dt").agg(*[F.max(c).alias(c) for c in STATE_COLUMNS])


def _same_state(prefix_a: str = "", prefix_b: str = "prev_"):
    cond = F.lit(True)
    for c in STATE_COLUMNS:
        cond = cond & F.col(prefix_a + c).eqNullSafe(F.col(prefix_b + c))
    return cond


def film_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each film's (budget, revenue, popularity) state.

    Consecutive observed days with an equal state (nulls equal, doubles
    exact) merge into one interval; ``valid_to`` is the first day of the next
    interval. Windows are partitioned by film only.
    """
    states = film_states(snapshots)
    w = Window.partitionBy("imdb_id").orderBy("dt")
    flagged = states.select(
        "*", *[F.lag(c).over(w).alias("prev_" + c) for c in STATE_COLUMNS], F.lag("dt").over(w).alias("prev_dt")
    ).withColumn("starts", F.col("prev_dt").isNull() | ~_same_state())
    starts = flagged.where("starts").select("imdb_id", *STATE_COLUMNS, F.col("dt").alias("valid_from"))
    w2 = Window.partitionBy("imdb_id").orderBy("valid_from")
    return starts.select(
        "imdb_id",
        *STATE_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_history(history: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Extend a history table with later snapshot days.

    Only each film's open interval can change when later days arrive, so the
    open intervals (as observations on their first day) are re-run together
    with the new days' states; closed intervals are not touched. Returns the
    re-run rows: the newly closed intervals and the new open ones.
    """
    open_rows = history.where("is_current").select("imdb_id", F.col("valid_from").alias("dt"), *STATE_COLUMNS)
    new_states = film_states(new_snapshots).select("imdb_id", "dt", *STATE_COLUMNS)
    # States are already one row per (film, day); taking their maximum again
    # is the identity, so the interval builder can run on them directly.
    return film_history_scd2(open_rows.unionByName(new_states))


def snapshot_diff(
    snapshots: DataFrame, day_a: str | _dt.date | None = None, day_b: str | _dt.date | None = None
) -> DataFrame:
    """Films added, removed, changed or unchanged between snapshot days A < B."""
    states = film_states(snapshots)
    if day_a is None or day_b is None:
        days = snapshots.select("dt").distinct()
        w = Window.orderBy(F.col("dt").desc())
        # The window runs over the distinct snapshot days only.
        ranked = days.select("dt", F.row_number().over(w).alias("r")).where("r <= 2")
        a_days = ranked.where("r = 2").select("dt")
        b_days = ranked.where("r = 1").select("dt")
        a = states.join(F.broadcast(a_days), "dt")
        b = states.join(F.broadcast(b_days), "dt")
    else:
        a = states.where(F.col("dt") == F.lit(str(day_a)).cast("date"))
        b = states.where(F.col("dt") == F.lit(str(day_b)).cast("date"))
    a = a.select("imdb_id", *[F.col(c).alias(c + "_a") for c in STATE_COLUMNS], F.lit(True).alias("on_a"))
    b = b.select("imdb_id", *[F.col(c).alias(c + "_b") for c in STATE_COLUMNS], F.lit(True).alias("on_b"))
    j = a.join(b, "imdb_id", "full")
    same = F.lit(True)
    for c in STATE_COLUMNS:
        same = same & F.col(c + "_a").eqNullSafe(F.col(c + "_b"))
    change = (
        F.when(F.col("on_a").isNull(), "added")
        .when(F.col("on_b").isNull(), "removed")
        .when(same, "same")
        .otherwise("changed")
    )
    return j.select(
        "imdb_id",
        change.alias("change"),
        "orcamento_a",
        "orcamento_b",
        "receita_a",
        "receita_b",
        "popularidade_a",
        "popularidade_b",
    )


def popularity_changes(snapshots: DataFrame) -> DataFrame:
    """Per film and observed day with an earlier observed day: the change in
    popularity since that day, absolute and in percent."""
    states = film_states(snapshots)
    w = Window.partitionBy("imdb_id").orderBy("dt")
    s = states.select(
        "imdb_id",
        "dt",
        F.lag("dt").over(w).alias("prev_dt"),
        "popularidade",
        F.lag("popularidade").over(w).alias("prev_popularidade"),
    ).where(F.col("prev_dt").isNotNull())
    change = F.col("popularidade") - F.col("prev_popularidade")
    return s.select(
        "imdb_id",
        "dt",
        "prev_dt",
        "popularidade",
        "prev_popularidade",
        change.alias("change"),
        (F.try_divide(change, F.col("prev_popularidade")) * 100).alias("pct"),
    )


def revenue_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Each film's revenue rank within its release year, on every snapshot day on which the rank or the year is
    new. A film keeps its latest known values on days without rows, and can move because others do.

    Films are sorted only within narrow bands of revenue; the films in higher bands are counted and added, so no
    task sorts a whole year."""
    observed = snapshots.groupBy("imdb_id", "dt").agg(F.max("anoLancamento_tmdb").alias("year"), F.max("receita").alias("receita"))
    film = Window.partitionBy("imdb_id").orderBy("dt")
    known = observed.select(
        "imdb_id",
        "dt",
        F.lead("dt").over(film).alias("until"),
        *(F.last(c, ignorenulls=True).over(film).alias(c) for c in ("year", "receita")),
    ).where("year is not null and receita is not null")
    # The snapshot days: as many as the calendar has.
    known = known.withColumn("days", snapshots.agg(F.collect_set("dt")).scalar())
    holds = F.filter("days", lambda d: (d >= F.col("dt")) & (F.col("until").isNull() | (d < F.col("until"))))
    daily = known.select("imdb_id", F.explode(holds).alias("dt"), "year", "receita")
    daily = daily.withColumn("band", F.floor(16 * F.log2(F.greatest("receita", F.lit(1)))))

    higher = Window.partitionBy("dt", "year").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = daily.groupBy("dt", "year", "band").agg(F.count("*").alias("n"))
    bands = bands.select("dt", "year", "band", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    within = F.row_number().over(Window.partitionBy("dt", "year", "band").orderBy(F.desc("receita"), "imdb_id"))
    ranked = daily.withColumn("within", within).join(bands, ["dt", "year", "band"])
    ranked = ranked.withColumn("rank", (F.col("above") + F.col("within")).cast("int"))

    ranked = ranked.withColumns({f"prev_{c}": F.lag(c).over(film) for c in ("rank", "year")})
    same_year = F.col("year") == F.col("prev_year")
    moved = F.col("prev_rank").isNull() | (F.col("rank") != F.col("prev_rank")) | ~same_year
    change = F.when(same_year, F.col("prev_rank") - F.col("rank")).alias("change")
    return ranked.where(moved).select(
        "imdb_id", "dt", F.col("year").cast("long").alias("anoLancamento_tmdb"), "receita", "rank", "prev_rank", change
    )


# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----


def _latest(c: str) -> str:
    return f"max({{'d': dt, 'v': {c}}}) FILTER (WHERE {c} IS NOT NULL).v AS {c}"


def current_film_catalog_sql(snapshots_sql: str) -> str:
    """SQL of the current film table over a snapshot query."""
    cols = ",\n       ".join(_latest(c) for c in CATALOG_VALUE_COLUMNS)
    return f"""
WITH s AS ({snapshots_sql})
SELECT imdb_id,
       {cols},
       min(dt) AS first_dt, max(dt) AS last_dt
FROM s GROUP BY imdb_id
"""



def _state_sql(snapshots_sql: str) -> str:
    return f"""
SELECT imdb_id, dt, max(orcamento) AS orcamento, max(receita) AS receita, max(popularidade) AS popularidade
FROM ({snapshots_sql}) GROUP BY imdb_id, dt
"""


def history_sql(snapshots_sql: str) -> dict[str, str]:
    """SQL of the history, diff and popularity-change jobs over a snapshot query."""
    states = _state_sql(snapshots_sql)
    return {
        "film_history_scd2": f"""
WITH s AS ({states}),
f AS (
  SELECT *, lag(dt) OVER w AS prev_dt,
         lag(orcamento) OVER w AS po, lag(receita) OVER w AS pr, lag(popularidade) OVER w AS pp
  FROM s WINDOW w AS (PARTITION BY imdb_id ORDER BY dt)
), starts AS (
  SELECT imdb_id, orcamento, receita, popularidade, dt AS valid_from FROM f
  WHERE prev_dt IS NULL OR orcamento IS DISTINCT FROM po OR receita IS DISTINCT FROM pr
        OR popularidade IS DISTINCT FROM pp
)
SELECT imdb_id, orcamento, receita, popularidade, valid_from,
       lead(valid_from) OVER (PARTITION BY imdb_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY imdb_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
""",
        "snapshot_diff": f"""
WITH s AS ({states}),
days AS (SELECT DISTINCT dt FROM s),
b AS (SELECT max(dt) AS d FROM days),
a AS (SELECT max(dt) AS d FROM days WHERE dt < (SELECT d FROM b)),
sa AS (SELECT * FROM s WHERE dt = (SELECT d FROM a)),
sb AS (SELECT * FROM s WHERE dt = (SELECT d FROM b))
SELECT coalesce(sa.imdb_id, sb.imdb_id) AS imdb_id,
       CASE WHEN sa.imdb_id IS NULL THEN 'added' WHEN sb.imdb_id IS NULL THEN 'removed'
            WHEN sa.orcamento IS NOT DISTINCT FROM sb.orcamento AND sa.receita IS NOT DISTINCT FROM sb.receita
                 AND sa.popularidade IS NOT DISTINCT FROM sb.popularidade THEN 'same'
            ELSE 'changed' END AS change,
       sa.orcamento AS orcamento_a, sb.orcamento AS orcamento_b, sa.receita AS receita_a, sb.receita AS receita_b,
       sa.popularidade AS popularidade_a, sb.popularidade AS popularidade_b
FROM sa FULL OUTER JOIN sb ON sa.imdb_id = sb.imdb_id
""",
        "popularity_changes": f"""
WITH s AS ({states}),
l AS (
  SELECT imdb_id, dt, lag(dt) OVER w AS prev_dt, popularidade, lag(popularidade) OVER w AS prev_popularidade
  FROM s WINDOW w AS (PARTITION BY imdb_id ORDER BY dt)
)
SELECT imdb_id, dt, prev_dt, popularidade, prev_popularidade, popularidade - prev_popularidade AS change,
       CASE WHEN prev_popularidade = 0 THEN NULL
            ELSE (popularidade - prev_popularidade) / prev_popularidade * 100 END AS pct
FROM l WHERE prev_dt IS NOT NULL
""",
        "film_revenue_rank_changes": f"""
WITH s AS ({snapshots_sql}),
c AS (
  SELECT d.dt AS day, imdb_id, {_latest("anoLancamento_tmdb").replace("'d': dt", "'d': s.dt")}, {_latest("receita").replace("'d': dt", "'d': s.dt")}
  FROM (SELECT DISTINCT dt FROM s) d JOIN s ON s.dt <= d.dt GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, anoLancamento_tmdb ORDER BY receita DESC, imdb_id) AS rank
  FROM c WHERE anoLancamento_tmdb IS NOT NULL AND receita IS NOT NULL
), l AS (
  SELECT *, lag(rank) OVER w AS prev_rank, lag(anoLancamento_tmdb) OVER w AS prev_year
  FROM r WINDOW w AS (PARTITION BY imdb_id ORDER BY day)
)
SELECT imdb_id, day AS dt, anoLancamento_tmdb, receita, rank::INTEGER AS rank, prev_rank::INTEGER AS prev_rank,
       CASE WHEN anoLancamento_tmdb = prev_year THEN (prev_rank - rank)::INTEGER END AS change
FROM l WHERE prev_rank IS NULL OR rank <> prev_rank OR anoLancamento_tmdb <> prev_year
""",
        "money_overflow_audit": f"""
SELECT imdb_id, dt, max(titulo) AS titulo, orcamento, receita,
       CAST(CASE WHEN receita > 2147483647 THEN receita - 4294967296 ELSE receita END AS INTEGER) AS receita_32
FROM ({snapshots_sql})
WHERE orcamento > 2147483647 OR receita > 2147483647
GROUP BY imdb_id, dt, orcamento, receita
""",
    }
