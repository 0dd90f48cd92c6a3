"""Statistics over the current film catalogue by requested release year:
top films, returns, budget-revenue correlation, budget quantiles, and a
revenue model scored on held-out films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR = "anoLancamento_tmdb"


def top_films_per_year(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue films of each year; ties go to the smaller imdb_id.

    ``row_number() <= k`` per year plans as a per-partition top-k before the
    shuffle, so a crowded year costs k rows per input partition."""
    c = catalog.where(F.col(YEAR).isNotNull() & F.col("receita").isNotNull())
    w = Window.partitionBy(YEAR).orderBy(F.col("receita").desc(), F.col("imdb_id"))
    return (
        c.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select(YEAR, "rank", "imdb_id", "titulo", "receita", "orcamento")
    )


def exact_median(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Exact per-key median of ``value`` (mean of the two middle values for an
    even count). Ranks come from a sorted window per key, which spills to disk
    instead of holding a key's values in memory."""
    w = Window.partitionBy(key).orderBy(value)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    ranked = df.select(key, value, F.row_number().over(w).alias("_rn"), n.alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    return (
        ranked.where((F.col("_rn") == lo) | (F.col("_rn") == hi))
        .groupBy(key)
        .agg(F.avg(value).alias(name))
    )


def roi_by_year(catalog: DataFrame) -> DataFrame:
    """Per year: films, total budget and revenue, their ratio, and the median
    film-level return (revenue / budget over films with a budget)."""
    c = catalog.where(F.col(YEAR).isNotNull())
    totals = c.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("films"),
        F.sum(F.coalesce("orcamento", F.lit(0))).alias("total_budget"),
        F.sum(F.coalesce("receita", F.lit(0))).alias("total_revenue"),
    )
    ratios = c.where((F.col("orcamento") > 0) & F.col("receita").isNotNull()).select(
        YEAR, (F.col("receita") / F.col("orcamento")).alias("r")
    )
    med = exact_median(ratios, YEAR, "r", "median_film_ratio")
    return totals.join(med, YEAR, "left").select(
        YEAR,
        "films",
        "total_budget",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("total_budget").cast("double")).alias("ratio"),
        "median_film_ratio",
    )


def budget_revenue_correlation(catalog: DataFrame, min_films: int = 3) -> DataFrame:
    """Per year with at least ``min_films`` films: Pearson correlation of
    budget and revenue and the least-squares slope of revenue on budget;
    null where a side is constant."""
    c = catalog.where(F.col(YEAR).isNotNull() & F.col("orcamento").isNotNull() & F.col("receita").isNotNull())
    x = F.col("orcamento").cast("double")
    y = F.col("receita").cast("double")
    per = c.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("films"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
        F.regr_slope(y, x).alias("slope"),
    )
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return per.where(F.col("films") >= min_films).select(
        YEAR,
        "films",
        F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), corr).alias("correlation"),
        F.when(F.col("_sx") > 0, F.col("slope")).alias("slope"),
    )


def approx_budget_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile budget per year (Greenwald-Khanna
    sketches merged across partitions; rank error about films / accuracy)."""
    c = catalog.where((F.col("orcamento") > 0) & F.col(YEAR).isNotNull())
    per = c.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("films"),
        F.percentile_approx("orcamento", [0.5, 0.9], accuracy).alias("q"),
    )
    return per.select(YEAR, "films", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def revenue_model(catalog: DataFrame) -> DataFrame:
    """Predict a film's revenue from pre-release facts and score held-out films.

    Films whose imdb_id digits form a number divisible by 5 are held out;
    the rest train a linear model of log revenue on log budget, runtime,
    year, genre (one-hot) and the adult flag with Spark ML. Returns the
    held-out films with their actual and predicted revenue.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    digits = F.regexp_replace(F.col("imdb_id"), r"[^0-9]", "").try_cast("decimal(38,0)")
    c = catalog.where(
        (F.col("imdb_id") != "") & (F.col("orcamento") > 0) & (F.col("receita") > 0)
    ).select(
        "imdb_id",
        "receita",
        F.log(F.col("orcamento").cast("double")).alias("log_budget"),
        F.coalesce(F.col("duracao").cast("double"), F.lit(0.0)).alias("runtime"),
        F.col("duracao").isNull().cast("double").alias("runtime_missing"),
        F.coalesce(F.col(YEAR).cast("double"), F.lit(0.0)).alias("year"),
        F.coalesce(F.col("id_genero").cast("string"), F.lit("none")).alias("genre"),
        F.coalesce(F.col("adulto").cast("double"), F.lit(0.0)).alias("adult"),
        F.log(F.col("receita").cast("double")).alias("label"),
        (F.coalesce(F.pmod(digits, F.lit(5)), F.lit(1)) == 0).alias("is_test"),
    )
    train = c.where(~F.col("is_test"))
    test = c.where(F.col("is_test"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="genre", outputCol="genre_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["genre_ix"], outputCols=["genre_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["log_budget", "runtime", "runtime_missing", "year", "genre_vec", "adult"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("imdb_id", "receita", F.exp(F.col("prediction")).alias("predicted"))


# ---- independent SQL (DuckDB over the raw tables) that the tests cross-check against ----


def stats_sql(catalog_sql: str) -> dict[str, str]:
    """SQL of the catalogue statistics over a current-catalogue query."""
    return {
        "top_films_per_year": f"""
WITH r AS (
  SELECT anoLancamento_tmdb, row_number() OVER (PARTITION BY anoLancamento_tmdb ORDER BY receita DESC, imdb_id) AS rank,
         imdb_id, titulo, receita, orcamento
  FROM ({catalog_sql}) WHERE anoLancamento_tmdb IS NOT NULL AND receita IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
""",
        "roi_by_year": f"""
WITH c AS (SELECT * FROM ({catalog_sql}) WHERE anoLancamento_tmdb IS NOT NULL)
SELECT anoLancamento_tmdb, count(*) AS films,
       CAST(sum(coalesce(orcamento, 0)) AS BIGINT) AS total_budget,
       CAST(sum(coalesce(receita, 0)) AS BIGINT) AS total_revenue,
       CASE WHEN sum(coalesce(orcamento, 0)) = 0 THEN NULL
            ELSE sum(coalesce(receita, 0)) / sum(coalesce(orcamento, 0)) END AS ratio,
       median(receita / orcamento) FILTER (WHERE orcamento > 0 AND receita IS NOT NULL) AS median_film_ratio
FROM c GROUP BY anoLancamento_tmdb
""",
        "budget_revenue_correlation": f"""
WITH c AS (
  SELECT anoLancamento_tmdb, CAST(orcamento AS DOUBLE) AS x, CAST(receita AS DOUBLE) AS y
  FROM ({catalog_sql})
  WHERE anoLancamento_tmdb IS NOT NULL AND orcamento IS NOT NULL AND receita IS NOT NULL
)
SELECT anoLancamento_tmdb, count(*) AS films,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS correlation,
       CASE WHEN stddev_pop(x) > 0 THEN regr_slope(y, x) END AS slope
FROM c GROUP BY anoLancamento_tmdb HAVING count(*) >= 3
""",
    }
