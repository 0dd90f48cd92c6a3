"""Cross-checks against the independent box-office files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Box-office amounts are in millions; a gross within 5% counts as matching.
UNIT = 1_000_000
TOLERANCE = 0.05


def _ranked_files(bench: DataFrame) -> DataFrame:
    """Distinct files ranked by received_at, newest first. The window spans the
    list of received files only, one row per file."""
    files = bench.select("file_name", "received_at").distinct()
    w = Window.orderBy(F.col("received_at").desc(), F.col("file_name").desc())
    return files.select("file_name", F.row_number().over(w).alias("age"))


def latest_benchmark(bench: DataFrame) -> DataFrame:
    """Records of the most recently received file."""
    latest = _ranked_files(bench).where("age = 1").select("file_name")
    return bench.join(latest, "file_name", "left_semi")


def reconcile_actors(af: DataFrame, bench: DataFrame, unit: float = UNIT, tolerance: float = TOLERANCE) -> DataFrame:
    """Per artist: film count, gross (in ``unit``) and top film on both sides,
    the gross difference and a status. Never fails on a difference."""
    pipe = af.groupBy("nomeArtista").agg(
        F.count(F.lit(1)).alias("pipeline_films"),
        (F.sum("receita") / F.lit(float(unit))).alias("pipeline_gross"),
        F.min_by("titulo", F.struct((-F.col("receita")).alias("r"), F.col("imdb_id"))).alias("pipeline_top_movie"),
    )
    b = latest_benchmark(bench).select(
        F.col("actor"),
        F.col("number_of_movies").alias("benchmark_films"),
        F.col("total_gross").cast("double").alias("benchmark_gross"),
        F.col("top_movie").alias("benchmark_top_movie"),
    )
    j = pipe.join(b, pipe["nomeArtista"] == b["actor"], "full")
    diff = F.col("pipeline_gross") - F.col("benchmark_gross")
    status = (
        F.when(F.col("actor").isNull(), "only_pipeline")
        .when(F.col("nomeArtista").isNull(), "only_benchmark")
        .when(
            (F.col("pipeline_films") == F.col("benchmark_films"))
            & (F.abs(diff) <= F.lit(tolerance) * F.col("benchmark_gross")),
            "match",
        )
        .otherwise("differs")
    )
    return j.select(
        F.coalesce("nomeArtista", "actor").alias("name"),
        "pipeline_films",
        "pipeline_gross",
        "pipeline_top_movie",
        "benchmark_films",
        "benchmark_gross",
        "benchmark_top_movie",
        diff.alias("gross_diff"),
        status.alias("status"),
    )


def benchmark_file_changes(bench: DataFrame) -> DataFrame:
    """Artists added, removed, changed or the same between the two latest files."""
    ranked = _ranked_files(bench).where("age <= 2")
    r = bench.join(ranked, "file_name")
    cols = ["number_of_movies", "total_gross", "top_movie", "top_movie_gross"]
    new = r.where("age = 1").select("actor", *[F.col(c).alias("new_" + c) for c in cols], F.lit(True).alias("in_new"))
    old = r.where("age = 2").select("actor", *[F.col(c).alias("old_" + c) for c in cols], F.lit(True).alias("in_old"))
    j = new.join(old, "actor", "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col("new_" + c).eqNullSafe(F.col("old_" + c))
    status = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(same, "same")
        .otherwise("changed")
    )
    return j.select("actor", status.alias("status"), "old_total_gross", "new_total_gross")
