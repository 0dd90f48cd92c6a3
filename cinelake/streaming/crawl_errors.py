"""Hourly response and error counts of the listing crawler over a stream.

Redelivered responses are dropped by request_id however late they come
(the state store remembers every request_id seen); rows count in the
one-hour window of their own fetch time, and late rows update their window
again. Updated windows are written per micro-batch to
``updates/batch=<id>``; the table is each window's latest update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.sources import files


def _windowed(stream: DataFrame) -> DataFrame:
    unique = stream.dropDuplicates(["request_id"])
    return unique.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status") != 200, 1)).alias("errors"),
    )


def start_error_rate(stream: DataFrame, updates_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            F.col("w.start").alias("window_start"), "responses", "errors", F.lit(batch_id).alias("batch")
        )
        files.write_partitions(out, updates_root, ["batch"])

    w = (
        _windowed(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_error_rate(spark: SparkSession, updates_root: str) -> DataFrame:
    u = spark.read.parquet(updates_root)
    w = Window.partitionBy("window_start").orderBy(F.col("batch").desc())
    latest = u.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.select(
        "window_start", "responses", "errors", (F.col("errors") / F.col("responses")).alias("error_rate")
    )
