"""A per-film detail table kept current from a stream of detail responses.

A streaming aggregation keyed by film id holds, in Spark's state store,
the number of responses and the best response so far (latest success,
else latest response, ties by request_id), so arrival order never matters.
Each micro-batch's updated keys are written to ``updates/batch=<id>``;
replaying a batch rewrites the same folder. The table is the latest update
per id (:func:`read_detail_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.json import DETAIL_BODY, computed_once, detail_columns
from cinelake.sources import files


def _aggregate(stream: DataFrame) -> DataFrame:
    ok = F.col("status") == 200
    order = F.struct(ok.alias("ok"), F.col("fetched_at"), F.col("request_id"))
    return stream.groupBy("id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(order.alias("o"), F.struct("status", "fetched_at", "body").alias("c"))).alias("best"),
    )


def _write_updates(batch: DataFrame, batch_id: int, updates_root: str) -> None:
    out = batch.select("id", "attempts", F.col("best.c").alias("c"), F.lit(batch_id).alias("batch"))
    files.write_partitions(out, updates_root, ["batch"])


def start_detail_table(stream: DataFrame, updates_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    w = (
        _aggregate(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, i: _write_updates(b, i, updates_root))
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_detail_table(spark: SparkSession, updates_root: str) -> DataFrame:
    """The current detail table: each id's latest update, bodies parsed."""
    u = spark.read.parquet(updates_root)
    latest = u.withColumn("_rn", F.row_number().over(Window.partitionBy("id").orderBy(F.col("batch").desc())))
    latest = computed_once(
        latest.where("_rn = 1"), "_d", F.when(F.col("c.status") == 200, F.from_json(F.col("c.body"), DETAIL_BODY))
    )
    d = detail_columns(F.col("_d"))
    return latest.select(
        "id",
        F.col("c.status").alias("status"),
        F.col("c.fetched_at").alias("fetched_at"),
        "attempts",
        d["budget"].alias("budget"),
        d["imdb_id"].alias("imdb_id"),
        d["runtime"].alias("runtime"),
        d["revenue"].alias("revenue"),
    )
