"""Newly landed raw files turned continuously into trusted snapshot rows.

Two streaming queries read the same stream of landed lines: one writes the
trusted rows into ``dt=<landing day>`` folders, the other writes the
quarantined lines to a side table. Both use Spark's file sink, whose commit
log makes every micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.plans import landing, trusted


def start_landed_to_trusted(
    stream: DataFrame,
    trusted_root: str,
    quarantine_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the trusted-rows query and the quarantine query; returns both."""
    parsed = landing.parse_landed_lines(stream)
    rows = trusted.trusted_from_parsed(parsed).select(*trusted.TRUSTED_COLUMNS, F.col("landing_date").alias("dt"))
    bad = parsed.where(F.col("f.reason").isNotNull()).select(
        "landing_path", "line_no", "line", "landing_date", F.col("f.reason").alias("reason")
    )
    started = []
    for df, path, name, by in (
        (rows, trusted_root, "trusted", ["dt"]),
        (bad, quarantine_root, "quarantine", ["landing_date"]),
    ):
        w = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
            .partitionBy(*by)
            .outputMode("append")
        )
        if trigger:
            w = w.trigger(**trigger)
        started.append(w.start())
    return started[0], started[1]
