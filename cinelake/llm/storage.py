"""Where jobs keep what they write between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.graph import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path in the session's checkpoint folder, which all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read back. Later steps
    start from the files, also after an executor is lost."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
