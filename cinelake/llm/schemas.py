"""Schemas of operators that pass columns of their input through."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_columns(docs: DataFrame, made: str, keep: tuple[str, ...] = ()) -> T.StructType:
    """``doc_id`` as in ``docs``, then the columns of the DDL text ``made``, then those in ``keep``."""
    inner = T.StructType.fromDDL(made)
    return T.StructType([docs.schema["doc_id"], *inner.fields, *(docs.schema[c] for c in keep)])
