"""Which documents a model may learn from, decided by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``modulus``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus, F.lit(0))


def sampled(share: Column | float, *key: str) -> Column:
    """Whether a row falls into a repeatable random sample of about ``share`` of all keys."""
    return F.pmod(F.xxhash64(*key, F.lit("sample")), F.lit(1 << 30)) < share * float(1 << 30)
