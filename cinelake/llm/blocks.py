"""Questions that every part of a corpus asks about all other parts.

Documents are dealt into blocks of a bounded size. A block sends each distinct
64-bit key it has once, in sorted runs, to the buckets that share out the range of
keys; a bucket sees all blocks' runs for its part of the range and answers each run
in its order. So a key that occurs in a third of all documents costs no more than
one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text of a block, and for each bucket.
BLOCK, BUCKET = 12 << 20, 16 << 20


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts together."""
    return docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def runs(keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """The bucket of each part of the sorted ``keys``, with the part; buckets without keys are left out."""
    width = (1 << 64) // n_buckets + 1
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, n_buckets)], np.uint64))
    cuts = [0, *cuts.tolist(), len(keys)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield i, slice(a, b)
