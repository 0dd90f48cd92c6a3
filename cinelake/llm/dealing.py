"""Blocks of documents, and what they ask about the whole corpus.

Documents are dealt into blocks of a bounded size, evenly, however often a row or
an id repeats. A block sends each distinct key it has once, in sorted runs with one
run for each part of the range of keys. A part sees the runs of all blocks and
answers each of them in its own order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "block int, part int, keys binary, notes binary"
ANSWERS = "block int, part int, n long, answer binary"
_RUN = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("notes", pa.binary())])
_ANSWER = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("n", pa.int64()), ("answer", pa.binary())])


def dealt(docs: DataFrame, n_blocks: int) -> DataFrame:
    """``docs`` with the number of each row's ``block``. Rows are dealt by their place in the input, not by
    a value, so repeated rows spread as well."""
    return docs.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).cast("int"))


def packed(values: np.ndarray) -> bytes:
    """Numbers as planes of bytes, lowest first: planes that are all alike take no room once compressed. The
    planes above the highest byte in use are left out."""
    values = np.ascontiguousarray(values, "<u8")
    n_planes = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([n_planes]) + values.view(np.uint8).reshape(-1, 8)[:, :n_planes].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view("<u8").ravel()


def packed_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def parts(keys: np.ndarray, n_parts: int, bits: int = 64) -> Iterator[tuple[int, slice]]:
    """The part of each stretch of the sorted ``keys`` below ``2**bits``, with the stretch; empty ones are left out."""
    width = (1 << bits) // n_parts + 1
    cuts = np.searchsorted(keys, np.array([i * width for i in range(1, n_parts)], np.uint64))
    cuts = [0, *cuts.tolist(), len(keys)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield i, slice(a, b)


def run_table(rows: Sequence[tuple[int, int, bytes, bytes]]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(_RUN.names, r)) for r in rows], _RUN)


def answer_table(rows: pa.Table, answers: Sequence[np.ndarray]) -> pa.Table:
    """One yes or no for each key of each run."""
    packed_bits = [np.packbits(a).tobytes() for a in answers]
    return pa.table([rows["block"], rows["part"], pa.array([len(a) for a in answers], pa.int64()), pa.array(packed_bits, pa.binary())], schema=_ANSWER)


def answers(told: pa.Table) -> np.ndarray:
    """The answers to a block's runs, in the order of its keys."""
    told = told.sort_by("part")
    found = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n.as_py()) for b, n in zip(told["answer"], told["n"])]
    return np.concatenate([*found, np.zeros(0, np.uint8)]).astype(bool)
