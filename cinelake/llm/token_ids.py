"""Tokenized corpora in a compact file format, for training jobs to read back.

A file is a Parquet table with one row for each block of documents, so Spark's
commit protocol covers it on any storage. In a block, token ids are replaced by
their rank in the block's own frequency order and written with one to four bytes
each; two bits for each id, kept apart in control bytes, tell how many.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.letter_runs import MARKS, LetterRuns

#: Token ids of a block; a longer document is a block of its own.
BLOCK = 1 << 21

#: For each control byte, which of the 16 bytes of its four ids are written.
_WRITTEN = np.array([[[j <= (c >> 2 * i & 3) for j in range(4)] for i in range(4)] for c in range(256)])

BLOCK_SCHEMA = (
    "part int, block int, doc_ids array<bigint>, sizes array<bigint>, ids_by_rank binary, control binary, data binary"
)


def encode(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(ids_by_rank, control, data)`` of unsigned 32-bit token ids."""
    known, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(known), np.uint32)
    rank[order] = np.arange(len(known), dtype=np.uint32)
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank[at]
    more = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = more[:, 0] | more[:, 1] << 2 | more[:, 2] << 4 | more[:, 3] << 6
    return known[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8)[_WRITTEN[control].ravel()].tobytes()


def decode(ids_by_rank: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids behind :func:`encode`'s result."""
    written = _WRITTEN[np.frombuffer(control, np.uint8)].ravel()
    out = np.zeros(len(written), np.uint8)
    out[written] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids_by_rank, "<u4")[out.view("<u4")[:n]]


class Encoder(dict):
    """Token ids (as little-endian bytes) by word, for tokenizers that drop white space
    and so tokenize each word on its own. Emptied once it holds ``most`` words."""

    def __init__(self, path: str, most: int = 800_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.letters = LetterRuns(self.tokenizer)
        if self.tokenizer.encode(" a \n a ", add_special_tokens=False).ids != 2 * self.tokenizer.encode("a", add_special_tokens=False).ids:
            raise ValueError(f"{path}: white space matters to this tokenizer")

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if letters != word and letters.isascii() and letters.isalpha():
            return self[letters] + self[word[len(letters) :]]
        found = self.letters.tokens(letters)
        if found is None:
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array([t.id for t in found], "<u4").tobytes() + (self[word[len(letters) :]] if letters != word else b"")

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _blocks(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[dict]:
    encoder, end = _encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    part, block, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

    def packed() -> dict:
        by_rank, control, data = encode(np.frombuffer(b"".join(texts), "<u4"))
        sizes = [len(t) // 4 for t in texts]
        return dict(part=part, block=block, doc_ids=doc_ids, sizes=sizes, ids_by_rank=by_rank, control=control, data=data)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.ids(text.as_py() or "") + end
            if texts and held + len(ids) > 4 * BLOCK:
                yield packed()
                block, doc_ids, texts, held = block + 1, [], [], 0
            doc_ids.append(doc_id)
            texts.append(ids)
            held += len(ids)
    if texts:
        yield packed()


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int) -> None:
    """Tokenize every text (null: empty), append ``end_id`` to each and write all ids to
    ``path`` in ascending order of ``doc_id``; rows with the same id follow each other."""
    names = ["part", "block", "doc_ids", "sizes", "ids_by_rank", "control", "data"]
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_pylist([row], pa.schema(list(zip(names, kinds))))

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, BLOCK_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document in the files at ``path``:
    the ids before it in the whole corpus, its own ids and their checksum."""
    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    blocks = files.select("part", "block", size.alias("n"))
    # Two levels of running sums: over the parts, of which there are as many as writing tasks, and within each.
    parts = blocks.groupBy("part").agg(F.sum("n").alias("part_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("base"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = decode(row["ids_by_rank"], row["control"], row["data"], int(ends[-1])).astype("<u4")
                begins = ends - row["sizes"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["part"], np.int32)),
                        pa.array(np.full(n, row["block"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins.astype(np.int64)),
                        pa.array(row["sizes"], pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)], pa.int64()),
                    ],
                    ["part", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    docs = files.mapInArrow(run, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )
