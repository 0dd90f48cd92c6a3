"""Finding passages of benchmark texts in a corpus.

Each task indexes its documents shard by shard and looks all benchmark phrases up in
the index. A shard is a sequence of word numbers; its index holds the Burrows-Wheeler
transform in a wavelet matrix, which counts any word before any place in a few steps,
and the text positions of some suffixes. Only runs of words that benchmark texts also
use go into the index, since a phrase can occur nowhere else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.schemas import with_columns
from cinelake.llm.text_bytes import ALPHANUMERIC, LOWER, pieces, spans_hash, sums, word_spans

#: Words of a phrase; a benchmark text with fewer is one phrase.
PHRASE = 13
#: Bytes of text of a shard.
SHARD = 1 << 23
#: One in so many suffix positions is kept.
STEP = 8


class ShardIndex:
    """An FM-index over a sequence of word numbers from 1; 0 ends a run and is in no phrase."""

    def __init__(self, words: np.ndarray, n_words: int):
        n, ends = len(words), words == 0
        # Sort suffixes by doubling the number of words compared; ends of runs differ from each other.
        rank = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + int(ends.sum()))
        k, order = 1, np.argsort(rank, kind="stable")
        while True:
            key = rank[order]
            new = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if n else key
            rank[order] = new
            if not n or new[-1] == n - 1:
                break
            later = np.zeros(n, np.int64)
            later[:-k] = rank[k:] + 1
            rank = rank * (n + 1) + later
            order, k = np.argsort(rank, kind="stable"), 2 * k
        before = words[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=n_words + 1))])
        self.levels: list[tuple[int, int, np.ndarray]] = []
        row = before
        for bit in reversed(range(max(1, int(n_words).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            self.levels.append((bit, int(n - ones.sum()), np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])))
            row = np.concatenate([row[~ones], row[ones]])
        self.before = before
        kept = (order % STEP == 0) | (before == 0)  # the first word of a run is kept, so no walk leaves its run
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - kept, order[kept]

    def count(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before each place."""
        begin = np.zeros(len(word), np.int64)
        for bit, zeros, ones in self.levels:
            high = (word >> bit & 1).astype(bool)
            begin = np.where(high, zeros + ones[begin], begin - ones[begin])
            place = np.where(high, zeros + ones[place], place - ones[place])
        return place - begin

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase, found from its last word to its first."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        for j in reversed(range(phrases.shape[1])):
            word = phrases[:, j]
            low, high = (self.first[word] + self.count(word, x) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Where each suffix begins: walk back to one whose position is kept."""
        out, steps, open_ = np.zeros(len(suffix), np.int64), np.zeros(len(suffix), np.int64), np.arange(len(suffix))
        at = suffix.copy()
        while len(open_):
            here = at[open_]
            found = self.kept[here]
            out[open_[found]] = self.positions[self.kept_before[here[found]]] + steps[open_[found]]
            open_ = open_[~found]
            word = self.before[at[open_]]
            at[open_] = self.first[word] + self.count(word, at[open_])
            steps[open_] += 1
        return out


@dataclass
class Phrases:
    """``vocabulary``: sorted word fingerprints; ``by_size``: for each length, distinct phrases as
    word numbers; ``items``: for each length, the items that hold each of these."""

    vocabulary: np.ndarray
    by_size: dict[int, np.ndarray]
    items: dict[int, list[list[str | None]]]


def phrases(benchmark: DataFrame, largest: int = 64 << 20) -> Phrases:
    """All phrases of the columns ``item_id`` and ``text``, for every task to search.

    Benchmarks are small beside a corpus. Their texts go to the driver and to every
    task, so more than ``largest`` bytes of them raise a ValueError; check such a
    collection in parts."""
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > largest:
        raise ValueError(f"benchmark texts have {size} bytes; at most {largest} are searched at once")
    rows = texts.collect()
    words: list[np.ndarray] = []
    for _, data, begins in pieces(pa.array([r["text"] for r in rows], pa.large_string())):
        data = LOWER[data]
        begin, end = word_spans(data, begins, ALPHANUMERIC)
        words += np.split(spans_hash(sums(data), begin, end), np.searchsorted(begin, begins[1:-1]))
    vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for r, w in zip(rows, words):
        numbers = (np.searchsorted(vocabulary, w) + 1).tolist()
        size = min(PHRASE, len(numbers))
        for i in range(len(numbers) - size + 1) if size else ():
            found[size][tuple(numbers[i : i + size])].add(r["item_id"])
    return Phrases(
        vocabulary,
        {k: np.array(list(v), np.int64) for k, v in found.items()},
        {k: [sorted(x - {None}) for x in v.values()] for k, v in found.items()},
    )


def _shard(ids: np.ndarray, wanted: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(phrase, first word, size)`` of all occurrences in a shard, given its words' numbers
    with a 0 for words no benchmark text has and between documents."""
    known = np.concatenate([[False], ids > 0, [False]])
    begin, end = np.flatnonzero(known[1:] & ~known[:-1]), np.flatnonzero(known[:-1] & ~known[1:])
    long = end - begin >= min(wanted.by_size)
    begin, size = begin[long], (end - begin)[long] + 1  # with the 0 that ends it
    if not len(begin):
        return
    source = np.repeat(begin - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    index = ShardIndex(np.append(ids, 0)[source], len(wanted.vocabulary))
    for length, sought in wanted.by_size.items():
        low, high = index.search(sought)
        n = high - low
        suffix = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        yield np.repeat(np.arange(len(sought)), n), source[index.locate(suffix)], length


def scan(docs: DataFrame, wanted: Phrases, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` for each row, and the columns in ``keep``: its words (runs of digits, letters and
    non-ASCII characters; A-Z count as lower case), those inside an occurrence of a phrase, the
    items found, and the byte ranges to remove, merged. A null text has no words.
    Items without an id hit words but are not listed."""
    made = "n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>"
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def shard(parts: list[tuple[np.ndarray, ...]]) -> tuple[list, list, list, list]:
        """The columns after ``doc_id``. parts: word numbers, begins, ends and each document's first word."""
        sizes = np.concatenate([np.diff(first) for *_, first in parts])
        ids, begin, end = (np.concatenate([p[i] for p in parts]) for i in range(3))
        first = np.concatenate([[0], np.cumsum(sizes)])
        # A 0 before each document keeps phrases from reaching into the next.
        gap = np.repeat(np.arange(1, len(sizes) + 1), sizes)
        spaced = np.zeros(len(ids) + len(sizes) + 1, np.int64)
        spaced[np.arange(len(ids)) + gap] = ids
        cover, items = np.zeros(len(ids) + 1, np.int64), defaultdict(set)
        for phrase, at, length in _shard(spaced, wanted) if wanted.by_size else ():
            doc = np.searchsorted(first + np.arange(len(first)), at, "right") - 1
            at = at - doc - 1
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length, -1)
            for d, p in np.unique(np.stack([doc, phrase], 1), axis=0).tolist():
                items[d].update(wanted.items[length][p])
        hit = np.cumsum(cover[:-1]) > 0
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[first])
        spans: list[list[dict]] = [[] for _ in sizes]
        for d in np.flatnonzero(n_hit):
            h = np.concatenate([[False], hit[first[d] : first[d + 1]], [False]])
            a, b = np.flatnonzero(h[1:] & ~h[:-1]) + first[d], np.flatnonzero(h[:-1] & ~h[1:]) + first[d] - 1
            spans[d] = [{"begin": x, "end": y} for x, y in zip(begin[a].tolist(), end[b].tolist())]
        return sizes.tolist(), n_hit.tolist(), [sorted(items[d]) if d in items else [] for d in range(len(sizes))], spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            parts, held = [], 0
            for _, data, begins in pieces(batch.column(1)):
                data = LOWER[data]
                begin, end = word_spans(data, begins, ALPHANUMERIC)
                words = spans_hash(sums(data), begin, end)
                at = np.minimum(np.searchsorted(wanted.vocabulary, words), max(0, len(wanted.vocabulary) - 1))
                ids = np.where(wanted.vocabulary[at] == words, at + 1, 0) if len(wanted.vocabulary) else np.zeros(len(words), np.int64)
                first = np.searchsorted(begin, begins)
                base = np.repeat(begins[:-1], np.diff(first))
                parts.append((ids, begin - base, end - base, first))
                held += len(data)
                if held >= SHARD:
                    for column, more in zip(columns, shard(parts)):
                        column += more
                    parts, held = [], 0
            if parts:
                for column, more in zip(columns, shard(parts)):
                    column += more
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds), *batch.columns[2:]],
                ["doc_id", "n_words", "n_hit", "items", "spans", *keep],
            )

    return docs.select("doc_id", "text", *keep).mapInArrow(run, with_columns(docs, made, keep))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether benchmark passages make up a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def items_digest(items: str = "items"):
    """A checksum of the item ids, joined with commas in text order."""
    return F.sha2(F.array_join(F.array_sort(F.col(items)), ",").cast("binary"), 256)
