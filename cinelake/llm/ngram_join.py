"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is a sparse matrix product: documents by shingles (distinct n-grams of
words), times its transpose, block by block of shingles. Sizes bound the work. Two
documents can only be similar enough if they share one of the few shingles that come
first in a common order of all shingles, so only that part of the matrix is
multiplied. A shingle near the end of a set leaves little room for further overlap:
entries that leave too little for the sizes of both sets are not multiplied, and a
pair whose overlap stays too small is dropped before the texts are compared. So is a
pair whose sketches differ too much: a sketch tells for each of 1024 classes of
shingles whether a set has an odd number of them, and two sets differ in at least as
many shingles as their sketches do in bits.

Every group of documents must end up together, but not every pair in it needs a
look. First each document is compared with the smallest one in its blocks, which
joins up large groups in linear work. Only pairs in different groups are multiplied
out after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.components import components
from cinelake.llm.splits import sampled
from cinelake.llm.storage import written
from cinelake.llm.text_bytes import LOWER, mixed, pieces, spans_hash, sums, windows_hash, word_spans

N = 5
#: Two documents link when LINK[1] * overlap >= LINK[0] * (distinct shingles of both).
LINK = (3, 4)
#: Up to so many document ids are sent to every task (some 40 MB); more are joined by a shuffle.
FEW_IDS = 1_000_000
#: 64-bit numbers of a sketch.
SKETCH = 16


def shingles(column: pa.Array, n: int = N) -> Iterator[np.ndarray]:
    """For each text, the sorted fingerprints of its distinct ``n``-word shingles; A-Z count as
    lower case. A text of fewer words has one shingle, all of it; one without words has none."""
    for _, data, begins in pieces(column):
        data = LOWER[data]
        begin, end = word_spans(data, begins)
        words = spans_hash(sums(data), begin, end)
        grams = windows_hash(words, n)
        first = np.searchsorted(begin, begins)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield mixed(windows_hash(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0]


def _leading(n: int) -> int:
    """How many shingles of ``n``, in the common order, must hold one that a similar document shares."""
    return n - -(-LINK[0] * n // LINK[1]) + 1


def _sets(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, d1, d2, sketch)``: the size of each document's set, a 128-bit digest and the sketch of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, d1, d2, sketches = [], [], [], []
            for s in shingles(batch.column(1)):
                n.append(len(s))
                d1.append(int(s.sum(dtype=np.uint64)) - (1 << 63))
                d2.append(int(mixed(s + np.uint64(1)).sum(dtype=np.uint64)) - (1 << 63))
                odd = np.bincount((s % np.uint64(64 * SKETCH)).view(np.int64), minlength=64 * SKETCH) & 1
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, d1, d2)), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "d1", "d2", "sketch"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, d1 long, d2 long, sketch array<long>")


def common_shingles(docs: DataFrame, share: float = 1 / 8, most: int = 2_000_000) -> np.ndarray:
    """Shingles that many documents have (three in a sample of ``share`` of them), the
    commonest if there are more than ``most``. They come last in the common order. The
    order only decides how fast the join is, never its result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in shingles(batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["s"])

    rows = docs.where(sampled(share, "doc_id")).mapInArrow(run, "s long")
    counted = written(rows.groupBy("s").agg(F.count("*").alias("n")).where("n >= 3"), "common-shingles")
    least, total = 3, 0
    for n, shingles_ in sorted(counted.groupBy("n").count().collect(), reverse=True):
        total += shingles_
        if total > most:
            least = n + 1
            break
    return np.sort(counted.where(F.col("n") >= least).select("s").toPandas()["s"].to_numpy(np.int64).view(np.uint64))


def _leading_shingles(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """``(s, doc_id, rest)``: each document's shingles that come first in the common order, and
    how many shingles of its set come from there on, the shingle itself included."""
    maybe = np.zeros(1 << 20, bool)
    maybe[common >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, rest = [], []
            for s in shingles(batch.column(1)):
                late = maybe[s >> np.uint64(44)]
                if late.any():
                    at = np.flatnonzero(late)
                    late[at] = common[np.minimum(np.searchsorted(common, s[at]), len(common) - 1)] == s[at]
                    s = np.concatenate([s[~late], s[late]])
                out.append(s[: _leading(len(s))] if len(s) else s)
                rest.append(np.arange(len(s), len(s) - len(out[-1]), -1, dtype=np.int64))
            if not out:
                continue
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(s) for s in out])
            columns = [np.concatenate(out).view(np.int64), ids, np.concatenate(rest)]
            for i in range(0, len(ids), 1 << 18):
                part = [pa.array(c[i : i + (1 << 18)], pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays(part, ["s", "doc_id", "rest"])

    return docs.mapInArrow(run, "s long, doc_id long, rest long")


def _enough(overlap: Column, n_a: str, n_b: str) -> Column:
    """Whether sets of these sizes can be similar if they share at most ``overlap`` shingles."""
    return (LINK[0] + LINK[1]) * F.least(overlap, n_a, n_b) >= LINK[0] * (F.col(n_a) + F.col(n_b))


def _most_overlap() -> Column:
    """The shingles a pair shares in its joined rows, and all that may follow the last of them."""
    return F.count("*") - 1 + F.least(F.min("rest_a"), F.min("rest_b"))


def _in_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of documents that occur in ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= FEW_IDS:
        ids = F.broadcast(ids)  # spares a shuffle of all rows
    return rows.join(ids, "doc_id", "left_semi")


def _with_close_sketches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that can be similar, as far as their sketches tell. No similar pair is lost."""
    found = _in_pairs(sets.select("doc_id", "n_shingles", "sketch"), pairs).distinct()
    for side in "ab":
        pairs = pairs.join(found.toDF(side, f"n_{side}", f"sketch_{side}"), side)
    differ = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH))
    return pairs.where(_enough((F.col("n_a") + F.col("n_b") - differ) / 2, "n_a", "n_b")).select("a", "b").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough, by their whole sets."""
    pairs = written(_with_close_sketches(written(pairs, "pairs"), sets), "close-pairs")
    texts = written(_in_pairs(docs, pairs).dropDuplicates(["doc_id"]), "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingles(batch.column(2)), _repeated(batch.column(1), batch.column(3))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(LINK[1] * both >= LINK[0] * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return written(rows.mapInArrow(run, "a long, b long"), "links")


def _repeated(ids: pa.Array, column: pa.Array) -> Iterator[np.ndarray]:
    """Like :func:`shingles`, computed once for neighbouring rows with the same id."""
    last, found = None, None
    for i, doc_id in enumerate(ids.to_pylist()):
        if doc_id != last or found is None:
            last, found = doc_id, next(shingles(column.slice(i, 1)))
        yield found


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row: the size of the text's set of 5-word
    shingles and the smallest id among all documents it is linked with, directly or
    through others. Two documents link when their sets' Jaccard similarity is 0.75 or
    more. A text without words, or null, links with nothing; rows that share an id
    count as one document; a row without an id has no component."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    sets = written(_sets(docs), "shingle-sets")
    full = sets.where("n_shingles > 0 and doc_id is not null").drop("sketch")

    # Equal sets first: one document stands for all of its copies.
    first = full.groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("first"))
    copies = written(full.join(first, ["n_shingles", "d1", "d2"]).select("doc_id", "first", "n_shingles").distinct(), "copies")
    alone = copies.where("doc_id = first").select("doc_id", F.col("n_shingles").alias("n"))

    block = Window.partitionBy("s")
    blocks = _leading_shingles(known, common_shingles(known))
    blocks = blocks.withColumns({"low": F.min(F.struct("doc_id", "rest")).over(block), "high": F.max("doc_id").over(block)})
    shared = blocks.where("low.doc_id != high").select("s", "doc_id", "rest", F.col("low.doc_id").alias("low"), F.col("low.rest").alias("low_rest"))
    shared = written(shared, "shared-shingles")

    def standing_for(ids: str, side: str) -> DataFrame:
        return copies.select(F.col("doc_id").alias(ids), F.col("first").alias(side), F.col("n_shingles").alias(f"n_{side}"))

    stars = shared.where("doc_id != low").withColumnsRenamed({"rest": "rest_a", "low_rest": "rest_b"})
    stars = stars.groupBy("doc_id", "low").agg(_most_overlap().alias("overlap"))
    stars = stars.join(standing_for("doc_id", "a"), "doc_id").join(standing_for("low", "b"), "low")
    stars = stars.where("a != b").where(_enough(F.col("overlap"), "n_a", "n_b")).select("a", "b").distinct()
    links = _similar(stars, sets, known)
    groups = components(links)

    # What is left: documents that share leading shingles across groups.
    grouped = alone.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    grouped = grouped.select("doc_id", "n", F.coalesce("component_id", "doc_id").alias("c"))
    rows = written(shared.select("s", "doc_id", "rest").join(grouped, "doc_id"), "grouped-shingles")
    mixed_blocks = rows.groupBy("s").agg(F.min("c").alias("low"), F.max("c").alias("high"), F.min("n").alias("least")).where("low != high")
    rows = rows.join(mixed_blocks.select("s", "least"), "s").where(_enough(F.col("rest"), "n", "least") | (F.col("least") < F.col("rest")))
    sides = [rows.select("s", *(F.col(k).alias(f"{k}_{side}") for k in ("doc_id", "n", "c", "rest"))) for side in "ab"]
    # The order is the same in all sets, so the rows left out here come after those that stay.
    left = _enough(F.least("rest_a", "rest_b"), "n_a", "n_b")
    both = sides[0].withColumnRenamed("s", "s_a").join(sides[1], (F.col("s_a") == F.col("s")) & (F.col("c_a") < F.col("c_b")) & left)
    pairs = both.groupBy("doc_id_a", "doc_id_b", "n_a", "n_b").agg(_most_overlap().alias("overlap"))
    pairs = pairs.where(_enough(F.col("overlap"), "n_a", "n_b"))
    more = _similar(pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")), sets, known)

    own = copies.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(links.union(more).union(own)).withColumnRenamed("id", "doc_id")
    return sets.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
