"""How likely a text is under a language model of subwords and words.

A word's probability is a sum over all ways to cut it into pieces of an existing
vocabulary (the marginal of a unigram lattice, by a forward recursion in log space),
mixed with the word's own share of the training words. Piece weights, word counts
and the mixture all come from the whole training part of the corpus.

Words differ between languages and kinds of text. So texts fall into a few classes by
their letters, each with its own word counts, which fall back on those of the corpus.
Texts also repeat their own words: the longer a text, the likelier are those it had before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.blocks import BLOCK, BUCKET, runs, text_bytes
from cinelake.llm.language_id import BUCKETS, features
from cinelake.llm.storage import written
from cinelake.llm.text_bytes import LOWER, mixed, pieces, powers, spans_hash, sums, word_spans

#: The key that counts ends of documents.
END = np.uint64((1 << 64) - 1)
#: Longer words are scored in parts of so many bytes.
PART = 255
#: Distinct words that are cut into pieces at once, and bytes of words that are scored at once.
LANES, SCORED = 1 << 13, 1 << 17
#: After so many words, a text's own words count as much as the corpus.
OWN_WORDS = 1600
#: Classes of texts, and how much of a class's words comes from the whole corpus.
CLASSES, SHARED = 6, 0.2
#: Parts of 1 in which features are added up: a matrix of 1024 texts has exact sums with 24 bits.
FINE = 1 << 14


@dataclass
class Pieces:
    """Fingerprints, natural log weights and lengths in bytes of a vocabulary's pieces, in the order of their lengths."""

    keys: np.ndarray
    logs: np.ndarray
    sizes: np.ndarray

    @classmethod
    def weighted(cls, model: str, counts: np.ndarray) -> Pieces:
        """The vocabulary of a sentencepiece model file; ``counts`` tells how often each piece was used.
        Every single byte is a piece, so every text has a probability."""
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_file=model)
        weight = {bytes([b]): 0.0 for b in range(256)}
        for i in range(known.get_piece_size()):
            if known.is_control(i) or known.is_unknown(i) or known.is_unused(i):
                continue
            piece = known.id_to_piece(i)
            piece = bytes([int(piece[3:5], 16)]) if known.is_byte(i) else piece.replace("▁", " ").encode()
            weight[piece] = weight.get(piece, 0.0) + float(counts[i])
        begins = np.cumsum([0, *map(len, weight)])
        keys = spans_hash(sums(np.frombuffer(b"".join(weight), np.uint8)), begins[:-1], begins[1:])
        sizes, share = np.diff(begins), np.array(list(weight.values())) + 0.5
        order = np.lexsort((keys, sizes))
        return cls(keys[order], np.log(share / share.sum())[order], sizes[order])

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """The natural log of each word's marginal probability; a blank before a word is part of it."""
        out, word = np.zeros(len(words)), np.arange(len(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        if size.max(initial=0) > PART:
            word = np.repeat(word, -(-size // PART))
            words = [w[k : k + PART] for w in words for k in range(0, len(w), PART)]
            size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")[: np.count_nonzero(size)]
        while len(order):
            these, order = np.split(order, [SCORED // size[order[0]]])
            np.add.at(out, word[these], self._part_logs([words[i] for i in these.tolist()], size[these]))
        return out

    def _part_logs(self, parts: list[bytes], size: np.ndarray) -> np.ndarray:
        """The same for parts of words, the longest first; ``size`` has their lengths."""
        ends = range(1, int(size[0]) + 1)
        begin, running = np.cumsum(size) - size, sums(np.frombuffer(b"".join(parts), np.uint8))
        inverse = powers(len(running), inverse=True)
        # All places where a piece may end: after each part's first byte, then after the second of those that have one, and so on.
        reach = np.searchsorted(-size, -np.array(ends), "right")
        place = np.cumsum([0, *reach])
        until = np.concatenate([begin[:n] + end for end, n in zip(ends, reach.tolist())])
        found = []
        for length in np.unique(self.sizes[self.sizes <= size[0]]).tolist():
            known = slice(*np.searchsorted(self.sizes, [length, length + 1]))
            last = until[place[length - 1] :]
            first = last - length
            h = mixed((running[last] - running[first]) * inverse[first])
            piece = pc.index_in(pa.array(h), value_set=pa.array(self.keys[known]))
            at = np.flatnonzero(piece.is_valid()) + place[length - 1]
            found.append((length, at, self.logs[known][piece.drop_null()], np.searchsorted(at, place).tolist()))
        alpha = np.full((len(ends) + 1, len(parts)), -np.inf)
        alpha[0] = 0.0
        for end in ends:
            here = alpha[end]
            for length, at, logs, cuts in found:
                if length > end:
                    break
                these = slice(cuts[end - 1], cuts[end])
                lane = at[these] - place[end - 1]
                here[lane] = np.logaddexp(here[lane], alpha[end - length, lane] + logs[these])
        return alpha[size, np.arange(len(parts))]


def _words(texts: pa.ChunkedArray, learn: np.ndarray) -> Iterator[tuple]:
    """``(row, data, begin, end, key, document, learn)`` of the words in runs of texts; ``document``
    counts from the run's first row."""
    for row, data, begins in pieces(texts):
        data = LOWER[data]
        begin, end = word_spans(data, begins)
        doc = np.searchsorted(begins, begin, "right") - 1
        yield row, data, begin, end, spans_hash(sums(data), begin, end), doc, learn[row : row + len(begins) - 1]


def _near(docs: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts are nearest to each column of ``centres``, and the sums of their features. Features are rounded to
    whole parts of :data:`FINE`, so the sums do not depend on how the texts are dealt over tasks."""
    k = centres.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(k, np.int64), np.zeros((k, BUCKETS), np.int64)
        for batch in batches:
            for _, x in features(batch.column(0)):
                x = x[x.any(1)]
                own = (x @ centres).argmax(1) == np.arange(k)[:, None]
                n += own.sum(1)
                total += (own.astype(np.float32) @ np.rint(x * FINE)).astype(np.int64)
        at = np.flatnonzero(n)
        sums = pa.array([total[i].tobytes() for i in at], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(n[at]), sums], ["centre", "n", "sums"])

    def merge(rows: pa.Table) -> pa.Table:
        total = np.zeros(BUCKETS, np.int64)
        for sums in rows["sums"]:
            total += np.frombuffer(sums.as_py(), np.int64)
        n = int(rows["n"].to_numpy().sum())
        return pa.table({"centre": rows["centre"][:1], "n": pa.array([n], pa.int64()), "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "centre long, n long, sums binary"
    parts = docs.select("text").mapInArrow(add, schema).withColumn("part", F.spark_partition_id() % 256)
    found = parts.groupBy("centre", "part").applyInArrow(merge, schema).groupBy("centre").applyInArrow(merge, schema)
    n, total = np.zeros(k, np.int64), np.zeros((k, BUCKETS))
    for row in found.collect():
        n[row.centre], total[row.centre] = row.n, np.frombuffer(row.sums, np.int64)
    return n, total


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def text_classes(docs: DataFrame, cells: int = 64, passes: int = 2) -> np.ndarray:
    """Centres of :data:`CLASSES` classes of texts, a column each, by their letter trigrams; none without a text.

    Every text counts in full. The texts first fall into ``cells`` by random directions, and the cells into classes. Then
    each of ``passes`` over the texts moves the centres to the middle of the texts nearest to them. Only sums for
    each cell or class reach the driver."""
    n, total = _near(docs, np.random.default_rng(5).standard_normal((BUCKETS, cells), np.float32))
    if not n.any():
        return np.zeros((0, 1), np.float32)
    n, total = n[n > 0], total[n > 0]
    x = _unit(total)
    centres = x[[n.argmax()]]
    while len(centres) < CLASSES:  # start from large cells that are rather unlike all centres so far
        far = np.maximum(1e-9, 1 - (x @ centres.T).max(1).astype(float)) ** 2
        centres = np.concatenate([centres, x[[(far * n).argmax()]]])
    for _ in range(10):
        own = (x @ centres.T).argmax(1)
        centres = _unit(np.stack([total[own == k].sum(0) if (own == k).any() else c for k, c in enumerate(centres)]))
    for _ in range(passes):
        n, total = _near(docs, np.ascontiguousarray(centres.T))
        centres = np.where(n[:, None] > 0, _unit(total), centres)
    return np.ascontiguousarray(centres.T)


def _class_of(texts: pa.ChunkedArray, centres: np.ndarray) -> np.ndarray:
    out = np.zeros(len(texts), np.int64)
    for row, x in features(texts) if len(centres) else ():
        out[row : row + len(x)] = (x @ centres).argmax(1)
    return out


def _added(at: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of ``counts`` that go to each of ``n`` places."""
    return np.stack([np.bincount(at, c, minlength=n) for c in counts.T], 1).astype(np.int64)


def _distinct(texts: pa.ChunkedArray, learn: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes], list[tuple]]:
    """A block's distinct words in the order of their keys: keys, training counts by class and the words. Then
    ``(row, texts, document, word)`` for runs of texts: the first row, how many there are, and each of their words by
    its document in the run and its place among the distinct ones."""
    keys, spans, found_in = [], [], []
    for row, data, begin, end, key, doc, own in _words(texts, learn):
        at, found = pd.factorize(key)  # in the order of their first places
        first = np.flatnonzero(np.diff(np.maximum.accumulate(at), prepend=-1))
        keys.append(found)
        spans.append((begin[first].astype(np.int32), end[first].astype(np.int32)))
        found_in.append((row, len(own), doc.astype(np.int32), at.astype(np.int32)))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros((0, CLASSES), np.int32), [], []
    found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    del keys
    at, total = at.astype(np.int32), np.zeros(len(found) * CLASSES, np.int32)
    words, new, runs, start = [b""] * len(found), np.zeros(len(at), bool), [], 0
    new[first] = True
    for (_, data, _), (begin, end), (row, n, doc, word) in zip(pieces(texts), spans, found_in):
        here = slice(start, start + len(begin))
        start += len(begin)
        word = at[here][word]
        runs.append((row, n, doc, word))
        own = learn[row + doc]
        np.add.at(total, word[own].astype(np.int64) * CLASSES + kind[row + doc[own]], np.int32(1))
        raw, unseen = LOWER[data].tobytes(), new[here]
        for i, a, b in zip(at[here][unseen].tolist(), begin[unseen].tolist(), end[unseen].tolist()):
            words[i] = raw[a:b]
    return found, total.reshape(-1, CLASSES), words, runs


def _by_class(counts: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(counts, kind).reshape(-1, CLASSES)


def _pieces_used(rows: pa.Table, at: np.ndarray, counts: np.ndarray, model: str) -> np.ndarray:
    """How often a bucket's training words have each piece. Every distinct word counts once, in however many blocks it
    is; ``at`` is the place of each block's words among the distinct ones."""
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_file=model)
    used, done, start = np.zeros(known.get_piece_size(), np.int64), np.zeros(at.max(initial=-1) + 1, bool), 0
    for joined in rows["words"]:
        words = joined.as_py().split(b"\n")
        here = at[start : start + len(words)]
        new = np.flatnonzero(counts[start : start + len(words)].any(1) & ~done[here])
        done[here[new]] = True
        start += len(words)
        for i in range(0, len(new), LANES):
            ids = known.encode([words[k].decode("utf-8", "replace") for k in new[i : i + LANES].tolist()], num_threads=1)
            used += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), minlength=len(used))
    return used


def _totals(rows: pa.Table, model: str) -> pa.Table:
    """A bucket's answers to its blocks: each word's training counts in the whole corpus. A block's own
    counts have 32 bits, their sums 64."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in rows["keys"]]
    counts = np.concatenate([_by_class(n.as_py(), np.int32) for n in rows["counts"]])
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = _added(at, counts, len(found))
    each = total.sum(1)
    ends = np.cumsum([len(k) for k in keys])
    rest = [0] * (len(keys) - 1)
    return pa.table(
        {
            "block": rows["block"],
            "bucket": rows["bucket"],
            "counts": pa.array([total[at[b - len(k) : b]].tobytes() for k, b in zip(keys, ends.tolist())], pa.binary()),
            "tokens": pa.array([int(each.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((each > 0).sum()), *rest], pa.int64()),
            "single": pa.array([int((each == 1).sum()), *rest], pa.int64()),
            "by_class": pa.array([total.sum(0).tolist(), *([0] * CLASSES for _ in rest)], pa.list_(pa.int64())),
            "pieces": pa.array([_pieces_used(rows, at, counts, model).tobytes(), *(None for _ in rest)], pa.binary()),
        }
    )


def _repeats(doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, in order of documents: how many words its document had before, and
    how many of those were the same word."""
    place = np.arange(len(doc))
    pair = doc * (word.max(initial=0) + np.int64(1)) + word
    order = np.argsort(pair, kind="stable")
    new = np.ones(len(doc), bool)
    new[1:] = np.diff(pair[order]) != 0
    same = np.empty(len(doc), np.int64)
    same[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return place - np.searchsorted(doc, doc), same


def score(docs: DataFrame, learn: Column, model: str, own_words: float = OWN_WORDS) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

    ``learn`` tells which rows to learn from; ``model`` is a sentencepiece file that every
    executor can read. Tokens are words (runs of anything but ASCII white space, A-Z in
    lower case) and one end; a null or empty text has only the end. ``base_score`` is the log10
    probability under word counts plus one, ``score`` under the model; ``own_words`` tells after how
    many words a text's own ones count as much as the corpus."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    size = text_bytes(docs)
    n_blocks, n_buckets = size // BLOCK + 1, size // BUCKET + 1
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_blocks)).cast("int").alias("block")
    blocks = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), block)

    centres = text_classes(docs.where(learn))

    def ask(rows: pa.Table) -> pa.Table:
        own = rows["learn"].to_numpy()
        kind = _class_of(rows["text"], centres)
        keys, counts, words = _distinct(rows["text"], own, kind)[:3]
        ends = np.bincount(kind, own, minlength=CLASSES).astype(np.int32)
        keys, counts = np.append(keys, END), np.concatenate([counts, ends[None]])
        words = [w if n else b"" for w, n in zip([*words, b""], counts.any(1).tolist())]
        sent = [(i, keys[s].tobytes(), counts[s].tobytes(), b"\n".join(words[s])) for i, s in runs(keys, n_buckets)]
        bucket, k, n, w = map(list, zip(*sent))
        return pa.table(
            {
                "block": pa.array([rows["block"][0].as_py()] * len(sent), pa.int32()),
                "bucket": pa.array(bucket, pa.int32()),
                "keys": pa.array(k, pa.binary()),
                "counts": pa.array(n, pa.binary()),
                "words": pa.array(w, pa.binary()),
            }
        )

    asked = written(blocks.groupBy("block").applyInArrow(ask, "block int, bucket int, keys binary, counts binary, words binary"), "word-counts")
    answers = asked.groupBy("bucket").applyInArrow(
        lambda rows: _totals(rows, model),
        "block int, bucket int, counts binary, tokens long, distinct long, single long, by_class array<long>, pieces binary",
    )
    answers = written(answers, "word-totals")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for used in batch.column(0):
                found = np.frombuffer(used.as_py(), np.int64)
                total = found + total if len(total) else found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int64()), pa.array(total)], ["piece", "n"])

    used = answers.where("pieces is not null").select("pieces").mapInArrow(unpack, "piece long, n long")
    used = used.groupBy("piece").agg(F.sum("n").alias("n")).orderBy("piece").toPandas()["n"].to_numpy(np.float64)

    wanted = ["tokens", "distinct", "single", *(F.col("by_class")[k] for k in range(CLASSES))]
    n_train, n_distinct, n_single, *class_tokens = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in wanted)).first()
    lattice = Pieces.weighted(model, used) if len(used) else None
    fresh = min(0.5, (n_single + 1) / (n_train + 2))  # the share of words not seen before

    def finish(rows: pa.Table, told: pa.Table) -> pa.Table:
        kind = _class_of(rows["text"], centres)
        keys, _, words, texts = _distinct(rows["text"], np.zeros(len(rows), bool), kind)
        told = told.sort_by("bucket")
        by_class = np.concatenate([_by_class(c.as_py(), np.int64) for c in told["counts"]])
        class_ends, by_class = by_class[-1], by_class[:-1]
        ends, counts = int(class_ends.sum()), by_class.sum(1)
        class_words = np.maximum(1, np.array(class_tokens) - class_ends)
        base, spelled = np.log10(counts + 1.0), np.zeros(len(keys))
        end = (ends + 0.5) / (n_train + 1)  # how likely a text ends at any place
        if len(keys):
            spelled = lattice.word_logs([b" " + w for w in words]) + math.log(fresh)
        del words
        n = len(rows)
        out = {
            "tokens": np.ones(n),
            "known": np.full(n, float(ends > 0)),
            "base": np.full(n, math.log10(ends + 1)),
            "score": math.log10(end) + np.log10((class_ends + 1) / (ends + CLASSES))[kind],
        }
        shared = np.where(class_ends > 0, SHARED, 1.0)
        for row, size, doc, at in texts:
            before, same = _repeats(doc, at)
            k = kind[row + doc]
            counted = (1 - shared[k]) * by_class[at, k] / class_words[k] + shared[k] * counts[at] / max(1, n_train - ends)
            own = np.logaddexp(np.log(np.maximum(same / own_words + (1 - fresh) * counted, 1e-300)), spelled[at])
            own -= np.log1p(before / own_words)
            own = (own + math.log1p(-end)) / math.log(10)
            for name, values in (("tokens", None), ("known", (counts > 0)[at]), ("base", base[at]), ("score", own)):
                out[name][row : row + size] += np.bincount(doc, values, minlength=size)
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": pa.array(out["tokens"].astype(np.int64)),
                "n_known": pa.array(out["known"].astype(np.int64)),
                "train_tokens": pa.array(np.full(n, n_train, np.int64)),
                "base_score": pa.array(out["base"] - out["tokens"] * math.log10(n_train + n_distinct + 1)),
                "score": pa.array(out["score"]),
            }
        )

    schema = f"doc_id {doc_id}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.select("block", "bucket", "counts").groupBy("block")).applyInArrow(finish, schema)
