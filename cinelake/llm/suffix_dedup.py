"""Removing passages that an earlier document already has, byte for byte.

Every position of a text starts a suffix; two suffixes with the same first 50 bytes
are a repeated passage. Blocks of documents, in the order of their ids, sort what they
have and exchange the sorted runs, front-coded; each part of the exchange merges the
runs for its stretch of the order and answers every block.

Most suffixes need not travel. In every 50 bytes, the smallest fingerprint of the 24-byte
strings inside is picked, and neighbouring suffixes mostly share their pick. Such a
stretch of suffixes travels as one entry: its pick, and a fingerprint of all its bytes.
Equal suffixes have equal picks. So a stretch that an earlier document has as a whole is
repeated as a whole, and a pick that comes with one stretch only leaves nothing to ask. Single
suffixes are compared only where different stretches share a pick, mostly at the ends of
repeated passages, and once for all copies of a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm import dealing
from cinelake.llm.blocks import text_bytes
from cinelake.llm.schemas import with_columns
from cinelake.llm.text_bytes import mixed, pieces, powers, sums

#: Bytes of a passage, and of the strings inside from which one is picked.
PASSAGE, STRING = 50, 24
#: Bytes of text of a block, and for each part of the exchange of suffixes; stretches are fewer, so their parts take three times the text.
BLOCK, BUCKET = 5 << 20, 8 << 20
_NO_ID = np.iinfo(np.int64).max
#: What a block is told about a stretch: nothing more to ask, an earlier block has it, or its suffixes are to be compared.
_SETTLED, _EARLIER, _COMPARE = 0, 1, 2


def _picks(data: np.ndarray, begins: np.ndarray, running: np.ndarray) -> np.ndarray:
    """The pick of each suffix; 0 for one that is shorter than a passage, which has no part in anything."""
    if len(data) < PASSAGE:
        return np.zeros(0, np.uint64)
    low = running[STRING:] - running[:-STRING]
    low *= powers(len(low), inverse=True)
    low = mixed(low)
    width, reach = PASSAGE - STRING + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: reach - width], low[width - reach :])
    for end in begins[1:]:  # suffixes that reach into the next text
        low[max(0, end - PASSAGE + 1) : end] = 0
    return low


def _prints(running: np.ndarray, begin: np.ndarray, end: np.ndarray | int) -> np.ndarray:
    return mixed((running[end] - running[begin]) * powers(len(running), inverse=True)[begin])


def _places(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All places from each ``begin`` up to its ``end``."""
    size = end - begin
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


class _Stretches:
    """The stretches of a block of documents in the order of their ids.

    ``pick`` and ``whole`` are the distinct ones, in order, ``first`` the smallest id that has each; ``entry`` tells
    which of them stands at each of the places ``begin`` to ``end`` of a piece of the texts."""

    def __init__(self, rows: pa.Table, bits: int):
        self.rows = rows = rows.sort_by("doc_id")
        ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
        self.pieces, begins, ends, picks, wholes, docs = [], [], [], [], [], []
        for row, data, starts in pieces(rows["text"]):
            running = sums(data)
            low = _picks(data, starts, running)
            change = np.flatnonzero(np.append(True, low[1:] != low[:-1])[: len(low)])
            begin, end = change, np.append(change[1:], len(low))[: len(change)]
            begin, end = begin[low[change] > 0], end[low[change] > 0]
            # The running sums take eight times the text, so they are made again where suffixes are looked at.
            self.pieces.append((data, starts))
            begins.append(begin)
            ends.append(end)
            # Picks are the smallest of many, so they are spread over the range again for the parts to be alike in size.
            picks.append(mixed(low[begin]) >> np.uint64(64 - bits))
            wholes.append(_prints(running, begin, end + PASSAGE - 1))
            docs.append(ids[row + np.searchsorted(starts, begin, "right") - 1])
        self.begin, self.end, self.cuts = begins, ends, np.cumsum([len(b) for b in begins])[:-1]
        p, w = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (picks, wholes))
        self.doc = np.concatenate([np.zeros(0, np.int64), *docs])
        del picks, wholes, docs
        # Places are in the order of ids, and so are the equal ones after this.
        order = np.lexsort((w, p))
        p, w = p[order], w[order]
        new = np.append(True, (p[1:] != p[:-1]) | (w[1:] != w[:-1]))[: len(p)]
        self.pick, self.whole, self.least = p[new], w[new], order[new]
        self.first = self.doc[self.least]
        self.entry = np.empty(len(p), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        # Picks that two documents of the block have.
        at = np.flatnonzero(np.append(True, p[1:] != p[:-1])[: len(p)])
        by_pick = self.doc[order]
        several = np.minimum.reduceat(by_pick, at) < np.maximum.reduceat(by_pick, at) if len(at) else np.zeros(0, bool)
        self.several = np.repeat(several, np.diff(np.append(at, len(p))))[new]

    def suffixes(self, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each piece: places, fingerprints and ids of the suffixes in the ``chosen`` stretches."""
        for (data, _), begin, end, doc, keep in zip(self.pieces, self.begin, self.end, np.split(self.doc, self.cuts), np.split(chosen, self.cuts)):
            place = _places(begin[keep], end[keep])
            prints = _prints(sums(data), place, place + PASSAGE) if len(place) else np.zeros(0, np.uint64)
            yield place, prints, np.repeat(doc[keep], (end - begin)[keep])

    def compared(self, told: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct suffixes to compare, in order, with the smallest id that has each; one copy of each stretch has them all."""
        chosen = np.zeros(len(self.doc), bool)
        chosen[self.least[told == _COMPARE]] = True
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64)), *((k, d) for _, k, d in self.suffixes(chosen))]
        keys, docs = (np.concatenate(x) for x in zip(*found))
        del found
        keys, first = np.unique(keys, return_index=True)
        return keys, docs[first]


def _in_order(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, list[np.ndarray]]:
    """A part's runs in the order of their blocks: the runs' names, all keys, each run's number of keys, and its notes."""
    order = np.argsort(rows["block"].to_numpy(), kind="stable").tolist()
    keys = [dealing.unpacked_sorted(rows["keys"][i].as_buffer()) for i in order]
    # The notes stay where they are: a part's runs take more room than anything else here.
    notes = [np.frombuffer(rows["notes"][i].as_buffer(), np.uint8) for i in order]
    return rows.select(["block", "part"]).take(order), np.concatenate(keys), np.array([len(k) for k in keys]), notes


def _answered(sizes: np.ndarray, order: np.ndarray, answers: np.ndarray) -> list[np.ndarray]:
    """Answers to the sorted keys, for each run in its own order."""
    out = np.empty_like(answers)
    out[order] = answers
    return np.split(out, np.cumsum(sizes)[:-1])


def _told(rows: pa.Table) -> np.ndarray:
    """What a block is told about its stretches, in their order."""
    found = [np.frombuffer(b.as_py(), np.uint8) for b in rows.sort_by("part")["answer"]]
    return np.concatenate([*found, np.zeros(0, np.uint8)])


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``, and the columns in ``keep``.

    Each byte of a text's UTF-8 form goes if a 50-byte string that covers it also starts
    in a document with a smaller id; the strings are those of the input. ``n_spans`` counts
    the runs removed, ``kept`` has the remaining bytes. Rows that share an id don't
    remove from each other, rows without an id come last, and a null text has no bytes."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    size = text_bytes(docs)
    n_blocks, n_parts, n_stretch_parts = size // BLOCK + 1, size // BUCKET + 1, size // (3 * BUCKET) + 1
    bits = min(64, max(36, size.bit_length() + 6))  # picks only tell what to compare
    steps = [i / n_blocks for i in range(1, n_blocks)]
    cuts = sorted(set(docs.approxQuantile("doc_id", steps, 1 / (8 * n_blocks)))) if steps else []
    splits = [-float("inf"), *cuts, float("inf")]
    if len(splits) > 2:
        dealt = Bucketizer(splits=splits, inputCol="as_double", outputCol="at", handleInvalid="keep").transform(
            docs.withColumn("as_double", F.col("doc_id").cast("double"))
        )
        blocks = dealt.select("doc_id", "text", *keep, F.col("at").cast("int").alias("block"))
    else:
        blocks = docs.withColumn("block", F.lit(0))
    blocks = blocks.groupBy("block")

    def ask_stretches(rows: pa.Table) -> pa.Table:
        block, own = rows["block"][0].as_py(), _Stretches(rows.select(["doc_id", "text"]), bits)
        return dealing.run_table([
            (block, i, dealing.packed_sorted(own.pick[s]), own.whole[s].tobytes() + np.packbits(own.several[s]).tobytes())
            for i, s in dealing.parts(own.pick, n_stretch_parts, bits)
        ])

    def answer_stretches(rows: pa.Table) -> pa.Table:
        rows, pick, sizes, notes = _in_order(rows)
        whole = np.concatenate([b[: 8 * n] for b, n in zip(notes, sizes)]).view(np.uint64)
        several = np.concatenate([np.unpackbits(b[8 * n :], count=n) for b, n in zip(notes, sizes)])
        order = np.lexsort((whole, pick))
        pick, whole = pick[order], whole[order]
        new_pick = np.append(True, pick[1:] != pick[:-1])
        new = new_pick | np.append(True, whole[1:] != whole[:-1])
        del pick, whole
        several, block = several[order], np.repeat(rows["block"].to_numpy(), sizes)[order]
        at = np.flatnonzero(new_pick)
        shared = (np.maximum.reduceat(several, at) > 0) | (np.minimum.reduceat(block, at) < np.maximum.reduceat(block, at))
        compare = shared & (np.add.reduceat(new.astype(np.int64), at) > 1)
        told = np.where(np.repeat(compare, np.diff(np.append(at, len(order)))), _COMPARE, _SETTLED).astype(np.uint8)
        told[block[new][np.cumsum(new) - 1] < block] = _EARLIER
        return _answers(rows, [a.tobytes() for a in _answered(sizes, order, told)], sizes)

    def ask_suffixes(rows: pa.Table, told: pa.Table) -> pa.Table:
        block, own, told = rows["block"][0].as_py(), _Stretches(rows.select(["doc_id", "text"]), bits), _told(told)
        suffixes, _ = own.compared(told)
        # What is known about the stretches travels along under a part of the block's own, for the last step.
        return dealing.run_table([
            (block, -1 - block, b"", told.tobytes()), *((block, i, dealing.packed_sorted(suffixes[s]), b"") for i, s in dealing.parts(suffixes, n_parts))
        ])

    def answer_suffixes(rows: pa.Table) -> pa.Table:
        if rows["part"][0].as_py() < 0:
            return _answers(rows, rows["notes"], np.zeros(len(rows), np.int64))
        rows, key, sizes, _ = _in_order(rows)
        order = np.argsort(key, kind="stable")
        key, block = key[order], np.repeat(rows["block"].to_numpy(), sizes)[order]
        new = np.append(True, key[1:] != key[:-1])
        return dealing.answer_table(rows, _answered(sizes, order, block[new][np.cumsum(new) - 1] < block))

    def remove(rows: pa.Table, told: pa.Table) -> pa.Table:
        own = _Stretches(rows, bits)
        carried = pc.less(told["part"], 0)
        stretches, earlier = _told(told.filter(carried)), dealing.answers(told.filter(pc.invert(carried)))
        suffixes, first = own.compared(stretches)
        repeated = (stretches[own.entry] == _EARLIER) | (own.first[own.entry] < own.doc)
        single = own.suffixes(~repeated & (stretches[own.entry] == _COMPARE))
        out: tuple[list, ...] = ([], [], [], [])
        for (data, begins), begin, end, whole, (place, key, doc) in zip(own.pieces, own.begin, own.end, np.split(repeated, own.cuts), single):
            at = np.searchsorted(suffixes, key)
            place = place[earlier[at] | (first[at] < doc)]
            edge = np.zeros(len(data) + 1, np.int32)
            edge[begin[whole]] += 1
            edge[end[whole] + PASSAGE - 1] -= 1
            edge[place] += 1
            edge[place + PASSAGE] -= 1
            gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            inner = begins[:-1][begins[:-1] < len(data)]
            starts[inner] = gone[inner]
            n_gone, n_starts = (np.concatenate([[0], np.cumsum(x)])[begins] for x in (gone, starts))
            left, ends = data[~gone].tobytes(), begins - n_gone
            out[0].extend(np.diff(begins).tolist())
            out[1].extend(np.diff(n_gone).tolist())
            out[2].extend(np.diff(n_starts).tolist())
            out[3].extend(left[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["n_bytes", "n_removed", "n_spans", "kept"]
        made = {n: pa.array(v, k) for n, v, k in zip(names, out, kinds)}
        return pa.table({"doc_id": own.rows["doc_id"]} | made | {c: own.rows[c] for c in keep})

    stretches = blocks.applyInArrow(ask_stretches, dealing.RUNS).groupBy("part").applyInArrow(answer_stretches, dealing.ANSWERS)
    suffixes = blocks.cogroup(stretches.groupBy("block")).applyInArrow(ask_suffixes, dealing.RUNS)
    suffixes = suffixes.groupBy("part").applyInArrow(answer_suffixes, dealing.ANSWERS)
    made = "n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.cogroup(suffixes.groupBy("block")).applyInArrow(remove, with_columns(docs, made, keep))


def _answers(rows: pa.Table, answers: list[bytes] | pa.ChunkedArray, sizes: np.ndarray) -> pa.Table:
    answers = pa.array(answers, pa.binary()) if isinstance(answers, list) else answers
    return pa.table({"block": rows["block"], "part": rows["part"], "n": pa.array(sizes, pa.int64()), "answer": answers})
