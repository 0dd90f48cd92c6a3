"""Removing long runs of words that an earlier document already has.

Texts are recompressed: in each round, first runs of one symbol, then certain pairs of
neighbouring symbols get a name of their own, and the name replaces them. A name follows
from what it stands for alone, so every task gives the same name to the same words, and
equal stretches of text get the same symbols inside, wherever they stand. After a few
rounds there is one symbol for every few words.

Spark compares those symbols over the whole corpus: a passage that another document has
as well consists of shared symbols, so most passages are ruled out at once. The others
are compared word for word through fingerprints of 96 bits, and each is answered with
whether a document with a smaller id has it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm import dealing
from cinelake.llm.blocks import text_bytes
from cinelake.llm.schemas import with_columns
from cinelake.llm.text_bytes import mixed, pieces, spans_hash, sums, word_spans

#: Rounds of recompression; a symbol then stands for about six words.
ROUNDS = 6
#: Bytes of text of a block, and for each part of an exchange.
BLOCK, PART = 12 << 20, 24 << 20

_NO_ID = np.iinfo(np.int64).max
_LEFT, _RIGHT = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def recompressed(words: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, first, last)`` of documents laid end to end, given each word's fingerprint and its document's
    place: the names after some rounds, and the first and last word that a name depends on.

    A run ends where another symbol follows, which mostly one word tells; otherwise its name depends on that
    neighbour. Of a pair, the first symbol must be a left one and the second a right one, which a bit of their
    names decides; so a pair depends on nothing else, and a symbol left alone depends on the neighbour that it could
    have joined. At either end of a text things might go on elsewhere: -1 and the number of words stand for that."""
    n = len(words)
    sym, begin, end, first, last = words, np.arange(n), np.arange(n), np.arange(n), np.arange(n)
    for r in range(rounds if n else 0):
        # Runs of one symbol.
        start = np.flatnonzero(np.append(True, (sym[1:] != sym[:-1]) | (doc[1:] != doc[:-1])))
        stop = np.append(start[1:], len(sym)) - 1
        before, after = np.maximum(start - 1, 0), np.minimum(stop + 1, len(sym) - 1)
        ahead, behind = (start > 0) & (doc[before] == doc[start]), (stop + 1 < len(sym)) & (doc[after] == doc[stop])
        other = words[end[before]] != words[end[start]]
        low = np.where(ahead, np.where(other, end[before], first[before]), -1)
        other = words[begin[after]] != words[begin[start]]
        high = np.where(behind, np.where(other, begin[after], last[after]), n)
        first = np.minimum(low, np.minimum.reduceat(first, start))
        last = np.maximum(high, np.maximum.reduceat(last, start))
        size = stop - start + 1
        sym = np.where(size == 1, sym[start], mixed(sym[start] * _LEFT + size.astype(np.uint64)))
        begin, end, doc = begin[start], end[stop], doc[start]

        # Pairs of a left and a right symbol.
        right = (sym >> np.uint64(r)) & np.uint64(1) == 1
        same = np.append(doc[1:] == doc[:-1], False)
        pair = np.flatnonzero(~right[:-1] & right[1:] & same[:-1])
        low, high = np.append(-1, first[:-1]), np.append(last[1:], n)
        low = np.where(right, np.where(np.append(False, same[:-1]), np.minimum(low, first), -1), first)
        high = np.where(right, last, np.where(same, np.maximum(high, last), n))
        low[pair], high[pair] = np.minimum(first[pair], first[pair + 1]), np.maximum(last[pair], last[pair + 1])
        sym[pair] = mixed(sym[pair] * _LEFT + sym[pair + 1] * _RIGHT)
        end[pair] = end[pair + 1]
        keep = np.ones(len(sym), bool)
        keep[pair + 1] = False
        sym, begin, end, first, last, doc = (x[keep] for x in (sym, begin, end, low, high, doc))
    return sym, first, last


class _Words:
    """The words of a block of documents in the order of their ids."""

    def __init__(self, rows: pa.Table):
        self.rows = rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()
        self.data, begins, ends, words, again, docs, self.starts = [], [], [], [], [], [], []
        at = 0
        for row, data, starts in pieces(rows["text"]):
            begin, end = word_spans(data, starts)
            running = sums(data)
            words.append(spans_hash(running, begin, end))
            docs.append(row + np.searchsorted(starts, begin, "right") - 1)
            begins.append(begin + at)
            ends.append(end + at)
            self.data.append(data)
            at += len(data)
        none = np.zeros(0, np.int64)
        self.begin, self.end, self.doc = (np.concatenate([none, *x]) for x in (begins, ends, docs))
        self.words = np.concatenate([none.astype(np.uint64), *words])
        self.data = np.concatenate([np.zeros(0, np.uint8), *self.data])

    def whole(self, length: int) -> np.ndarray:
        """Which places start a passage of ``length`` words within one document."""
        n = max(0, len(self.words) - length + 1)
        return self.doc[:n] == self.doc[length - 1 :][:n]

    def passages(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Two fingerprints, of 64 and of 32 bits, of the passages that start at the places ``at``."""
        out = []
        for factor in (_LEFT, _RIGHT):
            print_ = np.zeros(len(at), np.uint64)
            words = self.words if factor is _LEFT else mixed(self.words ^ factor)
            for i in range(length):
                print_ *= factor
                print_ += words[at + i]
            out.append(mixed(print_))
        return out[0], out[1] >> np.uint64(32)


def _least(key: np.ndarray, second: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest document of each, and for each entry the place of its key."""
    order = np.lexsort((doc, second, key))
    k, s, d = key[order], second[order], doc[order]
    new = np.append(True, (k[1:] != k[:-1]) | (s[1:] != s[:-1]))[: len(k)]
    place = np.empty(len(k), np.int64)
    place[order] = np.cumsum(new) - 1
    return k[new], s[new], d[new], place


def remove_repeats(docs: DataFrame, length: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs``, and the columns in ``keep``.

    Words stand between spaces, tabs, line feeds, vertical tabs, form feeds and returns. A word goes if a passage of ``length`` words that covers it also
    starts in a document with a smaller id; passages are those of the input. ``kept`` has the words left, joined
    by one space. Rows that share an id don't remove from each other, rows without an id come last, and a null text
    has no words."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    size = text_bytes(docs)
    n_blocks, n_parts = size // BLOCK + 1, size // PART + 1
    bits = min(64, max(36, size.bit_length() + 6))
    blocks = dealing.dealt(docs, n_blocks).groupBy("block")

    def symbols(block: _Words) -> tuple[np.ndarray, ...]:
        sym, first, last = recompressed(block.words, block.doc)
        inside = (first >= 0) & (last < len(block.words)) & (last - first < length)
        sym, first, last = sym[inside] >> np.uint64(64 - bits), first[inside], last[inside]
        order = np.argsort(sym, kind="stable")
        ids = block.ids[block.doc[first[order]]]
        new = np.flatnonzero(np.append(True, sym[order][1:] != sym[order][:-1])[: len(sym)])
        low, high = (f.reduceat(ids, new) if len(new) else ids for f in (np.minimum, np.maximum))
        return sym, first, last, sym[order][new], low, high

    def ask_symbols(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        *_, known, low, high = symbols(_Words(rows))
        # Which ids have a symbol matters only as far as two blocks differ: equal rows may lie in several.
        return dealing.run_table([
            (block, i, dealing.packed_sorted(known[s]), np.packbits(low[s] < high[s]).tobytes()) for i, s in dealing.parts(known, n_parts, bits)
        ])

    def answer_symbols(rows: pa.Table) -> pa.Table:
        keys = [dealing.unpacked_sorted(k.as_py()) for k in rows["keys"]]
        own = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=len(k)).astype(bool) for b, k in zip(rows["notes"], keys)]
        known = np.sort(np.concatenate(keys))
        shared = np.unique(known[1:][known[1:] == known[:-1]])
        return dealing.answer_table(rows, [mine | np.isin(k, shared) for k, mine in zip(keys, own)])

    def ask_passages(rows: pa.Table, told: pa.Table) -> pa.Table:
        number, block = rows["block"][0].as_py(), _Words(rows)
        sym, first, last, known, *_ = symbols(block)
        alone = ~np.isin(sym, known[dealing.answers(told)])
        candidate = block.whole(length)
        # A passage around a symbol that no other document has starts between last - length + 1 and first.
        edge = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(edge, np.maximum(last[alone] - length + 1, 0), 1)
        np.add.at(edge, first[alone] + 1, -1)
        candidate &= np.cumsum(edge)[: len(candidate)] == 0
        at = np.flatnonzero(candidate)
        key, second, doc, _ = _least(*block.passages(at, length), block.ids[block.doc[at]])
        out = [(number, i, dealing.packed_sorted(key[s]), _notes(second[s], doc[s])) for i, s in dealing.parts(key, n_parts)]
        # The candidates travel along under a part of the block's own, for the last step.
        return dealing.run_table([*out, (number, -1 - number, b"", np.packbits(candidate).tobytes())])

    def answer_passages(rows: pa.Table) -> pa.Table:
        if rows["part"][0].as_py() < 0:
            bits_ = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8)) for b in rows["notes"]]
            return dealing.answer_table(rows, bits_)
        keys = [dealing.unpacked_sorted(k.as_py()) for k in rows["keys"]]
        notes = [_from_notes(b.as_py()) for b in rows["notes"]]
        own = np.concatenate([d for _, d in notes])
        _, _, least, place = _least(np.concatenate(keys), np.concatenate([s for s, _ in notes]), own)
        return dealing.answer_table(rows, np.split(least[place] < own, np.cumsum([len(k) for k in keys])[:-1]))

    def remove(rows: pa.Table, told: pa.Table) -> pa.Table:
        block = _Words(rows)
        carried = pa.compute.less(told["part"], 0)
        candidate = dealing.answers(told.filter(carried))[: max(0, len(block.words) - length + 1)]
        at = np.flatnonzero(candidate)
        doc = block.ids[block.doc[at]]
        _, _, least, place = _least(*block.passages(at, length), doc)
        earlier = dealing.answers(told.filter(pa.compute.invert(carried)))
        repeated = at[earlier[place] | (least[place] < doc)]
        edge = np.zeros(len(block.words) + 1, np.int64)
        edge[repeated] += 1
        edge[repeated + length] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        n_docs = len(block.ids)
        made = {
            "n_words": np.bincount(block.doc, minlength=n_docs),
            "n_removed": np.bincount(block.doc[gone], minlength=n_docs),
        }
        made = {name: pa.array(v.astype(np.int64)) for name, v in made.items()} | {"kept": _joined(block, ~gone)}
        return pa.table({"doc_id": block.rows["doc_id"]} | made | {c: block.rows[c] for c in keep})

    shared = blocks.applyInArrow(ask_symbols, dealing.RUNS).groupBy("part").applyInArrow(answer_symbols, dealing.ANSWERS)
    passages = blocks.cogroup(shared.groupBy("block")).applyInArrow(ask_passages, dealing.RUNS)
    passages = passages.groupBy("part").applyInArrow(answer_passages, dealing.ANSWERS)
    made = "n_words long, n_removed long, kept string"
    return blocks.cogroup(passages.groupBy("block")).applyInArrow(remove, with_columns(docs, made, keep))


def _notes(second: np.ndarray, doc: np.ndarray) -> bytes:
    return second.astype("<u4").tobytes() + doc.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_notes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(data) // 12
    doc = np.frombuffer(data, np.uint8, offset=4 * n).reshape(8, n).T
    return np.frombuffer(data, "<u4", n).astype(np.uint64), np.ascontiguousarray(doc).view("<i8").ravel()


def _joined(block: _Words, kept: np.ndarray) -> pa.Array:
    """Each document's words that are kept, joined by one space."""
    begin, end, doc = block.begin[kept], block.end[kept], block.doc[kept]
    follows = np.append(doc[1:] == doc[:-1], False)[: len(doc)]  # another word of the same document
    size = end - begin + follows
    data = block.data.copy()
    data[end[follows]] = ord(" ")
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, begin, 1)
    np.add.at(edge, begin + size, -1)
    text = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    offsets = np.zeros(len(block.ids) + 1, np.int64)
    np.cumsum(np.bincount(doc, size, len(block.ids)).astype(np.int64), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(block.ids), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())
