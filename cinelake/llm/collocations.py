"""Phrases whose words keep company more often than chance has it.

Frequent phrases are mined by partitioning: the corpus is dealt into shards, each is
mined completely at a support lowered in proportion to its size, and what is frequent in
any shard is counted over the whole corpus. No phrase can reach the support overall and
miss it in every shard. A shard may be far larger than a task's memory, so it is
a number of blocks whose counts are added up, one part of the range of phrase
fingerprints at a time. Shortened fingerprints serve there, since two phrases under one
only make a candidate too many; the last count goes by the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm import dealing
from cinelake.llm.blocks import text_bytes
from cinelake.llm.storage import written
from cinelake.llm.text_bytes import LOWER, mixed, pieces, spans_hash, sums, word_spans

#: Shards, each mined at a support lowered to about a sixteenth.
SHARDS = 16
#: Bytes of text of a block, and for each part of the fingerprints.
BLOCK, PART = 10 << 20, 24 << 20

#: What ends a piece of text that phrases don't reach across, and what separates words within it.
ENDS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_END = np.zeros(256, bool)
_END[list(ENDS)] = True
_INSIDE = ~_END
_INSIDE[list(BLANKS)] = False


class _Phrases:
    """The words of a block of texts, and the fingerprints of its phrases by length."""

    def __init__(self, rows: pa.Table):
        codes = rows["lang"].combine_chunks().dictionary_encode()
        self.langs, lang = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        seeds = np.array([hash_of(x.encode()) for x in self.langs], np.uint64)
        self.data, begins, ends, words, piece, langs = [], [], [], [], [], []
        at = n_pieces = 0
        for row, data, starts in pieces(rows["text"]):
            data = LOWER[data]
            begin, end = word_spans(data, starts, _INSIDE)
            text = np.searchsorted(starts, begin, "right") - 1
            words.append(spans_hash(sums(data), begin, end))
            here = np.cumsum(_END[data])[begin] + text if len(begin) else begin
            piece.append(here + n_pieces)
            n_pieces += int(here[-1]) + 1 if len(here) else 0
            langs.append(lang[row + text])
            begins.append(begin + at)
            ends.append(end + at)
            self.data.append(data)
            at += len(data)
        none = np.zeros(0, np.int64)
        self.begin, self.end, self.piece, self.lang = (np.concatenate([none, *x]) for x in (begins, ends, piece, langs))
        self.words = np.concatenate([none.astype(np.uint64), *words])
        if len(seeds):
            self.words ^= seeds[self.lang]
        self.data = np.concatenate([np.zeros(0, np.uint8), *self.data])

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their fingerprints."""
        n = max(0, len(self.words) - size + 1)
        out = np.full(n, size, np.uint64)
        for i in range(size):
            out *= np.uint64(0xBF58476D1CE4E5B9)
            out += self.words[i : i + n]
        start = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :][:n])
        return start, mixed(out[start])

    def texts(self, start: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at these words, joined by one space."""
        at = (start[:, None] + np.arange(size)).ravel()
        length = self.end[at] - self.begin[at] + 1  # with a space after each word but the last
        length[size - 1 :: size] -= 1
        stop = np.cumsum(length)
        data = np.append(self.data, np.uint8(0))[np.repeat(self.begin[at] - (stop - length), length) + np.arange(length.sum())]
        data[np.delete(stop, np.s_[size - 1 :: size]) - 1] = ord(" ")
        offsets = np.append(0, stop[size - 1 :: size])
        return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def hash_of(word: bytes) -> int:
    data = np.frombuffer(word, np.uint8)
    return int(spans_hash(sums(data), np.array([0]), np.array([len(data)]))[0])


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> DataFrame:
    """``(lang, phrase, n)``: how often each run of up to ``longest`` words occurs in the texts of each
    language, if that is ``min_count`` times or more. A row with null as its phrase counts all words.

    Words are lower-cased (A to Z), stand between blanks and don't reach across punctuation or line ends.
    Overlapping occurrences count. A null language is ``und``; a null text has no words."""
    size = text_bytes(docs)
    n_blocks, n_parts = size // BLOCK + 1, longest * size // PART + 1
    n_sums = size // PART + 1
    bits = min(64, max(36, size.bit_length() + 6))
    most = min(min_count, 0xFFFF)  # more in one block makes no difference to whether a phrase is frequent
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    blocks = dealing.dealt(rows, n_blocks).groupBy("block")

    def short(prints: np.ndarray) -> np.ndarray:
        return prints >> np.uint64(64 - bits)

    def ask(rows: pa.Table) -> pa.Table:
        block, phrases = rows["block"][0].as_py(), _Phrases(rows)
        out = []
        for length in range(1, longest + 1):
            keys, counts = np.unique(short(phrases.of(length)[1]), return_counts=True)
            counts = np.minimum(counts, most)
            # Each length has parts of its own, so that a run holds phrases of one length.
            for i, s in dealing.parts(keys, -(-n_parts // longest), bits):
                out.append((block, i * longest + length - 1, dealing.packed_sorted(keys[s]), dealing.packed(counts[s])))
        return dealing.run_table(out)

    def mine(rows: pa.Table) -> pa.Table:
        keys, counts, shards = rows["keys"], rows["notes"], rows["block"].to_numpy() % SHARDS
        sizes = np.array([int(dealing.unpacked(c.as_py()).sum()) for c in counts], np.int64)
        found = np.zeros(0, np.uint64)
        for shard in np.unique(shards):
            own = np.flatnonzero(shards == shard)
            support = -(-min_count * int(sizes[own].sum()) // int(sizes.sum()))
            all_keys = np.concatenate([dealing.unpacked_sorted(keys[int(i)].as_py()) for i in own])
            order = np.argsort(all_keys, kind="stable")
            all_keys = all_keys[order]
            total = np.cumsum(np.concatenate([dealing.unpacked(counts[int(i)].as_py()) for i in own])[order])
            last = np.flatnonzero(np.append(all_keys[1:] != all_keys[:-1], True))
            often = np.diff(total[last], prepend=np.uint64(0)) >= support
            found = np.union1d(found, all_keys[last[often]])
        # The shards' counts together are at least the phrase's own, so what misses the support by them is ruled out here.
        together = np.zeros(len(found), np.int64)
        for k, c in zip(keys, counts):
            run = dealing.unpacked_sorted(k.as_py())
            at = np.searchsorted(run, found)
            at[at == len(run)] = 0
            there = run[at] == found
            together[there] += dealing.unpacked(c.as_py())[at[there]].astype(np.int64)
        found = found[together >= min_count]
        return dealing.answer_table(rows, [np.isin(dealing.unpacked_sorted(k.as_py()), found) for k in keys])

    def count(rows: pa.Table, told: pa.Table) -> pa.Table:
        phrases = _Phrases(rows)
        n_langs = len(phrases.langs)
        langs, texts, counts = [np.arange(n_langs)], [pa.nulls(n_langs, pa.string())], [np.bincount(phrases.lang, minlength=n_langs)]
        parts = [np.zeros(n_langs, np.int64)]
        part = told["part"].to_numpy() % longest
        for length in range(1, longest + 1):
            often = dealing.answers(told.filter(pa.array(part == length - 1)))
            start, prints = phrases.of(length)
            keys = np.unique(short(prints))
            keep = np.isin(short(prints), keys[often]) if len(keys) else np.zeros(0, bool)
            start, prints = start[keep], prints[keep]
            prints, first, n = np.unique(prints, return_index=True, return_counts=True)
            langs.append(phrases.lang[start[first]])
            texts.append(phrases.texts(start[first], length))
            counts.append(n)
            parts.append((prints % np.uint64(n_sums)).astype(np.int64))
        part = np.concatenate(parts)
        order = np.argsort(part, kind="stable")
        names = pa.array(phrases.langs, pa.string()).take(pa.array(np.concatenate(langs)[order]))
        found = [names, pa.concat_arrays(texts).take(pa.array(order)), pa.array(np.concatenate(counts)[order], pa.int64())]
        used, begin = np.unique(part[order], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(part)), pa.int32()), pa.StructArray.from_arrays(found, ["lang", "phrase", "n"]))
        return pa.table({"part": pa.array(used, pa.int32()), "found": lists})

    def add_up(rows: pa.Table) -> pa.Table:
        found = [pa.Table.from_struct_array(chunk.flatten()) for chunk in rows["found"].chunks]
        totals = pa.concat_tables(found).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        totals = totals.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        return totals.filter(pc.or_(pc.is_null(totals["phrase"]), pc.greater_equal(totals["n"], min_count)))

    told = blocks.applyInArrow(ask, dealing.RUNS).groupBy("part").applyInArrow(mine, dealing.ANSWERS)
    # A block sends its counts as one list for each part of the phrases, not as a row for each phrase.
    counted = blocks.cogroup(told.groupBy("block")).applyInArrow(count, "part int, found array<struct<lang: string, phrase: string, n: long>>")
    totals = counted.groupBy("part").applyInArrow(add_up, "lang string, phrase string, n long")
    # Scoring reads this several times.
    return written(totals, "frequent-phrases")


def collocations(frequent: DataFrame, absorbed: int = 100) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two words or more among ``frequent``, which
    :func:`frequent_phrases` gives.

    ``a`` counts the phrase and ``n`` all words of the language. The phrase is cut in two where its parts, with
    counts ``l`` and ``r``, explain it best: where ``score``, the rounded-down thousandfold of a * n / (l * r), is
    lowest; the first such cut counts. A phrase goes if a longer one around it has ``absorbed`` percent of its count."""
    counts = frequent.where("phrase is not null")
    totals = frequent.where("phrase is null").select("lang", F.col("n").alias("all_words"))
    words = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)

    def joined(start: str, length: str):
        return F.expr(f"array_join(slice(w, {start}, {length}), ' ')")

    cuts = words.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined("1", "k").alias("left"), joined("k + 1", "size(w) - k").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of counts pass 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "all_words", "l", "r")}
    cuts = cuts.join(totals, "lang").select(
        "lang", "phrase", "a", "k", "l", "r", F.col("all_words").alias("n"),
        (wide["a"] * wide["all_words"] * F.lit(1000).cast("decimal(4,0)")).alias("over"), (wide["l"] * wide["r"]).alias("under"),
    ).withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("b"))

    inner = words.where(F.size("w") > 2).select("lang", "w", F.col("a").alias("longer"), F.explode(F.expr("sequence(2, size(w) - 1)")).alias("size"))
    inner = inner.select("lang", "w", "longer", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("at"))
    inner = inner.groupBy("lang", joined("at", "size").alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("b.a")))
    return kept.select("lang", "phrase", "b.a", "b.l", "b.r", "b.n", "b.score")


def strongest(found: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: by score, then count, then byte order."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
