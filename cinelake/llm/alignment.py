"""How the tokens of two tokenizers line up on the same text.

Both tokenizers start a new token where a blank follows another character. A block of
documents is therefore a table of distinct chunks, each a word with the blank before it, and
every document is a list of chunks. Chunks are tokenized many at a time, as lines of text. Arrow
tables do the rest: token lists are flattened with their parents' indices, running sums
within each parent give the bytes where tokens end, a join on (line, end) finds the ends
that both tokenizers have, and grouped counts tell how many documents hold a pair of ids.
Spark merges these counts over all blocks and hands each block the counts of its own pairs.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm import dealing
from cinelake.llm.blocks import text_bytes
from cinelake.llm.letter_runs import VISIBLE
from cinelake.llm.schemas import with_columns

#: Bytes of text of a block.
BLOCK = 8 << 20

#: Chunks of a line.
LINE = 2000

#: A blank that more white space or the end of the text follows, and where to cut texts with such blanks.
_ODD, _CUT = re.compile(r" (?!\S)"), re.compile(r"(?<=\S) ")
#: Multiplies the first tokenizer's ids, to make one number of a pair.
_PAIR = 1 << 32


class ByteTokens:
    """A byte-level tokenizer file of the tokenizers library, run by tiktoken, which is three times as fast. Special strings
    count as plain text."""

    #: How byte-level tokenizers split a text.
    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, special = file["model"]["vocab"], {t["content"] for t in file["added_tokens"]}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in file["model"]["merges"]]
        if file["normalizer"] or file["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError(f"{path}: not a plain byte-level tokenizer whose ids follow its merges")
        byte_of = {c: b for b, c in VISIBLE.items()}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if token not in special:
                self.bytes[i] = bytes(map(byte_of.__getitem__, token))
        self.sizes = np.array([len(b) for b in self.bytes])
        ranks = {b: i for i, b in enumerate(self.bytes) if b}
        self.encoding = Encoding(path, pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, line: str) -> list[int]:
        return self.encoding.encode_ordinary(line)


class PieceTokens:
    """A sentencepiece model with byte fallback, which writes a blank before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.blank, self.bytes = [self.model.piece_to_id("▁")], []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"{path}: piece {i} joins a blank to what stands before it")
            self.bytes.append(bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())
        self.sizes = np.array([len(b) for b in self.bytes])

    def ids(self, line: str) -> list[int]:
        """``line`` starts with a blank, the one that the model writes itself. A blank alone would be an empty text, which gets none."""
        return self.model.encode(line[1:]) if line != " " else self.blank


_loaded: dict[tuple[type, str], ByteTokens | PieceTokens] = {}


def _tokenizer(kind: type, path: str) -> ByteTokens | PieceTokens:
    """The worker's tokenizer for a file, kept between tasks."""
    if (kind, path) not in _loaded:
        _loaded[kind, path] = kind(path)
    return _loaded[kind, path]


def _tokens(lists: list[np.ndarray], tokenizer: ByteTokens | PieceTokens) -> pa.Table:
    """``line, id, end`` of every token, where ``end`` counts the bytes from the line's start."""
    offsets = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *lists]))
    line, ids = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    total = np.cumsum(np.append(0, tokenizer.sizes[ids.to_numpy()]))
    return pa.table({"line": line, "id": ids, "end": total[1:] - total[offsets[line]]})


def _grouped(tokens: pa.Table, common: pa.Table) -> pa.Table:
    """``tokens`` with the number of their group: how many common ends lie before them in all."""
    keys, own = (t["line"].to_numpy().astype(np.int64) * _PAIR + t["end"].to_numpy() for t in (common, tokens))
    return tokens.append_column("group", pa.array(np.searchsorted(keys, own)))


def _chunks(text: str) -> list[str]:
    """The chunks of a text without their blanks; the first one's is written before the text."""
    if not text:
        return []
    return _CUT.split(text) if text[0] == " " or _ODD.search(text) else text.split(" ")


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class _Aligned:
    """The distinct chunks of a block's texts with their tokens and links, and each document's chunks."""

    def __init__(self, texts: pa.ChunkedArray, first: ByteTokens, second: PieceTokens):
        known, of_doc, ends = _Numbers(), array("i"), []
        for text in texts:
            of_doc.extend(map(known.__getitem__, _chunks(text.as_py() or "")))
            ends.append(len(of_doc))
        self.n_docs, self.n_chunks = len(ends), len(known)
        self.doc = np.repeat(np.arange(len(ends), dtype=np.int32), np.diff(ends, prepend=0))
        self.of_doc = np.frombuffer(of_doc, np.int32)

        chunks = list(known)
        # White space at either end of a chunk would run on into the next one.
        plain = [i for i, c in enumerate(chunks) if c and not c[0].isspace() and not c[-1].isspace()]
        odd = np.setdiff1d(np.arange(len(chunks)), plain).tolist()
        lines = [plain[i : i + LINE] for i in range(0, len(plain), LINE)] + [[i] for i in odd]
        found, altered = self._encoded(lines, chunks, (first, second))
        single, altered = self._encoded([[i] for line in altered for i in line], chunks, (first, second))
        lines, *lists = zip(*found, *single) if found or single else ([], [], [])
        # A text with any chunk that a tokenizer alters has no tokens at all.
        lost = np.zeros(len(chunks), bool)
        lost[[i for line in altered for i in line]] = True
        keep = ~np.isin(self.doc, self.doc[lost[self.of_doc]])
        self.doc, self.of_doc = self.doc[keep], self.of_doc[keep]

        a, b = (_tokens(ids, t) for ids, t in zip(lists, (first, second)))
        common = a.select(["line", "end"]).join(b.select(["line", "end"]), ["line", "end"], join_type="inner", use_threads=False)
        common = common.sort_by([("line", "ascending"), ("end", "ascending")])
        self.a, self.b, self.n_groups = _grouped(a, common), _grouped(b, common), len(common)

        # Chunks in the order of the lines, by the bytes where they end there.
        self.order = np.fromiter(chain.from_iterable(lines), np.int32)
        size = np.array([len(chunks[i].encode()) + 1 for i in self.order.tolist()], np.int64)
        line = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
        ends = np.cumsum(size)
        ends -= np.append(0, ends)[np.searchsorted(line, line)]
        place = np.searchsorted(line * _PAIR + ends, common["line"].to_numpy().astype(np.int64) * _PAIR + common["end"].to_numpy())
        self.group_place = place
        links = self.a.select(["group", "id"]).join(self.b.select(["group", "id"]), "group", join_type="inner", use_threads=False, right_suffix="_b")
        pair = links["id"].to_numpy().astype(np.int64) * _PAIR + links["id_b"].to_numpy()
        self.links = pa.table({"chunk": self.order[place[links["group"].to_numpy()]], "pair": pair})

    @staticmethod
    def _encoded(lines: list[list[int]], chunks: list[str], tokenizers: tuple) -> tuple[list[tuple], list[list[int]]]:
        """Each line of chunks with its ids by both tokenizers; and the lines that one of them alters."""
        texts = ["".join([" " + chunks[i] for i in line]) for line in lines]
        found, altered = [], []
        for line, text in zip(lines, texts):
            ids = [t.ids(text) for t in tokenizers]
            right = all(b"".join(map(t.bytes.__getitem__, i)) == text.encode() for t, i in zip(tokenizers, ids))
            found.append((line, *(np.array(i, np.int32) for i in ids))) if right else altered.append(line)
        return found, altered

    def per_chunk(self, groups: np.ndarray) -> np.ndarray:
        """How many of ``groups`` each chunk has."""
        return np.bincount(self.order[self.group_place[groups]], minlength=self.n_chunks)

    def per_doc(self, of_chunk: np.ndarray) -> pa.Array:
        """Sums over each document's chunks."""
        total = np.zeros(self.n_docs, np.int64)
        np.add.at(total, self.doc, of_chunk[self.of_doc])
        return pa.array(total)

    def holding(self) -> pa.Table:
        """``pair, n``: how many documents of the block have a pair of ids linked."""
        held = pa.table({"doc": self.doc, "chunk": self.of_doc}).group_by(["doc", "chunk"], use_threads=False).aggregate([])
        pairs = self.links.group_by(["chunk", "pair"], use_threads=False).aggregate([])
        held = held.join(pairs, "chunk", join_type="inner", use_threads=False).group_by(["doc", "pair"], use_threads=False).aggregate([])
        return held.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"])

    def groups(self) -> pa.Array:
        """Each document's groups as text: ids by commas, the two tokenizers by a bar, groups by semicolons."""

        def joined(tokens: pa.Table) -> pa.Array:
            offsets = np.searchsorted(tokens["group"].to_numpy(), np.arange(self.n_groups + 1)).astype(np.int32)
            ids = tokens["id"].combine_chunks().cast(pa.string())
            return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), ",")

        groups = pc.binary_join_element_wise(joined(self.a), joined(self.b), "|")
        offsets = np.searchsorted(self.group_place, np.arange(len(self.order) + 1)).astype(np.int32)
        of_place = pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";")
        place = np.zeros(self.n_chunks, np.int64)
        place[self.order] = np.arange(len(self.order))
        offsets = np.searchsorted(self.doc, np.arange(self.n_docs + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, of_place.take(pa.array(place[self.of_doc]))), ";")


def align(docs: DataFrame, byte_file: str, piece_file: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each row, and the columns in ``keep``.

    Each text is encoded with a blank before it by the byte-level tokenizer in ``byte_file`` (a) and by the
    sentencepiece model in ``piece_file`` (b). Where tokens of both end, a group ends; all tokens of a in a group are
    linked with all of b. A pair of ids counts as many documents as hold it linked. ``n_best`` tells how many links have
    the highest count that their id of a has, ties included, and ``count_sum`` adds up the counts of all links.
    ``groups`` reads ``a1,a2|b1;a3|b2``. Null and empty texts have no tokens, nor have texts that a tokenizer alters."""
    docs = docs.select("doc_id", "text", *keep)
    blocks = dealing.dealt(docs, text_bytes(docs) // BLOCK + 1).groupBy("block")

    def aligned(rows: pa.Table) -> _Aligned:
        return _Aligned(rows["text"], _tokenizer(ByteTokens, byte_file), _tokenizer(PieceTokens, piece_file))

    def ask(rows: pa.Table) -> pa.Table:
        found = aligned(rows).holding()
        pair = found["pair"].to_numpy()
        block = pa.array(np.full(len(pair), rows["block"][0].as_py(), np.int32))
        return pa.table({"block": block, "a": (pair // _PAIR).astype(np.int32), "b": (pair % _PAIR).astype(np.int32), "n": found["n"]})

    def tell(rows: pa.Table, told: pa.Table) -> pa.Table:
        found = aligned(rows)
        pair = told["a"].to_numpy().astype(np.int64) * _PAIR + told["b"].to_numpy()
        links = found.links.join(pa.table({"pair": pair, "n": told["n"], "best": told["best"]}), "pair", join_type="inner", use_threads=False)
        chunk = links["chunk"].to_numpy()

        def summed(values: np.ndarray) -> np.ndarray:
            total = np.zeros(found.n_chunks, np.int64)
            np.add.at(total, chunk, values)
            return total

        sizes = {
            "n_a": found.per_chunk(found.a["group"].to_numpy()),
            "n_b": found.per_chunk(found.b["group"].to_numpy()),
            "n_groups": found.per_chunk(np.arange(found.n_groups)),
            "n_links": np.bincount(chunk, minlength=found.n_chunks),
            "n_best": summed(links["best"].to_numpy().astype(np.int64)),
            "count_sum": summed(links["n"].to_numpy()),
        }
        made = {name: found.per_doc(v) for name, v in sizes.items()} | {"groups": found.groups()}
        return pa.table({"doc_id": rows["doc_id"]} | made | {c: rows[c] for c in keep})

    asked = blocks.applyInArrow(ask, "block int, a int, b int, n long")
    counts = asked.groupBy("a", "b").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks"))
    # An id has at most as many partners as the other tokenizer has ids.
    best = F.col("n") == F.max("n").over(Window.partitionBy("a"))
    told = counts.withColumn("best", best).select(F.explode("blocks").alias("block"), "a", "b", "n", "best").groupBy("block")
    made = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return blocks.cogroup(told).applyInArrow(tell, with_columns(docs, made, keep))
