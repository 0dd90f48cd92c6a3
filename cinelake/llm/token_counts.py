"""Token counts of whole texts, exactly as a tokenizer gives them, without
tokenizing each text.

A space between two other characters always starts a new token, so a text is a run
of segments that are tokenized each on its own. The tokenizer is compiled, as
segments are met, into a machine with one transition for each distinct segment,
which carries the number of tokens it emits. Long texts are cut into chunks. A
chunk's map tells what it adds for whatever stands before and after it; maps are
put together in pairs, level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from cinelake.llm.letter_runs import MARKS, LetterRuns
from cinelake.llm.schemas import with_columns

#: Characters of a chunk.
CHUNK = 1 << 16

_BREAK = re.compile(r" (?=\S)(?<=\S )")


class ChunkMap(NamedTuple):
    """What a chunk adds: the text up to its first break, the tokens between its first
    and last break, and the text after the last. Without a break, ``tail`` is None."""

    head: str
    tokens: int
    tail: str | None


class Transitions(dict):
    """Emitted tokens by segment, found with the tokenizer when a segment is first met.
    Emptied once it holds ``most`` segments, which bounds a worker's memory."""

    def __init__(self, tokenizer, before: str, line_starts: Transitions | None = None, most: int = 800_000):
        super().__init__()
        self.tokenizer, self.letters, self.before, self.most = tokenizer, LetterRuns(tokenizer), before, most
        self.line_starts = self if line_starts is None else line_starts

    def __missing__(self, segment: str) -> int:
        n = self._tokens(segment)
        if len(self) >= self.most:
            self.clear()
        self[segment] = n
        return n

    def _tokens(self, segment: str) -> int:
        word = segment.rstrip(MARKS)
        if word != segment and word.isalpha():
            return self[word] + self.line_starts[segment[len(word) :]]
        found = self.letters.tokens(segment, self.before)
        if found is not None:
            return len(found)
        lines = segment.split("\n")
        if len(lines) > 1 and all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
            # A single line break is a token of its own.
            return self[lines[0]] + sum(self.line_starts[x] + 1 for x in lines[1:])
        return len(self.tokenizer.encode(self.before + segment, add_special_tokens=False))

    def total(self, segments: list[str]) -> int:
        return sum(map(self.__getitem__, segments))


class Counter:
    """Counts tokens for one byte-level tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.first = Transitions(tokenizer, "")
        self.later = Transitions(tokenizer, " ", self.first)
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in added):
            raise ValueError(f"{path}: its added tokens depend on what stands around them")
        self.special = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)")

    def chunk(self, text: str) -> ChunkMap:
        parts = _BREAK.split(text)
        if len(parts) == 1:
            return ChunkMap(text, 0, None)
        return ChunkMap(parts[0], self.later.total(parts[1:-1]), parts[-1])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; a break may only show where they meet."""
        parts = _BREAK.split((a.head if a.tail is None else a.tail) + b.head)
        head = a.head if a.tail is not None else parts.pop(0)
        tail = b.tail
        if tail is None and (parts or a.tail is not None):
            tail = parts.pop()
        return ChunkMap(head, a.tokens + b.tokens + self.later.total(parts), tail)

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings."""
        maps = [self.chunk(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.join(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        if not maps:
            return 0
        head, tokens, tail = maps[0]
        return self.first.total([head]) + tokens + (self.later.total([tail]) if tail is not None else 0)

    def forget(self) -> None:
        """Empty the tables, so that a worker between tasks holds no more than the tokenizer."""
        self.first.clear()
        self.later.clear()

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        return sum(map(self.plain, parts)) + len(parts) - 1


_counters: dict[str, Counter] = {}


def counter(path: str) -> Counter:
    """The worker's counter for a tokenizer file, kept between tasks."""
    if path not in _counters:
        _counters[path] = Counter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, tokenizer: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row, and the columns in ``keep``; a null text counts as empty.
    ``tokenizer`` is a byte-level tokenizer file that every executor can read."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = counter(tokenizer)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            made = pd.DataFrame(
                {"doc_id": frame["doc_id"], "n_bytes": [len(t.encode()) for t in texts], "n_tokens": list(map(machine.count, texts))}
            )
            yield pd.concat([made, frame[list(keep)]], axis=1)
        machine.forget()

    return docs.select("doc_id", "text", *keep).mapInPandas(run, with_columns(docs, "n_bytes long, n_tokens long", keep))
