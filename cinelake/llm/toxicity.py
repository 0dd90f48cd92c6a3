"""Toxicity from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand for
letters become the plain letter. One Aho-Corasick automaton then finds all lexicon
entries; a hit inside an exception phrase does not count. The weights found, for
the length of the text, give the score.

Entries are beginnings of words, so that they match every ending of a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.splits import sampled

#: What stands for which letter: accented letters, Greek and Cyrillic look-alikes, digits and signs.
LOOKALIKES = {
    "a": "àáâãäåāαаạ@4", "b": "βвь8", "c": "çćčсϲ¢", "e": "èéêëēėęеёє3€", "g": "ğġ9", "h": "һн", "i": "ìíîïīιіїı1!",
    "k": "κк", "l": "ł|", "m": "м", "n": "ñńпη", "o": "òóôõöøōοо0", "p": "ρр", "s": "śšѕ5$", "t": "τт7+", "u": "ùúûüūυ",
    "v": "ν", "x": "χх", "y": "ýÿуγ", "z": "źżžζ2",
}


def folding() -> dict[int, str]:
    """A table for ``str.translate``: letters to their plain lower-case form, anything else but letters to a blank."""
    table = {c: " " for c in range(128) if not chr(c).isalpha()} | {c: chr(c).lower() for c in range(65, 91)}
    for plain, others in LOOKALIKES.items():
        table |= {ord(v): plain for c in others for v in {c, c.upper()} if len(v) == 1}
    return table


FOLD = folding()

#: Letters of a lexicon entry, at least and at most.
SHORTEST, LONGEST = 4, 9


@dataclass
class Lexicon:
    """``weights``: folded beginnings of words, each after a blank, with how much they speak for
    toxicity; ``exceptions``: folded phrases in which a hit does not count."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    offset: float = -2.0


def _folded(text: str) -> str:
    return f" {text.translate(FOLD)} "


def _starts(text: str) -> set[str]:
    """The beginnings of a folded text's words that may become entries."""
    return {w[:n] for w in set(text.split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _automaton(lexicon: Lexicon):
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    found.make_automaton()
    return found


def _hits(automaton, text: str) -> list[tuple[int, float]]:
    """``(place, weight)`` of the entries in a folded text that no exception covers; of
    entries that begin at one place, only the weightiest."""
    best: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(text):
        begin = end - size + 1
        if weight is None:
            spared.append((begin, end))
        elif weight > best.get(begin, 0.0):
            best[begin] = weight
    if spared:
        spared.sort()
        reach, k, out = -1, 0, []
        for begin, weight in sorted(best.items()):
            while k < len(spared) and spared[k][0] <= begin:
                reach, k = max(reach, spared[k][1]), k + 1
            if begin >= reach:
                out.append((begin, weight))
        return out
    return list(best.items())


def _score(lexicon: Lexicon, hits: list[tuple[int, float]], chars: int) -> float:
    """Summed weight for the length: long texts need more of it, growing with the root of their length."""
    total = sum(w for _, w in hits) / math.sqrt(max(1.0, chars / 2000))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, lexicon.offset + total))))


def learn(
    labelled: DataFrame,
    rows_per_class: int = 1500,
    longest: int = 50_000,
    least_documents: int = 8,
    exceptions: frozenset[str] = frozenset(),
) -> Lexicon:
    """A lexicon from the columns ``text`` and ``toxic`` (0 or 1; rows with a null in either are not used).

    A random sample of about ``rows_per_class`` texts of each class, each of up to
    ``longest`` bytes, goes to the driver. Of copies, one
    counts. An entry is kept if at least ``least_documents`` toxic texts and a
    hundredth of them have it and clean ones hardly do. Phrases of two
    words that hold an entry and occur in clean texts only become exceptions, beside
    those given. Without labelled rows of both classes the lexicon is empty."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1) & (F.octet_length("text") <= longest))
    counts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return Lexicon({}, exceptions)
    share = F.when(F.col("toxic") == 1, rows_per_class / counts[1]).otherwise(rows_per_class / counts[0])
    texts: dict[int, list[str]] = {0: [], 1: []}
    alike: dict[tuple[int, str], list[set[str]]] = {}
    for r in rows.where(sampled(share, "text")).select("text", "toxic").toLocalIterator():
        text = _folded(r["text"])
        words = set(text.split())
        # Copies mostly share their longest word; of texts that do, those with half of their words in common are copies.
        others = alike.setdefault((r["toxic"], max(words, key=lambda w: (len(w), w), default="")), [])
        if all(2 * len(words & o) < len(words | o) for o in others):
            others.append(words)
            texts[r["toxic"]].append(text)
    n1, n0 = max(1, len(texts[1])), max(1, len(texts[0]))
    starts = Counter(s for t in texts[1] for s in _starts(t))
    common = {s for s, n in starts.items() if n >= max(least_documents, n1 / 100)}
    clean = Counter(s for t in texts[0] for s in _starts(t) & common)
    weights: dict[str, float] = {}
    for start in sorted(common, key=lambda x: (len(x), x)):
        odds = math.log(((starts[start] + 0.5) / n1) / ((clean[start] + 0.5) / n0))
        shorter = max((weights.get(f" {start[:k]}", 0.0) for k in range(SHORTEST, len(start))), default=0.0)
        if odds > 2.5 and odds > shorter + 1:
            weights[f" {start}"] = odds
    lexicon = Lexicon(weights, exceptions)
    pairs: dict[int, Counter] = {0: Counter(), 1: Counter()}
    known = re.compile("|".join(re.escape(w) for w in weights) or r"(?!)")
    for k, v in texts.items():
        for t in v:
            if known.search(t):
                w = t.split()
                pairs[k].update({f"{a} {b}" for a, b in zip(w, w[1:]) if known.match(f" {a}") or known.match(f" {b}")})
    learned = {p for p, n in pairs[0].items() if n >= 3 and not pairs[1][p]}
    lexicon = Lexicon(weights, exceptions | learned)
    return Lexicon(weights, lexicon.exceptions, _offset(lexicon, texts))


def with_sampled_labels(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows_per_class`` labelled documents of each class, for :func:`learn`.

    The sample is drawn from ``labels`` (``doc_id, toxic``) alone. It is small whatever the tables' size, so it goes to all tasks
    and no text is shuffled. Ids that only one table has are left out."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, rows_per_class / counts.get(1, 1)).otherwise(rows_per_class / counts.get(0, 1))
    return docs.join(F.broadcast(labels.where(sampled(share, "doc_id"))), "doc_id").select("text", "toxic")


def _offset(lexicon: Lexicon, texts: dict[int, list[str]]) -> float:
    """Where the score passes 0.7, set halfway between the classes' summed weights as far as they part."""
    automaton = _automaton(lexicon)
    if not lexicon.weights:
        return lexicon.offset
    sums = {
        k: sorted(sum(w for _, w in _hits(automaton, t)) / math.sqrt(max(1.0, len(t) / 2000)) for t in v)
        for k, v in texts.items()
    }
    cuts = sorted({x for v in sums.values() for x in v})[:: max(1, sum(map(len, sums.values())) // 200)]
    wrong = [(sum(x < c for x in sums[1]) / len(sums[1]) + 3 * sum(x >= c for x in sums[0]) / len(sums[0]), c) for c in cuts]
    least = min(wrong)[0]
    best = [c for e, c in wrong if e <= least + 1e-9]
    below = max([x for x in sums[0] if x < best[0]], default=0.0)
    return math.log(0.7 / 0.3) - (best[0] + below) / 2


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, n_hits)`` for each row: how likely the text is toxic, from 0 to 1, and
    the lexicon entries found. A null or empty text has no hit and gets the score of a text without any."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(lexicon)
        for frame in frames:
            scores, n = [], []
            for text in frame["text"]:
                t = _folded(text) if text else ""
                hits = _hits(automaton, t) if len(automaton) and t else []
                scores.append(_score(lexicon, hits, len(t)))
                n.append(len(hits))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "n_hits": n})

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, n_hits int"
    return docs.select("doc_id", "text").mapInPandas(run, schema)
