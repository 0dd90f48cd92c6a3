"""Language identification in two steps: first the language family, then, within
the family, one linear support vector machine for each pair of languages.

The features are a text's letter trigrams, hashed; they are counted over the whole
text. Fitting uses at most ``rows_per_language`` labelled documents of each
language; predicting is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.schemas import with_columns
from cinelake.llm.splits import sampled
from cinelake.llm.text_bytes import LOWER, pieces

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "mr", "ne", "bn", "ur", "pa", "gu"),
}
UNKNOWN = "und"
BUCKETS = 1 << 12
#: Texts of one matrix of features, at most (16 MB).
ROWS = 1 << 10

#: Lower case for ASCII, one blank for whatever is no letter there; other bytes stay.
_LETTERS = np.where(np.arange(256) >= 128, np.arange(256), ord(" ")).astype(np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A") : ord("Z") + 1] = LOWER[ord("A") : ord("Z") + 1]


@dataclass
class Model:
    """``pairs``: for each machine, the two sides it tells apart; ``weights``: a column for each machine."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def features(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, matrix)``: for runs of texts, the square roots of their trigrams' shares."""
    for row, data, begins in pieces(column):
        letters = _LETTERS[data].astype(np.uint32)
        grams = np.zeros(0, np.int64)
        if len(letters) > 2:
            grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
            grams = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
        for first in range(0, len(begins) - 1, ROWS):
            cuts = begins[first : first + ROWS + 1]
            out = np.zeros((len(cuts) - 1, BUCKETS), np.float32)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b - a > 2:
                    out[i] = np.bincount(grams[a : b - 2], minlength=BUCKETS)
                    out[i] /= b - a - 2
            yield row + first, np.sqrt(out, out=out)


def _separate(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 12) -> np.ndarray:
    """A linear support vector machine without offset, by dual coordinate ascent; rows of ``x`` have length 1 or 0."""
    w, alpha, order = np.zeros(x.shape[1], np.float32), np.zeros(len(x)), np.random.default_rng(7)
    norm = np.maximum((x * x).sum(1), 1e-9)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] + (1 - y[i] * float(x[i] @ w)) / norm[i], 0.0), cost)
            if new != alpha[i]:
                w += np.float32((new - alpha[i]) * y[i]) * x[i]
                alpha[i] = new
    return w


def fit(labelled: DataFrame, rows_per_language: int = 600, longest: int = 50_000) -> Model:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are not used.

    Of each language, a random sample of about ``rows_per_language`` texts of up to
    ``longest`` bytes goes to the driver. Without any labelled row, the model knows no language."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & (F.octet_length("text") <= longest))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Model({}, [], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, rows_per_language / n)))
    got = rows.where(sampled(share[F.col("lang")], "text")).select("text", "lang").toPandas()
    x = np.concatenate([m for _, m in features(pa.array(got["text"], pa.string()))] or [np.zeros((0, BUCKETS), np.float32)])
    lang = got["lang"].to_numpy()
    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    families: dict[str, list[str]] = {}
    for name in sorted(counts):
        families.setdefault(family_of.get(name, name), []).append(name)
    sides = {f"family {f}": np.isin(lang, names) for f, names in families.items()} | {n: lang == n for n in counts}
    pairs = [(f"family {a}", f"family {b}") for a, b in combinations(families, 2)]
    pairs += [pair for names in families.values() for pair in combinations(names, 2)]
    weights = np.zeros((BUCKETS, len(pairs)), np.float32)
    for k, (a, b) in enumerate(pairs):
        both = sides[a] | sides[b]
        weights[:, k] = _separate(x[both], np.where(sides[a][both], 1.0, -1.0))
    return Model(families, pairs, weights)


def _vote(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the index of the winning name and how sure its machines are, from 0 to 1."""
    if len(names) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins))
    sure = np.zeros((len(names), len(margins)))
    for k, (a, b) in enumerate(pairs):
        if a in names and b in names:
            p = 1 / (1 + np.exp(np.clip(-4 * margins[:, k], -50, 50)))
            sure[names.index(a)] += p
            sure[names.index(b)] += 1 - p
    sure /= len(names) - 1
    return sure.argmax(0), sure.max(0)


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row, and the columns in ``keep``: a learned language and how
    sure the machines on its path are (0 to 1), or ``und`` and 0 for a text that is null or has no letter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(model.families)
        for batch in batches:
            texts = batch.column(1)
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for row, x in features(texts) if names else ():
                margins = x @ model.weights
                family, sure = _vote([f"family {f}" for f in names], model.pairs, margins)
                for f, name in enumerate(names):
                    at = np.flatnonzero(family == f)
                    if len(at):
                        which, inner = _vote(model.families[name], model.pairs, margins[at])
                        lang[row + at] = np.array(model.families[name], object)[which]
                        score[row + at] = sure[at] * inner
            for i in np.flatnonzero(_letterless(texts)):
                lang[i], score[i] = UNKNOWN, 0.0
            found = [pa.array(lang, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *found, *batch.columns[2:]], ["doc_id", "lang_pred", "score", *keep]
            )

    return docs.select("doc_id", "text", *keep).mapInArrow(run, with_columns(docs, "lang_pred string, score double", keep))


def _letterless(texts: pa.Array) -> np.ndarray:
    """Which texts are null or have no letter."""
    out = np.ones(len(texts), bool)
    for row, data, begins in pieces(texts):
        seen = np.concatenate([[0], np.cumsum(_LETTERS[data] < 128, dtype=np.int64) - np.cumsum(_LETTERS[data] == 32, dtype=np.int64)])
        out[row : row + len(begins) - 1] = seen[begins[1:]] == seen[begins[:-1]]
    for i in np.flatnonzero(out):  # no ASCII letter: look for others
        out[i] = not any(map(str.isalpha, texts[int(i)].as_py() or ""))
    return out


def accepted(least: float = 0.3) -> Column:
    """Which predictions are good enough to keep a document: a known language, and not a mere guess."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)
