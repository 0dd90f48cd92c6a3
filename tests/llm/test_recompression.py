"""Removal of repeated word passages against comparing every passage."""

import random
import re

import numpy as np

from cinelake.llm import recompression
from cinelake.llm.text_bytes import mixed


def plainly(rows, length):
    """``doc_id, n_words, n_removed, kept`` of each row, by looking up every passage of smaller ids."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    ids = [float("inf") if i is None else i for i, _ in rows]
    for i, w in zip(ids, words):
        for at in range(len(w) - length + 1):
            key = tuple(w[at : at + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for (doc_id, _), i, w in zip(rows, ids, words):
        gone = set()
        for at in range(len(w) - length + 1):
            if first[tuple(w[at : at + length])] < i:
                gone |= set(range(at, at + length))
        out.append((doc_id, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)))
    return sorted(out, key=str)


def made_up_rows():
    """Invented texts that share passages of many lengths, repeat single words, and odd rows."""
    random.seed(7)
    vocabulary = ["la", "ö", "b", "word", "x.", "Y"] + [f"w{i}" for i in range(40)]
    passages = [random.choices(vocabulary, k=random.randint(6, 40)) for _ in range(12)]
    rows = [(None, None), (None, "la " * 30), (3, "la " * 30), (1, "la " * 9), (-5, ""), (900, " \n\t "), (None, "la " * 31)]
    for i in range(150):
        text = []
        for _ in range(random.randint(0, 5)):
            p = random.choice(passages)
            cut = random.randint(0, 8)
            text += random.choice([p, p[cut:], p[: len(p) - cut], random.choices(vocabulary, k=9), ["la"] * random.randint(5, 20), ["la", "b"] * random.randint(4, 9)])
        rows.append((random.choice([None, i, i, i, i // 2]), random.choice([" ", "\n", "  ", "\t"]).join(text)))
    return rows + [(5000, " ".join(random.choices(vocabulary, k=30_000))), (4999, rows[-1][1]), (6000, rows[-1][1]), (6000, rows[-1][1])]


def test_equals_comparing_every_passage(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, n_words string").repartition(4)
    for length, block in ((10, 4000), (10, 1 << 20), (20, 30_000)):
        monkeypatch.setattr(recompression, "BLOCK", block)
        monkeypatch.setattr(recompression, "PART", block)
        found = recompression.remove_repeats(docs.drop("n_words"), length)
        assert sorted(map(tuple, found.collect()), key=str) == plainly(rows, length)


def test_equal_words_get_equal_symbols():
    random.seed(3)
    shared = [random.randrange(30) for _ in range(60)] + [1] * 12 + [random.randrange(3) for _ in range(60)]
    named = []
    for before, after in (([], [5]), ([1, 1], [2, 0]), ([9] * 40, []), ([0, 1, 0, 1], [1] * 30)):
        ids = np.array([*before, *shared, *after], np.uint64)
        words = mixed(ids * np.uint64(77) + np.uint64(5))
        sym, first, last = recompression.recompressed(words, np.zeros(len(words), np.int64))
        here = (first >= len(before)) & (last < len(before) + len(shared))
        named.append(list(zip(sym[here].tolist(), (first[here] - len(before)).tolist(), (last[here] - len(before)).tolist())))
    assert named[0] and all(x == named[0] for x in named)


def test_no_documents(spark):
    assert recompression.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).collect() == []
