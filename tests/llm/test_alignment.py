"""Aligned tokens against the tokenizer libraries run on whole texts."""

import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from cinelake.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.ByteTokens(FILES[0]), alignment.PieceTokens(FILES[1])


def plainly(rows, a, b):
    """Every document's groups by walking over both token lists, then counts of linked pairs."""
    found, holding = [], Counter()
    whole = Tokenizer.from_file(FILES[0])
    whole.encode_special_tokens = True
    for doc_id, text in rows:
        groups = []
        if text:
            lists = whole.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)
            sides = [[t.bytes[i] for i in ids] for t, ids in zip((a, b), lists)]
            if b"".join(sides[0]) == b"".join(sides[1]) == (" " + text).encode():
                ends = []
                for side in sides:
                    total = 0
                    ends.append([total := total + len(x) for x in side])
                i = j = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    p, q = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
                    groups.append((lists[0][i:p], lists[1][j:q]))
                    i, j = p, q
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        holding.update(set(links))
        found.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in holding.items():
        best[x] = max(best[x], n)
    return sorted(
        (
            (i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
             sum(holding[p] == best[p[0]] for p in links), sum(holding[p] for p in links),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
            for i, groups, links in found
        ),
        key=str,
    )


def made_up_rows():
    """Invented texts with white space, scripts, marks and special strings in odd places."""
    odd = [
        None, "", " ", "\n", "a", " a", "a  b", "a \n b", "a\n\n  b\t\tc ", "it's they'll 'tis", "x\r\ny", "{\r\n}\r", "<s> </s> <|endoftext|> <unk>", "x▁y z",
        "été naïve ﬁ ½", "日本語 テキスト", "👩‍👩‍👧 🇫🇷 flags", "a b 　 c  d", "  x", "a\x1c b\x85 c", "é ́ x", "\x00 \x07", "12345 67,890.12", "AbC dEf" * 40,
        "!!! ... --- ((( x)))", "the " * 500, "trailing   ", "\t\tx", "mixed​zero﻿width",
    ]
    words = ["the", "The", "house", "Straße", "l'eau", "running,", "end.\nNext", "x=1;", "unbelievable"]
    return [*enumerate(odd), (None, "the house"), (None, "the house"), *((100 + i, " ".join(words[i % 9 :] + words[: i % 7])) for i in range(60))]


def test_equals_walking_over_whole_texts(spark, monkeypatch, tokenizers):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_a string").repartition(3)
    for block in (800, 1 << 20):
        monkeypatch.setattr(alignment, "BLOCK", block)
        found = alignment.align(docs, *FILES)
        assert sorted(map(tuple, found.collect()), key=str) == plainly(rows, *tokenizers)


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id int, text string"), *FILES).collect() == []
