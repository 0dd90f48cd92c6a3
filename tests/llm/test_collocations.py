"""Phrase mining against plain counting of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cinelake.llm import collocations


def plainly(rows, min_count, longest=5):
    """Every language's phrases with their figures, counted and compared one by one."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in often.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
    return sorted(out)


def made_up_rows():
    """Invented texts: phrases that repeat across blanks, tabs and case, and odd rows."""
    base = [
        ("en", "New  York is big. New\tyork is old, new york is New York\nis it? a a a a a a"),
        ("fr", "new york est grand; la la la la la la la"),
        (None, "new york x x x"),
        ("en", None),
        (None, None),
        ("en", ""),
        ("en", " .,;! \t"),
        ("de", "straße über öl straße über öl straße"),
        ("en", "one two three four five six seven. one two three four five six"),
    ]
    return base * 6 + [("en", "new york " * 3000), ("fr", "la " * 50 + "x")]


def rows_of(df):
    return sorted(tuple(r[c] for c in ("lang", "phrase", "a", "l", "r", "n", "score")) for r in df.collect())


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 3000)  # many blocks and parts
    monkeypatch.setattr(collocations, "PART", 9000)
    data = made_up_rows()
    docs = spark.createDataFrame([(i, t, g, "extra") for i, (g, t) in enumerate(data)], "doc_id long, text string, lang string, phrase string")
    for least in (6, 12):
        found = collocations.collocations(collocations.frequent_phrases(docs.repartition(5), least))
        assert rows_of(found) == plainly(data, least)


def test_ranks_break_ties_by_count_then_bytes(spark):
    found = spark.createDataFrame(
        [("en", p, a, 1, 1, 9, s) for p, a, s in [("é a", 5, 7), ("z a", 5, 7), ("b a", 6, 7), ("c a", 1, 8), ("d a", 1, 1)]],
        "lang string, phrase string, a long, l long, r long, n long, score long",
    )
    assert [(r["rank"], r.phrase) for r in collocations.strongest(found, 4).orderBy("rank").collect()] == [(1, "c a"), (2, "b a"), (3, "z a"), (4, "é a")]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(collocations.frequent_phrases(none)).collect() == []


def test_phrases_of_a_block_are_cut_out_together():
    """Made-up texts; the last word ends at the very end of the text."""
    rows = pa.table({"lang": ["en", "de"], "text": ["New  York\tis big", "über öl. x"]})
    phrases = collocations._Phrases(rows)
    assert phrases.texts(np.array([0, 1]), 3).to_pylist() == ["new york is", "york is big"]
    assert phrases.texts(np.array([4, 6]), 1).to_pylist() == ["über", "x"]
    assert phrases.texts(np.array([], int), 2).to_pylist() == []
