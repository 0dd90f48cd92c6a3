"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cinelake.llm import dealing, decontamination, language_id, lm_scoring, ngram_join, packing, quality_rules, queries, suffix_dedup
from cinelake.llm import token_counts, token_ids, toxicity
from cinelake.llm.storage import shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, n_words string"


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, shared passages, repeated lines and odd cases."""
    r = random.Random(11)
    words = ["".join(r.choices("abcdeilnorst", k=r.randint(1, 8))) for _ in range(300)] + ["É", "naïve", "x,", "#1"]

    def some(n: int) -> str:
        return " ".join(r.choices(words, k=n))

    shared = some(30)
    texts: list[str | None] = [some(r.randint(1, 120)) for _ in range(60)]
    texts += [f"{some(20)} {shared}\n{some(15)}" for _ in range(12)]
    texts += [texts[3], texts[3], (texts[4] or "").upper()]
    texts += [" ".join(w for i, w in enumerate((texts[5] or "").split()) if i != k) for k in range(4)]
    texts += [f"{some(12)}\n" * 5, some(4), None, "", " \n\t", "...", "a", "日本語 テキスト", some(9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


def test_quality_measures(docs, nothing):
    got = by_id(quality_rules.ledger(docs))
    for i, t in texts_of(docs).items():
        w = WORD.findall(t)
        windows = [tuple(w[k : k + 8]) for k in range(len(w) - 7)]
        seen, hit = Counter(windows), np.zeros(len(w), bool)
        for k, x in enumerate(windows):
            if seen[x] > 1:
                hit[k : k + 8] = True
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), int(hit.sum()))
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert bool(r["failures"] & 1) == (len(w) < 20)
    assert quality_rules.ledger(nothing).count() == 0


def test_ablation_counts_what_a_rule_alone_removes(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    rows = {(r["version"], r["rule"]): r for r in quality_rules.ablation(ledger).collect()}
    assert tuple(rows["base", "few_words"])[2:] == (2, 3, 2)
    assert tuple(rows["base", "repeated_words"])[2:] == (2, 1, 0)


def test_near_duplicate_groups(docs, nothing):
    sets = {}
    for i, t in texts_of(docs).items():
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = by_id(ngram_join.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_repeated_passages_over_many_blocks(docs, nothing, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 4000)
    monkeypatch.setattr(suffix_dedup, "BUCKET", 9000)
    got, seen = by_id(suffix_dedup.remove_repeats(docs)), set()
    for i, t in sorted(texts_of(docs).items()):
        b = t.encode()
        gone = np.zeros(len(b), bool)
        own = [b[k : k + 50] for k in range(len(b) - 49)]
        for k, x in enumerate(own):
            if x in seen:
                gone[k : k + 50] = True
        seen.update(own)
        assert bytes(got[i]["kept"]) == bytes(x for x, g in zip(b, gone) if not g)
        assert got[i]["n_removed"] == gone.sum()
        assert got[i]["n_spans"] == sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_a_block_of_texts_holds_few_times_their_size():
    r = random.Random(6)
    texts = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=4000)) for _ in range(250)]
    rows = pa.table({"doc_id": range(250), "text": texts})
    suffix_dedup._Stretches(rows, 40)
    tracemalloc.start()
    try:
        block = suffix_dedup._Stretches(rows, 40)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(block.pick) and held < 8 * 1_000_000


def test_few_even_entries_stand_for_the_suffixes():
    """Random letters made up for the test: an entry for several suffixes, spread evenly over the parts of an exchange."""
    r = random.Random(5)
    texts = ["".join(r.choices("abcdefgh ", k=20_000)) for _ in range(20)]
    block = suffix_dedup._Stretches(pa.table({"doc_id": range(20), "text": texts}), 40)
    assert len(block.pick) < 400_000 / 10
    shares = [s.stop - s.start for _, s in dealing.parts(block.pick, 8, 40)]
    assert len(shares) == 8 and max(shares) < 1.1 * min(shares)


def test_benchmark_phrases(spark, docs, nothing):
    texts = texts_of(docs)
    passage = texts[180].split()[20:50]
    items = [(1, " ".join(passage)), (2, texts[9][:60]), (3, "a"), (4, None), (5, "--"), (1, " ".join(passage)), (6, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = by_id(decontamination.scan(docs, decontamination.phrases(benchmark)))
    for i, t in texts.items():
        w, found = word.findall(lower(t)), set()
        hit = np.zeros(len(w), bool)
        for item, x in items:
            x = word.findall(lower(x or ""))
            n = min(13, len(x))
            for p in {tuple(x[k : k + n]) for k in range(len(x) - n + 1)} if n else ():
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) == p:
                        hit[k : k + n] = True
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(w), hit.sum(), sorted(found))
    assert decontamination.scan(nothing, decontamination.phrases(benchmark.limit(0))).count() == 0


def test_token_ids_and_counts_equal_the_library(spark, docs, nothing, monkeypatch):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    lowered, plain = (os.path.join(folder, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    path = shared_folder(spark, "test-ids")
    token_ids.write_ids(docs, lowered, path, end_id=2)
    got, start, library = by_id(token_ids.read_ids(spark, path)), 0, Tokenizer.from_file(lowered)
    for i, t in sorted(texts_of(docs).items()):
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    monkeypatch.setattr(token_counts, "CHUNK", 7)
    library, counter = Tokenizer.from_file(plain), token_counts.Counter(plain)
    odd = ["", " ", "a  b", "don't x's", "\tx", "a <|endoftext|> b", "a.\n\nB", "a\x85b \x1c", "İ, ½ 一"]
    for t in odd + list(texts_of(docs).values()):
        assert counter.count(t) == len(library.encode(t, add_special_tokens=False).ids), t
    assert token_counts.count_tokens(nothing, plain).count() == 0


@pytest.mark.parametrize("top", [1, 300, 70_000, 1 << 31])
def test_ids_survive_the_round_trip(top):
    ids = np.random.default_rng(1).integers(0, top, 1001).astype(np.uint32)
    assert (token_ids.decode(*token_ids.encode(ids), len(ids)) == ids).all()


def test_packing_respects_room_and_conflicts(spark):
    r = random.Random(3)
    rows = [(i, r.randint(0, 250), r.choice(["a", "a", "b", None]), r.choice([1, 1, 2, None, i])) for i in range(500)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long"), 100, 3).collect()
    about, bins = {x[0]: x for x in rows}, {}
    for p in packed:
        bins.setdefault(p["bin_id"], []).append(p)
    assert {i: n for i, n, *_ in rows} == dict(sum((Counter({p["doc_id"]: p["n_tokens"]}) for p in packed), Counter({i: 0 for i in about})) | {i: 0 for i, n, *_ in rows if not n})
    for inside in bins.values():
        assert sum(p["n_tokens"] for p in inside) <= 100
        clusters = Counter(about[p["doc_id"]][3] for p in inside)
        sources = Counter(about[p["doc_id"]][2] for p in inside)
        assert all(n == 1 for c, n in clusters.items() if c is not None)
        assert all(n <= 3 for s, n in sources.items() if s is not None)


def test_sketches_spare_comparing_texts_that_share_little(spark):
    """Texts made up for the test: document 0, copies of it with more and more other words, and one that shares a passage."""
    rng = random.Random(5)
    base = [f"w{rng.random()}" for _ in range(400)]
    texts = [base] + [base[: 400 - k] + [f"x{rng.random()}" for _ in range(k)] for k in range(0, 120, 5)]
    texts.append([f"y{rng.random()}" for _ in range(380)] + base[:20])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    similar = {i for i in range(1, len(texts)) if 4 * len(sets[0] & sets[i]) >= 3 * len(sets[0] | sets[i])}
    pairs = spark.createDataFrame([(0, i) for i in range(1, len(texts))], "a long, b long")
    close = {r["b"] for r in ngram_join._with_close_sketches(pairs, ngram_join._sets(docs)).collect()}
    assert similar and similar <= close and len(texts) - 1 not in close


def test_near_duplicates_are_packed_apart(spark, scratch_dir):
    """Made-up texts: near copies of one, some without an id, which would all fit into one sequence."""
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join([*words[:-1], f"end{i}"]) for i in range(6)] + [" ".join(words).upper()]
    rows = [(i if i < 5 else None, t, None) for i, t in enumerate(texts)] + [(9, "something else", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
    packed = queries.packed_documents(spark, scratch_dir).collect()
    assert len(packed) == 8 and len({p["bin_id"] for p in packed if p["doc_id"] != 9}) == 7


def test_missing_and_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    """Made-up texts: a to d are unlike each other."""
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(40)) for x in "abcd")
    rows = [(3, a), (5, f"{a} more"), (5, b), (7, c), (7, c), (None, d), (None, d), (None, f"{c} more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=lambda x: x[1]) == [(3, a), (5, b), (7, c), (None, d)]


def test_languages_and_toxicity_on_unseen_documents(spark):
    """Invented sentences of four languages; the toxic ones hold an insult, some in disguise."""
    r = random.Random(5)
    common = {
        "en": "the of and to in is that it was for with this house water morning people",
        "de": "der die und das nicht ist ein mit auf wasser haus morgen leute schön über",
        "fr": "le les des est une dans pour que qui maison eau matin très été avec gens",
        "es": "el los que una para con por casa agua mañana gente muy está como pero más",
    }
    rows = []
    for i in range(600):
        lang, bad = r.choice(list(common)), int(r.random() < 0.3)
        words = r.choices(common[lang].split(), k=40)
        if bad:
            words.insert(5, r.choice(["idiot", "Idiotic", "1d10t"]))
        rows.append((i, " ".join(words), lang, bad))
    rows += [(1000, None, None, None), (1001, "12 %", "en", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, unseen = df.where("doc_id < 400"), df.where("doc_id >= 400")
    got = by_id(language_id.predict(unseen, language_id.fit(seen)))
    assert np.mean([got[i]["lang_pred"] == x for i, _, x, _ in rows[400:600]]) > 0.95
    assert (got[1000]["lang_pred"], got[1001]["lang_pred"]) == ("und", "und")
    scores = by_id(toxicity.score(unseen, toxicity.learn(seen)))
    assert all((scores[i]["score"] >= 0.7) == bool(bad) for i, _, _, bad in rows[400:600])
    assert language_id.fit(seen.limit(0)).pairs == [] and not toxicity.learn(seen.limit(0)).weights


def test_exception_phrases_spare_a_hit():
    lexicon = toxicity.Lexicon({" idio": 9.0}, frozenset({"idiot proof"}))
    automaton = toxicity._automaton(lexicon)
    assert toxicity._hits(automaton, " an idiot proof lock ") == []
    assert len(toxicity._hits(automaton, " an idiot lock ")) == 1


def test_likelihood_counts_and_marginals(spark, docs, nothing):
    from pyspark.sql import functions as F

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got, texts = by_id(lm_scoring.score(docs, F.col("doc_id") % 2 == 0, model)), texts_of(docs)
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    n, v = sum(seen.values()), len(seen)
    for i, t in tokens.items():
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(w in seen for w in t), n)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((seen[w] + 1) / (n + v + 1)) for w in t))
        assert got[i]["score"] < 0
    assert lm_scoring.score(nothing, F.lit(True), model).count() == 0


def test_word_counts_of_many_blocks_exceed_32_bits():
    keys, one = np.array([7, 9], np.uint64).tobytes(), np.zeros((2, lm_scoring.CLASSES), np.int32)
    one[:, 1] = 1 << 30, 3
    rows = {"block": [0, 1, 2], "bucket": [0] * 3, "keys": [keys] * 3, "counts": [one.tobytes()] * 3, "words": [b"a\nb"] * 3}
    got = lm_scoring._totals(pa.table(rows), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).to_pydict()
    assert [np.frombuffer(c, np.int64).reshape(2, -1)[:, 1].tolist() for c in got["counts"]] == [[3 << 30, 9]] * 3
    assert got["tokens"] == [(3 << 30) + 9, 0, 0] and got["by_class"][0][1] == (3 << 30) + 9


def test_long_texts_shape_the_classes_too(spark):
    texts = ["the cat sat on a mat " * 3000, "zwölf Boxkämpfer jagen Viktor quer " * 2000]
    centres = lm_scoring.text_classes(spark.createDataFrame([(t,) for t in texts for _ in range(3)], "text string"))
    kinds = lm_scoring._class_of(pa.chunked_array([texts]), centres)
    assert centres.shape[1] == lm_scoring.CLASSES and kinds[0] != kinds[1]


def test_likelihood_does_not_depend_on_the_size_of_blocks(spark, docs, monkeypatch):
    from pyspark.sql import functions as F

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = by_id(lm_scoring.score(docs, F.col("doc_id") % 2 == 0, model))
    monkeypatch.setattr(lm_scoring, "BLOCK", 9000)
    monkeypatch.setattr(lm_scoring, "BUCKET", 20_000)
    parts = by_id(lm_scoring.score(docs, F.col("doc_id") % 2 == 0, model))
    assert {i: r["score"] for i, r in parts.items()} == pytest.approx({i: r["score"] for i, r in whole.items()})


def test_likelihood_beats_word_counts_on_unseen_texts(spark):
    """Two made-up languages: telling them apart must pay off on texts that were not learned from."""
    from pyspark.sql import functions as F

    r, rows = random.Random(4), []
    words = [["".join(r.choices(letters, k=r.randint(3, 7))) for _ in range(400)] for letters in ("abcdefgh", "mnopqrst")]
    for i in range(400):
        rows.append((i, " ".join(r.choices(words[i % 2], k=80))))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = lm_scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0, model)
    held = scores.where("doc_id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_distinct_words_lead_back_to_each_text():
    """Made-up texts: some are null or have no word."""
    texts = ["The cat and the CAT", None, "", " \t\n", "a dog and  the cat\n", "x" * 600_000 + " cat", "dog"]
    keys, counts, words, runs = lm_scoring._distinct(pa.chunked_array([texts[:3], texts[3:]]), np.array([1, 1, 1, 1, 0, 0, 1], bool), np.arange(7) % 2)
    assert sorted(words) == sorted({w.encode() for t in texts for w in (t or "").lower().split()}) and (np.diff(keys) > 0).all()
    assert dict(zip(words, counts.tolist()))[b"cat"] == [2, *[0] * (lm_scoring.CLASSES - 1)]
    found = [[] for _ in texts]
    for row, n, doc, word in runs:
        assert len(doc) == 0 or doc.max() < n
        for d, w in zip(doc.tolist(), word.tolist()):
            found[row + d].append(words[w].decode())
    assert found == [(t or "").lower().split() for t in texts]


def test_memory_of_distinct_words_does_not_grow_with_their_copies():
    """Made-up texts that share most of their words."""
    texts = pa.chunked_array([[" ".join(f"word{(i * k) % 40009}" for k in range(10_000)) for i in range(1, 61)]])
    lm_scoring._distinct(texts.slice(0, 1), np.ones(1, bool), np.zeros(1, np.int64))
    tracemalloc.start()
    lm_scoring._distinct(texts, np.ones(60, bool), np.zeros(60, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6.5 * texts.nbytes


def test_likelihood_of_null_and_repeated_rows(spark):
    """Made-up texts: null, blank and repeated ones, a repeated id and one that is missing."""
    from pyspark.sql import functions as F

    rows = [(1, "a cat sat"), (1, "a cat sat"), (2, None), (3, ""), (4, " \n"), (None, "a CAT sat"), (6, "z" * 700)]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = lm_scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 6, model).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"]) for r in got) == [(0, 4, 4), (1, 4, 4), (1, 4, 4), (2, 1, 1), (3, 1, 1), (4, 1, 1), (6, 2, 1)]
    assert {r["train_tokens"] for r in got} == {11} and len({r["score"] for r in got if r["n_tokens"] == 4}) == 1


def test_long_words_are_scored_in_parts():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = lm_scoring.Pieces.weighted(path, np.ones(SentencePieceProcessor(model_file=path).get_piece_size()))
    long, part = " être ou ne pas être".encode() * 40, lm_scoring.PART
    parts = [long[k : k + part] for k in range(0, len(long), part)]
    logs = pieces.word_logs([b"", long, *parts, b" a"])
    assert logs[0] == 0 and logs[1] == pytest.approx(logs[2:-1].sum()) and logs[-1] < 0
    assert len(pieces.word_logs([])) == 0


def test_word_probability_sums_all_segmentations():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = np.random.default_rng(2).integers(0, 50, SentencePieceProcessor(model_file=path).get_piece_size())
    pieces = lm_scoring.Pieces.weighted(path, counts)
    weight = dict(zip(pieces.keys.tolist(), np.exp(pieces.logs)))
    for word in (b" there", " né".encode(), b" x"):
        total = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for begin in range(end):
                data = np.frombuffer(word[begin:end], np.uint8)
                key = lm_scoring.spans_hash(lm_scoring.sums(data), np.array([0]), np.array([len(data)]))[0]
                total[end] += total[begin] * weight.get(int(key), 0.0)
        assert pieces.word_logs([word])[0] == pytest.approx(np.log(total[-1]))


def test_toxicity_learns_from_texts_that_share_their_longest_word(spark):
    """Made-up texts: all hold the same long word, and otherwise have little in common."""
    texts = [(i, "incomprehensibilities " + " ".join(f"w{i}x{k}" for k in range(12)) + (" blargh" if i % 2 else ""), i % 2) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(None, "blargh")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, 1), (999, 1), (0, None)], "doc_id long, toxic int")
    known = toxicity.with_sampled_labels(docs, labels)
    assert known.count() == 60
    assert any(w.startswith(" blar") for w in toxicity.learn(known).weights)
    assert toxicity.with_sampled_labels(docs, labels.limit(0)).count() == 0
