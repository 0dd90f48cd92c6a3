"""Corpus jobs over a folder of tables: each function takes a SparkSession and the
folder that holds ``<table>.parquet``, and returns one row for each document
unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import alignment, collocations, decontamination, language_id, lm_scoring, ngram_join, packing, quality_rules, recompression, suffix_dedup, token_counts, token_ids, toxicity
from cinelake.llm.splits import id_remainder
from cinelake.llm.storage import shared_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document: ``doc_id, held_out, lang_pred, score``. Documents
    with ``held_out`` were not learned from."""
    docs = _table(spark, root, "documents")
    model = language_id.fit(docs.where(id_remainder(3) != 1).select("text", "lang"))
    return language_id.predict(docs, model).select("doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and whether the standard policy keeps it."""
    base, standard = quality_rules.POLICIES
    return quality_rules.ledger(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.kept(base)).alias("base_failed"), quality_rules.kept(standard).alias("kept"), "failures",
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic: ``doc_id, held_out, score, predicted``. Documents
    with ``held_out`` were not learned from."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    known = toxicity.with_sampled_labels(docs, labels.where(id_remainder(3) != 1))
    return toxicity.score(docs, toxicity.learn(known)).select(
        "doc_id",
        (id_remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "n_hits",
    )


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize the corpus into files, then read them back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = shared_folder(spark, "token-ids")
    token_ids.write_ids(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), path, end_id=2)
    return token_ids.read_ids(spark, path)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is over a context of 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontamination.scan(
        _table(spark, root, "documents"), decontamination.phrases(_table(spark, root, "benchmark"))
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        decontamination.items_digest().alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id``."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``."""
    scores = lm_scoring.score(_table(spark, root, "documents"), id_remainder(7) != 2, _tokenizer("piece_bpe_32k.model"))
    return scores.select("doc_id", (id_remainder(7) == 2).alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones:
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    left = suffix_dedup.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens: ``bin_id, at, doc_id, piece, n_tokens``, a row for each piece of a document.
    Near-duplicate documents don't share a sequence."""
    return _packed(_table(spark, root, "documents"))


def _packed(docs: DataFrame) -> DataFrame:
    # Rows without an id are compared as well, under a number made from their text.
    docs = docs.select("doc_id", "text", "source", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"))
    wordless = F.when(~F.col("text").rlike(r"\S"), F.lit(0).cast("long"))
    sizes = token_counts.count_tokens(docs.withColumn("wordless", wordless), _tokenizer("byte_bpe_50k.json"), keep=("source", "row", "wordless"))
    groups = ngram_join.near_duplicates(docs.select(F.col("row").alias("doc_id"), F.lower("text").alias("text")))
    groups = groups.where("n_shingles > 0").select(F.col("doc_id").alias("row"), "component_id").distinct()
    return packing.pack(sizes.join(groups, "row", "left").withColumn("cluster", F.coalesce("wordless", "component_id")))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document: their numbers, groups and links, the
    corpus-wide counts of the linked pairs, and a digest of the groups (empty without tokens)."""
    found = alignment.align(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those that occur 100 times or more:
    ``lang, rank, phrase, a, l, r, n, score``."""
    return collocations.strongest(collocations.collocations(collocations.frequent_phrases(_table(spark, root, "documents"))))


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without runs of 50 words that an earlier one has:
    ``doc_id, n_words, n_removed, kept_sha256``."""
    left = recompression.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
