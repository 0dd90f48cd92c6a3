"""The corpus pipeline: from raw documents to packed training sequences.

Each stage gets the documents that the one before kept, and returns those it keeps,
with the same columns; the last returns where each document is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import decontamination, language_id, ngram_join, packing, suffix_dedup, token_counts
from cinelake.llm.storage import written


def _bundled(docs: DataFrame) -> DataFrame:
    """Id, text and one column ``others`` with all further ones, so that no name clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _unbundled(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*(c if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language."""
    found = language_id.predict(_bundled(docs), language_id.fit(docs.select("text", "lang")), keep=("text", "others"))
    return _unbundled(found.where(language_id.accepted()), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id, or one without an id if none has any.
    Rows with the same id and text become one; different texts under one id are compared each for itself."""
    number = F.xxhash64("doc_id", "text")
    shared = docs.groupBy("doc_id").agg(F.min(number).alias("low"), F.max(number).alias("high")).where("low != high and doc_id is not null")
    shared = written(shared.select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    row = F.when(F.col("doc_id").isNull() | F.col("shared").isNotNull(), number).otherwise(F.col("doc_id").cast("long"))
    rows = _bundled(docs).join(shared, "doc_id", "left").select("doc_id", "text", "others", row.alias("row"))

    groups = ngram_join.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = rows.select("row", "doc_id").distinct().join(groups.distinct(), "row").groupBy("component_id").agg(first).select("first.row")
    return _unbundled(rows.join(kept, "row", "left_semi").dropDuplicates(["row", "text"]), docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has; drop documents of which nothing is left."""
    left = suffix_dedup.remove_repeats(_bundled(docs), keep=("others",))
    # A cut can split a character; what is left of it goes too.
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, F.replace(whole, F.lit("�"), F.lit(""))).otherwise(whole))
    left = _unbundled(left.where(F.col("text").rlike(r"\S")), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    wanted = decontamination.phrases(spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    found = decontamination.scan(_bundled(docs), wanted, keep=("text", "others"))
    return _unbundled(found.where(~decontamination.contaminated()), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select("doc_id", "text", "source", packing.copies().alias("cluster"))
    return packing.pack(token_counts.count_tokens(rows, tokenizer, keep=("source", "cluster")))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
