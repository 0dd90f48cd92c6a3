"""Preparing text corpora for language-model training: cleaning, duplicate
removal, scoring, counting and packing of documents, each as a Spark job.

Every operator takes a DataFrame with at least the columns it names (extra
columns are ignored), treats a null text as an empty one and returns a
DataFrame; an empty table gives an empty result.
"""
