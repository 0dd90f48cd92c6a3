"""Loading the lake's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("listing_pages", "detail_responses", "landed_movie_lines", "credits_raw", "box_office_files")


#: Session setting: the number of partitions into which every raw table is dealt as it is read.
#: Set it where a table lies in fewer files than there are cores; unset, the files decide.
PARTITIONS = "cinelake.input.partitions"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "listing_pages")


def detail_responses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "detail_responses")


def landed_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landed_movie_lines")


def credits_raw(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "credits_raw")


def box_office_files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "box_office_files")
