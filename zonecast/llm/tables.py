"""Load the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from zonecast.sources.tables import repartition_if_small, table_location


def _read(
    spark: SparkSession, data_dir: str, table_name: str, *partition_keys: str
) -> DataFrame:
    location = table_location(data_dir, table_name)
    df = spark.read.parquet(location)
    return repartition_if_small(df, location, partition_keys) if partition_keys else df


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read(spark, data_dir, "documents", "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw web pages: `page_id`, `url` and `html`."""
    return _read(spark, data_dir, "pages", "page_id")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
    return _read(spark, data_dir, "labels")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split for toxicity evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout split."""
    return load_labels(spark, data_dir).filter(~is_held_out())


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load evaluation items that must not be trained on: `item_id`, `text`, optional `answer`."""
    return _read(spark, data_dir, "benchmark")
