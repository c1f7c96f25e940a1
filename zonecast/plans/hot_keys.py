"""Detect hot keys so that only their rows incur the cost of skew handling.

Classifying a key as hot affects how work is distributed, never the result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    try_divide,
)

from zonecast.plans.staging import stage
from zonecast.session import get_hot_key_min_rows, get_shuffle_partitions

# A key is hot when its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_THRESHOLD = 0.25
# Fraction of rows sampled to estimate per-key counts.
_SAMPLE_FRACTION = 0.02

Plan = Callable[[DataFrame], DataFrame]


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row `count` per key from a sample. Rare keys may be missing."""
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*keys).agg((count("*") / _SAMPLE_FRACTION).alias("count"))


def find_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the hot keys and their required `_splits`, or None if there are none.

    `key_counts` holds a `count` per key. Key shares sum to 1, so there are at most four hot keys
    per shuffle partition and the result is always safe to broadcast.
    """
    spark = key_counts.sparkSession
    candidates = key_counts.filter(col("count") >= get_hot_key_min_rows(spark))
    if candidates.isEmpty():
        return None
    share = try_divide(col("count"), key_counts.agg(F.sum("count")).scalar())
    num_splits = ceil(share * get_shuffle_partitions(spark) / _HOT_KEY_THRESHOLD).cast(
        "int"
    )
    hot_keys = (
        candidates.withColumn("_splits", num_splits).filter("_splits > 1").drop("count")
    )
    return broadcast(stage(hot_keys))


def with_salt(
    df: DataFrame, hot: DataFrame | None, keys: Sequence[str], by: Column
) -> DataFrame:
    """Add a `_salt` column that distributes each key from `find_hot_keys` across its splits."""
    if hot is None:
        return df.withColumn("_salt", lit(0))
    joined = df.withColumn("_salt", by).join(hot, list(keys), "left")
    return joined.withColumn("_salt", pmod("_salt", expr("nvl(_splits, 1)"))).drop(
        "_splits"
    )


def replicate_for_salts(
    table: DataFrame, hot: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row once per `_salt` of its key, for joining to the output of `with_salt`."""
    if hot is None:
        return table.withColumn("_salt", lit(0))
    salts = expr("explode(sequence(0, nvl(_splits, 1) - 1))")
    return (
        table.join(hot, list(keys), "left").withColumn("_salt", salts).drop("_splits")
    )


def apply_with_hot_key_split(
    df: DataFrame, keys: Sequence[str], ordinary: Plan, hot: Plan
) -> DataFrame:
    """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results.

    The input is read more than once, so it should be staged or cheap to recompute.
    """
    hot_keys = find_hot_keys(estimate_key_counts(df, keys))
    if hot_keys is None:
        return ordinary(df)
    ordinary_df = df.join(hot_keys, list(keys), "left_anti").select(*df.columns)
    hot_df = df.join(hot_keys, list(keys), "left_semi")
    return ordinary(ordinary_df).unionByName(hot(hot_df))
