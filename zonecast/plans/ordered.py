"""Skew-aware top-N per key, global sorting and row numbering."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from zonecast.plans.staging import stage

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key in the given order, with the row number in `place`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by]).drop("place")


def sort_with_skew_handling(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, breaking ties by source partition ID to split large groups of tied rows."""
    order_by = [*order_by, "_origin"]
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_origin")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number as `place` and the row count as `total`.

    Each sorted partition numbers its own rows. Only partition sizes are collected to the driver.
    """
    sorted_df = stage(
        sort_with_skew_handling(df, order_by).withColumn(
            "_id", monotonically_increasing_id()
        )
    )
    partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
    row_index = f"_id % {1 << _ROW_BITS}"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=1)
    )
    return sorted_df.select(
        *df.columns,
        expr(f"array({offsets})[{partition_id}] + {row_index} AS place"),
        lit(sum(partition_sizes.values())).cast("bigint").alias("total"),
    )
