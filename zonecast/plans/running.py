"""Exact running totals, ranks and medians per key, including keys too large for one task.

A window processes each key in a single task, which suits ordinary keys. Rows with hot keys are
instead range-partitioned by key and sort order into consecutive *slices*. Each slice is processed
independently, and only one summary row per slice is shared with the others.

Keys must not be null. Inputs are read more than once, so they should be staged or cheap to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
)

from zonecast.plans.hot_keys import apply_with_hot_key_split
from zonecast.plans.staging import stage

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Running:
    """A sum, minimum or maximum of a column over a window frame that includes the current row.

    `span` selects the frame: 'up_to' the current row, 'from' it onwards, or the 'whole' group.
    """

    aggregate: Callable[[str], Column]
    column: str
    span: str = "up_to"

    def over(
        self, column: str, keys: Sequence[str], order_by: Sequence[str], last: int = 0
    ) -> Column:
        """Build the window expression, with the frame ending `last` rows after the current row."""
        # A frame that starts at the current row is quadratic, so 'from' sorts descending instead.
        direction = desc if self.span == "from" else asc
        frame_end = Window.unboundedFollowing if self.span == "whole" else last
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, carry: Column, local: Column) -> Column:
        """Combine the slice-local aggregate with the carry from other slices, if any."""
        if self.span == "whole":
            return carry
        if self.aggregate is F.sum:
            return coalesce(carry, lit(0)) + local
        return {F.min: least, F.max: greatest}[self.aggregate](carry, local)


RunningAggregates = Mapping[str, Running]

_RANK_AGGREGATES = {
    "last_rank": Running(F.sum, "count"),
    "total": Running(F.sum, "count", "whole"),
}


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID that is non-decreasing in each key's sort order.

    Range bounds are sampled, so the result is staged to keep the IDs stable across reads.
    """
    return stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def _with_window_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: RunningAggregates
) -> DataFrame:
    return df.withColumns(
        {name: agg.over(agg.column, keys, order_by) for name, agg in aggs.items()}
    )


def with_sliced_running_aggregates(
    hot_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: RunningAggregates,
) -> DataFrame:
    """Add running aggregates for a bounded number of keys, all of which may be hot."""
    sliced = with_range_slices(hot_df, keys, order_by)
    slice_keys = [*keys, SLICE_COLUMN]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggs.items())
    )
    carries = slice_totals.select(
        *slice_keys,
        *(
            agg.over(name, keys, [SLICE_COLUMN], last=-1).alias(f"_{name}")
            for name, agg in aggs.items()
        ),
    )
    # Safe to broadcast: at most one slice per key plus one per shuffle partition.
    joined = _with_window_aggregates(sliced, slice_keys, order_by, aggs).join(
        broadcast(carries), slice_keys
    )
    merged_cols = (
        agg.merge(col(f"_{name}"), col(name)).alias(name) for name, agg in aggs.items()
    )
    return joined.select(*hot_df.columns, *merged_cols)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggs: RunningAggregates
) -> DataFrame:
    """Add running aggregates per key. `order_by` must uniquely identify rows within each key."""
    return apply_with_hot_key_split(
        df,
        keys,
        ordinary=lambda subset: _with_window_aggregates(subset, keys, order_by, aggs),
        hot=lambda subset: with_sliced_running_aggregates(subset, keys, order_by, aggs),
    )


def with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank the distinct values of a few hot keys in ascending order, given each value's `count`.

    Each value spans ranks `first_rank` to `last_rank` out of its key's `total`.
    """
    ranked = with_sliced_running_aggregates(counts, keys, [value_col], _RANK_AGGREGATES)
    return ranked.withColumn("first_rank", col("last_rank") - col("count") + 1)


def _median_from_ranks(
    ranked: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    middle_rows = ranked.filter(
        "2 * last_rank >= total AND 2 * (last_rank - count) <= total"
    )
    median = F.min(value_col) / 2 + F.max(value_col) / 2
    return middle_rows.groupBy(*keys).agg(
        F.max("total").alias("row_count"), median.alias("median")
    )


def _compute_hot_key_medians(
    hot_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    counts = hot_df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return _median_from_ranks(with_ranks(counts, keys, value_col), keys, value_col)


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` and `row_count` per key. `value_col` must not contain nulls."""

    def ordinary_plan(subset: DataFrame) -> DataFrame:
        ranked = _with_window_aggregates(
            subset.withColumn("count", lit(1)), keys, [value_col], _RANK_AGGREGATES
        )
        return _median_from_ranks(ranked, keys, value_col)

    projected = df.select(*keys, value_col)
    return apply_with_hot_key_split(
        projected,
        keys,
        ordinary_plan,
        hot=lambda subset: _compute_hot_key_medians(subset, keys, value_col),
    )


def with_medians(
    df: DataFrame, keys: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the per-key `row_count` and the exact per-key median of each named expression.

    Nulls are ignored. An expression may reference medians defined earlier in `exprs`.
    """

    def ordinary_plan(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        subset = subset.withColumn("row_count", count("*").over(window))
        for name, expr in exprs.items():
            subset = subset.withColumn(name, F.median(expr).over(window))
        return subset

    def hot_plan(subset: DataFrame) -> DataFrame:
        # Safe to broadcast: each of these tables has one row per hot key.
        for name, expr in exprs.items():
            medians = _compute_hot_key_medians(
                subset.withColumn(name, expr), keys, name
            )
            staged_medians = stage(medians.select(*keys, col("median").alias(name)))
            subset = subset.join(broadcast(staged_medians), list(keys), "left")
        key_counts = subset.groupBy(*keys).agg(count("*").alias("row_count"))
        return subset.join(broadcast(key_counts), list(keys))

    return apply_with_hot_key_split(df, keys, ordinary_plan, hot_plan)
