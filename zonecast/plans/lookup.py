"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, spark_partition_id

from zonecast.plans.hot_keys import (
    replicate_for_salts,
    estimate_key_counts,
    find_hot_keys,
    with_salt,
)
from zonecast.plans.sieve import BloomFilter
from zonecast.plans.staging import create_scratch_folder, stage, stage_at
from zonecast.session import broadcast_limit, get_shuffle_partitions
from zonecast.sources import files


class Lookup:
    """A materialised lookup table that chooses its join strategy from its size on disk.

    Zones, cities and sources all grow with the data, so none can be assumed to be small. The
    table is broadcast only if its stored size is within `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled, and hot keys are salted across as many tasks as needed.

    `frequency` optionally names a column with the number of input rows expected per key, which
    avoids the sampling pass for hot key detection.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], frequency: str | None = None
    ):
        spark = table.sparkSession
        folder = create_scratch_folder(spark, "lookup")
        self.table = stage_at(table, folder)
        self.keys = list(keys)
        self._frequency = frequency
        self.is_small = files.size_in_bytes(spark, folder) <= broadcast_limit(spark)

    def attach(
        self, df: DataFrame, how: str = "inner", columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Join `df` to the table's `columns` using 'inner', 'left', 'left_semi' or 'left_anti'."""
        table = (
            self.table if columns is None else self.table.select(*self.keys, *columns)
        )
        if self.is_small:
            return df.join(broadcast(table), self.keys, how)
        hot_keys = find_hot_keys(self._counts(df))
        if hot_keys is None:
            return df.join(table, self.keys, how)
        # Salting by partition ID is stable across task retries and still spreads duplicate rows.
        df = with_salt(df, hot_keys, self.keys, by=spark_partition_id())
        return df.join(
            replicate_for_salts(table, hot_keys, self.keys), [*self.keys, "_salt"], how
        ).drop("_salt")

    def fan_out(self, df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
        """Inner join materialised rows, uniquely identified by `row_keys`, to many matches each.

        Output size dominates the cost, so even a small input is repartitioned, and hot keys are
        detected from input rows times matching lookup rows.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        if self.is_small:
            return self.attach(df.repartition(num_partitions, *row_keys))
        match_counts = self.table.groupBy(*self.keys).agg(count("*").alias("partners"))
        key_counts = df.groupBy(*self.keys).count().join(match_counts, self.keys)
        hot_keys = find_hot_keys(
            stage(key_counts.selectExpr(*self.keys, "count * partners AS count"))
        )
        join_keys = [*self.keys, "_salt"]
        df = with_salt(df, hot_keys, self.keys, by=F.hash(*row_keys)).repartition(
            num_partitions, *join_keys
        )
        return df.join(
            replicate_for_salts(self.table, hot_keys, self.keys), join_keys
        ).drop("_salt")

    def sift(self, df: DataFrame) -> DataFrame:
        """Prefilter to matching rows without a shuffle. The result may include false positives."""
        if self.is_small:
            return self.attach(df, "left_semi")
        return BloomFilter(self.table, self.keys).likely(df)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return matching rows (semi join). Suits wide rows without hot keys, such as documents.

        Nearly all unmatched rows are filtered out before the shuffle.
        """
        candidates = self.sift(df)
        return (
            candidates
            if self.is_small
            else candidates.join(self.table, self.keys, "left_semi")
        )

    def omit(self, df: DataFrame) -> DataFrame:
        """Return unmatched rows (anti join), shuffling only the rows that might match."""
        if self.is_small:
            return self.attach(df, "left_anti")
        bloom_filter = BloomFilter(self.table, self.keys)
        false_positives = bloom_filter.likely(df).join(
            self.table, self.keys, "left_anti"
        )
        return false_positives.unionByName(bloom_filter.absent(df))

    def _counts(self, df: DataFrame) -> DataFrame:
        if self._frequency is None:
            return estimate_key_counts(df, self.keys)
        return self.table.select(*self.keys, col(self._frequency).alias("count"))


class SingleRow:
    """A global aggregate, such as the signal bounds, added to DataFrames as literal columns."""

    def __init__(self, table: DataFrame):
        rows = table.collect()
        (values,) = rows or [[None] * len(table.columns)]
        self._constants = {
            field.name: lit(value).cast(field.dataType.simpleString())
            for field, value in zip(table.schema, values)
        }

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the aggregate values to every row, or nulls if the aggregate was empty."""
        return df.withColumns(self._constants)


def build_scope_lookup(
    table: DataFrame, scope_keys: Sequence[str]
) -> Lookup | SingleRow:
    """Wrap a table with one row per key in a `Lookup`, or a `SingleRow` if there are no keys."""
    return Lookup(table, scope_keys) if scope_keys else SingleRow(table)
