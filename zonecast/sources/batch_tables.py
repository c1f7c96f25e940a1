"""Parquet tables that are updated in atomic, numbered batches and stay readable during writes.

Each batch is written to a new directory and then committed with an empty marker file. Readers see
only committed batches, so a partial write has no effect, and no file is ever rewritten or deleted.
Concurrent writers are not supported. If `bucket_by` is set, each directory is hash-partitioned on
those columns, so reads that filter on them scan only the matching buckets.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from zonecast.session import get_shuffle_partitions
from zonecast.sources import files

# Compact changes into a new snapshot once they reach this fraction of the current one's byte size.
_SNAPSHOT_RATIO = 0.25


def _parse_bucket_count(name: str) -> int:
    """Return the bucket count encoded in a directory name, or 0 if it is not bucketed."""
    return int(name.partition("-of-")[2] or 0)


class BatchTable:
    """A table to which each batch is appended exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket_by = list(bucket_by)

    def last_batch_id(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        commits = self._published()
        return int(commits[-1].partition("-")[0]) if commits else -1

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless one with the same or a higher ID is already committed."""
        if batch_id > self.last_batch_id():
            self._publish(df.select(*self.schema.names), batch_id, "rows")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current table state. Later batches don't affect the returned DataFrame.

        If `only` is given, return just the rows whose `bucket_by` values appear in it.
        """
        commits = self._published()
        return self._read(
            commits, self.schema, only, self._wanted_buckets(commits, only)
        )

    def _published(self) -> list[str]:
        return files.list_names(self.spark, f"{self.location}/published")

    def _folder(self, name: str) -> str:
        return f"{self.location}/data/{name}"

    def _bucket(self, num_buckets: int) -> Column:
        keys = (col(name).cast(self.schema[name].dataType) for name in self.bucket_by)
        return pmod(xxhash64(*keys), num_buckets)

    def _publish(self, df: DataFrame, batch_id: int, kind: str) -> None:
        name = f"{batch_id:012d}-{kind}-{uuid.uuid4().hex}"
        writer = df.write
        if self.bucket_by:
            num_buckets = get_shuffle_partitions(self.spark)
            name = f"{name}-of-{num_buckets}"
            bucketed_df = df.withColumn("_bucket", self._bucket(num_buckets)).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed_df.write.partitionBy("_bucket")
        writer.parquet(self._folder(name))
        files.create_marker(self.spark, f"{self.location}/published/{name}")

    def _wanted_buckets(
        self, commits: Sequence[str], only: DataFrame | None
    ) -> dict[int, list[int]]:
        """Map each bucket count used by `commits` to the buckets that the rows of `only` hash to."""
        bucket_counts = sorted(set(map(_parse_bucket_count, commits)) - {0})
        if only is None or not bucket_counts:
            return {}
        return dict(
            zip(
                bucket_counts,
                only.agg(*map(collect_set, map(self._bucket, bucket_counts))).first(),
            )
        )

    def _read(
        self,
        commits: Sequence[str],
        schema: StructType,
        only: DataFrame | None,
        buckets_by_count: dict,
    ) -> DataFrame:
        paths = []
        for name in commits:
            directory, buckets = self._folder(name), buckets_by_count.get(
                _parse_bucket_count(name)
            )
            if buckets is None:
                paths.append(directory)
            elif buckets:
                required_dirs = {f"_bucket={bucket}" for bucket in buckets}
                existing_dirs = required_dirs.intersection(
                    files.list_names(self.spark, directory)
                )
                paths += [f"{directory}/{bucket}" for bucket in sorted(existing_dirs)]
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if not paths:
            return df.limit(0)
        if only is None:
            return df
        return df.join(
            only.select(*self.bucket_by).distinct(), self.bucket_by, "left_semi"
        )


class KeyedTable(BatchTable):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch stores only its own rows, so write cost scales with the change rather than the table.
    Readers merge the changes with the latest snapshot. Every `snapshot_every` batches, the changes
    are compacted into a new snapshot if they are large enough relative to the current one, so that
    a few small batches never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 10,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, bucket_by)
        self.keys = list(keys)
        self._snapshot_every = snapshot_every

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        remove_where: Column | None = None,
    ) -> None:
        """Upsert rows by key, and delete the keys whose row matches `remove_where`.

        A previously seen `batch_id` is ignored. If no ID is given, the batch is always applied.
        """
        last_id = self.last_batch_id()
        batch_id = last_id + 1 if batch_id is None else batch_id
        is_deleted = lit(False) if remove_where is None else remove_where
        if last_id < 0:
            self._publish(
                df.filter(~is_deleted).select(*self.schema.names), batch_id, "snapshot"
            )
        elif batch_id > last_id:
            metadata_cols = (
                lit(batch_id).cast("bigint").alias("_batch_id"),
                is_deleted.alias("_removed"),
            )
            self._publish(
                df.select(*self.schema.names, *metadata_cols), batch_id, "changes"
            )
            if self._needs_snapshot():
                self._publish(self.read().hint("rebalance"), batch_id, "snapshot")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the `bucket_by` values in `only`."""
        commits = self._current()
        changes_schema = (
            StructType(list(self.schema))
            .add("_batch_id", "long")
            .add("_removed", "boolean")
        )
        buckets_by_count = self._wanted_buckets(commits, only)
        snapshot_df = self._read(commits[:1], self.schema, only, buckets_by_count)
        changes_df = self._read(commits[1:], changes_schema, only, buckets_by_count)
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch_id"))
        )
        upserted_df = changes_df.withColumn("_recency", recency_rank).filter(
            "_recency = 1 AND NOT _removed"
        )
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.select(*self.schema.names).union(
            upserted_df.select(*self.schema.names)
        )

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by a snapshot, which a cleanup job can delete later."""
        commits = self._published()
        active_commits = self._current()
        return [self._folder(name) for name in commits if name < active_commits[0]]

    def _needs_snapshot(self) -> bool:
        snapshot_dir, *change_dirs = map(self._folder, self._current())
        if len(change_dirs) % self._snapshot_every:
            return False
        changed_bytes = sum(
            files.size_in_bytes(self.spark, directory) for directory in change_dirs
        )
        return changed_bytes >= _SNAPSHOT_RATIO * files.size_in_bytes(
            self.spark, snapshot_dir
        )

    def _current(self) -> list[str]:
        """List the latest snapshot and the batches committed after it."""
        commits = self._published()
        start = max(
            (i for i, name in enumerate(commits) if "-snapshot-" in name), default=0
        )
        return commits[start:]
