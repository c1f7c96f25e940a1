"""Read landing tables as streams and write streams to tables with exactly-once semantics."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonecast.plans.staging import create_scratch_folder, short_lived_scratch, stage_at
from zonecast.session import get_shuffle_partitions
from zonecast.sources import files
from zonecast.sources.batch_tables import BatchTable
from zonecast.sources.tables import DOCUMENT_TABLES, SCHEMAS

# Late rows are never dropped, so state is unbounded. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_REPLAY_BYTES_PER_PARTITION = 1024 * 1024

_start_lock = threading.Lock()


@contextmanager
def _temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its sink table and the function that writes each micro-batch.

    The checkpoint is stored in the table's directory and both use the same batch IDs. A batch
    that Spark replays after a restart is therefore detected and written only once.
    """

    rows: DataFrame
    table: BatchTable
    store: Callable[[DataFrame, int], None]

    def start(self, partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the query with a `DataStreamWriter` trigger, such as `processingTime`.

        The number of state `partitions` cannot be changed after the first start.
        """
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode("update").foreachBatch(
            self._store_once
        )
        writer = writer.option("checkpointLocation", f"{self.table.location}/stream")
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                partitions or get_shuffle_partitions(spark)
            )
        }
        # A query copies the session config at startup, so a temporary override is enough.
        with _start_lock, _temporary_conf(spark, _STATE_SETTINGS | shuffle_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the query and return the sink table."""
        self.start(partitions, availableNow=True).awaitTermination()
        return self.table.read()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_batch_id():
            with short_lived_scratch():
                self.store(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()


def read_landed_stream(
    spark: SparkSession, location: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a landing table as a stream, picking up new Parquet files at `location`."""
    if files.is_file(spark, location):
        # The file source rejects a single file path but accepts a glob that matches only that file.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)


def _count_files(spark: SparkSession, directory: str) -> int:
    return files.count_matches(spark, f"{directory}/[^_.]*")


def _files_per_batch(file_count: int, num_batches: int) -> int:
    """Return the number of files per batch, rounded up unless that would yield too few batches."""
    rounded_up = math.ceil(file_count / num_batches)
    return max(
        rounded_up if rounded_up * (num_batches - 1) < file_count else rounded_up - 1, 1
    )


def replay(
    spark: SparkSession,
    location: str,
    table_name: str,
    job_factory: Callable[[DataFrame], StreamJob],
    num_batches: int = 3,
) -> DataFrame:
    """Replay an entire table through a job in micro-batches and return the job's sink table.

    A table with fewer than `num_batches` files is first staged as a copy split into more files.
    """
    size_bytes = files.size_in_bytes(spark, location)
    if _count_files(spark, location) < num_batches:
        df = spark.read.schema(SCHEMAS[table_name]).parquet(location)
        num_tasks = (
            spark.sparkContext.defaultParallelism
            if table_name in DOCUMENT_TABLES
            else 1
        )
        location = create_scratch_folder(spark, "arrivals")
        stage_at(
            df,
            location,
            maxRecordsPerFile=math.ceil(df.count() / (num_batches * num_tasks)),
        )
    files_per_batch = _files_per_batch(_count_files(spark, location), num_batches)
    partitions = min(
        get_shuffle_partitions(spark), size_bytes // _REPLAY_BYTES_PER_PARTITION + 1
    )
    return job_factory(
        read_landed_stream(spark, location, table_name, files_per_batch)
    ).catch_up(partitions)
