"""Write output partitioned by ID ('<key>=<id>'), scaling to hundreds of thousands of partitions.

Spark's writer has a fixed overhead per partition: Hadoop may fork a process to set each path's
permissions, and the driver then moves the directories into place sequentially. So on a mounted file
system, each small partition is written by its task to a single temporary file, which is renamed
over the previous one. Spark's writer handles the rest, and splits large partitions across tasks.
"""

import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit, struct, to_csv

from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import sort_with_skew_handling
from zonecast.session import get_hot_key_min_rows, get_shuffle_partitions
from zonecast.sources import files

# Readers skip hidden files, so temporary files left behind by failed tasks are ignored.
_TEMP_PREFIX = ".draft-"

Encoder = Callable[[pa.Table], bytes]


def _encode_parquet(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(rows, sink, use_dictionary=False, store_schema=False)
    return sink.getvalue().to_pybytes()


def _encode_text(first_lines: Sequence[str], lines: pa.Table) -> bytes:
    return "\n".join([*first_lines, *lines.column(0).to_pylist(), ""]).encode()


def _runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (ID, rows) for each run of consecutive rows with the same ID, dropping the key column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        rows = batch.drop_columns(key)
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield value, rows[start:end]


def _write_files(
    root: str, key: str, name: str, encode: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition. Skip partitions that contain other files and yield their IDs."""
    for value, runs in itertools.groupby(_runs(batches, key), itemgetter(0)):
        partition_dir = f"{root}/{key}={value}"
        os.makedirs(partition_dir, exist_ok=True)
        if any(
            entry != name and not entry.startswith(_TEMP_PREFIX)
            for entry in os.listdir(partition_dir)
        ):
            yield pa.record_batch({key: pa.array([value], pa.int64())})
            continue
        content = encode(pa.Table.from_batches(rows for _, rows in runs))
        temp_path = f"{partition_dir}/{_TEMP_PREFIX}{uuid.uuid4().hex}"
        with open(temp_path, "xb") as sink:
            sink.write(content)
        os.replace(temp_path, f"{partition_dir}/{name}")


@dataclass(frozen=True)
class PartitionWriter:
    """Overwrites the partitions for the IDs in a DataFrame's integer column `key`.

    Each partition is sorted by `order` when read in file name order. With `keep_others`, all other
    partitions are preserved. Otherwise the whole location is overwritten and a `_SUCCESS` marker is
    written last. The input is evaluated more than once, so expensive DataFrames should be staged.
    """

    location: str
    key: str
    order: Sequence[Column | str] = ()
    keep_others: bool = True

    def parquet(self, rows: DataFrame) -> None:
        """Write the rows as Parquet."""
        columns = rows.drop(self.key).columns
        self._replace(
            rows, DataFrameWriter.parquet, columns, _encode_parquet, "parquet"
        )

    def text(self, rows: DataFrame, extension: str = "txt") -> None:
        """Write the single non-key column as lines of text."""
        (name,) = rows.drop(self.key).columns
        line = coalesce(name, lit("")).alias("line")
        self._replace(
            rows, DataFrameWriter.text, [line], partial(_encode_text, []), extension
        )

    def csv(self, rows: DataFrame, dialect: Mapping) -> None:
        """Write the rows as CSV with a header. Column names must not require quoting."""
        dialect = {**dialect, "header": True, "sep": ",", "lineSep": "\n"}
        columns = rows.drop(self.key).columns
        line = to_csv(struct(*columns), dialect).alias("line")
        encode = partial(_encode_text, [",".join(columns)])
        self._replace(
            rows, partial(DataFrameWriter.csv, **dialect), [line], encode, "csv"
        )

    def _writer(self, rows: DataFrame, keep_others: bool) -> DataFrameWriter:
        # With many partitions, opening files dominates the cost, so don't coalesce small tasks.
        sorted_df = sort_with_skew_handling(
            rows, [self.key, *self.order], get_shuffle_partitions(rows.sparkSession)
        )
        options = {
            "partitionOverwriteMode": "dynamic" if keep_others else "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        return (
            sorted_df.write.mode("overwrite").options(**options).partitionBy(self.key)
        )

    def _replace(
        self,
        rows: DataFrame,
        save: Callable[[DataFrameWriter, str], None],
        output_cols: Sequence[Column | str],
        encode: Encoder,
        extension: str,
    ) -> None:
        """Overwrite partitions. `save` uses Spark; `encode` builds the same file from `output_cols`."""
        spark, key = rows.sparkSession, self.key
        if (root := files.get_local_path(spark, self.location)) is None:
            save(self._writer(rows, self.keep_others), self.location)
        else:
            keyed_df = rows.filter(isnotnull(key))
            null_key_df = rows.filter(isnull(key))
            counts_df = keyed_df.groupBy(key).count()
            hot_keys = Lookup(
                counts_df.filter(counts_df["count"] > get_hot_key_min_rows(spark)),
                [key],
                "count",
            )
            hot_or_null_df = hot_keys.attach(keyed_df, "left_semi").unionByName(
                null_key_df
            )
            save(self._writer(hot_or_null_df, self.keep_others), self.location)

            small_df = hot_keys.attach(keyed_df, "left_anti").repartition(
                get_shuffle_partitions(spark), key
            )
            sorted_df = small_df.sortWithinPartitions(key, *self.order).select(
                key, *output_cols
            )
            write_files = partial(
                _write_files, root, key, f"part-00000.{extension}", encode
            )
            skipped_keys = Lookup(
                sorted_df.mapInArrow(write_files, f"{key} bigint"), [key]
            )
            if not skipped_keys.table.isEmpty():
                skipped_df = skipped_keys.attach(keyed_df, "left_semi")
                save(self._writer(skipped_df, keep_others=True), self.location)
        if not self.keep_others:
            files.create_marker(spark, f"{self.location}/_SUCCESS")
