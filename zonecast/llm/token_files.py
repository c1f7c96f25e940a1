"""Write a corpus to plane files as a single stream of token IDs, and read it back.

Documents are range-partitioned by ID, and each task attempt writes one uniquely named file. A
Parquet manifest, committed by Spark, lists the files from successful attempts. Orphan files from
failed or speculative attempts are not in the manifest and are never read.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from zonecast.llm.batches import (
    pack_binary,
    find_run_starts,
    slice_batches,
    text_or_empty,
)
from zonecast.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from zonecast.llm.word_cache import load_encoder_factory
from zonecast.sources import files

_MANIFEST_SCHEMA = "part int, name string, n_documents bigint, n_ids bigint"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize each full text, append `end_id`, and write the IDs in ascending `doc_id` order.

    Null or empty text produces only `end_id`. Null document IDs sort first, and ties are broken by
    a hash of the text. Other columns are ignored. Empty input produces an empty manifest. The
    output directory must not already contain a manifest and must be accessible to Arrow.
    """
    encoder_factory = load_encoder_factory(tokenizer_file)
    uri = files.qualify_path(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = slice_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        encoder = encoder_factory()
        name = f"ids-{partition_id:06d}-{uuid.uuid4().hex}.planes"
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{name}") as sink:
            writer = PlaneWriter(sink, layout)
            for batch in itertools.chain([first_batch], batches):
                encoded = encoder.encode(batch["text"])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
                writer.add(batch["doc_id"], np.diff(offsets) + 1, ids)
            writer.finish()
        entry = [
            pa.array([partition_id], pa.int32()),
            [name],
            [writer.n_documents],
            [writer.n_ids],
        ]
        yield pa.record_batch(entry, names=["part", "name", "n_documents", "n_ids"])

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    sort_keys = ["doc_id", xxhash64("text")]
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def _read_document_batches(
    reader: PlaneReader, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = find_run_starts(reader.offsets[:-1] // _IDS_PER_BATCH).tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(reader.doc_ids)]):
        offsets = reader.offsets[start : end + 1]
        flat_ids = reader.ids(offsets[0], offsets[-1])
        bounds = offsets - offsets[0]
        if as_bytes:
            ids = pack_binary(flat_ids, bounds)
        else:
            ids = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), flat_ids.view(np.int32)
            )
        columns = [
            reader.doc_ids[start:end],
            base_offset + offsets[:-1],
            np.diff(offsets),
            ids,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the full stream, `n_tokens` and `ids`.

    `ids` includes the end token. It is an array, or packed little-endian 32-bit integers if
    `as_bytes` is set. Only the manifest, with one row per file, is collected to the driver.
    """
    uri = files.qualify_path(spark, input_dir)
    manifest = sorted(
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest").collect()
    )
    base_offsets = itertools.accumulate((entry.n_ids for entry in manifest), initial=0)
    parts = [
        (entry.name, base_offset) for entry, base_offset in zip(manifest, base_offsets)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for batch in batches:
            for part in batch.to_pylist():
                with file_system.open_input_file(f"{path}/{part['name']}") as source:
                    yield from _read_document_batches(
                        PlaneReader(source), part["first_id"], as_bytes
                    )

    ids_type = "binary" if as_bytes else "array<int>"
    part_files = spark.createDataFrame(parts, "name string, first_id bigint")
    return part_files.repartition(max(len(parts), 1)).mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )
