"""Work on Arrow batches of texts inside tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# Working arrays take about twenty times the bytes of their texts.
SLICE_BYTES = 2 << 20

ArrayFunction = Callable[..., pa.Array]


def text_or_empty(name: str = "text") -> Column:
    """A text column with the empty string in place of null."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def _slice_bounds(texts: pa.Array) -> Iterator[slice]:
    parts = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    starts = find_run_starts(parts).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `SLICE_BYTES` of text. No text is cut."""
    for batch in batches:
        for rows in _slice_bounds(batch[name]):
            yield batch[rows]


def make_text_udf(
    prepare: Callable[[], ArrayFunction], returns: str
) -> Callable[[Column], Column]:
    """A column function on non-null texts, or on structs whose first field is such a text.

    Each task calls `prepare` once for the function that maps its arrays. The column is marked as
    nondeterministic only so that the optimiser never evaluates it twice.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = None
        for values in batches:
            apply = apply or prepare()
            texts = values.field(0) if pa.types.is_struct(values.type) else values
            for rows in _slice_bounds(texts):
                yield apply(values[rows])

    return arrow_udf(run, returns).asNondeterministic()


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Non-null strings or binaries as one flat array, and each value's offset into it."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The opposite of `unpacked`: one binary value between each two offsets."""
    byte_offsets = pa.array(np.asarray(offsets) * flat.itemsize, pa.int32()).buffers()[
        1
    ]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining ranges begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of several adjoining ranges, its range and its place in that range."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - lengths_to_offsets(lengths)[owner]
