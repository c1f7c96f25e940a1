"""Build word shingle sets and prefix-filter signatures for near-duplicate detection.

Two sets with Jaccard similarity t share an element within the first 1 - t of each, under any
global ordering (Bayardo, Ma and Srikant, WWW 2007). Ordering shingles by document frequency keeps
boilerplate out of these prefixes. A document whose prefix shingles are all unique to it has no
near-duplicate, so its set is never stored.

Shingle frequencies are computed over the whole corpus. Documents are hash-partitioned into blocks
of a few megabytes and pre-aggregated per block, so even very common shingles are not hot keys.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.llm.batches import (
    pack_binary,
    find_run_starts,
    text_or_empty,
    unpack_binary,
)
from zonecast.llm.words import mix64, hash_whitespace_words

_BLOCK_BYTES = 4 << 20
# Per-row overhead on top of the text, so that blocks of tiny documents also stay small.
_ROW_BYTES = 64
_BITMAP_BITS_PER_SHINGLE = 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "n_shared": pa.int64(),
        "centrality": pa.float64(),
        "prefix": pa.list_(pa.int64()),
        "bitmap": pa.binary(),
        "shingles": pa.binary(),
    }
)


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words. Shorter input is padded to one window."""
    if len(word_hashes) < width:
        word_hashes = np.pad(word_hashes, (0, width - len(word_hashes)))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = hash_whitespace_words(texts)
    window_hashes = _hash_windows(words.hashes, width)
    shingle_sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(shingles[find_run_starts(shingles)])
        else:
            shingle_sets.append(
                _hash_windows(words.hashes[start:end], width)[: end - start]
            )
    return shingle_sets


def build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap where each shingle toggles one bit, as a power-of-two-length uint64 array."""
    n_bits = max(64, 1 << (len(shingles) * _BITMAP_BITS_PER_SHINGLE - 1).bit_length())
    bit_counts = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(bit_counts & 1, bitorder="little").view(np.uint64)


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Computes global shingle frequencies for each block by shuffling to hash buckets and back.

    Shingles are keyed by their bucket plus 32 more hash bits. A key collision overestimates the
    frequency of both shingles, which affects the ordering but never causes a missed pair.
    """

    width: int
    threshold: Fraction
    bucket_bits: int

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return shingles >> (32 - self.bucket_bits)

    def count_block(self, docs: pa.Table) -> pa.Table:
        """Return one row per bucket with the block's keys and their counts over distinct sets."""
        shingle_sets = compute_shingle_sets(docs["text"], self.width)
        distinct_sets = {
            xxhash.xxh3_128_digest(shingles): shingles for shingles in shingle_sets
        }
        keys = np.sort(self._keys(np.concatenate(list(distinct_sets.values()))))
        key_starts = find_run_starts(keys)
        counts = (
            np.diff(key_starts, append=len(keys)).clip(max=0xFFFF).astype(np.uint16)
        )
        keys = keys[key_starts]
        bucket_starts = find_run_starts(keys >> 32)
        offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": (keys[bucket_starts] >> 32).view(np.int64),
                "block": np.full(len(bucket_starts), docs["block"][0].as_py()),
                "keys": pack_binary(keys.astype(np.uint32), offsets),
                "counts": pack_binary(counts, offsets),
            }
        )

    def sum_bucket(self, partial_counts: pa.Table) -> pa.Table:
        """Return one row per block with its keys and their global counts, where those exceed 1."""
        keys, offsets = unpack_binary(partial_counts["keys"], np.uint32)
        counts, _ = unpack_binary(partial_counts["counts"], np.uint16)
        sorted_pairs = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        order = sorted_pairs.astype(np.uint32)
        key_starts = find_run_starts(sorted_pairs >> 32)
        sums = np.add.reduceat(counts[order], key_starts, dtype=np.int64).astype(
            np.float32
        )
        totals = np.empty(len(keys), np.float32)
        totals[order] = np.repeat(sums, np.diff(key_starts, append=len(keys)))
        repeated = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(repeated, offsets)
        full_keys = keys[repeated] | np.uint64(
            partial_counts["bucket"][0].as_py() << 32
        )
        frequencies = {
            "block": partial_counts["block"],
            "keys": pack_binary(full_keys, offsets),
            "totals": pack_binary(totals[repeated], offsets),
        }
        return pa.table(frequencies).filter(np.diff(offsets) > 0)

    def profile_block(self, docs: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Return one shingle profile row per document in the block."""
        keys, totals = _build_frequency_lookup(frequencies)
        first_node = docs["block"][0].as_py() << 32
        rows, seen = [], set()
        shingle_sets = compute_shingle_sets(docs["text"], self.width)
        for doc_id, shingles in zip(docs["doc_id"].to_pylist(), shingle_sets):
            row = {
                "node": first_node + len(rows),
                "doc_id": doc_id,
                "size": len(shingles),
            }
            rows.append(row)
            if not len(shingles):
                continue
            row["fingerprint"] = fingerprint = xxhash.xxh3_128_digest(shingles)
            if fingerprint not in seen:
                seen.add(fingerprint)
                doc_keys = self._keys(shingles)
                idx = np.searchsorted(keys, doc_keys)
                row |= self._signature(
                    shingles, np.where(keys[idx] == doc_keys, totals[idx], 1)
                )
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    def _signature(self, shingles: np.ndarray, totals: np.ndarray) -> dict:
        prefix_size = len(shingles) - math.ceil(self.threshold * len(shingles)) + 1
        n_unique = np.count_nonzero(totals == 1)
        if n_unique >= prefix_size:
            return {}
        prefix_indices = np.argsort(totals, kind="stable")[:prefix_size]
        return {
            "n_shared": len(shingles) - n_unique,
            "centrality": float(np.log(totals[prefix_indices]).mean()),
            "prefix": shingles[prefix_indices[n_unique:]].view(np.int64),
            "bitmap": build_parity_bitmap(shingles).tobytes(),
            "shingles": shingles.tobytes(),
        }


def _build_frequency_lookup(frequencies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their totals, with a max-key sentinel to keep searches in bounds."""
    keys = np.array([np.iinfo(np.uint64).max])
    totals = np.ones(1, np.float32)
    if frequencies.num_rows:
        keys = np.concatenate([unpack_binary(frequencies["keys"], np.uint64)[0], keys])
        totals = np.concatenate(
            [unpack_binary(frequencies["totals"], np.float32)[0], totals]
        )
    order = np.argsort(keys)
    return keys[order], totals[order]


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each document's unique `node`, `doc_id`, and shingle set `size` and `fingerprint`.

    An empty set has a null fingerprint. If a set may have a near-duplicate, the row with its lowest
    node ID also has the `shingles`, their `bitmap`, the count that occur elsewhere (`n_shared`),
    the shared shingles in its `prefix`, and a `centrality` that is high when even its rarest
    shingles are common. Node IDs depend on row order, so materialize the result before reusing it.
    """
    docs = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    (n_bytes,) = docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max((n_bytes or 0) // _BLOCK_BYTES, 2 * parallelism)
    counter = _ShingleFrequencyCounter(
        width, threshold, bucket_bits=(n_blocks - 1).bit_length()
    )

    blocks = docs.withColumn("block", pmod(xxhash64("doc_id", "text"), n_blocks))
    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: counter.count_block(block),
        "bucket bigint, block bigint, keys binary, counts binary",
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        lambda bucket: counter.sum_bucket(bucket),
        "block bigint, keys binary, totals binary",
    )
    cogrouped = blocks.groupBy("block").cogroup(frequencies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, freqs: counter.profile_block(block, freqs),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
