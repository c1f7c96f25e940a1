"""Latent semantic analysis (LSA) of short passages, using randomized SVD over the full corpus.

Let A be the TF-IDF matrix of all passages over hashed terms. The first pass computes document
frequencies and multiplies A's transpose by a sparse random matrix, giving a sketch that spans most
of A's row space. The second pass accumulates the Gram matrix of A projected onto that subspace,
whose eigenvectors give the singular vectors (Halko, Martinsson and Tropp, SIAM Review 2011). Spark
aggregates the per-task partial sums in both passes, so the size of the data collected to the driver
depends only on the number of terms and the rank.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id, xxhash64

from zonecast.llm.batches import (
    enumerate_segments,
    lengths_to_offsets,
    pack_binary,
    slice_batches,
    text_or_empty,
    unpack_binary,
)
from zonecast.llm.words import WordHashes, mix64, hash_alphanumeric_words

# Number of words per run. A passage consists of two adjacent runs.
RUN_WORDS = 8

_N_TERMS = 1 << 15
# Zero-weight padding term that fills the last passage of a text.
_BLANK = 0
_OVERSAMPLING = 8
# Embedding batch size, chosen so that the passage vectors fit in the CPU cache.
_PASSAGES_PER_STEP = 1024
# Matrices are split into `_STRIPES` stripes, each pre-aggregated over groups of `_FAN_IN` tasks.
_STRIPES = 32
_FAN_IN = 256


class Runs(NamedTuple):
    """Texts chunked into rows of `RUN_WORDS` terms, with each row's text index and word offset."""

    terms: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: WordHashes) -> "Runs":
        """Split texts into runs, padding each text to a whole number of passages."""
        n_words = np.diff(words.offsets)
        n_runs = -(-n_words // (2 * RUN_WORDS)) * 2
        shifts = lengths_to_offsets(n_runs)[:-1] * RUN_WORDS - words.offsets[:-1]
        terms = np.full(n_runs.sum() * RUN_WORDS, _BLANK, np.int64)
        buckets = (words.hashes >> 32) * (_N_TERMS - 1) >> 32
        terms[np.arange(len(buckets)) + np.repeat(shifts, n_words)] = buckets + 1
        text_idx, run_idx = enumerate_segments(n_runs)
        return cls(terms.reshape(-1, RUN_WORDS), text_idx, run_idx * RUN_WORDS)

    def passages(self) -> np.ndarray:
        """Return one row of terms per non-overlapping passage."""
        return self.terms.reshape(-1, 2 * RUN_WORDS)


def _sum_term_vectors(term_vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    sums = term_vectors.take(terms[:, 0], axis=0)
    for column in terms.T[1:]:
        sums += term_vectors.take(column, axis=0)
    return sums


def _l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-20)[:, None]
    )


@dataclass(frozen=True)
class LatentSpace:
    """Embeddings for hashed terms. A passage's embedding is the sum of its term vectors."""

    term_vectors: np.ndarray

    def embed(self, runs: Runs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (first run indices, unit vectors) for all passages, with 50% overlap."""
        for offset in range(0, len(runs.terms), _PASSAGES_PER_STEP):
            batch_slice = slice(offset, offset + _PASSAGES_PER_STEP + 1)
            sums = _sum_term_vectors(self.term_vectors, runs.terms[batch_slice])
            passage_starts = np.flatnonzero(np.diff(runs.text[batch_slice]) == 0)
            yield offset + passage_starts, _l2_normalize_rows(
                (sums[:-1] + sums[1:])[passage_starts]
            )


def _aggregate_corpus_matrix(
    docs: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, Runs, np.ndarray], None],
) -> np.ndarray:
    """Sum a matrix over the corpus. `accumulate` adds each batch in place from its runs and seeds."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in slice_batches(batches):
            accumulate(
                total,
                Runs.of(hash_alphanumeric_words(batch["text"])),
                batch["seed"].to_numpy(),
            )
        if total.any():
            bounds = np.linspace(0, total.size, _STRIPES + 1).astype(np.int64)
            stripes = {
                "stripe": np.arange(_STRIPES),
                "values": pack_binary(total.ravel(), bounds),
            }
            yield pa.record_batch(stripes)

    def sum_stripe(partial_sums: pa.Table) -> pa.Table:
        values = unpack_binary(partial_sums["values"], np.float32)[0].reshape(
            partial_sums.num_rows, -1
        )
        total = values.sum(axis=0, dtype=np.float64).astype(np.float32)
        return pa.table(
            {"stripe": partial_sums["stripe"][:1], "values": [total.tobytes()]}
        )

    schema = "stripe bigint, values binary"
    texts = docs.select(xxhash64("doc_id").alias("seed"), text_or_empty())
    partial_sums = texts.mapInArrow(sum_partition, schema)
    partial_sums = partial_sums.withColumn(
        "group", floor(spark_partition_id() / _FAN_IN)
    )
    for keys in (["stripe", "group"], ["stripe"]):
        partial_sums = partial_sums.groupBy(*keys).applyInArrow(sum_stripe, schema)
    stripes = partial_sums.toArrow().sort_by("stripe")
    if not stripes.num_rows:
        return np.zeros(shape, np.float32)
    return unpack_binary(stripes["values"], np.float32)[0].reshape(shape)


def _add_sketch(total: np.ndarray, runs: Runs, seeds: np.ndarray) -> None:
    """Update a CountSketch by adding each passage to one random column with a random sign.

    The last column counts the passages containing each term. The padding term is counted once for
    every passage, so its entry holds the total passage count.
    """
    passages = runs.passages()
    n_columns = total.shape[1]
    hashes = mix64((seeds[runs.text[::2]] + runs.start[::2]).view(np.uint64)).view(
        np.int64
    )
    flat_indices = passages * n_columns + (hashes % (n_columns - 1))[:, None]
    signs = np.repeat(np.sign(hashes).astype(np.float32), passages.shape[1])
    np.add.at(total.ravel(), flat_indices.ravel(), signs)

    sorted_terms = np.sort(passages, axis=1)
    distinct_terms = sorted_terms[np.diff(sorted_terms, axis=1, prepend=_BLANK) > 0]
    total[:, -1] += np.bincount(distinct_terms, minlength=_N_TERMS)
    total[_BLANK, -1] += len(passages)


def fit_latent_space(docs: DataFrame, rank: int = 96) -> LatentSpace:
    """Fit the latent space on all passages in the corpus. Texts without words are ignored."""
    sketch_width = rank + _OVERSAMPLING
    sketch = _aggregate_corpus_matrix(docs, (_N_TERMS, sketch_width + 1), _add_sketch)
    doc_freq = sketch[:, -1:]
    n_passages = sketch[_BLANK, -1]
    idf = np.log1p(n_passages / doc_freq.clip(min=1)) * (doc_freq > 0)
    idf[_BLANK] = 0
    basis, _ = np.linalg.qr(idf * sketch[:, :-1])
    weighted_basis = idf * basis

    def accumulate_gram(total: np.ndarray, runs: Runs, _seeds: np.ndarray) -> None:
        passages = runs.passages()
        for offset in range(0, len(passages), _PASSAGES_PER_STEP):
            projected = _sum_term_vectors(
                weighted_basis, passages[offset : offset + _PASSAGES_PER_STEP]
            )
            total += projected.T @ projected

    eigenvalues, eigenvectors = np.linalg.eigh(
        _aggregate_corpus_matrix(
            docs, (sketch_width, sketch_width), accumulate_gram
        ).astype(float)
    )
    singular_values = np.sqrt(eigenvalues[-rank:].clip(min=1.0))
    # Use only each term's direction from the SVD, so that rare words keep their full IDF weight.
    directions = _l2_normalize_rows(
        basis @ (eigenvectors[:, -rank:] / singular_values).astype(np.float32)
    )
    return LatentSpace(idf * directions)
