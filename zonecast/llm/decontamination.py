"""Detect verbatim and paraphrased benchmark contamination in documents.

Candidates are retrieved by cosine similarity between all document passages and benchmark passages
in a latent semantic space. The text around each candidate is then verified against the full item,
using the word-level longest common subsequence (LCS) and the presence of the item's answer.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.llm.batches import slice_batches, text_or_empty
from zonecast.llm.latent_space import RUN_WORDS, LatentSpace, Runs, fit_latent_space
from zonecast.llm.words import hash_alphanumeric_words
from zonecast.plans.lookup import Lookup

# Approximate size of each benchmark block sent to the tasks. The corpus is searched once per block.
BLOCK_BYTES = 4 << 20

_QUERIES_PER_PRODUCT = 2048
# Number of trailing words to use as the answer when an item has none.
_ANSWER_WORDS = 4

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for candidate retrieval and match verification.

    A passage is a candidate if it reaches `min_cosine`. The surrounding text is a match if it
    contains `min_share` of the item's words in order, `min_share_with_answer` of them plus the
    answer, or `verbatim_words` of them consecutively. Items shorter than `min_item_words` words are
    ignored because they would match by chance.
    """

    min_cosine: float = 0.5
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    verbatim_words: int = 13
    min_item_words: int = 8


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the LCS length, using a bit-parallel algorithm that packs a DP row into one integer."""
    position_masks = {}
    for position, element in enumerate(left):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for element in right:
        if matched := row & position_masks.get(element, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def _has_common_ngram(left: list, right: list, n: int) -> bool:
    left_ngrams, right_ngrams = (
        zip(*(words[i:] for i in range(n))) for words in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)


class _BenchmarkIndex:
    """In-memory search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: MatchCriteria):
        self._space, self._criteria = space, criteria
        self._item_ids = items["item_id"].to_pylist()
        self._words = hash_alphanumeric_words(items["text"])
        self._answers = hash_alphanumeric_words(items["answer"])
        runs = Runs.of(self._words)
        empty_batch = (np.empty(0, int), space.term_vectors[:0])
        run_indices, self._queries = map(
            np.concatenate, zip(empty_batch, *space.embed(runs))
        )
        self._items = runs.text[run_indices]
        self._starts = runs.start[run_indices]

    def _candidates(self, runs: Runs) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine per (document index, item index, aligned item start offset)."""
        candidates = {}
        min_cosine = self._criteria.min_cosine
        for run_indices, vectors in self._space.embed(runs):
            for offset in range(0, len(self._queries), _QUERIES_PER_PRODUCT):
                cosines = (
                    vectors @ self._queries[offset : offset + _QUERIES_PER_PRODUCT].T
                )
                for row in np.flatnonzero(cosines.max(axis=1) >= min_cosine):
                    for column in np.flatnonzero(cosines[row] >= min_cosine):
                        run_idx = run_indices[row]
                        query_idx = offset + column
                        start = runs.start[run_idx] - self._starts[query_idx]
                        key = (runs.text[run_idx], self._items[query_idx], start)
                        candidates[key] = max(
                            candidates.get(key, 0.0), float(cosines[row, column])
                        )
        return candidates

    def _leak(
        self, doc_words: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, bool] | None:
        """Return (lcs_share, has_answer) if the text near `start` matches the item, else None."""
        criteria = self._criteria
        item_words = self._words.of(item_idx).tolist()
        if len(item_words) < criteria.min_item_words:
            return None
        answer = self._answers.of(item_idx).tolist() or item_words[-_ANSWER_WORDS:]
        margin = len(item_words) // 2 + RUN_WORDS
        window = doc_words[
            max(start - margin, 0) : start + len(item_words) + len(answer) + margin
        ].tolist()
        n_common = lcs_length(item_words, window)
        lcs_share = n_common / len(item_words)
        ngram_size = criteria.verbatim_words
        is_verbatim = n_common >= ngram_size and _has_common_ngram(
            item_words, window, ngram_size
        )
        if not is_verbatim and lcs_share < min(
            criteria.min_share, criteria.min_share_with_answer
        ):
            return None
        has_answer = _has_common_ngram(answer, window, len(answer))
        is_match = is_verbatim or has_answer or lcs_share >= criteria.min_share
        return (lcs_share, has_answer) if is_match else None

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the best verified match for each (document, item) pair."""
        for batch in slice_batches(batches):
            words, best_matches = hash_alphanumeric_words(batch["text"]), {}
            for (doc_idx, item_idx, start), cosine in self._candidates(
                Runs.of(words)
            ).items():
                if scores := self._leak(words.of(doc_idx), item_idx, start):
                    best_matches[doc_idx, item_idx] = max(
                        best_matches.get((doc_idx, item_idx), ()),
                        (*scores, round(cosine, 3)),
                    )
            rows = (
                (batch["doc_id"][doc_idx].as_py(), self._item_ids[item_idx], *match)
                for (doc_idx, item_idx), match in best_matches.items()
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_MATCH_SCHEMA.names, row)) for row in rows], _MATCH_SCHEMA
            )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `lcs_share`, `has_answer` and `cosine` for every benchmark match.

    `benchmark` must have `item_id` and `text` columns; `answer` is optional. Matching ignores case
    and punctuation. Null and empty texts never match, duplicate rows are matched independently, and
    other columns are ignored.
    """
    has_answers = "answer" in benchmark.columns
    answer = text_or_empty("answer") if has_answers else lit("").alias("answer")
    items = benchmark.select(col("item_id").cast("bigint"), text_or_empty(), answer)
    items = items.where("text != ''")
    (n_bytes,) = items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()
    n_blocks = (n_bytes or 0) // block_bytes + 1

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    space, match_dfs = fit_latent_space(texts), []
    for block in range(n_blocks):
        block_items = items.where(pmod(xxhash64("item_id", "text"), n_blocks) == block)
        index = _BenchmarkIndex(block_items.toArrow(), space, criteria)
        match_dfs.append(
            texts.mapInArrow(index.matches, from_arrow_schema(_MATCH_SCHEMA))
        )
    return functools.reduce(DataFrame.union, match_dfs)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `contaminated` flag, `n_items` matched and best match, if any.

    Rows with the same id get the same result. Rows with a null id are reported as uncontaminated.
    """
    best_match = F.max(struct("lcs_share", "has_answer", "item_id", "cosine"))
    matches = find_benchmark_matches(docs, benchmark).groupBy("doc_id")
    matches = matches.agg(
        count_distinct("item_id").alias("n_items"), best_match.alias("closest")
    )
    report = Lookup(matches, ["doc_id"]).attach(docs.select("doc_id"), "left")
    return report.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "closest.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that `contamination_report` would flag, preserving all columns."""
    matches = find_benchmark_matches(docs, benchmark)
    contaminated_ids = matches.select(
        col("doc_id").cast(docs.schema["doc_id"].dataType)
    )
    return Lookup(contaminated_ids, ["doc_id"]).omit(docs)
