"""Score toxicity with a weighted lexicon, and train and calibrate it on labelled documents."""

import dataclasses
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    desc,
    exists,
    lit,
    log,
    regexp_extract_all,
    transform,
    xxhash64,
)

from zonecast.llm.batches import slice_batches, make_text_udf, text_or_empty
from zonecast.llm.lexicon import SEED_LEXICON, Lexicon, LexiconMatcher, normalize_words
from zonecast.plans.ordered import top_n_per_key
from zonecast.plans.staging import stage

TOXICITY_THRESHOLD = 0.3

_STEM_LENGTHS = range(4, 10)
# A stem is counted once per distinct word that starts with it, up to this limit per text.
_FORMS_PER_TEXT = 4
# (min_weight, min_evidence) for each training pass. Weight is the share of a term's count that
# comes from toxic documents. Evidence is the log-likelihood ratio against the base rate.
_PASSES = ((0.75, 10.0), (0.7, 8.0))
# Toxic documents scoring at least this are already covered and are excluded from later passes.
_EXPLAINED_SCORE = 0.75
_MIDPOINTS = np.geomspace(0.002, 0.05, 60)


def _toxic_term_density(lexicon: Lexicon) -> Column:
    def make_batch_fn():
        matcher = LexiconMatcher(lexicon)
        return lambda texts: pa.array(
            map(matcher.density, texts.to_pylist()), pa.float64()
        )

    return make_text_udf(make_batch_fn, "double")(text_or_empty())


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add or replace a `score` column with the toxicity of the full text, from 0 to 1.

    Text that is null, empty or has no lexicon terms scores 0. Duplicate rows are each scored.
    """
    with_density = docs.withColumn("score", _toxic_term_density(lexicon))
    return with_density.withColumn("score", lexicon.score(col("score")))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns.

    Each row is scored on its own text, regardless of its ID. Null and empty texts are kept.
    """
    density = array(_toxic_term_density(lexicon))
    return docs.filter(exists(density, lambda value: lexicon.score(value) < threshold))


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a materialized, deduplicated sample of `text` and `is_toxic`.

    Near-duplicates would make every rare word in a toxic text look toxic. Most share a MinHash
    value, so the sample is deduplicated by MinHash and label, once for each of two seeds.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic")).dropna()
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    )
    sample = docs.select("doc_id", text_or_empty()).join(sampled_labels, "doc_id")

    shingles = regexp_extract_all("text", lit(r"(?<!\S)(?=((?:\S++\s*+){1,5}))\S"), 1)

    def minhash(seed: int) -> Column:
        return array_min(
            transform(shingles, lambda shingle: xxhash64(shingle, lit(seed)))
        )

    sample = stage(sample.withColumns({"first": minhash(1), "second": minhash(2)}))
    for minhash_col in ("first", "second"):
        sample = top_n_per_key(sample, [minhash_col, "is_toxic"], ["doc_id"])
    return stage(sample.select("text", "is_toxic"))


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = Counter()
        for text in batch["text"].to_pylist():
            words = set(normalize_words(text))
            stems = (
                word[:n] + "*" for n in _STEM_LENGTHS for word in words if len(word) > n
            )
            forms = Counter(stems)
            counts.update([*words, *forms])
            counts.update(
                {
                    stem: min(n, _FORMS_PER_TEXT) - 1
                    for stem, n in forms.items()
                    if n > 1
                }
            )
        if counts:
            yield pa.record_batch({"term": list(counts), "n": list(counts.values())})


def _compute_term_counts(texts: DataFrame, count_col: str) -> DataFrame:
    """Compute each word's document frequency and each stem's word-form count summed over texts."""
    partial_counts = texts.select("text").mapInArrow(
        _count_terms_in_batches, "term string, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias(count_col))


def _compute_term_weights(
    toxic_docs: DataFrame, clean_counts: DataFrame, base_rate: float
) -> DataFrame:
    """Return `weight` and `evidence` for each toxic-text `term` weighted above the base rate."""
    counts = (
        _compute_term_counts(toxic_docs, "n_toxic")
        .join(clean_counts, "term", "left")
        .fillna(0)
    )
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    weight = n_toxic / (n_toxic + n_clean + 1)
    evidence = n_toxic * log(weight / base_rate)
    evidence += n_clean * log((1 - weight) / (1 - base_rate))
    above_base_rate = counts.filter(weight > base_rate)
    return above_base_rate.select(
        "term", weight.alias("weight"), evidence.alias("evidence")
    )


def _calibrate_lexicon(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """Return the lexicon with the midpoint that minimizes squared error against the labels."""
    densities = sample.select(_toxic_term_density(lexicon).alias("density"), "is_toxic")
    histogram = densities.groupBy(F.round("density", 4), "is_toxic").count().collect()

    def squared_error(candidate: Lexicon) -> float:
        return math.fsum(
            n * (candidate.score(value) - label) ** 2 for value, label, n in histogram
        )

    candidates = (
        dataclasses.replace(lexicon, midpoint=value) for value in _MIDPOINTS.tolist()
    )
    return min(candidates, key=squared_error)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_rows: int = 20_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend a lexicon with the words and stems that predict the `toxic` label.

    Trains on at most `max_rows` labelled IDs, sampled by hash, and adds at most `max_terms` terms
    in each of two passes. Null labels and IDs are ignored. If an ID has several labels, the maximum
    is used. Returns `seed_lexicon` unchanged unless there are both toxic and clean examples.
    """
    sample = _build_training_sample(docs, labels, max_rows)
    clean_docs = sample.filter("NOT is_toxic")
    remaining_toxic = sample.filter("is_toxic")
    if not (n_clean := clean_docs.count()) or remaining_toxic.isEmpty():
        return seed_lexicon
    lexicon, clean_counts = seed_lexicon, stage(
        _compute_term_counts(clean_docs, "n_clean")
    )
    for pass_index, (min_weight, min_evidence) in enumerate(_PASSES):
        if pass_index:
            remaining_toxic = stage(
                drop_toxic(remaining_toxic, lexicon, _EXPLAINED_SCORE)
            )
        if not (n_toxic := remaining_toxic.count()):
            break
        terms = _compute_term_weights(
            remaining_toxic, clean_counts, n_toxic / (n_toxic + n_clean)
        )
        candidates = terms.filter(
            f"weight >= {min_weight} AND evidence >= {min_evidence}"
        )
        top_terms = (
            candidates.orderBy(desc("evidence"), "term").limit(max_terms).collect()
        )
        updates = {
            row.term: max(row.weight, lexicon.weights.get(row.term, 0))
            for row in top_terms
        }
        lexicon = dataclasses.replace(lexicon, weights={**lexicon.weights, **updates})
    return _calibrate_lexicon(lexicon, sample)
