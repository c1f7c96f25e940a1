"""Detect and mask PII using regex patterns and a semi-Markov conditional random field (CRF).

Pattern matches always take precedence. In the remaining text, the model jointly predicts span
boundaries and kinds for PII that the patterns cannot identify: obfuscated email addresses, national
phone numbers, account and ID numbers, secrets, names after a cue, street addresses and birth dates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.llm.batches import make_text_udf, text_or_empty
from zonecast.llm.pii_examples import generate_examples
from zonecast.llm.pii_features import ANCHOR_PATTERN, build_lattices
from zonecast.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from zonecast.llm.semi_crf import Entity, Lattice, SemiCrf

PII_KINDS = (
    *PATTERN_KINDS,
    "national_id",
    "iban",
    "secret",
    "name",
    "address",
    "birth_date",
)

_SPANS_SPARK_TYPE = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    zip(Span._fields, [pa.string(), pa.int32(), pa.int32(), pa.bool_()])
)
_EXAMPLE_ARROW_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "ends": pa.list_(pa.int32()),
        "features": pa.binary(),
        "entities": pa.list_(pa.list_(pa.int32())),
    }
)


def _align_spans_to_tokens(spans: Sequence[dict], tokens: Sequence) -> list[Entity]:
    """Convert annotated spans to token-level entities, skipping unknown kinds and unaligned spans."""
    token_starts = {token.start(): i for i, token in enumerate(tokens)}
    token_ends = {token.end(): i + 1 for i, token in enumerate(tokens)}
    return sorted(
        (
            token_starts[span["start"]],
            token_ends[span["end"]],
            PII_KINDS.index(span["kind"]) + 1,
        )
        for span in spans
        if span
        and span["start"] in token_starts
        and span["end"] in token_ends
        and span["kind"] in PII_KINDS
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            for lattice, tokens in build_lattices(
                row["text"], find_pattern_spans(row["text"])
            ):
                entities = _align_spans_to_tokens(row["spans"] or (), tokens)
                if {entity[:2] for entity in entities} <= set(
                    zip(lattice.starts, lattice.ends)
                ):
                    serialized = lattice._replace(features=lattice.features.tobytes())
                    examples.append({**serialized._asdict(), "entities": entities})
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_ARROW_SCHEMA)


def fit_span_model(annotated_df: DataFrame, max_regions: int = 5000) -> SemiCrf:
    """Train the span model on rows of `text` and `spans`, an array of `kind`, `start` and `end`.

    Spark splits every row into regions and extracts segment features. The weights are then fitted
    on the driver using at most `max_regions` regions, sampled by hash. Spans that the model could
    never predict are ignored.
    """
    regions_df = annotated_df.select(text_or_empty(), "spans").mapInArrow(
        _build_training_examples, from_arrow_schema(_EXAMPLE_ARROW_SCHEMA)
    )
    ordered_df = regions_df.where("size(starts) > 0").orderBy(
        xxhash64("features", "entities")
    )
    examples = []
    for row in ordered_df.limit(max_regions).collect():
        features = np.frombuffer(row.features, np.uint32).reshape(len(row.starts), -1)
        lattice = Lattice(
            row.n_tokens, np.array(row.starts), np.array(row.ends), features
        )
        examples.append((lattice, row.entities))
    return SemiCrf.fit(examples, len(PII_KINDS))


def fit_default_model(spark: SparkSession) -> SemiCrf:
    """Train a model on synthetic sentences, for corpora without annotations."""
    return fit_span_model(generate_examples(spark))


def detect_spans(text: str, model: SemiCrf | None) -> list[Span]:
    """Return all PII spans in a text, sorted in `PII_KINDS` order and then by start offset."""
    pattern_spans = find_pattern_spans(text)
    model_spans = []
    last_end = 0
    for lattice, tokens in build_lattices(text, pattern_spans) if model else ():
        for start, end, label in model.best_entities(lattice):
            # Adjacent regions have overlapping context, so both may report the same entity.
            if tokens[start].start() >= last_end:
                last_end = tokens[end - 1].end()
                model_spans.append(
                    Span(PII_KINDS[label - 1], tokens[start].start(), last_end)
                )
    return sorted(
        pattern_spans + model_spans,
        key=lambda span: (PII_KINDS.index(span.kind), span.start),
    )


def _detect_spans_batch(texts: pa.Array, model: SemiCrf | None) -> list[list[Span]]:
    has_anchor = pc.match_substring_regex(texts, ANCHOR_PATTERN).to_pylist()
    return [
        detect_spans(text.as_py(), model) if matched else []
        for text, matched in zip(texts, has_anchor)
    ]


def _build_mask_edits(spans: Sequence[Span]) -> list[tuple[int, int, str]]:
    edits = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if edits and span.start < edits[-1][1]:
            start, end, mask = edits.pop()
            edits.append((start, max(end, span.end), mask))
        else:
            edits.append((span.start, span.end, f"[{span.kind.upper()}]"))
    return edits


def masking_edits(texts: pa.Array, model: SemiCrf | None = None) -> list[list[tuple]]:
    """Return the (start, end, replacement) edits that mask the PII in each text of a batch."""
    return list(map(_build_mask_edits, _detect_spans_batch(texts, model)))


def _apply_masks(text: str, edits: Sequence[tuple]) -> str:
    parts, last_end = [], 0
    for start, end, mask in edits:
        parts += [text[last_end:start], mask]
        last_end = end
    return "".join([*parts, text[last_end:]])


def detect_pii_spans(model: SemiCrf | None) -> Column:
    """Return a column of the PII spans (`kind`, `start`, `end`, `by_pattern`) in each full `text`.

    Offsets are in characters, end exclusive. A null or empty text has no spans. Without a model,
    only the patterns are applied.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans_batch(texts, model), pa.list_(_SPAN_ARROW_TYPE))

    return make_text_udf(lambda: detect_batch, _SPANS_SPARK_TYPE)(text_or_empty())


def mask_pii(docs_df: DataFrame, model: SemiCrf | None) -> DataFrame:
    """Replace each PII span in `text` with its kind in brackets, keeping all rows and other columns.

    Overlapping spans are merged into one mask. A null text stays null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_apply_masks, texts.to_pylist(), masking_edits(texts, model)),
            pa.string(),
        )

    masked_text = make_text_udf(lambda: mask_batch, "string")(text_or_empty())
    return docs_df.withColumn("text", when(col("text").isNotNull(), masked_text))
