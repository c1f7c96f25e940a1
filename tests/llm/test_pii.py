"""Test PII pattern matching, the semi-Markov CRF and masking. All personal data is synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows
from zonecast.llm import pii, queries
from zonecast.llm.pii_examples import EXAMPLE_SCHEMA, generated_example
from zonecast.llm.pii_patterns import find_pattern_spans
from zonecast.llm.semi_crf import Lattice, SemiCrf

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "card":
            luhn_digits = (
                2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits)
            )
            return 13 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_default_model(spark)


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*"a@.-+ (1é", "a.b", "1.2", "256", "007", "4111 1111", "1111"])
    )
)
def test_linear_time_search_matches_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_sample_corpus(spark, corpus_dir, sample_rows):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        row, spans = rows_by_id[doc_id], reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search("AKIA|password=|token = |555-", text)
        )


def test_semi_crf_inference_matches_brute_force():
    rng = np.random.default_rng(0)
    segments = [
        (start, end)
        for start in range(5)
        for end in range(start + 1, min(start + 4, 6))
    ]
    features = np.arange(len(segments) + 1, dtype=np.uint32)
    lattice = Lattice(5, *np.array(segments).T, features[1:, None])
    crf = SemiCrf(
        features, rng.normal(size=(len(features), 2)), rng.normal(size=(3, 3))
    )

    def enumerate_paths(start: int) -> list[list]:
        entities = [(*s, label) for s in segments if s[0] == start for label in (1, 2)]
        candidates = [(start, start + 1, 0), *entities] if start < 5 else []
        return [
            [first, *rest] for first in candidates for rest in enumerate_paths(first[1])
        ] or [[]]

    def compute_weight(path: list) -> float:
        labels = [0, *(label for *_, label in path), 0]
        emissions = (
            crf.weights[segments.index(s[:2]) + 1, s[2] - 1] for s in path if s[2]
        )
        return np.exp(
            sum(emissions)
            + sum(crf.changes[pair] for pair in itertools.pairwise(labels))
        )

    all_paths = enumerate_paths(0)
    assert crf.best_entities(lattice) == [
        s for s in max(all_paths, key=compute_weight) if s[2]
    ]
    marginals = crf.expectations(lattice)[0]
    total_weight = sum(map(compute_weight, all_paths))
    for i, segment in enumerate(segments):
        expected = (
            sum(compute_weight(path) for path in all_paths if (*segment, 2) in path)
            / total_weight
        )
        assert marginals[i, 1] == pytest.approx(expected)


def test_held_out_accuracy(model):
    examples = list(map(generated_example, range(10_000, 10_600)))
    n_correct = sum(
        {s[:3] for s in pii.detect_spans(text, model)} == {*spans}
        for text, spans in examples
    )
    assert n_correct >= 0.95 * len(examples)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Do mail jane [at] example [dot] org today.",
            {"jane [at] example [dot] org": "email"},
        ),
        ("The office is on (202) 555-0147 until noon.", {"(202) 555-0147": "phone"}),
        (
            "Ask Dr. Quill Farrow about 41 Larch Street.",
            {"Quill Farrow": "name", "41 Larch Street": "address"},
        ),
        (
            "Pay into GB82 WEST 1234 5698 7654 32 by May.",
            {"GB82 WEST 1234 5698 7654 32": "iban"},
        ),
        (
            "Use +1 (202) 555-0147 4111111111111111 there.",
            {"+1 (202) 555-0147": "phone", "4111111111111111": "card"},
        ),
        ("Parcel 4111111111111112 is late.", {}),
        ("A member, born on 1984-03-17, joined.", {"1984-03-17": "birth_date"}),
        ("Release 2.4.1 of 2019-03-17 sold 12,400 copies at $19.99.", {}),
        ("Licensed under the Apache License, Version 2.0. Copyright 2021.", {}),
    ],
)
def test_generalizes_to_out_of_distribution_sentences(model, text, expected):
    assert {
        text[s.start : s.end]: s.kind for s in pii.detect_spans(text, model)
    } == expected


def test_masking_handles_edge_case_rows(spark, awkward_rows, model):
    masked_by_text = {
        "😀 a@b.example, 10.0.0.1 and 300.0.0.1": "😀 [EMAIL], [IP] and 300.0.0.1",
        "4111111111111111@b.example": "[EMAIL]",
        "x" * 50_000 + "@ " + "7" * 50_000 + ": +44 20 7946 0000": None,
    }
    pii_rows = list(enumerate(masked_by_text, 100))
    docs_df = create_documents_df(spark, [*awkward_rows, *pii_rows])
    masked_df = pii.mask_pii(docs_df, model)
    assert masked_df.columns == docs_df.columns
    expected = [
        (doc_id, masked_by_text[text] or text[:-16] + "[PHONE]")
        for doc_id, text in pii_rows
    ]
    actual = masked_df.select("doc_id", "text").collect()
    assert sort_rows(actual) == sort_rows([*awkward_rows, *expected])


def test_empty_input_and_no_annotations(spark, no_docs):
    untrained_model = pii.fit_span_model(
        spark.createDataFrame([(None, None)], EXAMPLE_SCHEMA)
    )
    assert [
        span.kind for span in pii.detect_spans("a@b.example 12 34", untrained_model)
    ] == ["email"]
    assert no_docs.select(pii.detect_pii_spans(untrained_model)).collect() == []
