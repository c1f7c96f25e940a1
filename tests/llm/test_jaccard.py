"""Test the tiled Jaccard join's connected components against a brute-force pairwise comparison."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, prose, words_of
from zonecast.llm import jaccard, queries
from zonecast.llm.shingles import build_parity_bitmap


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def reference_components(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    shingles = [reference_shingles(text, width) for _, text in rows]
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and denominator * overlap >= numerator * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    labels = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingle_set), label)
        for row, shingle_set, label in zip(rows, shingles, labels)
    )


def generate_near_duplicates(
    seed: int, n_words: int, n_copies: int, chained: bool
) -> list[str]:
    """Generate copies with a few words replaced, added or removed, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    words = prose(seed, n_words).split()
    for _ in range(n_copies):
        variant = list(words)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 2)] = rng.choices(
                "abc", k=rng.randint(0, 2)
            )
        texts.append(" ".join(variant))
        words = variant if chained else words
    return texts


def test_sample_corpus(spark, corpus_dir, sample_rows):
    actual = queries.jaccard_components(spark, corpus_dir).collect()
    assert sort_rows(actual) == reference_components(sample_rows)


def test_edge_case_rows(awkward_docs, awkward_rows):
    actual = jaccard.jaccard_components(awkward_docs).collect()
    assert sort_rows(actual) == reference_components(awkward_rows)


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.9")])
def test_components_match_reference_for_dense_tiles(
    spark, as_if_large, width, threshold
):
    texts = [
        *generate_near_duplicates(1, 70, 150, chained=False),
        *generate_near_duplicates(2, 100, 80, chained=True),
        *(f"{prose(3, 60)} {prose(seed, seed % 30)}" for seed in range(100, 160)),
        *(
            " ".join(prose(4, 400).split()[:end])
            for end in (44, 54, 67, 82, 102, 126, 157)
        ),
    ]
    rows = list(enumerate(texts))
    components_df = jaccard.jaccard_components(
        create_documents_df(spark, rows), width, float(threshold), cell_side=16
    )
    assert sort_rows(components_df.collect()) == reference_components(
        rows, width, threshold
    )


def test_finds_all_links_between_distinct_shingle_sets(spark):
    texts = [*generate_near_duplicates(1, 70, 60, chained=False), None, None]
    texts += texts[:3]
    shingles = [reference_shingles(text, 5) for text in texts]
    expected = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(shingles), 2)
        if left and shingles.index(left) == a and shingles.index(right) in (a, b)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    links = jaccard.jaccard_links(
        create_documents_df(spark, enumerate(texts)), cell_side=16
    ).collect()
    assert len(expected) > 20 and sorted(map(tuple, links)) == expected


def test_deduplication_uses_inclusive_threshold_and_keeps_min_id(spark, as_if_large):
    first = prose(1, 104).split()
    second = prose(2, 104).split()
    texts = [first, first[:84], second, second[:83], [], []]
    rows = [(9 - i, " ".join(words)) for i, words in enumerate(texts)]
    docs_df = create_documents_df(spark, [*rows, *rows[:2]])
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [4, 5, 6, 7, 8]


def test_empty_input(no_docs):
    assert jaccard.drop_near_duplicates(no_docs).collect() == []


@given(*[st.sets(st.integers(0, 400), min_size=33, max_size=64)] * 2)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    bitmaps = (
        build_parity_bitmap(np.array(sorted(values), np.uint64))
        for values in (left, right)
    )
    assert jaccard.overlap_upper_bound(len(left) + len(right), *bitmaps) >= len(
        left & right
    )
