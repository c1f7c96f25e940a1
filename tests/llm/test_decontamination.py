"""Test that contamination detection matches an exact n-gram search and catches perturbed leaks."""

import functools
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, prose
from tests.support import read_table_rows
from zonecast.llm import decontamination, queries

ITEM_SCHEMA = "item_id bigint, text string, answer string"


def extract_ngrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[start:] for start in range(13))))


def perturb_text(text: str, stride: int) -> str:
    words = text.split()
    words[stride - 1 :: stride] = ["other"] * (len(words) // stride)
    return " ".join(words)


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_lcs_length_matches_reference(left, right):
    @functools.cache
    def reference_lcs(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + reference_lcs(i + 1, j + 1)
        return max(reference_lcs(i + 1, j), reference_lcs(i, j + 1))

    assert decontamination.lcs_length(left, right) == reference_lcs(0, 0)


def test_matches_exact_ngram_search(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_table_rows(sf_dir, "benchmark"))
    )
    docs = read_table_rows(sf_dir, "documents")
    expected = {
        doc["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"]))
        for doc in docs
    }
    report = queries.benchmark_leaks(spark, sf_dir).collect()
    assert {row.doc_id: row.contaminated for row in report} == expected


def test_detects_perturbed_and_partial_leaks_across_blocks(spark):
    rng = random.Random(0)
    items = [(i, prose(i, rng.randint(30, 60)), prose(-i, 3)) for i in range(1, 41)]
    variants = {
        "shouted": lambda text, answer: text.upper().replace(" ", ", "),
        "reworded": lambda text, answer: perturb_text(text, 5),
        "quoted in part": lambda text, answer: " ".join(text.split()[5:25]),
        "loose, with answer": lambda text, answer: f"{perturb_text(text, 3)} so {answer}",
        "loose": lambda text, answer: perturb_text(text, 3),
        "shuffled": lambda text, answer: " ".join(sorted(text.split())),
    }
    injected = [(variant, item) for variant in variants for item in items]
    texts = [
        f"{prose(1000 + i, 40 + i % 16)} {variants[variant](*item[1:])} {prose(2000 + i, 50)}"
        for i, (variant, item) in enumerate(injected)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    matches = decontamination.find_benchmark_matches(
        docs, benchmark, block_bytes=4000
    ).collect()

    assert all(match.item_id == injected[match.doc_id][1][0] for match in matches)
    detected_variants = [injected[match.doc_id][0] for match in matches]
    assert detected_variants.count("shouted") == len(items)
    for variant in ("reworded", "quoted in part", "loose, with answer"):
        assert detected_variants.count(variant) >= 0.9 * len(items), variant
    assert "loose" not in detected_variants and "shuffled" not in detected_variants


def test_drops_only_contaminated_edge_case_rows(spark, awkward_docs, awkward_rows):
    long_doc_suffix = " ".join(prose(1, 60_000).split()[59_950:])
    items = [(1, long_doc_suffix, None), (3, None, None), (4, "one", "")]
    items += [(None, prose(2, 80), "")] * 2
    clean_df = decontamination.drop_contaminated(
        awkward_docs, spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert clean_df.columns == awkward_docs.columns
    expected = (row for row in awkward_rows if row[0] not in (12, 13, 14))
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark, awkward_docs, awkward_rows, no_docs):
    benchmark = spark.createDataFrame([(1, prose(2, 80), None)], ITEM_SCHEMA)
    assert decontamination.contamination_report(no_docs, benchmark).collect() == []
    report = decontamination.contamination_report(
        awkward_docs, benchmark.limit(0)
    ).collect()
    assert [row.contaminated for row in report] == [False] * len(awkward_rows)
