"""Test that text statistics match reference counts and that the learner recovers known rules."""

from collections import Counter

from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tests.llm.corpus import create_documents_df, sort_rows, prose, words_of
from tests.support import read_table_rows
from zonecast.llm import quality, queries, tables
from zonecast.llm.decision_lists import learn_decision_list


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(8)}),
    )


def test_sample_corpus(spark, corpus_dir, sample_rows):
    actual = queries.quality_decision_list(spark, corpus_dir).collect()
    expected = ((doc_id, *reference_counts(text)) for doc_id, text in sample_rows)
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.rule is None)


def test_held_out_accuracy(spark, corpus_dir):
    stats_df = quality.compute_text_statistics(tables.load_documents(spark, corpus_dir))
    train_df = tables.load_labels(spark, corpus_dir).filter("doc_id % 2 = 0")
    predictions_df = quality.apply_quality_rules(
        stats_df, quality.learn_quality_rules(stats_df, train_df)
    )
    predictions = {
        row.doc_id: row.kept
        for row in predictions_df.filter("NOT base_failed").collect()
    }
    labels = [row for row in read_table_rows(corpus_dir, "labels") if row["doc_id"] % 2]
    correct = [
        predictions[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in predictions
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_edge_case_rows(spark, awkward_rows):
    ngram = prose(7, 8)
    extra_texts = [
        f"{ngram} x {ngram}",
        "a " * 8,
        "a " * 9,
        "a\na\r\na\n \n \n\na",
        "#<é>|",
    ]
    rows = [*awkward_rows, *enumerate(extra_texts, 100)]
    stats_df = quality.compute_text_statistics(create_documents_df(spark, rows)).select(
        "doc_id", *quality.COUNT_COLUMNS
    )
    expected = ((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert sort_rows(stats_df.collect()) == sort_rows(expected)


def test_applies_only_base_rules_without_labels(spark, awkward_docs, no_docs):
    labels_df = spark.createDataFrame(
        [(13, None), (None, 0)], "doc_id bigint, quality int"
    )
    for docs_df in (awkward_docs, no_docs):
        stats_df = quality.compute_text_statistics(docs_df)
        model = quality.learn_quality_rules(stats_df, labels_df)
        assert not model.rules
        assert (
            quality.apply_quality_rules(stats_df, model)
            .filter("kept = base_failed")
            .isEmpty()
        )


def test_learns_conjunctions_and_prunes_noise(spark):
    columns = ["a", "b", "c", "noise"]
    features_df = spark.range(6000).select(
        *((pmod(xxhash64("id", lit(name)), 100) / 100).alias(name) for name in columns)
    )
    is_bad = expr("a >= 0.6 AND b < 0.3 OR c >= 0.9")
    model = learn_decision_list(
        features_df, columns[:3], is_bad != (col("noise") < 0.03)
    )
    assert features_df.filter(model.first_match().isNotNull() != is_bad).count() < 60
    assert len(model.rules) <= 4 and max(map(len, model.rules)) <= 4
