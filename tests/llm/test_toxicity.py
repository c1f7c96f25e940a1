"""Test text normalization, lexicon matching and lexicon learning. All toxic examples are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import create_documents_df, prose
from zonecast.llm import queries, tables, toxicity
from zonecast.llm.lexicon import SEED_LEXICON, Lexicon, LexiconMatcher, normalize_words


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("IDIOT 1d10t id!ot", "idiot idiot idiot"),
        ("іdіоt ΙDΙΟT ｉｄｉｏｔ id\u200biot", "idiot idiot idiot idiot"),
        ("$cum tr@sh l0s3r", "scum trash loser"),
        ("idiot$$$ idiot!! @idiot", "idiot idiot idiot"),
        ("455 cost $5, café", "455 cost 5 café"),
    ],
)
def test_normalizes_words(text, folded):
    assert normalize_words(text) == folded.split()


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("grub, grub!", 2),
        ("grubby begrub", 0),
        ("go\naway grub", 3),
        ("snarl snarls snarling", 1),
        ("pub grub for the grub", 1),
        ("", 0),
    ],
)
def test_matcher_handles_words_phrases_stems_and_exceptions(text, weight):
    matcher = LexiconMatcher(
        Lexicon({"grub": 1, "go away": 2, "snarl*": 0.5}, exceptions=["pub grub"])
    )
    assert matcher.density(text) == pytest.approx(weight / (len(text.split()) + 100))


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).join(
        tables.load_labels(spark, data_dir), "doc_id"
    )
    scores = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    toxic_texts = [
        f"{prose(seed, 40)} zorg {prose(-seed, 40)} zorg" for seed in range(1, 30)
    ]
    near_duplicates = [
        f"{toxic_texts[0]} harmless {prose(7, 100)} {i}" for i in range(60)
    ]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(prose(seed, 80) for seed in range(100, 400)),
    ]
    labels = [(doc_id, int("zorg" in text)) for doc_id, text in enumerate(texts)]
    labels = spark.createDataFrame(
        [*labels, (0, 0), (None, 1)], "doc_id bigint, toxic int"
    )
    lexicon = toxicity.learn_lexicon(
        create_documents_df(spark, enumerate(texts)), labels, Lexicon({})
    )
    assert list(lexicon.weights) == ["zorg"]


def test_learns_stem_from_variants_in_few_documents_despite_rare_benign_uses(spark):
    suffix_groups = (
        ["ak", "el", "im", "on"],
        ["ut", "ba", "ce", "di"],
        ["fo", "gu", "ha", "je"],
    )
    toxic_texts = [
        " zorg".join([prose(seed, 60), *suffixes])
        for seed, suffixes in enumerate(suffix_groups)
    ]
    benign_stem_texts = [f"{prose(seed, 500)} zorgly" for seed in (10, 11)]
    texts = [
        *toxic_texts,
        *benign_stem_texts,
        *(prose(seed, 80) for seed in range(100, 200)),
    ]
    labels = [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)]
    labels = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    docs_df = create_documents_df(
        spark, [*enumerate(texts), (999, f"{prose(20, 60)} zorgma zorgne zorgpi")]
    )
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.learn_lexicon(docs_df, labels, Lexicon({}))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(toxic_texts), len(texts))
    )


def test_edge_case_rows(spark, awkward_rows):
    docs_df = create_documents_df(
        spark, [*awkward_rows, (99, "you 1d10t"), (98, f"idiot {prose(1, 900)}")]
    )
    scores = toxicity.score_toxicity(docs_df).collect()
    assert len(scores) == len(awkward_rows) + 2
    assert {row.doc_id for row in scores if row.score != 0} == {98, 99}
    filtered_df = toxicity.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in docs_df.exceptAll(filtered_df).collect()] == [99]


def test_returns_seed_lexicon_without_toxic_examples(awkward_docs, no_docs):
    for docs_df, label in ((awkward_docs, None), (awkward_docs, 0), (no_docs, 1)):
        labels_df = awkward_docs.select("doc_id", lit(label).cast("int").alias("toxic"))
        assert toxicity.learn_lexicon(docs_df, labels_df) == SEED_LEXICON
    assert toxicity.score_toxicity(no_docs).collect() == []
