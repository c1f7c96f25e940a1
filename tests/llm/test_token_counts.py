"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tests.llm.corpus import create_documents_df, sort_rows, prose
from zonecast.llm import queries, token_counts
from zonecast.llm.pii_patterns import find_pattern_spans

TEXT_FRAGMENTS = st.sampled_from(
    [" a", " the", "re", " ", "\n", "'", "s", "é", "😀", "1", " a" * 150]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=12).map("".join)


def edits_column(*edits: tuple):
    structs = (F.struct(*map(lit, edit)) for edit in edits)
    typed_structs = (
        struct.cast("struct<start: int, end: int, replacement: string>")
        for struct in structs
    )
    return array(*typed_structs)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.data())
def test_successive_edits_match_full_reencoding(word_cache, library_ids, text, data):
    (row,) = token_counts.index_batch(pa.array([text]), word_cache).to_pylist()
    for _ in range(3):
        near_boundary = st.builds(
            lambda a, b: 64 * a + b, st.integers(0, 4), st.integers(-2, 2)
        )
        offset_strategy = (st.integers(0, len(text)) | near_boundary).map(
            lambda pos: pos % (len(text) + 1)
        )
        offsets = sorted(data.draw(st.sets(offset_strategy, max_size=6)))
        edits = [
            {"start": start, "end": data.draw(st.sampled_from([start, end]))}
            | {"replacement": data.draw(TEXTS)}
            for start, end in zip(offsets[::2], [*offsets[1::2], len(text)])
        ]
        input_batch = pa.array([{"text": text, "tree": row["tree"], "edits": edits}])
        (row,) = token_counts.edit_batch(input_batch, word_cache).to_pylist()
        for edit in reversed(edits):
            text = text[: edit["start"]] + edit["replacement"] + text[edit["end"] :]
        assert (row["text"], row["n_tokens"]) == (text, len(library_ids(text)))


def test_sample_corpus(spark, corpus_dir, sample_rows, library_ids):
    rows_by_id = {
        row.doc_id: row
        for row in queries.masked_token_counts(spark, corpus_dir).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        spans, masked = find_pattern_spans(text), text
        for span in sorted(spans, key=lambda span: -span.start):
            masked = f"{masked[: span.start]}[{span.kind.upper()}]{masked[span.end :]}"
        assert rows_by_id[doc_id][1:4] == (
            len(library_ids(text)),
            len(spans),
            len(library_ids(masked)),
        )


def test_edits_edge_case_rows_using_stored_index(
    spark, awkward_docs, awkward_rows, tokenizer_file, library_ids, tmp_path
):
    token_counts.index_tokens(awkward_docs, tokenizer_file).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rows = token_counts.apply_edits(
        index_df, edits_column((2, 5, "new")), tokenizer_file
    ).collect()
    expected = (
        (doc_id, f"{(text or '')[:2]}new{(text or '')[5:]}")
        for doc_id, text in awkward_rows
    )
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert all(row.n_tokens == len(library_ids(row.text)) for row in rows)


def test_single_pass_count_handles_edge_case_rows_and_empty_input(
    awkward_docs, awkward_rows, no_docs, tokenizer_file, library_ids
):
    def collect_counts(docs_df) -> list:
        counts_df = token_counts.count_tokens_with_edits(
            docs_df, lambda texts: [[(0, 1, "")]] * len(texts), tokenizer_file
        )
        return sort_rows(row[:4] for row in counts_df.collect())

    assert collect_counts(no_docs) == []
    assert collect_counts(awkward_docs) == sort_rows(
        (doc_id, len(library_ids(text)), 1, len(library_ids((text or "")[1:])))
        for doc_id, text in awkward_rows
    )


def test_malformed_edits_reencode_only_nearby_text(spark, tokenizer_file, library_ids):
    text = prose(1, 20_000)
    invalid_range_edits = [(-5, 2, "A"), (10**6, 0, "C"), (None, 3, "D")]
    edits = edits_column((9, 20, None), (15, 25, "B"), *invalid_range_edits)
    index_df = token_counts.index_tokens(
        create_documents_df(spark, [(1, text)]), tokenizer_file
    )
    (row,) = token_counts.apply_edits(index_df, edits, tokenizer_file).collect()
    assert row.text == f"A{text[2:9]}B{text[25:]}C"
    assert row.n_tokens == len(library_ids(row.text))
    assert row.n_reencoded_chars < 500


def test_empty_input(no_docs, tokenizer_file):
    index_df = token_counts.index_tokens(no_docs, tokenizer_file)
    assert token_counts.apply_edits(
        index_df, edits_column((0, 0, "a")), tokenizer_file
    ).isEmpty()
