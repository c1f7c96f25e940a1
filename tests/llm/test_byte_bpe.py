"""Test that the backtracking BPE encoder matches tiktoken and that decoding restores the text."""

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from zonecast.llm import byte_bpe, queries
from zonecast.llm.word_cache import resolve_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options).encode_ordinary


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.BacktrackingEncoder(ranks)


@settings(max_examples=500, deadline=None)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("aeinrst '\n=é0")
)
def test_matches_tiktoken_on_arbitrary_text(encoder, expected_ids, text):
    assert encoder.encode(text) == expected_ids(text)


def test_matches_tiktoken_on_concatenated_tokens(encoder, expected_ids, ranks):
    words = [token.decode() for token in ranks if token.isalpha()]
    text = " ".join(map("".join, zip(words, words[7:], reversed(words))))
    assert encoder.encode(text) == expected_ids(text)


def test_round_trips_sample_corpus(spark, corpus_dir, sample_rows, expected_ids):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    actual = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, corpus_dir).collect()
    }
    assert len(actual) == len(sample_rows)
    for doc_id, text in sample_rows:
        ids = expected_ids(text)
        assert actual[doc_id] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )


def test_round_trips_edge_case_rows(awkward_docs, awkward_rows, ranks, expected_ids):
    rows = byte_bpe.decode(byte_bpe.encode(awkward_docs, ranks), ranks).collect()
    assert len(rows) == len(awkward_rows)
    for row in rows:
        assert row.ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decodes_null_ids_and_partial_utf8(spark, ranks):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([ranks[b"\xc3"], None],)], "ids array<int>"
    )
    assert [row.decoded for row in byte_bpe.decode(ids_df, ranks).collect()] == [
        b"",
        b"",
        b"\xc3",
    ]


def test_handles_empty_input(no_docs, ranks):
    assert byte_bpe.round_trip(no_docs, ranks).collect() == []
