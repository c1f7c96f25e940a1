"""Test that token files round-trip the tokenizer output exactly, ordered by document ID."""

import io
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows, prose
from zonecast.llm import queries
from zonecast.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from zonecast.llm.token_files import read_token_files, write_token_files
from zonecast.llm.word_cache import load_encoder_factory, resolve_tokenizer_path


def serialize_token_file(token_ids: list[int], layout: PlaneLayout) -> bytes:
    sink = io.BytesIO()
    writer = PlaneWriter(sink, layout)
    writer.add(pa.array([1]), np.array([len(token_ids)]), np.array(token_ids, np.int32))
    writer.finish()
    return sink.getvalue()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab's1!  \n\t\u00a0\u2003\u3000\x85\x1cé") | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(word_cache, library_ids, texts):
    assert word_cache.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@given(
    st.lists(st.integers(0, 2**31 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_reads_arbitrary_token_range(token_ids, block_size, plane_bits, data):
    reader = PlaneReader(
        pa.BufferReader(
            serialize_token_file(token_ids, PlaneLayout(block_size, plane_bits))
        )
    )
    start = data.draw(st.integers(0, len(token_ids)))
    end = data.draw(st.integers(start, len(token_ids)))
    assert reader.ids(start, end).tolist() == token_ids[start:end]


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(
            pa.BufferReader(serialize_token_file([1, 2, 3], PlaneLayout())[:-1])
        )


def test_rejects_tokenizer_incompatible_with_splitting_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder_factory(resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_corpus(spark, corpus_dir, sample_rows, library_ids, as_if_large):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        token_ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_plane_files(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "layout", [PlaneLayout(), PlaneLayout(block_ids=1001, plane_bits=1)]
)
def test_edge_case_rows(
    spark,
    awkward_docs,
    awkward_rows,
    tokenizer_file,
    library_ids,
    tmp_path,
    as_if_large,
    layout,
):
    output_dir = tmp_path / "with space"
    write_token_files(awkward_docs, str(output_dir), tokenizer_file, 70_000, layout)
    # Simulate a partial file left by a task attempt on a lost executor.
    (output_dir / "ids-000000-lost.planes").write_bytes(b"half a file")
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = ((doc_id, [*library_ids(text), 70_000]) for doc_id, text in awkward_rows)
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(expected)
    non_null_ids = sorted(doc_id for doc_id, _ in awkward_rows if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    end_offsets = list(itertools.accumulate(row.n_tokens for row in rows))
    assert [row.start for row in rows] == [0, *end_offsets[:-1]]


def test_default_layout_is_smaller_than_raw_16_bit_ids(library_ids):
    token_ids = library_ids(prose(1, 60_000))
    assert len(serialize_token_file(token_ids, PlaneLayout())) < 2 * len(token_ids)


def test_empty_input(spark, no_docs, tokenizer_file, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_file, 0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
