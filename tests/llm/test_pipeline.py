"""Test the output of each corpus pipeline stage on synthetic documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import sort_rows, prose

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def write_corpus(data_dir, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA.append(pa.field("score", "string"))),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    benchmark_text = prose(1, 30)
    base_text = prose(2, 200)
    clean_rows = [
        (2, base_text),
        (6, None),
        (7, ""),
        (None, prose(6, 40)),
        (8, prose(8, 30_000)),
    ]
    documents = [
        *clean_rows,
        (1, f"{base_text} idiot moron imbecile"),
        *[(3, f"{base_text} again")] * 2,
        (4, f"{prose(3, 70)} {benchmark_text} {prose(4, 70)}"),
        (5, "write to someone@mail.example today"),
    ]
    data_dir = write_corpus(
        tmp_path, documents, [(2, None, None)], [(1, benchmark_text), (2, None)]
    )
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1}, {3}, {4}, set(), set()]
    ):
        assert docs_df.dtypes == input_df.dtypes
        ids_before = {row.doc_id for row in docs_df.collect()}
        run_stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert ids_before - {row.doc_id for row in docs_df.collect()} == dropped_ids
    rows = docs_df.collect()
    expected = [
        *((doc_id, text or "") for doc_id, text in clean_rows),
        (5, "write to [EMAIL] today"),
    ]
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)
    assert all(
        row.n_tokens == len(row.ids) and bool(row.ids) == bool(row.text) for row in rows
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
