"""Queries that run each corpus operator on a full table in a data directory, with default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from zonecast.llm import (
    byte_bpe,
    decontamination,
    jaccard,
    main_text,
    pii,
    quality,
    sharding,
    tables,
    token_counts,
    token_files,
    toxicity,
)
from zonecast.llm.pii_patterns import PATTERN_KINDS
from zonecast.llm.word_cache import resolve_tokenizer_path
from zonecast.plans.staging import create_scratch_folder, stage

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards, and its shard after adding a 17th."""
    topology = sharding.Topology.regular(regions=2, racks=2, shards=4)
    return sharding.build_shard_manifest(
        tables.load_documents(spark, data_dir), topology
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        topology.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def quality_decision_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result and any learned rule that rejects it."""
    stats_df = stage(
        quality.compute_text_statistics(tables.load_documents(spark, data_dir))
    )
    rules = quality.learn_quality_rules(stats_df, tables.load_labels(spark, data_dir))
    classified_df = quality.apply_quality_rules(stats_df, rules)
    return classified_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rule"
    )


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after pattern-based PII masking."""
    docs_df = tables.load_documents(spark, data_dir)
    return token_counts.count_tokens_with_edits(
        docs_df, pii.masking_edits, resolve_tokenizer_path(TOKENIZER_FILE)
    )


def _format_spans(spans: Column) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return concat_ws(",", span_strings)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches only."""
    spans = pii.detect_pii_spans(pii.fit_default_model(spark))
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    spans_df = tables.load_documents(spark, data_dir).select(
        "doc_id", spans.alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def token_plane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs_df = tables.load_documents(spark, data_dir)
    token_files.write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    tokens_df = token_files.read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination and the closest benchmark item for each document."""
    docs_df = tables.load_documents(spark, data_dir)
    benchmark_df = tables.load_benchmark(spark, data_dir)
    return decontamination.contamination_report(docs_df, benchmark_df)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard.jaccard_components(tables.load_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, with boilerplate removed."""
    texts_df = main_text.extract_main_text(tables.pages(spark, data_dir))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return byte_bpe.round_trip(tables.load_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned without the held-out labels."""
    docs_df = tables.load_documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(
        docs_df, tables.load_training_labels(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs_df, lexicon).select(
        "doc_id",
        tables.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
