"""Pipeline that turns raw documents into training tokens.

Filters out toxic documents, removes near-duplicates, then drops benchmark-contaminated documents.
PII in the remaining documents is masked, and the masked text is tokenized.

Every stage processes the full text without truncation and returns empty output for empty input.
All but the last pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from zonecast.llm import byte_bpe, decontamination, jaccard, pii, tables, toxicity
from zonecast.llm.queries import RANKS_FILE
from zonecast.llm.word_cache import resolve_tokenizer_path
from zonecast.plans.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a toxicity lexicon from the labelled documents and drop the documents it flags.

    Null and empty texts are kept, and duplicate rows are scored independently. Falls back to the
    starter lexicon if there are no usable labels.
    """
    lexicon = toxicity.learn_lexicon(docs, tables.load_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, lexicon)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words never match another document. Rows with a null id are kept; other duplicate
    rows are reduced to one.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Rows that share an id are kept or dropped together, and rows
    with a null id are kept.
    """
    return decontamination.drop_contaminated(docs, tables.load_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`.

    No rows are dropped. A null text stays null and gets a null `n_chars`.
    """
    masked_df = pii.mask_pii(docs, pii.fit_default_model(spark))
    return masked_df.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token `ids`, token count and decoded `text`.

    Returns one row per input row. A null or empty text has no tokens and decodes to an empty string.
    """
    encoded_df = byte_bpe.round_trip(
        docs, byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    )
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "string(decoded) AS text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, staging intermediate results as Parquet."""
    *cleaning_stages, (_, final_transform) = STAGES
    docs = tables.load_documents(spark, sf_dir)
    for _, transform in cleaning_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)
