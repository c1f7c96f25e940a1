"""Synthetic test documents."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = (
    *"shard slot part size count block node ids score spans kept word bits label".split(),
    *("n_words", "n_tokens", "tree", "host", "a.b", "odd `name`"),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate random text in which some words are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    lengths = rng.choices([1, 2, 3], [4, 4, 2], k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def generate_edge_case_documents() -> list[tuple[int | None, str | None]]:
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "ONE ",
        "two  words  ",
        "next",
        "Élan ÉLAN élan\u00a0vital \u2003 a \u3000b \u0085 \x1c \x00 end\n\n",
        "日本語のテキスト 😀😀 é\u0301 don't we'll 'S <|endoftext|> 12 345",
        "x" * 30_000,
        " " * 5_000 + "gap" + "\n" * 5_000,
        "spam " * 3_000,
        prose(1, 60_000),
        prose(2, 80),
        prose(2, 80),
    ]
    duplicate_ids = [
        (40, prose(3, 50)),
        (40, prose(3, 50)),
        (41, prose(4, 50)),
        (41, prose(5, 50)),
    ]
    extreme_ids = [
        (None, prose(6, 30)),
        (None, None),
        (-7, "below zero"),
        (2**62, "far above"),
    ]
    return [*enumerate(texts), *duplicate_ids, *extreme_ids]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with `CLASHING_COLUMNS` as dummy columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
