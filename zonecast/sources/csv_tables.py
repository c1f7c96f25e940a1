"""Read a CSV file, or a directory of files with the same header, using one task per input split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from zonecast.session import get_shuffle_partitions

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names case-insensitively unique. The first lowercase variant keeps its name."""
    index_by_name = {}
    for index, name in sorted(
        enumerate(header), key=lambda column: not column[1].islower()
    ):
        index_by_name.setdefault(name.lower(), index)
    return [
        name if name and index_by_name[name.lower()] == index else f"{name}_c{index}"
        for index, name in enumerate(header)
    ]


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read all columns as strings, by header position. The first duplicate column keeps its name.

    A file is splittable only if every line is a record. If any cell contains a line break, each
    file is parsed by a single task and the records are repartitioned for downstream processing.
    """
    first_row = (
        spark.read.options(**CSV_DIALECT)
        .csv(location, header=False, multiLine=True)
        .first()
    )
    if first_row is None:
        return spark.range(0).select()
    header = [(name or "").removeprefix("\N{BYTE ORDER MARK}") for name in first_row]
    col_names = _deduplicate_column_names(header)
    schema = StructType([StructField(name, StringType()) for name in col_names])
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, enforceSchema=col_names != header
    )

    line = col("value")
    unclosed_quotes_df = spark.read.text(location).filter(
        line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)
    )
    if not unclosed_quotes_df.count():
        return reader.csv(location)
    return reader.csv(location, multiLine=True).repartition(
        get_shuffle_partitions(spark)
    )
