"""Parse a table of whole CSV files (`csv_text`), each with its own header.

Spark's CSV reader applies one header to all files and can't number their records, so the text is
parsed with column expressions instead. Parsing follows RFC 4180, with LF or CRLF line endings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from zonecast.functions.text import first_match
from zonecast.sources.datasets import (
    DATASETS,
    MARKET,
    MUNICIPAL,
    Dataset,
    load_valid_rows,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Possessive quantifiers prevent regex backtracking and recursion, regardless of cell length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"?+'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
# A record can't start at a line ending or at the end of the input, so empty lines are skipped.
_RECORD_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

# Input folders for scoring, in priority order.
_INPUT_FOLDERS = ("ingested", "sample")


def _text_without_bom() -> Column:
    text = col("csv_text")
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def _split_record(record: Column) -> Column:
    """Split a record into cells. Most records have no quotes and use a plain split on commas."""
    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    unquoted = transform(raw_cells, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _parse_header() -> Column:
    return coalesce(
        _split_record(first_match(_text_without_bom(), _RECORD_PATTERN, 0)),
        array().cast("array<string>"),
    )


def _missing_columns(dataset: Dataset) -> Column:
    return array_except(lit(dataset.required), col("header"))


def check_headers(files_df: DataFrame) -> DataFrame:
    """Validate each file's header and add `accepted`, `missing_columns`, `has_city`, `data_rows`."""
    missing_cols = coalesce(
        *(when(col("dataset") == d.name, _missing_columns(d)) for d in DATASETS)
    )
    record_count = regexp_count(_text_without_bom(), lit(_RECORD_PATTERN))
    checked_df = files_df.withColumn("header", _parse_header()).withColumns(
        {
            "missing_columns": concat_ws(", ", missing_cols),
            "has_city": array_contains("header", "city"),
            "data_rows": greatest(record_count - 1, lit(0)).cast("bigint"),
        }
    )
    return checked_df.withColumn("accepted", col("missing_columns") == "").drop(
        "header"
    )


def find_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that are missing required columns, with the names of those columns."""
    rejected_df = check_headers(files_df).filter(~col("accepted"))
    return rejected_df.select(
        "file_id", "workspace_id", "folder", "dataset", "missing_columns"
    )


def read_records(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the valid records of the dataset's accepted files, with `file_id` and `workspace_id`.

    `record_no` starts at the first record after the header and counts dropped records too. For
    duplicate column names the first occurrence is used, and short records are padded with nulls.
    """
    col_names = sorted({"city", *dataset.required})
    records = regexp_extract_all(_text_without_bom(), lit(_RECORD_PATTERN), 0)
    # A column missing from the file gets index -1, for which `get` returns null.
    positions = array(
        *((array_position("header", name) - 1).cast("int") for name in col_names)
    )
    records_df = (
        files_df.filter(col("dataset") == dataset.name)
        .withColumn("header", _parse_header())
        .withColumn("positions", positions)
        .select(
            "file_id",
            "workspace_id",
            "positions",
            posexplode(when(size(_missing_columns(dataset)) == 0, records)).alias(
                "record_no", "text"
            ),
        )
        .filter("record_no > 0")
        .withColumn("cells", _split_record(col("text")))
    )
    cells = (
        get("cells", get("positions", i)).alias(name)
        for i, name in enumerate(col_names)
    )
    return load_valid_rows(
        records_df.select("file_id", "record_no", "workspace_id", *cells), dataset
    )


def filter_candidate_inputs(files_df: DataFrame) -> DataFrame:
    """Return the candidate files that `choose_inputs` selects from."""
    is_scoring_dataset = col("dataset").isin(MUNICIPAL.name, MARKET.name)
    return files_df.filter(col("folder").isin(*_INPUT_FOLDERS) & is_scoring_dataset)


def choose_inputs(files_df: DataFrame) -> DataFrame:
    """Select each workspace's municipal and market files, preferring ingested files over samples.

    Selection is based only on existence, so an invalid ingested file overrides a valid sample.
    `ready` is true if both files exist and are accepted; otherwise `problem` gives the reason.
    """
    priority = array_position(lit(list(_INPUT_FOLDERS)), col("folder"))
    candidate = struct(
        priority.alias("preference"), "file_id", "folder", "missing_columns"
    )
    dataset_names = (MUNICIPAL.name, MARKET.name)
    selected_df = (
        check_headers(files_df)
        .select("workspace_id", "dataset", when(priority > 0, candidate).alias("offer"))
        .groupBy("workspace_id")
        .agg(
            *(
                F.min(when(col("dataset") == n, col("offer"))).alias(n)
                for n in dataset_names
            )
        )
    )

    def build_error_message(name: str) -> Column:
        missing_cols = col(f"{name}.missing_columns")
        return when(isnull(name), f"no {name} file").when(
            missing_cols != "", concat(lit(f"{name} file lacks "), missing_cols)
        )

    errors = concat_ws("; ", *map(build_error_message, dataset_names))
    return selected_df.select(
        "workspace_id",
        *(
            col(f"{name}.{field}").alias(f"{name}_{field}")
            for name in dataset_names
            for field in ("file_id", "folder")
        ),
        (errors == "").alias("ready"),
        errors.alias("problem"),
    )
