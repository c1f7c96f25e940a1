"""Helpers to build small tables and to compare results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from zonecast.queries import sql
from zonecast.sources.tables import SCHEMAS, table_location

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_location(data_dir, table_name)).to_pylist()


def write_parquet_file(
    path: Path | str, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Write landing table rows to a single Parquet file, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to a data directory and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_parquet_file(
            table_location(str(folder), name), name, tables.get(name, ())
        )
    return str(folder)


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - {"notice_files"}:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_location(data_dir, table)}'"
            )
        result = connection.sql(sql.build_statement(query_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _row_sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_values = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping],
    expected: Iterable[Mapping],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n   got {actual_row}\nwanted {expected_row}"


def pick(rows: Iterable[Mapping], columns: Iterable[str]) -> list[dict]:
    """Select the given columns from each row."""
    columns = list(columns)
    return [{name: row[name] for name in columns} for row in rows]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the query and count the records written by shuffles that include the given column."""

    def count_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        children = node.children()
        upstream_count = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            return (
                upstream_count + node.metrics().apply("shuffleRecordsWritten").value()
            )
        return upstream_count

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def read_csv_rows(folder: str | Path) -> list[dict]:
    rows = []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
