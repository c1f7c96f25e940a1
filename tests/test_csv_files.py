"""CSV parsing matches the standard library, and workspaces are processed in isolation."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.by_hand import parse_csv_records
from tests.support import (
    assert_same_rows,
    pick,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from zonecast.queries.catalog import QUERIES
from zonecast.sources.datasets import DATASETS

REQUIRED_COLUMNS = {dataset.name: dataset.required for dataset in DATASETS}


@pytest.fixture(scope="session")
def files(data_dir):
    files = sorted(
        read_table_rows(data_dir, "csv_files"), key=lambda file: file["file_id"]
    )
    for file in files:
        header, records = parse_csv_records(file["csv_text"])
        missing = [
            name
            for name in REQUIRED_COLUMNS.get(file["dataset"], [])
            if name not in header
        ]
        file.update(
            records=records,
            accepted=not missing,
            missing_columns=", ".join(missing),
            has_city="city" in header,
            data_rows=len(records),
        )
    return files


@pytest.fixture(scope="session")
def choices(files):
    """Return the selected input file for each workspace and dataset."""
    selections = {file["workspace_id"]: defaultdict(dict) for file in files}
    for folder in ("ingested", "sample"):
        for file in files:
            if file["folder"] == folder:
                selections[file["workspace_id"]].setdefault(file["dataset"], file)
    return selections


def is_ready(selected):
    return all(
        selected[dataset].get("accepted", False) for dataset in ("municipal", "market")
    )


def to_table_rows(records, id_column):
    timestamps = {"scraped_at": datetime(2026, 1, 1), "as_of": date(2020, 1, 1)}
    return [
        record | timestamps | {id_column: row_id}
        for row_id, record in enumerate(records, 1)
    ]


def test_header_check(spark, data_dir, files):
    result = QUERIES["csv_header_check"](spark, data_dir)
    assert_same_rows(result, pick(files, result.columns))


def test_input_file_selection(spark, data_dir, choices):
    expected = [
        {"workspace_id": workspace_id, "ready": is_ready(selected)}
        | {
            f"{dataset}_{field}": selected[dataset].get(field)
            for dataset in ("municipal", "market")
            for field in ("file_id", "folder")
        }
        for workspace_id, selected in choices.items()
    ]
    assert_same_rows(QUERIES["csv_input_choice"](spark, data_dir), expected)


def test_market_rows(spark, data_dir, files, tmp_path):
    records = [
        record
        | {
            "file_id": file["file_id"],
            "workspace_id": file["workspace_id"],
            "record_no": i,
        }
        for file in files
        if file["dataset"] == "market" and file["accepted"]
        for i, record in enumerate(file["records"], 1)
    ]
    reference_dir = write_tables(
        tmp_path, market_metrics=to_table_rows(records, "row_id")
    )
    loaded = run_reference_sql(reference_dir, "market_load")
    result = QUERIES["csv_market_rows"](spark, data_dir)
    assert_same_rows(
        result, pick((records[r["row_id"] - 1] | r for r in loaded), result.columns)
    )


def test_workspaces_are_scored_independently(spark, data_dir, choices, tmp_path):
    expected = []
    for workspace_id, selected in choices.items():
        if is_ready(selected):
            workspace_dir = write_tables(
                tmp_path / str(workspace_id),
                market_metrics=to_table_rows(selected["market"]["records"], "row_id"),
                municipal_declarations=to_table_rows(
                    selected["municipal"]["records"], "declaration_id"
                ),
            )
            for row in run_reference_sql(workspace_dir, "score_run"):
                expected.append(
                    {"workspace_id": workspace_id, "record_no": row.pop("row_id")} | row
                )
    assert_same_rows(QUERIES["workspace_score_runs"](spark, data_dir), expected)
