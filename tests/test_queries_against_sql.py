"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from zonecast.queries import sql
from zonecast.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in sql.names() if name in QUERIES]


def test_respelled_zone_scores_match_scores_from_corrected_tables(
    spark, data_dir, tmp_path
):
    matches = run_reference_sql(data_dir, "zone_spelling_matches")
    zone_corrections = {
        (match["city"], match["zone"]): match["matched_zone"] for match in matches
    }
    corrected_dir = write_tables(
        tmp_path,
        market_metrics=(
            row
            | {"zone": zone_corrections.get((row["city"], row["zone"]), row["zone"])}
            for row in read_table_rows(data_dir, "market_metrics")
        ),
        municipal_declarations=read_table_rows(data_dir, "municipal_declarations"),
        weight_files=read_table_rows(data_dir, "weight_files"),
    )
    actual_df = QUERIES["respelled_zone_scores"](spark, data_dir)
    assert_same_rows(actual_df, run_reference_sql(corrected_dir, "zone_scores"))
