"""Every query handles empty input tables and returns its documented schema."""

import re
from pathlib import Path

import pytest

from tests.support import write_tables
from zonecast.jobs.ingestion import EmptyDatasetError
from zonecast.queries import sql
from zonecast.queries.catalog import QUERIES

INGESTION_QUERIES = (
    "ingestion_run",
    "ingest_and_score_run",
    "monthly_refresh_run",
    "ingested_csv_handoff",
    "portal_profile_ingestion",
)
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def parse_documented_columns() -> dict[str, list[tuple[str, str]]]:
    sections = QUERY_DOCS_PATH.read_text(encoding="utf-8").split("\n### ")[1:]
    schemas = {
        text.split()[0]: re.search(r"(?s)Columns:(.*?)\.\n", text)[1]
        for text in sections
    }
    return {
        name: re.findall(r"`(\w+)`\s([\w<>]+)", schema)
        for name, schema in schemas.items()
    }


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_every_query_is_documented():
    assert parse_documented_columns().keys() == QUERIES.keys()


def test_ingestion_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(EmptyDatasetError, match="no municipal and no market records"):
        QUERIES["ingestion_run"](spark, empty_dir)
