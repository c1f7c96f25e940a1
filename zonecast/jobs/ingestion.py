"""The ingestion job: from source configs and landed pages to the municipal and market tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit

from zonecast.extraction import ingest
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.jobs.locations import Locations
from zonecast.jobs.reporting import report_skipped
from zonecast.plans.staging import run_concurrently
from zonecast.sources import files
from zonecast.sources.configs import (
    find_invalid_configs,
    read_configs,
    get_source_kinds,
)
from zonecast.sources.tables import read_landed_or_empty, read_rows, write_rows

_KEY_TYPES = {"workspace_id": "bigint", "list_no": "int", "record_no": "int"}


class EmptyDatasetError(RuntimeError):
    """Raised when the configured sources produce no records for a dataset."""


class UnfinishedWriteError(RuntimeError):
    """Raised when a write to an ingested table is in progress or was interrupted."""


def _unfinished_marker_path(location: str) -> str:
    return f"{location.rstrip('/')}.unfinished"


def read_ingested(spark: SparkSession, location: str) -> DataFrame | None:
    """Read an ingested table without validating its rows, or return None if it doesn't exist.

    Raises `UnfinishedWriteError` until both tables from the ingestion run are complete, so scoring
    never uses a partial table or mixes tables from different runs.
    """
    exists = files.exists(spark, location)
    is_complete = files.is_file(spark, location) or files.exists(
        spark, f"{location}/_SUCCESS"
    )
    if files.exists(spark, _unfinished_marker_path(location)) or (
        exists and not is_complete
    ):
        raise UnfinishedWriteError(
            f"The table at {location} is unfinished; ingest again"
        )
    if not exists:
        return None
    df = read_rows(spark, location)
    key_columns = _KEY_TYPES.keys() & df.columns
    return df.withColumns(
        {name: col(name).try_cast(_KEY_TYPES[name]) for name in key_columns}
    )


def run_ingestion(
    spark: SparkSession, locations: Locations, portals: Portals = PORTALS
) -> DataFrame:
    """Overwrite both ingested tables and return source and row counts per source kind.

    Fails without writing if either dataset is empty, so that a portal outage can't overwrite the
    last good tables.
    """
    configs = read_configs(spark, locations.source_configs)
    sources, municipal, market = ingest.extract_tables(
        configs,
        read_landed_or_empty(spark, locations.portal_pages, "portal_pages"),
        read_landed_or_empty(spark, locations.notice_pages, "notice_pages"),
        portals,
    )

    empty_checks = zip(
        ("municipal", "market"),
        run_concurrently(spark, municipal.isEmpty, market.isEmpty),
    )
    if empty_datasets := [name for name, is_empty in empty_checks if is_empty]:
        raise EmptyDatasetError(
            f"The sources in {locations.source_configs} gave no {' and no '.join(empty_datasets)} records "
            f"({find_invalid_configs(configs).count()} configs are not JSON objects)"
        )

    with (
        files.marked_until_done(
            spark, _unfinished_marker_path(locations.ingested_municipal)
        ),
        files.marked_until_done(
            spark, _unfinished_marker_path(locations.ingested_market)
        ),
    ):
        run_concurrently(
            spark,
            lambda: write_rows(municipal, locations.ingested_municipal),
            lambda: write_rows(market, locations.ingested_market),
            lambda: report_skipped(
                find_invalid_configs(configs), locations, "invalid_configs"
            ),
        )
    ingested_tables = run_concurrently(
        spark,
        lambda: read_ingested(spark, locations.ingested_municipal),
        lambda: read_ingested(spark, locations.ingested_market),
    )
    return _row_counts(ingest.ExtractedTables(sources, *ingested_tables), portals)


def _row_counts(tables: ingest.ExtractedTables, portals: Portals) -> DataFrame:
    sources, municipal, market = tables
    dataset_by_kind = create_map(
        *(lit(x) for pair in get_source_kinds(portals).items() for x in pair)
    )
    one_row = sources.sparkSession.range(0, 1, 1, 1)
    kinds = one_row.select(explode(dataset_by_kind).alias("source_kind", "dataset"))
    source_counts = sources.groupBy("source_kind").agg(count("*").alias("sources"))
    record_counts = (
        municipal.select(*ingest.RECORD_KEYS)
        .union(market.select(*ingest.RECORD_KEYS))
        .groupBy("source_kind")
        .agg(
            count_if(col("record_no") == 1).alias("sources_with_rows"),
            count("*").alias("row_count"),
        )
    )
    return (
        kinds.join(source_counts, "source_kind", "left")
        .join(record_counts, "source_kind", "left")
        .select("dataset", "source_kind", "sources", "sources_with_rows", "row_count")
        .fillna(0)
    )
