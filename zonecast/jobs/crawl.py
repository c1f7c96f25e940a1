"""Fetch configured sources into the landing tables, for deployments without their own crawler.

These jobs append to the landing tables, so those tables must be directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from zonecast.extraction.notices import NOTICE_KEYS
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.jobs.locations import Locations
from zonecast.plans.lookup import Lookup
from zonecast.plans.ordered import with_global_row_number
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources import files
from zonecast.sources.configs import (
    NOTICE_KIND,
    SOURCE_KEYS,
    list_sources,
    read_configs,
)
from zonecast.sources.pdf_files import PdfOpener, decode_pages, open_with_pypdf
from zonecast.sources.tables import append_landed, read_landed_or_empty
from zonecast.sources.web import Fetcher


def _require_folders(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if files.is_file(spark, path):
            raise NotADirectoryError(f"Rows can't be added to the single file {path}")


def run_fetch(
    spark: SparkSession,
    locations: Locations,
    fetcher: Fetcher | None = None,
    portals: Portals = PORTALS,
) -> DataFrame:
    """Fetch the configured URLs, deduplicated across workspaces, and store every response.

    Web pages go to the fetch log and PDF files to `notice_files`, including failures. Returns each
    source's `fetched_at`, `http_status`, `attempts`, `error` and `content_bytes`.
    """
    _require_folders(spark, locations.portal_pages, locations.notice_files)
    configured_sources = list_sources(
        read_configs(spark, locations.source_configs), portals
    )
    sources = stage(configured_sources.select(*SOURCE_KEYS).distinct())
    fetch_log = read_landed_or_empty(spark, locations.portal_pages, "portal_pages")
    responses, requests, max_fetch_id = run_concurrently(
        spark,
        lambda: stage((fetcher or Fetcher()).fetch_all(sources)),
        lambda: with_global_row_number(sources, SOURCE_KEYS),
        lambda: fetch_log.agg(F.max("fetch_id")).first()[0] or 0,
    )
    fetches = responses.join(requests, "url").withColumns(
        {
            "fetch_id": col("place") + max_fetch_id,
            "html": make_valid_utf8(col("content").cast("string")),
            "content_bytes": octet_length("content"),
        }
    )
    is_notice = col("source_kind") == NOTICE_KIND
    run_concurrently(
        spark,
        lambda: append_landed(
            fetches.filter(~is_notice), locations.portal_pages, "portal_pages"
        ),
        lambda: append_landed(
            fetches.filter(is_notice), locations.notice_files, "notice_files"
        ),
    )
    status_columns = ("fetched_at", "http_status", "attempts", "error", "content_bytes")
    return fetches.select(*SOURCE_KEYS, *status_columns)


def run_pdf_decoding(
    spark: SparkSession, locations: Locations, opener: PdfOpener = open_with_pypdf
) -> DataFrame:
    """Decode unprocessed PDF files, append their pages to `notice_pages` and return those pages."""
    _require_folders(spark, locations.notice_pages)
    fetched = read_landed_or_empty(spark, locations.notice_files, "notice_files")
    fetched = fetched.filter("http_status < 400")
    decoded = read_landed_or_empty(spark, locations.notice_pages, "notice_pages")
    pending_keys = fetched.select(*NOTICE_KEYS).subtract(
        decoded.select(*NOTICE_KEYS).distinct()
    )
    pages = stage(decode_pages(Lookup(pending_keys, NOTICE_KEYS).pick(fetched), opener))
    append_landed(pages, locations.notice_pages, "notice_pages")
    return pages
