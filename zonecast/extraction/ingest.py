"""Build the municipal and market tables from the latest fetch of each configured source.

Each page is parsed once, and its records are joined to every config entry that references it. If
the latest fetch is unusable, the source yields no records: there is no fallback to an older fetch.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from zonecast.extraction import notices, records
from zonecast.extraction.pages import get_latest_fetches
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.plans.lookup import Lookup
from zonecast.plans.staging import run_concurrently, stage
from zonecast.sources.configs import NOTICE_KIND, SOURCE_KEYS, list_sources

# Key columns of a config entry and of an ingested row, respectively.
_SOURCE_ENTRY_KEYS = ("workspace_id", "source_kind", "list_no")
RECORD_KEYS = (*_SOURCE_ENTRY_KEYS, "record_no")


def get_latest_pages(sources: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each configured page."""
    configured = sources.select(*SOURCE_KEYS).distinct()
    latest = get_latest_fetches(pages).join(configured, list(SOURCE_KEYS), "left_semi")
    return Lookup(latest.select("fetch_id"), ["fetch_id"]).pick(pages)


def get_latest_notice_pages(sources: DataFrame, notice_pages: DataFrame) -> DataFrame:
    """Return the pages of the latest version of each configured notice."""
    configured = (
        sources.filter(col("source_kind") == NOTICE_KIND).select("url").distinct()
    )
    latest = notice_pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    version_lookup = Lookup(
        latest.join(configured, "url", "left_semi"), notices.NOTICE_KEYS
    )
    return version_lookup.pick(notice_pages)


def _join_records_to_sources(
    sources: DataFrame, extracted: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    record_lookup = Lookup(
        extracted.select(*SOURCE_KEYS, "record_no", *fields), SOURCE_KEYS
    )
    joined = record_lookup.fan_out(sources, _SOURCE_ENTRY_KEYS)
    return records.with_default_city(joined, col("default_city")).select(
        *RECORD_KEYS, *fields, col("url").alias("source_url")
    )


def build_municipal_table(
    sources: DataFrame, pages: DataFrame, notice_pages: DataFrame
) -> DataFrame:
    """Build each source's declarations from `get_latest_pages` and `get_latest_notice_pages`."""
    notice_records = notices.with_declaration(
        notices.notice_texts(notice_pages)
    ).withColumns({"source_kind": lit(NOTICE_KIND), "record_no": lit(1)})
    columns = (*SOURCE_KEYS, "record_no", *records.DECLARATION_FIELDS)
    extracted = (
        records.declaration_records(pages)
        .select(*columns)
        .union(notice_records.select(*columns))
    )
    return _join_records_to_sources(sources, extracted, records.DECLARATION_FIELDS)


def build_market_table(
    sources: DataFrame, pages: DataFrame, portals: Portals = PORTALS
) -> DataFrame:
    """Build each source's market rows from the output of `get_latest_pages`."""
    fields = (*records.RATE_FIELDS, *records.CARD_FIELDS)
    return _join_records_to_sources(
        sources, records.market_records(pages, portals), fields
    )


class ExtractedTables(NamedTuple):
    """The configured sources and the municipal and market tables extracted from them."""

    sources: DataFrame
    municipal: DataFrame
    market: DataFrame


def extract_tables(
    configs: DataFrame,
    pages: DataFrame,
    notice_pages: DataFrame,
    portals: Portals = PORTALS,
) -> ExtractedTables:
    """Run all extractors over the full fetch log and all notice pages."""
    spark = configs.sparkSession
    sources = stage(list_sources(configs, portals))
    latest_pages, latest_notices = run_concurrently(
        spark,
        lambda: get_latest_pages(sources, pages),
        lambda: get_latest_notice_pages(sources, notice_pages),
    )
    municipal, market = run_concurrently(
        spark,
        lambda: build_municipal_table(sources, latest_pages, latest_notices),
        lambda: build_market_table(sources, latest_pages, portals),
    )
    return ExtractedTables(sources, municipal, market)
