"""Queries for each extraction step, from landed pages and notices to ingested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.extraction import (
    audits,
    cards,
    ingest,
    notices,
    pages,
    records,
    table_rows,
)
from zonecast.extraction.portals import (
    PORTAL_A,
    PORTAL_B,
    PORTALS,
    Portal,
    apply_portal_overrides,
)
from zonecast.extraction.records import CARD_FIELDS, DECLARATION_FIELDS, RATE_FIELDS
from zonecast.jobs.ingestion import run_ingestion
from zonecast.plans.staging import run_concurrently, stage
from zonecast.queries.data_folder import DataFolder
from zonecast.sources.configs import list_sources
from zonecast.sources.tables import read_rows

_ROW_KEYS = ("fetch_id", "table_no", "row_no")
_CARD_KEYS = ("fetch_id", "card_no")


def _read_portal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("portal_pages")


def _extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_page_items(
        _read_portal_pages(spark, data_dir), pages.make_card_extractors()
    )


def _finalize_records(found: DataFrame) -> DataFrame:
    return records.with_default_city(found).withColumnRenamed("url", "source_url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every valid fetch.

    Markup, scripts and comments are stripped and whitespace is collapsed, so text rules match
    against what a visitor sees. Failed fetches are skipped.
    """
    return pages.page_texts(_read_portal_pages(spark, data_dir)).select(
        "fetch_id", "url", "page_text"
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML table rows, with their headers, from municipal and listing pages.

    This is the input to both table extractors. A row in a nested table appears once per enclosing
    table.
    """
    rows_df = pages.extract_page_items(
        _read_portal_pages(spark, data_dir), table_rows.FULL_ROW_EXTRACTORS
    )
    return rows_df.select(*_ROW_KEYS, "headers", "cells")


def municipal_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract declarations from the tables on municipal pages.

    A row is kept if it mentions a zone, sector or ward. Fields are mapped by header keywords, and
    missing values are filled with defaults.
    """
    records_df = records.declaration_records(_read_portal_pages(spark, data_dir))
    return _finalize_records(records_df).select(
        *_ROW_KEYS, *DECLARATION_FIELDS, "source_url"
    )


def listing_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract market rows from the rate tables on listing pages.

    A row needs three cells and a zone to be kept. Metrics are mapped by header keywords. Missing
    metrics default to 0, except last year's price, which falls back to the current price.
    """
    records_df = records.rate_records(_read_portal_pages(spark, data_dir))
    return _finalize_records(records_df).select(*_ROW_KEYS, *RATE_FIELDS, "source_url")


def header_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header-to-field mapping of every table layout.

    Header keywords match as substrings, so 'population' can be mapped to latitude. This audit
    exposes such false matches and the number of tables and URLs they affect.
    """
    headers_df = pages.extract_page_items(
        _read_portal_pages(spark, data_dir), table_rows.TABLE_HEADER_EXTRACTORS
    )
    return table_rows.header_layouts(headers_df)


def portal_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deduplicated listing cards of each portal page.

    A card is the closest container enclosing a listing link. Locating cards by their links is
    robust to most portal redesigns.
    """
    cards_df = _extract_cards(spark, data_dir)
    return cards_df.select(
        *_CARD_KEYS, "source_kind", "card_text", "heading", "link_text"
    )


def page_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total listing count advertised on each portal page.

    Portals publish neither supply nor search volume, so this count is a proxy for both.
    """
    is_portal = col("source_kind").isin([portal.kind for portal in PORTALS])
    texts_df = pages.page_texts(_read_portal_pages(spark, data_dir).filter(is_portal))
    return texts_df.select(
        "fetch_id", "source_kind", cards.listing_count().alias("listing_count")
    )


def card_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's title, locality and zone.

    The zone is a join key to declarations. It is the locality, falling back to the title, or null.
    """
    return cards.with_title_and_zone(_extract_cards(spark, data_dir)).select(
        *_CARD_KEYS, "title", "locality", "zone"
    )


def card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's city, property status and transaction type.

    All three are derived from key phrases in the card text, with a default when none matches.
    """
    labelled_df = _finalize_records(cards.with_labels(_extract_cards(spark, data_dir)))
    return labelled_df.select(
        *_CARD_KEYS, "city", "property_status", "transaction_type"
    )


def card_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price, area and price per square foot, in rupees and square feet.

    Lac, Cr and square yards are converted. A missing area is imputed from the property type and
    flagged. A missing rate is computed as price divided by area.
    """
    amount_cols = ("price_current", "area_sqft", "area_estimated", "price_psf_current")
    return cards.with_price_and_area(_extract_cards(spark, data_dir)).select(
        *_CARD_KEYS, *amount_cols
    )


def _extract_portal_records(
    spark: SparkSession, data_dir: str, portal: Portal
) -> DataFrame:
    records_df = records.card_records(_read_portal_pages(spark, data_dir), [portal])
    return _finalize_records(records_df).select(
        *_CARD_KEYS, *RATE_FIELDS, *CARD_FIELDS, "source_url"
    )


def portal_a_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one market row per portal A listing card.

    Cards have no rent, absorption or past price, so these are imputed with per-portal heuristics.
    """
    return _extract_portal_records(spark, data_dir, PORTAL_A)


def portal_b_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one market row per portal B listing card.

    Uses the same extractor as `portal_a_records`, with portal B's key phrases and heuristics.
    """
    return _extract_portal_records(spark, data_dir, PORTAL_B)


def notice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cleaned text of each non-empty notice.

    Pages can arrive out of order or duplicated, and phrases can span page breaks, so each notice is
    reassembled before any rule is applied.
    """
    return notices.notice_texts(DataFolder(spark, data_dir).table("notice_pages"))


def notice_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each notice's declaration type and infrastructure impact.

    The highest-priority keyword sets the type, and the highest-weighted keyword sets the impact.
    """
    topics_df = notices.with_topic(notice_texts(spark, data_dir))
    return topics_df.select(
        *notices.NOTICE_KEYS, "declaration_type", "infra_impact_score"
    )


def notice_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each notice's zone from its text, falling back to its file name.

    `zone_from` records the source, because zones from file names match market zones far less often.
    """
    zones_df = notices.with_zone(notice_texts(spark, data_dir))
    return zones_df.select(*notices.NOTICE_KEYS, "zone", "zone_from")


def notice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one declaration per notice, with city, zone, coordinates, type, date and impact.

    This gives notices the same declaration schema as municipal table rows. Missing values are
    filled with defaults.
    """
    records_df = notices.with_declaration(notice_texts(spark, data_dir))
    return _finalize_records(records_df).select(
        "source_url", "fetched_at", *DECLARATION_FIELDS
    )


def ingested_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract declarations from the tables and notices in each configured source's latest fetch.

    This is the municipal table that `ingestion_run` writes. A source's records are emitted once per
    config entry, with that config's default city.
    """
    data = DataFolder(spark, data_dir)
    sources_df = stage(list_sources(data.table("source_configs")))
    latest_page_dfs = run_concurrently(
        spark,
        lambda: ingest.get_latest_pages(sources_df, data.table("portal_pages")),
        lambda: ingest.get_latest_notice_pages(sources_df, data.table("notice_pages")),
    )
    return ingest.build_municipal_table(sources_df, *latest_page_dfs)


def ingested_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract market rows from the rate tables and cards in each configured source's latest fetch.

    This is the market table that `ingestion_run` writes. Card columns are null for rate table rows.
    """
    data = DataFolder(spark, data_dir)
    sources_df = stage(list_sources(data.table("source_configs")))
    return ingest.build_market_table(
        sources_df, ingest.get_latest_pages(sources_df, data.table("portal_pages"))
    )


def portal_profile_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion with a custom portal profile and return the market table.

    Portal B's pages are parsed as a partner site whose listings link to 'ads.example'. All other
    rows are the same as in `ingested_market`.
    """
    portals = apply_portal_overrides(
        {"portal_b": {"link_marks": ["ads.example"], "label": "Partner"}}
    )
    locations = DataFolder(spark, data_dir).trial_locations()
    run_ingestion(spark, locations, portals)
    return read_rows(spark, locations.ingested_market)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report configured sources that ingestion would skip, and landed sources not in any config.

    Ingestion silently skips sources that fail or were never fetched, so use this report to find
    missing data and wasted fetches.
    """
    data = DataFolder(spark, data_dir)
    sources_df = list_sources(data.table("source_configs"))
    return audits.source_coverage(
        sources_df, data.table("portal_pages"), data.table("notice_pages")
    )


def extraction_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records produced by each page extractor per month.

    A portal layout change raises no error. It shows up as an increase in fetches without records
    and in records with default values.
    """
    return audits.extraction_yield(_read_portal_pages(spark, data_dir))


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's distinct version count and its share of fetches with no new content.

    Pages that rarely change can be fetched less often, and a page with no recent new version may
    have been abandoned.
    """
    return audits.page_changes(_read_portal_pages(spark, data_dir))


def workspace_ingestion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workspace's sources, ingested rows and any blockers to scoring it independently.

    `ingestion_run` combines all workspaces and succeeds if any of them yields data, which masks
    workspaces with no municipal rows or no market rows.
    """
    data = DataFolder(spark, data_dir)
    configs_df = data.table("source_configs")
    tables = ingest.extract_tables(
        configs_df, data.table("portal_pages"), data.table("notice_pages")
    )
    return audits.workspace_status(configs_df, tables)
