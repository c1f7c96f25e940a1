"""Extract municipal and market records from landed pages, in batch or streaming DataFrames.

`city` is left null when the page doesn't specify one, so a page is parsed only once even if several
workspaces with different default cities list it. Use `with_default_city` to fill it in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from zonecast.extraction import cards, table_rows
from zonecast.extraction.pages import make_card_extractors, extract_page_items
from zonecast.extraction.portals import PORTALS, Portals
from zonecast.functions.formula import DEFAULT_CITY
from zonecast.sources.datasets import MARKET

DECLARATION_FIELDS = (
    "city",
    "zone",
    "lat",
    "lon",
    "declaration_type",
    "announced_date",
    "infra_impact_score",
)
RATE_FIELDS = ("city", "zone", *MARKET.numbers)
CARD_FIELDS = (
    "property_title",
    "property_status",
    "transaction_type",
    "area_sqft",
    "price_current",
    "declaration_type",
)

_LINEAGE_COLUMNS = ("source_kind", "url", "fetch_id", "fetched_at", "record_no")


def with_default_city(
    records: DataFrame, city: Column | str = DEFAULT_CITY
) -> DataFrame:
    """Fill null `city` values with the given default."""
    return records.withColumn("city", coalesce("city", lit(city)))


def declaration_records(pages: DataFrame) -> DataFrame:
    """Extract one record per public works table row on a municipal page."""
    rows = extract_page_items(pages, table_rows.DECLARATION_ROW_EXTRACTORS)
    records = rows.withColumns(table_rows.declaration_fields())
    return records.select(*_LINEAGE_COLUMNS, "table_no", "row_no", *DECLARATION_FIELDS)


def rate_records(pages: DataFrame) -> DataFrame:
    """Extract one record per rate table row on a generic listing page."""
    records = extract_page_items(pages, table_rows.RATE_ROW_EXTRACTORS).withColumns(
        table_rows.rate_fields()
    )
    return records.select(*_LINEAGE_COLUMNS, "table_no", "row_no", *RATE_FIELDS)


def card_records(pages: DataFrame, portals: Portals = PORTALS) -> DataFrame:
    """Extract one record per listing card on the given portals' pages."""
    listings = extract_page_items(
        pages,
        make_card_extractors(portals),
        lambda card: cards.is_listing(card, portals),
        {"listing_count": cards.listing_count(portals)},
    )
    return cards.with_market_fields(listings, portals).select(
        *_LINEAGE_COLUMNS, "card_no", *RATE_FIELDS, *CARD_FIELDS
    )


def market_kinds(portals: Portals = PORTALS) -> list[str]:
    """Return the source kinds that produce market records."""
    return [*table_rows.RATE_ROW_EXTRACTORS, *make_card_extractors(portals)]


def market_records(
    pages: DataFrame, portals: Portals = PORTALS, keep_barren: bool = False
) -> DataFrame:
    """Extract the records of both `rate_records` and `card_records` in a single scan."""
    is_table_row = col("source_kind") == "listing"
    items = extract_page_items(
        pages,
        table_rows.RATE_ROW_EXTRACTORS | make_card_extractors(portals),
        lambda card: cards.is_listing(card, portals),
        {"listing_count": cards.listing_count(portals)},
        keep_barren,
    )
    rate_exprs = table_rows.rate_fields()
    return cards.with_market_fields(items, portals).select(
        *_LINEAGE_COLUMNS,
        *(
            when(is_table_row, rate_exprs[f]).otherwise(col(f)).alias(f)
            for f in RATE_FIELDS
        ),
        *(when(~is_table_row, col(field)).alias(field) for field in CARD_FIELDS),
    )
