"""Parse table rows by header keywords, since column names differ between portals.

Each field maps to the first header containing one of its keywords. Substring matching can produce
false positives ('velocity' contains 'city'); use `header_layouts` to find them.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    map_from_arrays,
    split,
    transform,
    try_element_at,
    when,
)

from zonecast.extraction.markup import ROOT, Page
from zonecast.extraction.pages import make_chunked_extractor
from zonecast.functions.cells import loose_number
from zonecast.functions.text import contains_any, null_if_empty

# Header keywords for each field of a public works table.
MUNICIPAL_HEADER_KEYWORDS = {
    "city": ("city", "district"),
    "zone": ("zone", "sector", "ward"),
    "lat": ("lat",),
    "lon": ("lon", "lng"),
    "declaration_type": ("project", "work", "declaration", "type"),
    "announced_date": ("date", "announced", "published"),
    "infra_impact_score": ("impact", "priority", "score"),
}
# Header keywords for each field of a rate table.
RATE_HEADER_KEYWORDS = {
    "city": ("city", "district"),
    "zone": ("zone", "locality", "sector", "ward"),
    "listing_density": ("listing", "inventory"),
    "price_psf_current": ("current", "price", "psf"),
    "price_psf_12m_ago": ("12m", "last year", "previous"),
    "rental_yield": ("yield", "rental"),
    "rental_absorption": ("absorption", "occupancy"),
    "search_volume": ("search", "demand"),
}
# Defaults for declarations with missing coordinates or impact score.
TABLE_DEFAULT_COORDINATES = (28.61, 77.20)
_DEFAULT_IMPACT = 60.0
_ZONE_MENTION = re.compile(
    "|".join(MUNICIPAL_HEADER_KEYWORDS["zone"]), re.ASCII | re.IGNORECASE
)

HeaderKeywords = Mapping[str, Sequence[str]]


def _iter_tables(page: Page) -> Iterator[tuple[int, list[tuple[dict, int]]]]:
    """Yield each non-empty table with a (position, element) pair for each of its rows."""
    for table_no, table in enumerate(page.find(ROOT, {"table"}), 1):
        rows = enumerate(page.find(table, {"tr"}), 1)
        if numbered := [
            ({"table_no": table_no, "row_no": row_no}, row) for row_no, row in rows
        ]:
            yield table, numbered


def _iter_headers(page: Page, table: int) -> Iterator[str]:
    return map(str.lower, page.texts(table, {"th"}))


def _extract_full_rows(page: Page) -> Iterator[dict]:
    for table, rows in _iter_tables(page):
        headers = list(_iter_headers(page, table))
        for position, row in rows:
            yield position | {
                "headers": headers,
                "cells": list(page.texts(row, {"td"})),
            }


def _extract_table_headers(page: Page) -> Iterator[dict]:
    return (
        {"headers": list(_iter_headers(page, table))} for table, _ in _iter_tables(page)
    )


def _select_field_cells(
    page: Page, cells: list[int], keywords: HeaderKeywords, min_cells: int
) -> Iterator[tuple[dict, int, Iterator[str]]]:
    """Yield rows with at least `min_cells` cells, plus their mapped, first and last cell texts."""
    for table, rows in _iter_tables(page):
        column_by_field = {}
        for column, header in enumerate(_iter_headers(page, table)):
            for field in keywords.keys() - column_by_field.keys():
                if any(keyword in header for keyword in keywords[field]):
                    column_by_field[field] = column
        indices = [
            *(column_by_field.get(field, len(cells)) for field in keywords),
            0,
            -1,
        ]
        for position, row in rows:
            if len(row_cells := page.among(row, cells)) >= min_cells:
                texts = (
                    page.text(cells[row_cells[i]]) if i < len(row_cells) else ""
                    for i in indices
                )
                yield position, row, texts


def _extract_declaration_rows(page: Page) -> Iterator[dict]:
    """Yield rows that have at least two cells and mention a zone, sector or ward."""
    cells = list(page.find(ROOT, {"td"}))
    zone_mentions = page.mentioning(cells, _ZONE_MENTION)
    for position, row, texts in _select_field_cells(
        page, cells, MUNICIPAL_HEADER_KEYWORDS, min_cells=2
    ):
        if page.among(row, zone_mentions):
            yield position | {"cells": list(texts)}


def _extract_rate_rows(page: Page) -> Iterator[dict]:
    """Yield rows that have at least three cells and a non-empty zone cell or first cell."""
    cells = list(page.find(ROOT, {"td"}))
    zone_index = list(RATE_HEADER_KEYWORDS).index("zone")
    for position, _, texts in _select_field_cells(
        page, cells, RATE_HEADER_KEYWORDS, min_cells=3
    ):
        if (texts := list(texts))[zone_index] or texts[len(RATE_HEADER_KEYWORDS)]:
            yield position | {"cells": texts}


# Extractors for `extract_page_items`. Only the first returns full rows; the declaration and rate
# extractors return just the required cells.
FULL_ROW_EXTRACTORS = dict.fromkeys(
    ("municipal", "listing"), make_chunked_extractor(_extract_full_rows)
)
TABLE_HEADER_EXTRACTORS = dict.fromkeys(
    FULL_ROW_EXTRACTORS, make_chunked_extractor(_extract_table_headers)
)
DECLARATION_ROW_EXTRACTORS = {
    "municipal": make_chunked_extractor(_extract_declaration_rows)
}
RATE_ROW_EXTRACTORS = {"listing": make_chunked_extractor(_extract_rate_rows)}


def _find_header_position(headers: Column, keywords: Sequence[str]) -> Column:
    """Return the 1-based position of the first header containing a keyword, or 0 if none does."""
    matches = transform(headers, lambda header: contains_any(header, keywords))
    return array_position(matches, True).cast("int")


def _cells_by_field(keywords: HeaderKeywords) -> dict[str, Column]:
    return {
        field: null_if_empty(get("cells", index))
        for index, field in enumerate(keywords)
    }


def _first_cell() -> Column:
    return try_element_at("cells", lit(-2))


def declaration_fields() -> dict[str, Column]:
    """Build the declaration field expressions from `cells`. A missing city stays null."""
    field_cells = _cells_by_field(MUNICIPAL_HEADER_KEYWORDS)
    lat, lon = TABLE_DEFAULT_COORDINATES
    return {
        "city": field_cells["city"],
        "zone": coalesce(field_cells["zone"], _first_cell()),
        "lat": coalesce(loose_number(field_cells["lat"]), lit(lat)),
        "lon": coalesce(loose_number(field_cells["lon"]), lit(lon)),
        "declaration_type": coalesce(
            field_cells["declaration_type"], lit("Public Works")
        ),
        "announced_date": coalesce(
            field_cells["announced_date"], col("fetched_at").cast("date").cast("string")
        ),
        "infra_impact_score": coalesce(
            loose_number(field_cells["infra_impact_score"]),
            loose_number(try_element_at("cells", lit(-1))),
            lit(_DEFAULT_IMPACT),
        ),
    }


def rate_fields() -> dict[str, Column]:
    """Build the market field expressions from `cells`. A missing city stays null."""
    field_cells = _cells_by_field(RATE_HEADER_KEYWORDS)
    fields = {
        "city": field_cells.pop("city"),
        "zone": coalesce(field_cells.pop("zone"), _first_cell()),
    }
    last_year_price = loose_number(field_cells.pop("price_psf_12m_ago"))
    fields |= {
        name: coalesce(loose_number(cell), lit(0.0))
        for name, cell in field_cells.items()
    }
    return fields | {
        "price_psf_12m_ago": coalesce(last_year_price, fields["price_psf_current"])
    }


def header_layouts(tables: DataFrame) -> DataFrame:
    """Report the matched header per source kind, layout and field, with table and URL counts."""
    layouts = (
        tables.groupBy("source_kind", array_join("headers", "|").alias("layout"))
        .agg(count("*").alias("table_count"), count_distinct("url").alias("url_count"))
        .withColumn("pieces", split("layout", r"\|"))
    )

    def build_position_map(keywords: HeaderKeywords) -> Column:
        positions = (
            _find_header_position(col("pieces"), keywords[field]) for field in keywords
        )
        return map_from_arrays(lit(list(keywords)), array(*positions))

    fields = when(
        col("source_kind") == "municipal", build_position_map(MUNICIPAL_HEADER_KEYWORDS)
    )
    fields = explode(fields.otherwise(build_position_map(RATE_HEADER_KEYWORDS))).alias(
        "field", "position"
    )
    return layouts.select("*", fields).selectExpr(
        "source_kind",
        "layout",
        "field",
        "nullif(position, 0) AS header_no",
        "get(pieces, position - 1) AS header",
        "table_count",
        "url_count",
    )
