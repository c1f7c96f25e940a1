"""Extract *items* (table rows or listing cards) from landed pages.

Each page is parsed once, in the task that reads it. An unclosed cell contains all the text after
it, so a small page can produce very large items. Items are therefore emitted in bounded batches.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from zonecast.extraction.markup import ROOT, Page, extract_visible_text
from zonecast.extraction.portals import PORTALS, Portal
from zonecast.sources.configs import SOURCE_KEYS

FETCH_ORDER = ("fetched_at", "fetch_id")

_MAX_BATCH_CHARS = 4 << 20
_MAX_TEXT_BATCH_CHARS = 256 << 10
_CARD_TAGS = ("article", "li", "div", "section")
_ITEM_TYPE = pa.struct(
    {
        "table_no": pa.int32(),
        "row_no": pa.int32(),
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "card_no": pa.int32(),
        "card_text": pa.string(),
        "heading": pa.string(),
        "link_text": pa.string(),
    }
)
# A chunk of a page's items. `before` is the offset of its first item within the page.
_CHUNK_TYPE = pa.struct(
    {"page_text": pa.string(), "before": pa.int32(), "items": pa.list_(_ITEM_TYPE)}
)

# Yields at least one chunk per page, each paired with its approximate size in characters.
PageExtractor = Callable[[Page], Iterable[tuple[dict, int]]]


def make_chunked_extractor(
    extract_rows: Callable[[Page], Iterable[dict]],
) -> PageExtractor:
    """Build a page extractor that splits the table rows from `extract_rows` into chunks."""

    def extract_chunks(page: Page) -> Iterator[tuple[dict, int]]:
        offset, items, chars = 0, [], 0
        for row in extract_rows(page):
            if chars >= _MAX_BATCH_CHARS:
                yield {"before": offset, "items": items}, chars
                offset, items, chars = offset + len(items), [], 0
            items.append(row)
            texts = [*row.get("headers", ()), *row.get("cells", ())]
            chars += sum(map(len, texts), len(texts))
        yield {"before": offset, "items": items}, chars

    return extract_chunks


def _find_card_container(page: Page, link: int) -> int:
    """Return the link's nearest container ancestor, falling back to its parent."""
    card = page.parents[link]
    while card != ROOT and page.names[card] not in _CARD_TAGS:
        card = page.parents[card]
    return page.parents[link] if card == ROOT else card


def _extract_cards(page: Page, portal: Portal) -> Iterator[dict]:
    def is_listing_link(href: str) -> bool:
        return href.startswith(portal.link_prefixes) or any(
            m in href for m in portal.link_marks
        )

    links = (
        a for a in page.find(ROOT, {"a"}) if is_listing_link(page.attribute(a, "href"))
    )
    seen_keys = set()
    for card in dict.fromkeys(_find_card_container(page, link) for link in links):
        text = page.text(card)
        dedup_key = text[: portal.identity_length]
        if text and dedup_key not in seen_keys:
            seen_keys.add(dedup_key)
            titles = (
                t for t in page.texts(card, {"a"}) if len(t) > portal.button_length
            )
            yield {
                "card_no": len(seen_keys),
                "card_text": text,
                "heading": next(
                    filter(None, page.texts(card, portal.heading_tags)), None
                ),
                "link_text": next(titles, None),
            }


def _extract_card_chunks(portal: Portal, page: Page) -> Iterator[tuple[dict, int]]:
    text = page.text(ROOT)
    cards = list(_extract_cards(page, portal))
    chars = len(text) + sum(len(card["card_text"]) for card in cards)
    yield {"page_text": text, "before": 0, "items": cards}, chars


def make_card_extractors(
    portals: Sequence[Portal] = PORTALS,
) -> dict[str, PageExtractor]:
    """Map each portal kind to an extractor that yields a page's text and cards as one chunk."""
    return {portal.kind: partial(_extract_card_chunks, portal) for portal in portals}


def _scan_pages(
    cutters: Mapping[str, PageExtractor], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(
        batch: pa.RecordBatch, buffer: list[tuple[int, dict]]
    ) -> pa.RecordBatch:
        row_indices, chunks = map(list, zip(*buffer))
        fetches = batch.drop_columns("html").take(row_indices)
        return fetches.append_column("portion", pa.array(chunks, _CHUNK_TYPE))

    for batch in batches:
        buffer, chars = [], 0
        for row_index, (kind, html) in enumerate(
            zip(batch["source_kind"].to_pylist(), batch["html"])
        ):
            for chunk, size in cutters[kind](Page(html.as_py())):
                buffer.append((row_index, chunk))
                if (chars := chars + size) >= _MAX_BATCH_CHARS:
                    yield build_output_batch(batch, buffer)
                    buffer, chars = [], 0
        if buffer:
            yield build_output_batch(batch, buffer)


def _extract_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Extract each page's visible text, yielding small batches to limit worker memory."""
    for pages in batches:
        texts, chars = [], 0
        for page in pages:
            texts.append(extract_visible_text(page.as_py()))
            if (chars := chars + len(texts[-1])) >= _MAX_TEXT_BATCH_CHARS:
                yield pa.array(texts, pa.string())
                texts, chars = [], 0
        if texts:
            yield pa.array(texts, pa.string())


def is_usable() -> Column:
    """Check that a fetch has HTML and a non-error status, since error pages also have a body."""
    return expr("http_status IS NOT NULL AND http_status < 400 AND html IS NOT NULL")


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return each source's latest `fetched_at` and `fetch_id` without shuffling page content."""
    latest = pages.groupBy(*SOURCE_KEYS).agg(
        F.max(struct(*FETCH_ORDER)).alias("newest")
    )
    return latest.select(*SOURCE_KEYS, "newest.*")


def page_texts(pages: DataFrame) -> DataFrame:
    """Return the usable fetches with `html` replaced by its cleaned visible text, `page_text`."""
    text_udf = arrow_udf(_extract_text_batches, "string")
    return (
        pages.where(is_usable()).withColumn("page_text", text_udf("html")).drop("html")
    )


def extract_page_items(
    pages: DataFrame,
    cutters: Mapping[str, PageExtractor],
    card_filter: Callable[[Column], Column] | None = None,
    page_columns: Mapping[str, Column] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode usable fetches into one row per item, keeping all fetch columns except `html`.

    `cutters` maps source kinds to extractors; other kinds are skipped. `card_filter` selects which
    cards to keep, and `record_no` numbers the remaining items from 1 within each fetch.
    `page_columns` adds page-level columns that may reference a portal's `page_text`, which is not
    repeated for each item. With `keep_empty`, a fetch with no items yields one row with a null
    `record_no`.
    """
    page_columns = page_columns or {}
    fetches = pages.drop("html")
    schema = fetches.withColumn(
        "portion", lit(None).cast(from_arrow_type(_CHUNK_TYPE))
    ).schema
    items = col("items")
    if card_filter:
        items = F.filter(
            items, lambda item: item["card_no"].isNull() | card_filter(item)
        )
    explode = posexplode_outer if keep_empty else posexplode
    return (
        pages.where(col("source_kind").isin(*cutters) & is_usable())
        .mapInArrow(partial(_scan_pages, cutters), schema)
        .select(*fetches.columns, "portion.*")
        .withColumns(dict(page_columns))
        .select("*", explode(items).alias("index", "item"))
        .selectExpr(
            *fetches.columns, *page_columns, "before + index + 1 AS record_no", "item.*"
        )
    )
