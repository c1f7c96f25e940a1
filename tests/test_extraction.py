"""Extraction and ingestion match a pure-Python reference implementation on the same pages."""

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress

import pyarrow as pa
import pytest

from tests.by_hand import ExpectedExtraction
from tests.support import assert_same_rows, read_table_rows
from zonecast.extraction.ingest import RECORD_KEYS
from zonecast.extraction.pages import _extract_text_batches, page_texts
from zonecast.extraction.table_rows import (
    MUNICIPAL_HEADER_KEYWORDS,
    RATE_HEADER_KEYWORDS,
)
from zonecast.queries.catalog import QUERIES

PORTAL_KINDS = ("portal_a", "portal_b")
MARKET_KINDS = ("listing", *PORTAL_KINDS)
MUNICIPAL_KINDS = ("municipal", "municipal_pdf")


@pytest.fixture(scope="session")
def landed(data_dir):
    return ExpectedExtraction(data_dir)


def header_layouts(landed):
    urls_by_layout = defaultdict(list)
    for row in landed.items("rows", "municipal", "listing"):
        if row["row_no"] == 1:
            urls_by_layout[row["source_kind"], "|".join(row["headers"])].append(
                row["url"]
            )
    for (kind, layout), urls in urls_by_layout.items():
        for field, keywords in (
            MUNICIPAL_HEADER_KEYWORDS if kind == "municipal" else RATE_HEADER_KEYWORDS
        ).items():
            headers = enumerate(layout.split("|"), 1)
            header_no, header = next(
                (h for h in headers if re.search("|".join(keywords), h[1])),
                (None, None),
            )
            yield {
                "source_kind": kind,
                "layout": layout,
                "field": field,
                "header_no": header_no,
                "header": header,
                "table_count": len(urls),
                "url_count": len(set(urls)),
            }


def coverage(landed):
    workspaces_by_source = defaultdict(set)
    for source in landed.sources:
        workspaces_by_source[source["source_kind"], source["url"]].add(
            source["workspace_id"]
        )
    for kind, url in workspaces_by_source.keys() | landed.landings.keys():
        fetches, workspace_count = landed.landings.get((kind, url), []), len(
            workspaces_by_source[kind, url]
        )
        health = "ok" if fetches and fetches[-1]["usable"] else "failing"
        yield {
            "source_kind": kind,
            "url": url,
            "workspaces": workspace_count,
            "landings": len(fetches),
            "last_good_at": max(
                (x["fetched_at"] for x in fetches if x["usable"]), default=None
            ),
            "state": (
                "unlisted"
                if not workspace_count
                else health if fetches else "never_fetched"
            ),
        }


def monthly_yield(landed):
    monthly_fetches = defaultdict(list)
    for fetch in landed.fetches:
        monthly_fetches[
            fetch["source_kind"], fetch["fetched_at"].date().replace(day=1)
        ].append(fetch)
    for (kind, month), fetches in monthly_fetches.items():
        records = [record for fetch in fetches for record in fetch["records"]]
        yield {
            "source_kind": kind,
            "month_start": month,
            "fetches": len(fetches),
            "usable_fetches": sum(fetch["usable"] for fetch in fetches),
            "barren_fetches": sum(
                fetch["usable"] and not fetch["records"] for fetch in fetches
            ),
            "records": len(records),
            "fallback_records": sum(
                (r.get("lat"), r.get("lon")) == (28.61, 77.2)
                or r.get("price_psf_current") == 0
                for r in records
            ),
        }


def ingestion_counts(landed):
    for kind in (*MUNICIPAL_KINDS, *MARKET_KINDS):
        rows = landed.ingested(kind)
        yield {
            "dataset": "market" if kind in MARKET_KINDS else "municipal",
            "source_kind": kind,
            "sources": sum(source["source_kind"] == kind for source in landed.sources),
            "sources_with_rows": len(
                {(row["workspace_id"], row["list_no"]) for row in rows}
            ),
            "row_count": len(rows),
        }


def workspace_states(landed):
    source_counts = Counter(source["workspace_id"] for source in landed.sources)
    municipal_counts = Counter(
        row["workspace_id"] for row in landed.ingested(*MUNICIPAL_KINDS)
    )
    market_counts = Counter(
        row["workspace_id"] for row in landed.ingested(*MARKET_KINDS)
    )
    for config in read_table_rows(landed.data_dir, "source_configs"):
        workspace_id = config["workspace_id"]
        state = "invalid_config"
        with suppress(TypeError, ValueError):
            if isinstance(json.loads(config["config_json"]), dict):
                market_state = "ok" if market_counts[workspace_id] else "no_market"
                state = (
                    market_state if municipal_counts[workspace_id] else "no_municipal"
                )
        yield {
            "workspace_id": workspace_id,
            "sources": source_counts[workspace_id],
            "municipal_rows": municipal_counts[workspace_id],
            "market_rows": market_counts[workspace_id],
            "state": state,
        }


def get_latest_records(landed, kinds, usable_only):
    for (kind, _), fetches in landed.landings.items():
        eligible = [fetch for fetch in fetches if fetch["usable"] or not usable_only]
        if kind in kinds and eligible:
            yield from eligible[-1]["records"]


EXPECTED = {
    "page_texts": lambda landed: [fetch for fetch in landed.fetches if fetch["usable"]],
    "page_listing_counts": lambda landed: [
        fetch
        for fetch in landed.fetches
        if fetch["usable"] and fetch["source_kind"] in PORTAL_KINDS
    ],
    "html_table_rows": lambda landed: landed.items("rows", "municipal", "listing"),
    "municipal_table_records": lambda landed: landed.items("records", "municipal"),
    "listing_table_records": lambda landed: landed.items("records", "listing"),
    "header_layout_audit": header_layouts,
    "portal_cards": lambda landed: landed.items("cards", *PORTAL_KINDS),
    "card_names": lambda landed: landed.items("cards", *PORTAL_KINDS),
    "card_labels": lambda landed: landed.items("cards", *PORTAL_KINDS),
    "card_amounts": lambda landed: landed.items("cards", *PORTAL_KINDS),
    "portal_a_records": lambda landed: landed.items("records", "portal_a"),
    "portal_b_records": lambda landed: landed.items("records", "portal_b"),
    "notice_zones": lambda landed: landed.notices,
    "notice_records": lambda landed: landed.notices,
    "ingested_municipal": lambda landed: landed.ingested(*MUNICIPAL_KINDS),
    "ingested_market": lambda landed: landed.ingested(*MARKET_KINDS),
    "ingestion_run": ingestion_counts,
    "source_coverage": coverage,
    "extraction_yield": monthly_yield,
    "workspace_ingestion_status": workspace_states,
    "market_records_merge": lambda landed: get_latest_records(
        landed, MARKET_KINDS, usable_only=True
    ),
    "stream_page_ingestion": lambda landed: landed.items("records", *MARKET_KINDS),
    "stream_notice_records": lambda landed: get_latest_records(
        landed, ["municipal_pdf"], False
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_reference(query_result, data_dir, landed, name):
    result = query_result(data_dir)
    expected = [
        {c: row.get(c) for c in result.column_names} for row in EXPECTED[name](landed)
    ]
    for row in expected:
        if row.get("city", "") is None:
            row["city"] = "default"
    assert_same_rows(result.to_pylist(), expected)


@pytest.mark.parametrize(
    "name",
    ["page_listing_counts", "header_layout_audit", "card_names", "portal_a_records"],
)
def test_pages_are_scanned_once(spark, awkward_dir, capsys, name):
    QUERIES[name](spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1


def test_text_extraction_yields_small_arrow_batches():
    texts = [f"{i}{' word' * 2000}" for i in range(500)]
    pages = pa.array(f"<p>{text}</p>" for text in texts)
    batches = list(_extract_text_batches(iter([pages])))
    assert max(batch.nbytes for batch in batches) < pages.nbytes / 10
    assert pa.concat_arrays(batches).to_pylist() == texts


def test_long_and_empty_texts_preserve_content_and_row_alignment(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    sizes = [0, 3, 1 << 20, 0, 200_000, 200_000, 1, 1 << 20, 0]
    texts = [(fetch_id, str(fetch_id) * size) for fetch_id, size in enumerate(sizes)]
    pages = spark.createDataFrame(
        [(fetch_id, 200, f"<p>{text}</p>") for fetch_id, text in texts],
        "fetch_id bigint, http_status int, html string",
    )
    actual = page_texts(pages.coalesce(1)).select("fetch_id", "page_text")
    assert sorted(actual.collect()) == texts
