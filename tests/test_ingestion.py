"""Ingestion handles malformed HTML, long fetch logs, skewed sources and custom portals.

All pages and hosts are synthetic.
"""

import json

import pytest
from pyspark.sql.functions import aggregate, length, lit, size

from tests.by_hand import ExpectedExtraction
from tests.examples import config, fetch, build_rate_table_html
from tests.support import (
    assert_same_rows,
    largest_task_share,
    count_shuffled_rows,
    read_table_rows,
    write_tables,
)
from zonecast import cli
from zonecast.extraction import ingest
from zonecast.queries.catalog import QUERIES
from zonecast.sources.configs import list_sources
from zonecast.sources.tables import table_location


def test_ingests_long_table_without_end_tags(spark, tmp_path):
    rows = [[f"Ward {n}", "Road", "soon", "x", "y", "55"] for n in range(1000)]
    html = "<table>" + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
    input_dir = write_tables(
        tmp_path,
        portal_pages=[fetch(1, "municipal", html), fetch(2, "listing", html)],
        source_configs=[config(1, municipal=["municipal"], listing=["listing"])],
    )
    # An unclosed cell contains all the text that follows it.
    zones = [" ".join(map(" ".join, rows[start:])) for start in range(1000)]
    for name in ("municipal_table_records", "listing_table_records"):
        actual = QUERIES[name](spark, input_dir).select("row_no", "zone").collect()
        assert sorted(actual) == list(enumerate(zones, 1))
    counts = QUERIES["ingestion_run"](spark, input_dir).filter("sources > 0")
    assert [(row.sources_with_rows, row.row_count) for row in counts.collect()] == [
        (1, 1000)
    ] * 2


def test_extracts_full_rows_from_table_without_end_tags(spark, tmp_path):
    html = "<table>" + "<tr><td>aaaaaaa<td>bbbbbbb<td>ccccccc" * 200
    input_dir = write_tables(tmp_path, portal_pages=[fetch(1, "listing", html)])
    char_count = aggregate("cells", lit(0), lambda acc, cell: acc + length(cell))
    actual = QUERIES["html_table_rows"](spark, input_dir).select(
        "row_no", size("cells"), char_count
    )
    sizes = enumerate(range(600, 0, -3), 1)
    assert sorted(actual.collect()) == [
        (row_no, n, 4 * n * (n + 1) - n) for row_no, n in sizes
    ]


def test_superseded_fetches_are_dropped_before_shuffle(spark, tmp_path, as_if_large):
    urls = [f"page {n}" for n in range(50)]
    fetch_log = [
        fetch(n, "listing", "<p>", urls[n % 50]) | {"page_text": "a"}
        for n in range(2000)
    ]
    configs = [config(1, listing=urls, municipal_pdf=urls)]
    input_dir = write_tables(
        tmp_path, portal_pages=fetch_log, notice_pages=fetch_log, source_configs=configs
    )
    table_names = ("source_configs", "portal_pages", "notice_pages")
    configs, pages, notices = (
        spark.read.parquet(table_location(input_dir, name)) for name in table_names
    )
    sources = list_sources(configs)
    assert (
        50 <= count_shuffled_rows(ingest.get_latest_pages(sources, pages), "html") < 100
    )
    latest_notices = ingest.get_latest_notice_pages(sources, notices)
    assert 50 <= count_shuffled_rows(latest_notices, "page_text") < 100


@pytest.mark.parametrize("route", ["settings", "as_if_large"])
def test_hot_page_fan_out_is_spread_across_tasks(spark, tmp_path, request, route):
    request.getfixturevalue(route)
    # Too few workspaces list the large page for it to be a hot key by workspace count alone.
    urls = ["large"] * 60 + [f"small {n % 100}" for n in range(3000)]
    pages = [
        fetch(n, "listing", build_rate_table_html(500 if url == "large" else 1), url)
        for n, url in enumerate(set(urls))
    ]
    configs = [config(n, listing=[url]) for n, url in enumerate(urls)]
    input_dir = write_tables(tmp_path, portal_pages=pages, source_configs=configs)
    market = QUERIES["ingested_market"](spark, input_dir)
    assert market.count() == 33_000 and largest_task_share(market) < 0.3


def test_overridden_profile_matches_builtin_profile_with_hosts_replaced(
    spark, data_dir, tmp_path
):
    def replace_hosts(page: dict) -> dict:
        html = page["html"] and page["html"].replace(
            "portal-b.example", "other.example"
        )
        return page | {"html": html and html.replace("ads.example", "portal-b.example")}

    rewritten_dir = write_tables(
        tmp_path,
        portal_pages=map(replace_hosts, read_table_rows(data_dir, "portal_pages")),
        source_configs=read_table_rows(data_dir, "source_configs"),
    )
    actual = QUERIES["portal_profile_ingestion"](spark, data_dir)
    records = ExpectedExtraction(rewritten_dir).ingested(
        "listing", "portal_a", "portal_b"
    )
    expected = [
        {name: record.get(name) for name in actual.columns} for record in records
    ]
    for row in expected:
        if row["source_kind"] == "portal_b":
            row["declaration_type"] = row["declaration_type"].replace(
                "Portal B", "Partner"
            )
    assert_same_rows(actual, expected)


def test_cli_accepts_custom_portal_profile(spark, tmp_path):
    card = '<li><a href="https://homes.example/1">2 BHK Flat in Lake View.</a> ₹50 Lac</li>'
    input_dir = write_tables(
        tmp_path / "data",
        portal_pages=[
            fetch(1, "municipal", build_rate_table_html(1)),
            fetch(2, "homes", card),
        ],
        source_configs=[config(1, municipal=["municipal"], homes=["homes"])],
    )
    profile = {
        "homes": {"like": "portal_b", "label": "Homes", "link_marks": ["homes.example"]}
    }
    (profiles_path := tmp_path / "portals.json").write_text(json.dumps(profile))
    cli.main(
        [
            "ingest",
            "--data",
            input_dir,
            "--output",
            str(tmp_path),
            "--portals",
            str(profiles_path),
        ]
    )
    market = spark.read.parquet(str(tmp_path / "ingested" / "market"))
    actual = market.select(
        "source_kind", "zone", "price_current", "declaration_type"
    ).collect()
    assert actual == [("homes", "Lake View", 5e6, "Homes New Property")]
