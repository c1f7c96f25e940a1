"""Test fetching and PDF decoding with fake responses and files. No test accesses the network."""

import io
import json
import sys
import urllib.request
from dataclasses import replace
from email import message_from_string
from functools import partial
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from zonecast.jobs.crawl import run_fetch, run_pdf_decoding
from zonecast.jobs.locations import Locations
from zonecast.jobs.scoring import run_scoring
from zonecast.sources.pdf_files import open_with_pypdf
from zonecast.sources.web import Fetcher, Response, http_get


@pytest.mark.parametrize(
    ("answers", "status", "pauses"),
    [
        ([200], 200, []),
        ([404], 404, []),
        ([503, TimeoutError(), 200], 200, [0.8, 1.6]),
        ([429, 500, 502, 504], 504, [0.8, 1.6, 3.2]),
        ([ConnectionError()] * 4, None, [0.8, 1.6, 3.2]),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, status, pauses):
    delays, responses = [], iter(answers)
    monkeypatch.setattr(
        "zonecast.sources.web.time", SimpleNamespace(sleep=delays.append)
    )

    def fake_transport(url, timeout):
        assert timeout == 30
        if isinstance(response := next(responses), Exception):
            raise response
        return Response(response, b"")

    record = Fetcher(fake_transport).fetch("https://site.example/")
    assert (record.get("http_status"), record["attempts"], delays) == (
        status,
        len(answers),
        pauses,
    )
    assert ("error" in record) == (status is None)


def test_local_files_are_not_fetched():
    record = Fetcher().fetch(f"file://{__file__}")
    assert "not a web address" in record["error"] and record["attempts"] == 1


def test_error_response_body_is_transcoded_to_utf8(monkeypatch):
    def raise_forbidden(request, timeout):
        assert request.full_url == "https://site.example/caf%C3%A9?a=%20"
        headers = message_from_string("Content-Type: text/html; charset=ISO-8859-1")
        raise HTTPError(
            request.full_url, 403, "", headers, io.BytesIO("fermé".encode("latin-1"))
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_forbidden)
    record = Fetcher(http_get).fetch("https://site.example/café?a=%20")
    assert (record["http_status"], record["content"]) == (403, "fermé".encode())


def test_missing_pypdf_raises_descriptive_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ImportError, match="needs pypdf"):
        open_with_pypdf(b"")


def test_end_to_end_from_config_to_scores(spark, tmp_path):
    content_by_url = {
        "rates": "<table><tr><td>Ward 7</td><td>₹1</td><td>2</td></table>".encode()
        + b"\xff",
        "notice": b"%PDF|Metro works in ward|\xff|no. 7",
        "damaged": b"no file at all",
    }

    def fake_transport(url, timeout):
        return (
            Response(200, content_by_url[url])
            if url in content_by_url
            else Response(404, b"gone")
        )

    def fake_pdf_opener(content):
        header, *pages = content.split(b"|")
        if header != b"%PDF":
            raise ValueError(header)
        return [partial(page.decode, "utf-8") for page in pages]

    config_path = tmp_path / "config.json"
    source_urls = {
        "listing_urls": ["rates", "rates", "x"],
        "municipal_pdf_urls": ["notice", "damaged", "x"],
    }
    config_path.write_text(json.dumps(source_urls | {"default_city": "Pune"}))
    locations = replace(
        Locations.under(str(tmp_path), str(tmp_path)), source_configs=str(config_path)
    )

    for _ in range(2):
        responses_df = run_fetch(spark, locations, Fetcher(fake_transport, tasks=2))
        assert sorted(row.http_status for row in responses_df.collect()) == [
            200,
            200,
            200,
            404,
            404,
        ]
        pages_df = run_pdf_decoding(spark, locations, fake_pdf_opener).select(
            "url", "page_no", "page_text"
        )
        assert sorted(pages_df.collect()) == [
            ("damaged", 1, ""),
            ("notice", 1, "Metro works in ward"),
            ("notice", 2, ""),
            ("notice", 3, "no. 7"),
        ]
    fetch_log = spark.read.parquet(locations.portal_pages).collect()
    assert sorted(row.fetch_id for row in fetch_log) == [1, 2, 3, 4]
    scores_df = run_scoring(spark, locations, ingest=True).select(
        "city", "zone", "municipal_lead_raw"
    )
    assert scores_df.collect() == [("Pune", "Ward 7", 95.0)] * 2
