"""Fetch URLs on the executors. Failed requests produce error rows instead of raising."""

import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from zonecast.session import get_shuffle_partitions

# HTTP status codes that trigger a retry.
_TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "attempts": pa.int32(),
        "error": pa.string(),
        "content": pa.binary(),
    }
)


class Response(NamedTuple):
    """An HTTP response's status, body and declared charset, if any."""

    status: int
    content: bytes | None
    charset: str | None = None


# Takes a URL and a timeout in seconds. Raises `OSError` if no response is received.
Transport = Callable[[str, float], Response]


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request. Only HTTP(S) is allowed, so a config can't read an executor's files."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not a web address: {url}")
    ascii_url = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    request = urllib.request.Request(ascii_url, headers={"User-Agent": "zonecast"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        return Response(
            response.status, response.read(), response.headers.get_content_charset()
        )


def _transcode_to_utf8(response: Response) -> bytes | None:
    """Return the response body, transcoded to UTF-8 if it is text in another known charset."""
    if response.charset in (None, "utf-8") or response.content.startswith(b"%PDF"):
        return response.content
    try:
        return response.content.decode(response.charset, errors="replace").encode()
    except LookupError:
        return response.content


@dataclass(frozen=True)
class Fetcher:
    """HTTP client with retries, limited to `tasks` times `threads` concurrent requests."""

    transport: Transport = http_get
    timeout_seconds: float = 30.0
    retries: int = 3
    first_pause_seconds: float = 0.8
    threads: int = 8
    tasks: int | None = None

    def fetch(self, url: str) -> dict:
        """Fetch a URL, retrying with exponential backoff, and return the last attempt's result."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                response = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException, ValueError) as error:
                result, retryable = {"error": repr(error)}, not isinstance(
                    error, ValueError
                )
            else:
                result = {
                    "http_status": response.status,
                    "content": _transcode_to_utf8(response),
                }
                retryable = response.status in _TRANSIENT_STATUSES
            if not retryable:
                break
        now = datetime.now(UTC).replace(tzinfo=None)
        return result | {"url": url, "fetched_at": now, "attempts": attempt + 1}

    def fetch_all(self, sources: DataFrame) -> DataFrame:
        """Fetch each distinct `url`. Materialize the result, as every action on it refetches."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Yield results in small chunks to limit how many pages a task holds in memory.
            chunk_size = 8 * self.threads
            with ThreadPoolExecutor(self.threads) as pool:
                for urls in (batch["url"].to_pylist() for batch in batches):
                    for start in range(0, len(urls), chunk_size):
                        results = pool.map(self.fetch, urls[start : start + chunk_size])
                        yield pa.RecordBatch.from_pylist(
                            list(results), _RESPONSE_SCHEMA
                        )

        num_partitions = self.tasks or get_shuffle_partitions(sources.sparkSession)
        urls_df = sources.select("url").distinct().repartition(num_partitions, "url")
        schema = from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
        return urls_df.mapInArrow(fetch_batches, schema)
