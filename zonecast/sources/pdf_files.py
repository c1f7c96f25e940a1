"""Extract per-page text from PDF files. Requires the optional `pypdf` package on the executors."""

from collections.abc import Callable, Iterator, Sequence
from io import BytesIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

# Opens a PDF and returns one text extraction function per page.
PdfOpener = Callable[[bytes], Sequence[Callable[[], str | None]]]


def open_with_pypdf(content: bytes) -> Sequence[Callable[[], str | None]]:
    """Open a PDF with pypdf. This is the default `PdfOpener`."""
    try:
        from pypdf import PdfReader
    except ImportError as error:
        raise ImportError(
            "Decoding notices needs pypdf: install zonecast[pdf]"
        ) from error
    return [page.extract_text for page in PdfReader(BytesIO(content)).pages]


def _read_or_none(read_fn: Callable, *args):
    """Call `read_fn` and return None on failure, since corrupt files raise many exception types.

    `ImportError` must still fail the job, or every notice would be treated as corrupt.
    """
    try:
        return read_fn(*args)
    except ImportError:
        raise
    except Exception:
        return None


def decode_pages(pdf_df: DataFrame, opener: PdfOpener = open_with_pypdf) -> DataFrame:
    """Decode PDFs with `url`, `fetched_at` and binary `content` columns into `notice_pages` rows.

    An unreadable page yields empty text. An unreadable file yields one empty page, so that it is
    reported as a failing source and is not retried.
    """

    def extract_page_texts(content: bytes) -> Iterator[bytes]:
        for read_page in _read_or_none(opener, content) or [str]:
            yield (_read_or_none(read_page) or "").encode(errors="replace")

    @arrow_udf("array<string>")
    def decode(contents: pa.Array) -> pa.Array:
        return pa.array(
            (list(extract_page_texts(c.as_py())) for c in contents),
            pa.list_(pa.string()),
        )

    pages_df = pdf_df.select("url", "fetched_at", posexplode(decode("content")))
    return pages_df.selectExpr(
        "url", "fetched_at", "pos + 1 AS page_no", "col AS page_text"
    )
