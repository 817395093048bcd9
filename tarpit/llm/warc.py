"""Derived records for archived web pages: metadata and plain text.

Method: derivative builder. Each response becomes two linked records in WARC 1.1 form. The
conversion record holds the page's text; the metadata record holds what its header and
markup say. Both refer to the response, keep its address, date and HTTP header, and carry
digests of their own block and of the source.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.llm.text import slices
from tarpit.sources.tables import read_table

_SCHEMA = (
    "source_id string, record_id string, warc_type string, refers_to string, target_uri string, "
    "block_digest string, source_digest string, block string, record string"
)
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|blockquote|pre)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LANGUAGE = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)


def derivatives(
    responses: DataFrame,
    id_col: str = "record_id",
    uri_col: str = "target_uri",
    payload_col: str = "payload",
    header_col: str | None = None,
    date_col: str | None = None,
    created: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Two rows per response, a ``metadata`` and a ``conversion`` record.

    ``record`` is the whole record as text; ``refers_to`` names the response. Record ids
    that are no URNs become one, derived from id, address and payload, so a second run
    gives the same ids. ``header_col`` holds the HTTP header as received and
    ``date_col`` the response's WARC date; without one, ``created`` is used.

    A null payload gives records with an empty text. A null address leaves its header
    line out. Repeated rows give repeated records. An empty table gives an empty result.
    """
    empty = F.lit(None).cast("string")
    named = responses.select(
        F.col(id_col).cast("string").alias("id"),
        F.col(uri_col).alias("uri"),
        F.col(payload_col).alias("payload"),
        (F.col(header_col) if header_col else empty).alias("header"),
        F.coalesce(_text(date_col), F.lit(created)).alias("date"),
    )
    return named.mapInArrow(_derive, _SCHEMA)


def _text(name: str | None) -> Column:
    return F.col(name).cast("string") if name else F.lit(None).cast("string")


def write_warc(records: DataFrame, path: str) -> None:
    """Writes the records as gzipped WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def plain_text(page: str) -> str:
    """The visible text of a page, one line for each block of its markup."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page).replace("\n", " ")))
    return _LINES.sub("\n", _SPACES.sub(" ", unescape(text))).strip()


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _SCHEMA.split(", ")]
    for batch in batches:
        for part in slices(batch, "payload"):
            rows = [row for source in part.to_pylist() for row in _records(**source)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*rows)], names=names)


def _records(id: str | None, uri: str | None, payload: str | None, header: str | None, date: str) -> Iterator[tuple]:
    page = payload or ""
    source_digest = _digest(page)
    known = id is not None and id.startswith("urn:")
    response = id if known else _urn("response", id, uri, source_digest)
    conversion, metadata = _urn("conversion", response), _urn("metadata", response)
    fields = [("title", _first(_TITLE, page)), ("language", _first(_LANGUAGE, page)), ("converted-to", f"<{conversion}>")]
    fields += [("http-header", line) for line in (header or "").splitlines() if line.strip()]
    about = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    for kind, urn, content_type, block in (
        ("metadata", metadata, "application/warc-fields", about),
        ("conversion", conversion, "text/plain; charset=UTF-8", plain_text(page)),
    ):
        digest = _digest(block)
        head = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", f"<{urn}>"),
            ("WARC-Refers-To", f"<{response}>"),
            ("WARC-Target-URI", uri and re.sub(r"\s", "%20", uri)),
            ("WARC-Date", date),
            ("WARC-Block-Digest", digest),
            ("WARC-Source-Payload-Digest", source_digest),
            ("Content-Type", content_type),
            ("Content-Length", str(len(block.encode()))),
        ]
        record = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head if value) + "\r\n" + block
        yield id, urn, kind, response, uri, digest, source_digest, block, record


def _urn(*parts: str | None) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, "\n".join(p or "" for p in parts)).urn


def _digest(text: str) -> str:
    return "sha1:" + b32encode(sha1(text.encode()).digest()).decode()


def _first(pattern: re.Pattern, page: str) -> str | None:
    found = pattern.search(page)
    return " ".join(unescape(found[1]).split()) if found else None


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    pages = read_table(spark, sf_dir, "pages")
    return derivatives(pages, "page_id", "url", "html").withColumn("page_id", F.col("source_id").cast("long")).drop("source_id")
