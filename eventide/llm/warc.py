"""Web archive records derived from captured responses.

Every response gives two records that point back to it by ``WARC-Refers-To``: a
``metadata`` record with its title, language and links, and a ``conversion``
record with its plain text. Both keep the response's date, target and digest.
Record ids are computed from the content they name, so a repeated task writes
the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The date of responses whose table has none.
NO_DATE = "1970-01-01T00:00:00Z"
RECORD = ("record_id string, warc_type string, refers_to string, target_uri string, "
          "content_length long, block_digest string, source_digest string, header string, "
          "block string")
_HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|"
                    r"hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")


def digest(data: bytes) -> str:
    """A labelled digest as archives write it: SHA-1 in Base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block element, without empty lines."""
    text = _TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub("\n", page)))
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(text))).strip()


def page_fields(page: str) -> str:
    """Title, language and links as ``name: value`` lines."""
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    fields = [("title", " ".join(html.unescape(_TAG.sub("", title[1])).split()))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlink", " ".join(html.unescape(next(filter(None, m.groups()), "")).split()))
               for m in _LINK.finditer(page)]
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def http_fields(headers: str | None) -> str:
    """A response's header lines as fields whose names start with ``http-``."""
    lines = (line.partition(":") for line in (headers or "").splitlines())
    return "".join(f"http-{name.strip().lower()}: {value.strip()}\r\n" for name, colon, value in lines
                   if colon and name.strip())


def record_header(kind: str, own_id: str, source: dict, content_type: str, block: bytes) -> str:
    """The header lines of a derived record, in the format's version 1.1."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Date", source["date"]),
              ("WARC-Refers-To", source["record_id"]), ("WARC-Target-URI", source["target_uri"]),
              ("WARC-Refers-To-Target-URI", source["target_uri"]),
              ("WARC-Refers-To-Date", source["date"]),
              ("WARC-Source-Payload-Digest", source["payload_digest"]),
              ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
              ("Content-Length", str(len(block)))]
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v) + "\r\n"


#: What a response's own record may say; computed or left out where it does not.
SOURCE = ("date", "record_id", "payload_digest", "http_headers")


def responses(pages: DataFrame, *, url: str = "url", body: str = "html",
              date: Column | None = None) -> DataFrame:
    """Captured pages as responses: ``target_uri, payload`` and the columns ``SOURCE`` beside the others.

    Columns of ``pages`` with the names in ``SOURCE`` are taken over as text;
    missing ones are null. White space is taken out of the URL, as it would end
    a header line.
    """
    own = {name: F.col(name).cast("string") if name in pages.columns else F.lit(None).cast("string")
           for name in SOURCE}
    own["date"] = F.coalesce(own["date"] if date is None else date, F.lit(NO_DATE))
    return pages.withColumns({"target_uri": F.regexp_replace(url, r"\s+", ""), "payload": F.col(body), **own})


def derive(captured: DataFrame, key: str = "page_id") -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response: ``key`` and ``RECORD``.

    ``captured`` is a result of :func:`responses`. The records refer to the
    response's own id and keep its digest; where these are null, both are
    computed from its content. The metadata lists its HTTP headers. A null
    payload is empty, and a null target leaves its header out. Copies of a
    response get equal records. ``header`` and ``block`` joined are the
    record's text.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, uri, payload, date, own_id, payload_digest, headers in zip(
                    *(c.to_pylist() for c in batch.columns)):
                page = payload or ""
                source = {"target_uri": uri, "date": date, "payload_digest": payload_digest or digest(page.encode())}
                source["record_id"] = own_id or record_id("response", str(uri), str(date), source["payload_digest"])
                for kind, content_type, block in (
                        ("metadata", "application/warc-fields", http_fields(headers) + page_fields(page)),
                        ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                    data = block.encode("utf-8", "replace")  # a page may name half a surrogate pair
                    own = record_id(kind, source["record_id"])
                    rows.append((number, own, kind, source["record_id"], uri, len(data), digest(data),
                                 source["payload_digest"],
                                 record_header(kind, own, source, content_type, data), data.decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type_) for column, type_ in zip(
                    zip(*rows) if rows else [[]] * 10,
                    [pa.int64(), *[pa.string()] * 4, pa.int64(), *[pa.string()] * 4])],
                [key, *[c.split()[0] for c in RECORD.split(", ")]])

    return (captured.select(F.col(key).cast("long"), "target_uri", "payload", *SOURCE)
            .mapInArrow(records, f"{key} long, {RECORD}"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as text files in archive format, gzip-compressed, below ``path``."""
    (records.select(F.concat("header", "block", F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata and conversion records of all ``pages``."""
    return derive(responses(spark.read.parquet(os.path.join(data_dir, "pages.parquet"))))
