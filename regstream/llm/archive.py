"""Derived records of a web archive: linked metadata and plain text for each response."""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regstream.llm.common import carried, with_doc
from regstream.llm.html_text import visible_text

CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)
MARKUP = re.compile(r"html|xml", re.I)
#: Content types that hold text; images, archives and the like have none.
TEXTUAL = re.compile(r"text/|html|xml|json|javascript|ecmascript|x-www-form-urlencoded", re.I)
#: How the names of character encodings begin that pages may use; others are no encodings of text.
ENCODINGS = ("utf", "iso", "ascii", "cp", "koi8", "mac", "gb", "hz", "big5", "euc", "shift", "johab", "tis", "ptcp")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as archives label their blocks."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decoded(body: bytes, content_type: str) -> str:
    """Text of a body in the encoding that its header names, or else in UTF-8."""
    named = CHARSET.search(content_type)
    try:
        encoding = codecs.lookup(named[1]).name if named else "utf-8"
    except LookupError:
        encoding = "utf-8"
    return body.decode(encoding if encoding.startswith(ENCODINGS) else "utf-8", "replace")


def unpacked(body: bytes, encodings: str) -> bytes | None:
    """The body without its content encodings, as far as it is whole; null where one is unknown."""
    for encoding in reversed([e.strip().lower() for e in encodings.split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            try:
                # 47: gzip or zlib, as the header says; -15: deflated data without one.
                bare = encoding == "deflate" and body[:1] != b"\x78"
                body = zlib.decompressobj(-15 if bare else 47).decompress(body)
            except zlib.error:
                return None
        elif encoding not in ("", "identity"):
            return None
    return body


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    head, _, body = (source["block"] or b"").partition(b"\r\n\r\n")
    status, *headers = head.decode("latin-1").split("\r\n")
    fields = [(k.strip().lower(), v.strip()) for k, _, v in (h.partition(":") for h in headers)]
    named = dict(reversed(fields))
    content_type = named.get("content-type", "text/html")
    plain = unpacked(body, named.get("content-encoding", "")) if TEXTUAL.search(content_type) else None
    text = decoded(plain or b"", content_type)
    if MARKUP.search(content_type):
        text = visible_text(text)
    source_digest = source["payload_digest"] or digest(body)
    # A list, since headers such as Set-Cookie may come several times.
    kept = [("source-digest", source_digest), ("source-length", len(body)), ("http-status", status),
            *((f"http-{k}", v) for k, v in fields)]
    # Record ids follow from the source's, so a repeated run derives the same records.
    metadata_id, text_id = (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {kind}')}>"
                            for kind in ("metadata", "conversion"))
    shared = {"refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"],
              "source_digest": source_digest}
    blocks = [("metadata", metadata_id, text_id, "application/warc-fields",
               "".join(f"{k}: {v}\r\n" for k, v in kept)),
              ("conversion", text_id, metadata_id, "text/plain; charset=utf-8", text)]
    return [shared | {"type": kind, "record_id": own, "concurrent_to": other, "content_type": form, "block": block,
                      "block_digest": digest(block.encode())} for kind, own, other, form, block in blocks]


def derive_records(responses: DataFrame, carry: list[str]) -> DataFrame:
    """Two records for each response of an archive.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text as in the archive),
    ``payload_digest`` (computed where null) and ``block``, the HTTP headers and body.
    The metadata record lists the response's digest, length, status and headers; the
    conversion record holds the visible text of markup, or other text as it is; it is
    empty for images and other types without text, and for bodies that are compressed
    in an unknown way or damaged.  Both
    name the response in ``refers_to`` and each other in ``concurrent_to``.

    Returns ``doc`` (a struct of the ``carry`` columns) and the record's columns.  A
    null or empty block gives records without headers and text; repeated responses
    give repeated records with the same ids; an empty table gives no rows.
    """
    names = ["record_id", "target_uri", "date", "payload_digest"]
    rows = responses.select(carried(responses, carry), *[responses[n].cast("string").alias(n) for n in names],
                            responses["block"].cast("binary").alias("block"))
    schema = with_doc(rows, "type string, record_id string, refers_to string, concurrent_to string, "
                            "target_uri string, date string, source_digest string, content_type string, "
                            "block_digest string, block string")

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                records = [derive(row) for row in part.select([*names, "block"]).to_pylist()]
                twice = pa.array([i for i in range(len(part)) for _ in range(2)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc"].take(twice),
                     *(pa.array([r[n] for pair in records for r in pair], pa.string()) for n in schema.names[1:])],
                    schema.names)

    return rows.mapInArrow(derived, schema)


def record_text() -> Column:
    """A derived record as it stands in an archive file, without the blank lines behind it.

    ``df.select(record_text()).write.text(path, lineSep="\\r\\n\\r\\n", compression="gzip")``
    writes archive files in parallel.
    """
    fields = [("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Concurrent-To", "concurrent_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"),
              ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type")]
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        *[F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column), F.lit("\r\n")), F.lit("")) for name, column in fields],
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"))
