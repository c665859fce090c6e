"""Deriving metadata and plain-text records from archived web responses.

For every ``response`` record of a WARC file, a ``metadata`` record keeps the source's headers, digests and what the
page says about itself, and a ``conversion`` record holds its plain text. Both refer to the response by its record id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "source_block_digest string, source_payload_digest string, block_digest string, content_length long, content string"
)
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

UNSEEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head|title)\b.*?</\1\s*>", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^<>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
TITLE, LANGUAGE, LINK = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I), re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I), re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)')", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[str, list[list[str]], bytes]:
    """Status line, headers in order, and body of an HTTP response; without an empty line, everything is headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [[part.strip() for part in line.split(":", 1)] for line in lines if ":" in line], body


def unchunked(body: bytes) -> bytes:
    """The chunks of a body joined. Archives may have joined them and kept the header, so another body stays as it is."""
    parts, at = [], 0
    while at < len(body):
        size = CHUNK.match(body, at)
        if not size:
            return body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts)


def unpacked(body: bytes, headers: dict[str, str]) -> bytes | None:
    """The body without its transfer and content codings; None if it is damaged or has an unknown coding."""
    codings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower().split(",")
    try:
        for coding in map(str.strip, reversed(codings)):
            if coding == "chunked":
                body = unchunked(body)
            elif coding in ("gzip", "x-gzip"):
                body = gzip.decompress(body)
            elif coding == "deflate":
                try:
                    body = zlib.decompress(body)
                except zlib.error:
                    # Some servers leave out the zlib header.
                    body = zlib.decompress(body, -zlib.MAX_WBITS)
            elif coding not in ("", "identity"):
                return None
    except (OSError, EOFError, zlib.error):
        return None
    return body


def decoded(body: bytes, headers: dict[str, str]) -> str:
    """An unpacked body as text in the stated character set, with bytes that don't fit replaced."""
    stated = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(stated[1] if stated else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """What a reader of an HTML page sees, a line for each block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", UNSEEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derived(record_id: str | None, uri: str | None, date: str | None, warc_headers: dict | None, block: bytes | None) -> list[tuple]:
    """The metadata record of one response, and its conversion record if the body is text."""
    block = block or b""
    status, headers, body = http_parts(block)
    named = {name.lower(): value for name, value in headers}
    kind = named.get("content-type", "").split(";")[0].strip().lower()
    textual = kind.startswith("text/") or kind.endswith("xml")
    plain = unpacked(body, named) if textual else None
    page = None if plain is None else decoded(plain, named)
    block_digest, payload_digest = digest(block), digest(body)
    about = {"warc": dict(warc_headers or {}), "http": {"status": status, "headers": headers}, "block_digest": block_digest, "payload_digest": payload_digest}
    if textual and plain is None:
        about["unpacked"] = False
    if page is not None and kind != "text/plain":
        title, language = TITLE.search(page), LANGUAGE.search(page)
        about |= {"title": title and html.unescape(title[1]).strip(), "lang": language and language[1], "links": [html.unescape(a or b) for a, b in LINK.findall(page)]}
    contents = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if page is not None:
        contents.append(("conversion", "text/plain", page if kind == "text/plain" else plain_text(page)))
    # Ids follow from the source, so running again gives the same records.
    new_id = lambda warc_type: f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{record_id} {uri} {date} {block_digest} {warc_type}')}>"
    return [
        (warc_type, new_id(warc_type), record_id, uri, date, content_type, block_digest, payload_digest, digest(data := content.encode("utf-8", "replace")), len(data), content)
        for warc_type, content_type, content in contents
    ]


def derive(responses: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Metadata and conversion records of every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text), ``warc_headers`` (a map) and ``block``, the HTTP
    response as bytes; columns named in ``keys`` are passed on. Each response gives one metadata record, and one
    conversion record if its body is text; where that can't be unpacked, the metadata say so instead. An empty or null block gives metadata alone, and repeated rows give equal
    records. ``encode`` writes the rows as WARC.
    """
    keys = keys or []
    names = [part.split()[0] for part in SCHEMA.split(", ")]

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [derived(*row) for row in batch[["record_id", "target_uri", "date", "warc_headers", "block"]].itertuples(index=False, name=None)]
            kept = batch[keys].loc[batch.index.repeat([len(row) for row in rows])].reset_index(drop=True)
            yield pd.concat([kept, pd.DataFrame([record for row in rows for record in row], columns=names)], axis=1)

    schema = responses.select(*keys).schema if keys else None
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or []), SCHEMA])
    return responses.select(*keys, "record_id", "target_uri", "date", "warc_headers", "block").mapInPandas(apply, fields)


def encode(records: DataFrame) -> DataFrame:
    """``records`` with ``warc``: each as the bytes of a WARC 1.1 record, ready to be packed and joined to files."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(warc=[warc_bytes(row) for row in batch.to_dict("records")])

    return records.mapInPandas(apply, StructType([*records.schema, StructField("warc", BinaryType())]))


def warc_bytes(record: dict) -> bytes:
    content = record["content"].encode("utf-8", "replace")
    headers = {
        "WARC-Type": record["warc_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Date": record["date"],
        "WARC-Block-Digest": record["block_digest"],
        "Content-Type": record["content_type"],
        "Content-Length": len(content),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n"
