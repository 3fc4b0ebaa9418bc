"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
UNKNOWN_URI = "about:blank"


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic id from ``name``, so rewriting a record produces identical bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url or UNKNOWN_URI, safe=string.punctuation)


def _record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])


def info_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _record(fields, b"software: playmetrics\r\nformat: WARC File Format 1.1\r\n")


def page_record(
    name: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: tuple[str, str] | None,
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` (name, URL) is given."""
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": labelled_digest(payload),
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original[0]),
        "WARC-Refers-To-Target-URI": target_uri(original[1]),
        "WARC-Refers-To-Date": date,
    }
    return _record(fields | revisit_fields, http_header)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raises on a truncated record or digest mismatch."""
    while version := stream.readline():
        if version != VERSION:
            raise ValueError(f"a record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or labelled_digest(
            block
        ) != fields.get("WARC-Block-Digest"):
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block
