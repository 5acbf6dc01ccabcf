"""Serializes and parses WARC 1.1 records (ISO 28500), with ids, lengths and digests derived from their content."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
PAGE_ID = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """A page and the hexadecimal SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header, or a URN based on the page id if there is no URL."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, copy_index: int = 0) -> str:
        """Return the capture's record id. ``copy_index`` distinguishes duplicates of the same capture."""
        return _record_id(repr((*self, copy_index)))


def build_warcinfo_record(file_stem: str, date: str) -> bytes:
    """Return the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_stem + date),
        "WARC-Date": date,
    }
    fields = b"software: faremill\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, fields
    )


def build_page_record(
    capture: Capture,
    copy_index: int,
    payload: bytes,
    size: int,
    original: Capture | None,
    date: str,
) -> bytes:
    """Return a response record or, if ``original`` is set, a revisit record containing only the HTTP headers."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        PAGE_ID: capture.page_id,
        "WARC-Payload-Digest": _labelled(bytes.fromhex(capture.digest)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode()
        + BLANK_LINE
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record. A truncated or corrupt record raises ``ValueError``."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        expected_digest = headers.get("WARC-Block-Digest")
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or expected_digest
            and expected_digest != _labelled(hashlib.sha1(block).digest())
        ):
            raise ValueError(f"WARC record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block


def hex_digest(labelled_digest: str) -> str:
    """Convert a digest header value (``algorithm:base32``) to a plain hexadecimal string."""
    return base64.b32decode(labelled_digest.partition(":")[2]).hex()


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    all_headers = {
        **headers,
        "WARC-Block-Digest": _labelled(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in all_headers.items()
        if value is not None
    )
    return b"".join([VERSION, lines.encode(), BLANK_LINE, block, BLANK_LINE])


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _labelled(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"
