"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_DEFAULT_URL = "about:blank"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 64 << 10


class Capture(NamedTuple):
    """The identifying fields of a page's record. The ``key`` is unique within an archive."""

    key: str
    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header."""
        return quote(self.url, safe=punctuation) if self.url else _DEFAULT_URL


def build_warcinfo_record(key: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    block = b"software: matricula\r\nformat: WARC File Format 1.1\r\n"
    return _build_record(
        "warcinfo", key, date, {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if ``original`` is given."""
    fields = {
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
    if original is None:
        return _build_record("response", page.key, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.key, date),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_record("revisit", page.key, date, fields, http_header)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the responses and revisits in a file written by this package, verifying all digests."""
    for fields, block in _read_records(stream):
        if fields["WARC-Type"] not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} has another digest"
            )
        page_id = fields.get("WARC-Page-ID")
        refers_to = fields.get("WARC-Refers-To-Page-ID")
        yield {
            "page_id": page_id and int(page_id),
            "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "url": fields["WARC-Target-URI"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "payload": payload if is_response else None,
        }


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(key: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{key}').urn}>"


def _build_record(
    record_type: str,
    key: str,
    date: str,
    extra_fields: Mapping[str, object],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(key, date),
        "WARC-Date": date,
        **extra_fields,
    }
    fields |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    # Unlike the gzip module, zlib writes no timestamp in the header, so output is deterministic.
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    content = _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return compressor.compress(content) + compressor.flush()


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for content in _read_gzip_members(stream):
        if not content.startswith(_VERSION):
            raise ValueError(f"a record cannot start with {content[:40]!r}")
        header, _, body = content.partition(_BLANK_LINE)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        if (
            body[length:] != _BLANK_LINE
            or _digest(body[:length]) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        yield fields, body[:length]


def _read_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed content of each gzip member in the stream."""
    pending = stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while pending and not decompressor.eof:
            parts.append(decompressor.decompress(pending))
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        if not decompressor.eof:
            raise ValueError("the file ends inside a record")
        yield b"".join(parts)
