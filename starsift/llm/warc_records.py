"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have a payload length and digest but no payload."""

    record_type: str | None
    record_id: str | None
    url: str | None
    page_id: int | None
    refers_to: int | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


RECORD_SCHEMA = (
    "record_type string, record_id string, url string, page_id bigint, refers_to bigint, "
    "payload binary, payload_bytes bigint, payload_digest string"
)


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if ``refers_to`` is set."""
    digest = base64.b32encode(sha1).decode()
    is_revisit = refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", warc_headers) + block + _BLANK_LINE


def gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress the chunks into a single gzip member."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def split_records(
    stream: BinaryIO,
) -> Iterator[tuple[Mapping[str, str], Iterator[bytes]]]:
    """Yield each record's headers and byte chunks. Consume the chunks before the next record."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError(f"a record begins with {line[:20]!r}")
        raw_header = bytearray(line)
        while line.strip(_LINE_END):
            line = stream.readline(_MAX_HEADER_BYTES - len(raw_header))
            raw_header += line
        warc_headers = _fields(raw_header)
        length = _parse_int(warc_headers.get("content-length"))
        if not line or length is None or length < 0:
            raise CorruptRecordError("a record's header is cut off or gives no length")
        yield warc_headers, _pieces(raw_header, stream, length)


def read_member(member: bytes) -> Record:
    """Parse the record in a gzip member, recomputing the digest if it has a payload."""
    raw_header, block = _split_header(zlib.decompress(member, _GZIP_WBITS))
    warc_headers = _fields(raw_header)
    http_headers = {}
    payload = block[: int(warc_headers["content-length"])]
    if warc_headers.get("content-type", "").startswith("application/http"):
        raw_header, payload = _split_header(payload)
        http_headers = _fields(raw_header)
    if warc_headers.get("warc-type") == "revisit":
        digest = warc_headers.get("warc-payload-digest", "").partition(":")[2] or None
        payload_fields = None, _parse_int(http_headers.get("content-length")), digest
    else:
        payload_fields = (
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
    return Record(
        *map(warc_headers.get, ("warc-type", "warc-record-id", "warc-target-uri")),
        *(
            _parse_int(warc_headers.get(name))
            for name in ("page-id", "refers-to-page-id")
        ),
        *payload_fields,
    )


def _pieces(raw_header: bytes, stream: BinaryIO, length: int) -> Iterator[bytes]:
    yield raw_header
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptRecordError("a record is shorter than its header says")
        length -= len(chunk)
        yield chunk
    yield _BLANK_LINE


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[bytes, bytes]:
    separator = re.search(rb"\n\r?\n", message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, lowercasing names and unfolding continuation lines."""
    lines = re.sub(
        r"\n[ \t]+", " ", raw_header.decode(errors="replace").replace("\r", "")
    ).split("\n")
    parts = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in parts}


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"
