"""Parse and serialize WARC records: named header fields followed by a block of Content-Length bytes."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from fare_engine.errors import InputError

_CRLF = b"\r\n"
_ESCAPED_CONTROLS = {code: quote(chr(code)) for code in [*range(0x20), 0x7F]}


class CorruptArchiveError(InputError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


class WarcRecord:
    """A record with parsed headers. Its block is read lazily, when ``content`` is called."""

    def __init__(self, stream: BinaryIO):
        self.headers = _read_fields(stream)
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        self._stream, self._length = stream, int(length)
        self.end = stream.tell() + self._length

    def content(self) -> tuple[int | None, bytes]:
        """Return the HTTP status (None unless the block is an HTTP response) and the dechunked, decompressed payload."""
        block = self._stream.read(self._length)
        if len(block) < self._length:
            raise CorruptArchiveError("the archive ends inside a record")
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        message = io.BytesIO(block)
        status = b"".join(message.readline().split()[1:2])
        http_headers = _read_fields(message)
        return (
            int(status) if status.isdigit() and len(status) == 3 else None
        ), _decode_http_body(message.read(), http_headers)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a seekable stream. Advancing invalidates the previous record and skips its unread bytes."""
    while line := stream.readline(64):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
        record = WarcRecord(stream)
        yield record
        if stream.tell() < record.end:
            stream.seek(record.end - 1)
            if not stream.read(1):
                raise CorruptArchiveError("the archive ends inside a record")


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Control characters in headers are percent-encoded to prevent CRLF injection."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return _CRLF.join(
        [
            *(line.translate(_ESCAPED_CONTROLS).encode() for line in lines),
            b"",
            block,
            b"",
            b"",
        ]
    )


def format_http_response(status: int, payload: bytes) -> bytes:
    """Wrap the payload in a minimal HTTP response."""
    return (
        f"HTTP/1.1 {status} \r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
    )


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC-Payload-Digest value: the base-32 SHA-1, prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to a blank line, lowercasing names, unfolding lines and comma-joining repeated fields."""
    fields, name = {}, None
    while line := stream.readline().rstrip(_CRLF).decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_http_body(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode the body's transfer and content encodings.

    Crawlers often decode a body but keep its headers, so a body that fails to decode is treated as already decoded.
    """
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    if http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        try:
            return zlib.decompress(body, wbits=zlib.MAX_WBITS | 32)
        except zlib.error:
            return body
    return body


def _decode_chunked_body(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
