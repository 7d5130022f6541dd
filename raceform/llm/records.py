"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

CRLF = b"\r\n"

_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1F\x7F]")


class FramingError(ValueError):
    """Raised when a record or message is malformed or does not match its declared length."""


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, skipping None headers and percent-encoding control characters."""
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
        if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + 2 * CRLF


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's headers, keyed by lowercase name, and its content block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("a record does not start with its version")
        headers = {}
        while line := stream.readline().rstrip(CRLF):
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise FramingError("a record lacks its length or is cut off")
        yield headers, block


def format_http_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTML response, chunked above ``chunk_bytes``. A None payload gives headers only."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None:
        return headers + CRLF
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (headers, len(payload), payload)
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return headers + b"Transfer-Encoding: chunked\r\n\r\n" + chunked_body


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body with chunk sizes, chunk extensions and trailers removed."""
    headers, separator, body = message.partition(2 * CRLF)
    if not separator:
        raise FramingError("the HTTP head does not end")
    if not _CHUNKED_ENCODING_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while match := _CHUNK_HEADER_PATTERN.match(body, offset):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        offset = match.end() + size + len(CRLF)
        if body[offset - len(CRLF) : offset] != CRLF:
            break
        chunks.append(body[match.end() : match.end() + size])
    raise FramingError("the chunks are malformed or cut off")
