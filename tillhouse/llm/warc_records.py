"""Parse and build WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"
# Payloads that decompress beyond this size are reported as decompression bombs.
MAX_INFLATED_BYTES = 256 * 2**20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*+=\s*+["']?([\w.:-]+)""", re.ASCII | re.IGNORECASE)


class MalformedRecord(ValueError):
    """Raised when data violates its format or is inconsistent with its headers."""


class Message(NamedTuple):
    """A WARC record or HTTP response, made up of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> Message:
        """Split at the first blank line, preserving header order, case and duplicates."""
        separator = _BLANK_LINE.search(data)
        if not separator or not data.startswith(f"{protocol}/".encode()):
            raise MalformedRecord(f"no {protocol} header")
        first_line, *lines = _HEADER_FOLD.sub(
            " ", data[: separator.start()].decode(errors="replace")
        ).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [(name.strip(), value.strip()) for name, _, value in split_lines]
        return cls(first_line.strip(), fields, data[separator.end() :])

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def _content_length(message: Message) -> int:
    length = message.by_name().get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecord("no valid Content-Length")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse one WARC record into a message whose body is the content block."""
    record = Message.parse(data, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise MalformedRecord("block is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding Content-Length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def split_archive(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield each record's offset and bytes. Malformed data up to the next record is one item."""
    offset, line = 0, stream.readline()
    while line:
        chunks = [line]
        if line.startswith(b"WARC/"):
            while chunks[-1].strip():
                chunks.append(stream.readline())
            try:
                remaining = _content_length(Message.parse(b"".join(chunks), "WARC"))
            except MalformedRecord:
                remaining = 0
            while remaining and (chunk := stream.read(min(remaining, 2**20))):
                chunks.append(chunk)
                remaining -= len(chunk)
        while (line := stream.readline()) and not line.startswith(b"WARC/"):
            chunks.append(line)
        record = b"".join(chunks)
        yield offset, record
        offset += len(record)


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest: base32-encoded SHA-1."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(declared: str | None, data: bytes) -> bool | None:
    """Return whether a hex or base32 digest matches, or None if it is missing or unsupported."""
    algorithm, _, expected = (declared or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    expected = expected.rstrip("=").lower()
    return (
        expected == actual.hex()
        or expected == base64.b32encode(actual).decode().rstrip("=").lower()
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (header := _CHUNK.match(body, offset)) and (size := int(header[1], 16)):
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    # Some crawlers dechunk the body but leave the Transfer-Encoding header in place.
    return b"".join(chunks) if header or chunks else body


def _decompress(body: bytes) -> bytes:
    # Try gzip or zlib first, then fall back to raw deflate.
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            inflated = zlib.decompressobj(wbits).decompress(
                body, MAX_INFLATED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(inflated) > MAX_INFLATED_BYTES:
            raise MalformedRecord("payload is a decompression bomb")
        return inflated
    raise MalformedRecord("payload cannot be inflated")


def decode_payload(response: Message) -> str:
    """Undo transfer and content encoding, then decode with the declared charset or UTF-8."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    content_encoding = headers.get("content-encoding", "").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress(body)
    elif content_encoding not in ("", "identity"):
        raise MalformedRecord(f"unknown content encoding {content_encoding}")
    for bom, charset in (
        (b"\xef\xbb\xbf", "utf-8-sig"),
        ((b"\xff\xfe", b"\xfe\xff"), "utf-16"),
    ):
        if body.startswith(bom):
            return body.decode(charset, errors="replace")
    # HTML requires the charset declaration to appear within the first 1,024 bytes.
    charset_match = _CHARSET.search(
        f"{headers.get('content-type', '')} {body[:1024].decode('latin-1')}"
    )
    try:
        return body.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")
