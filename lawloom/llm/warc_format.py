"""Parse and serialize individual WARC records (ISO 28500) and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_DECOMPRESSED_BYTES = 64 << 20
RECORD_END = b"\r\n\r\n"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 2048


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed or decoded according to its headers."""


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = (
            _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace"))
            .replace("\r", "")
            .split("\n")
        )
        fields = [
            (name.strip(), value.strip())
            for name, colon, value in (x.partition(":") for x in lines)
            if colon
        ]
        return cls(first_line, fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def as_written(self) -> dict[str, str]:
        """Return all headers with their original casing, joining the values of repeated headers with commas."""
        headers: dict[str, str] = {}
        for name, value in self.fields:
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
        return headers


def parse_record(data: bytes | None) -> Message:
    """Parse a WARC record into a message whose body is the content block."""
    record = Message.parse(data or b"")
    length = _block_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("truncated block")
    return record._replace(body=record.body[:length])


def build_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split a WARC stream into raw records. Invalid data is yielded as fragments that fail to parse downstream."""
    header_lines: list[bytes] = []
    for line in stream:
        if line.startswith(b"WARC/") and header_lines:
            yield b"".join(header_lines)
            header_lines = []
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            header_lines = []
            try:
                length = _block_length(Message.parse(header))
            except MalformedRecordError:
                yield header
            else:
                block = stream.read(length)
                yield header + block + (RECORD_END if len(block) == length else b"")
    if header_lines:
        yield b"".join(header_lines)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str, data: bytes) -> bool | None:
    """Check whether a base32 or hex digest matches the data. Return None if the algorithm is unsupported."""
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers store the body already dechunked but keep the header; such bodies are returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;.*)?\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else body


def decompress_payload(payload: bytes, encoding: str) -> bytes:
    """Decompress the payload according to its ``Content-Encoding``."""
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported content encoding {encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    raise MalformedRecordError("compressed payload is broken or too large")


def decode_text(content: bytes, content_type: str) -> str:
    """Decode text with the header's charset, falling back to one declared near the start of the page, then UTF-8."""
    for source in (content_type.encode(), content[:_CHARSET_SNIFF_BYTES]):
        if charset_match := _CHARSET.search(source):
            try:
                return content.decode(
                    charset_match[1].decode(), "replace"
                ).removeprefix("\N{BYTE ORDER MARK}")
            except (LookupError, UnicodeError):
                continue
    return content.decode("utf-8-sig", "replace")


def _block_length(record: Message) -> int:
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecordError("not a WARC record")
    length = record.by_name().get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length):
        raise MalformedRecordError("no content length")
    return int(length)
