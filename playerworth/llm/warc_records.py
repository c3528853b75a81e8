"""Serialize and parse WARC 1.1 records, with one gzip member per record for random access by offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is truncated, corrupt or not a WARC file."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header: the start line, all non-null fields and a terminating blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a leading `header_block` and return its fields, keyed by lowercase name, and the remaining bytes."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def compress_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize one WARC record as a gzip member."""
    header = header_block("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, compression_level, _GZIP)


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block, with the file offset and length of its gzip member."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from the stream's current position. Raises `WarcError` on truncated or corrupt data."""
    offset, buffer = stream.tell(), b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise WarcError(f"the record at byte {offset} is cut short")
            try:
                chunks.append(decompressor.decompress(buffer))
            except zlib.error as error:
                raise WarcError(
                    f"the record at byte {offset} is damaged: {error}"
                ) from error
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        data = b"".join(chunks)
        fields, body = split_header(data)
        if not data.startswith(b"WARC/") or fields.get("content-length") != str(
            len(body) - len(_BLANK_LINE)
        ):
            raise WarcError(f"the gzip member at byte {offset} is not one WARC record")
        yield Record(fields, body[: -len(_BLANK_LINE)], offset, length)
        offset += length
