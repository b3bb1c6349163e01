"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

Fields = dict[str, list[str]]

_BLANK_LINES = (b"\r\n", b"\n")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class GzipMemberReader(io.RawIOBase):
    """Decompresses a stream of concatenated gzip members.

    Archives contain one small member per record. This reader uses small chunks, whereas `gzip.open` would copy its
    large buffer and parse a header in Python for every member.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._member = None
        self._pending = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            compressed = self._pending or self._stream.read(8192)
            if not compressed and not self._member:
                return 0
            member = self._member or zlib.decompressobj(_GZIP_WBITS)
            content = member.decompress(compressed, len(buffer))
            self._member, self._pending = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if content:
                buffer[: len(content)] = content
                return len(content)
            if not compressed and self._member:
                raise ValueError("the archive ends inside a gzip member")


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one WARC record. Header values must not contain line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_fields(text: bytes) -> Fields:
    """Parse `name: value` lines into value lists keyed by lowercase name. Indented lines are continuations."""
    fields: Fields = {}
    values: list[str] = []
    for line in text.decode(errors="replace").split("\n"):
        if values and line.startswith((" ", "\t")):
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip())
    return fields


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head and body, without decoding the body."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"\n\n" in head:
        head, _, body = block.partition(b"\n\n")
    return head, body


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield the headers and content block of each record. Raise `ValueError` on reaching corrupt data."""
    while line := stream.readline():
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        lines = []
        while (line := stream.readline()) and line not in _BLANK_LINES:
            lines.append(line)
        headers = parse_fields(b"".join(lines))
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal():
            raise ValueError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("the archive ends inside a record")
        yield headers, block
