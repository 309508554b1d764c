"""Serialise and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

MAX_HEADER_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass
class Record:
    """A WARC record at byte ``offset`` in its archive. The keys of ``headers`` are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    damage: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as one gzip member, adding the block digest and length and omitting null headers."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return b"".join(
        [
            *map(compressor.compress, (raw_header, _BLANK_LINE, block, _BLANK_LINE)),
            compressor.flush(),
        ]
    )


def read_records(archive: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream records from the start of an archive, keeping one in memory at a time.

    A corrupt region yields one record with the error in ``damage``, and reading resumes at the next valid gzip member.
    """
    reader = _GzipMemberReader(archive)
    in_corrupt_region = False
    while reader.next_member():
        try:
            yield Record(reader.offset, *_parse_record(reader, max_record_bytes))
            in_corrupt_region = False
        except CorruptRecordError as error:
            if not in_corrupt_region or reader.ended:
                yield Record(reader.offset, damage=str(error))
            in_corrupt_region = not reader.ended
            if in_corrupt_region:
                reader.skip_damage()


class _GzipMemberReader:
    """Sequential reader for gzip members that decompresses only as many bytes as requested."""

    def __init__(self, archive: BinaryIO):
        self._archive, self._pending = archive, b""

    def next_member(self) -> bool:
        """Advance to the next member. Return False at the end of the file."""
        self._pending = self._pending or self._archive.read(_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._archive.tell() - len(self._pending)
        return bool(self._pending)

    @property
    def ended(self) -> bool:
        """Whether the current member has been fully decompressed and its checksum is valid."""
        return self._inflater.eof

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes from the current member, or fewer if it ends first."""
        parts = []
        while size > 0 and not self.ended:
            chunk = self._pending or self._archive.read(_CHUNK_BYTES)
            if not chunk:
                raise CorruptRecordError("the file ends inside a gzip member")
            try:
                parts.append(self._inflater.decompress(chunk, size))
            except zlib.error as error:
                raise CorruptRecordError(f"broken gzip member: {error}") from error
            size -= len(parts[-1])
            self._pending = (
                self._inflater.unused_data
                if self.ended
                else self._inflater.unconsumed_tail
            )
        return b"".join(parts)

    def skip_damage(self) -> None:
        """Advance to the next gzip magic number after the start of the current member."""
        self._archive.seek(self.offset + 1)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (chunk := self._archive.read(_CHUNK_BYTES)):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = (
            buffer[buffer.index(_GZIP_MAGIC) :] if _GZIP_MAGIC in buffer else b""
        )


def _parse_record(
    reader: _GzipMemberReader, max_record_bytes: int
) -> tuple[dict[str, str], bytes | None]:
    """Parse the current gzip member into headers and a verified payload. The payload is None for revisit records."""
    buffer = reader.read(_CHUNK_BYTES)
    while (
        _BLANK_LINE not in buffer
        and not reader.ended
        and len(buffer) < MAX_HEADER_BYTES
    ):
        buffer += reader.read(_CHUNK_BYTES)
    raw_header, separator, block = buffer.partition(_BLANK_LINE)
    if not (raw_header.startswith(b"WARC/") and separator):
        raise CorruptRecordError("no WARC header")
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }

    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("no valid Content-Length")
    content_length = int(headers["content-length"])
    if content_length > max_record_bytes:
        raise CorruptRecordError(f"the record is longer than {max_record_bytes} bytes")
    block += reader.read(content_length + len(_BLANK_LINE) + 1 - len(block))
    block, trailer = block[:content_length], block[content_length:]
    if trailer != _BLANK_LINE:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )

    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        return headers, None
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = (
        b"".join(re.split(rb"\r?\n\r?\n", block, maxsplit=1)[1:]) if is_http else block
    )
    _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    """Verify ``content`` against a base32 or hex digest header, if present."""
    if header_name not in headers:
        return
    algorithm, _, expected_digest = (
        headers[header_name].lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(
            f"{header_name} uses the unknown algorithm {algorithm!r}"
        )
    digest = hashlib.new(algorithm, content).digest()
    if expected_digest.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptRecordError(f"{header_name} does not match the content")
