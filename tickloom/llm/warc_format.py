"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24
# Percent-encode line breaks, which would otherwise terminate a header early.
_NEWLINE_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})


@dataclass
class Record:
    """A WARC record at byte `offset` of its archive, with lowercase header names. `problem` is None if it is valid."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails parsing or validation; the argument identifies the problem."""


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress one record, adding the block's digest and length and omitting headers set to None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".translate(_NEWLINE_ESCAPES)
        for name, value in all_headers.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt record is yielded with `problem` set, and reading resumes at the next gzip member.
    Possible values are 'gzip', 'truncated', 'header', 'length' (the block size does not match
    Content-Length), 'block digest' and 'payload digest'.
    """
    source = _CompressedStream(archive)
    while source.peek():
        record = Record(source.offset)
        member = _GzipMemberReader(source)
        try:
            _populate_record(record, io.BufferedReader(member, _READ_BYTES))
        except _CorruptRecordError as error:
            record.problem = error.args[0]
            member.skip_rest()
        yield record


class _CompressedStream:
    """A buffered stream over an archive's compressed bytes that tracks the read offset."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._pending = b""
        self.offset = 0

    def peek(self) -> bytes:
        self._pending = self._pending or self._archive.read(_READ_BYTES)
        return self._pending

    def advance(self, num_bytes: int) -> None:
        self._pending = self._pending[num_bytes:]
        self.offset += num_bytes

    def seek_member(self) -> None:
        while (position := self._pending.find(_GZIP_MAGIC)) < 0:
            chunk = self._archive.read(_READ_BYTES)
            if not chunk:
                position = len(self._pending)
                break
            self.advance(max(len(self._pending) - len(_GZIP_MAGIC), 0))
            self._pending += chunk
        self.advance(position)


class _GzipMemberReader(io.RawIOBase):
    """A reader that lazily decompresses the next gzip member of a stream."""

    def __init__(self, source: _CompressedStream):
        self._source = source
        self._start = source.offset
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = self._inflate(len(buffer))
        buffer[: len(inflated)] = inflated
        return len(inflated)

    def skip_rest(self) -> None:
        try:
            while self._inflate(_READ_BYTES):
                pass
        except _CorruptRecordError:
            self._source.advance(int(self._source.offset == self._start))
            self._source.seek_member()

    def _inflate(self, max_bytes: int) -> bytes:
        inflater, inflated = self._inflater, b""
        while not inflated and not inflater.eof:
            compressed = self._source.peek()
            try:
                inflated = inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise _CorruptRecordError("gzip") from error
            if not compressed and not inflated:
                raise _CorruptRecordError("truncated")
            unused = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            self._source.advance(len(compressed) - len(unused))
        return inflated


def _populate_record(record: Record, member: BinaryIO) -> None:
    headers = record.headers = _read_headers(member)
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise _CorruptRecordError("header")
    block = _read_exactly(member, int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _CorruptRecordError("length")
    is_http = headers.get("content-type", "").startswith("application/http")
    record.payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest"), block):
        raise _CorruptRecordError("block digest")
    # Skip revisits: their payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit" and not _digest_matches(
        headers.get("warc-payload-digest"), record.payload
    ):
        raise _CorruptRecordError("payload digest")


def _read_headers(member: BinaryIO) -> dict[str, str]:
    if not member.readline(len(b"WARC/1.1\r\n")).startswith(b"WARC/1."):
        raise _CorruptRecordError("header")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
        else:
            raise _CorruptRecordError("header")
    return headers


def _read_exactly(member: BinaryIO, size: int) -> bytes:
    """Read exactly `size` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while size:
        chunks.append(member.read(min(size, 2**20)))
        if not chunks[-1]:
            raise _CorruptRecordError("length")
        size -= len(chunks[-1])
    return b"".join(chunks)


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check `data` against a Base32 or hex digest. Return True if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
