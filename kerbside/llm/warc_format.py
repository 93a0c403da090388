"""Serialize WARC records (ISO 28500) and parse the valid records from a possibly corrupt file."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_GZIP_FIRST_BYTE = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\x00-\x08\x0a-\x1f]*)")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_SECTION_BYTES = 8 << 20


class Record(NamedTuple):
    """A valid record read from the byte range ``start`` to ``end``, with lowercase field names."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the validation error raised at its start."""

    start: int
    end: int
    problem: str


class _CorruptDataError(Exception):
    pass


class _BufferedFileReader:
    """Random-access file reader backed by a single buffer."""

    def __init__(self, file: pa.NativeFile | _GzipMemberReader):
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, start: int, length: int) -> bytes:
        end = min(start + length, self.size)
        if start >= end:
            return b""
        if start < self._start or end > self._start + len(self._buffer):
            read_size = min(max(length, _BUFFER_BYTES), self.size - start)
            self._start, self._buffer = start, self._file.read_at(read_size, start)
        return self._buffer[start - self._start : end - self._start]


class _GzipMemberReader:
    """Random-access reader for the decompressed content of a checksum-verified gzip member.

    A single member may contain a whole archive, so only one section is kept in memory. Other sections are decompressed
    again on demand from a checkpoint of the decompressor state at their start. Each checkpoint takes about 40 kB.
    """

    def __init__(self, source: _BufferedFileReader, start: int):
        self._source = source
        self._offsets = [0]
        self._saved = []
        decompressor = zlib.decompressobj(_GZIP_FIRST_BYTE)
        self.end = start
        while not decompressor.eof:
            self._saved.append((decompressor.copy(), self.end))
            self._section, self.end = self._inflate(decompressor, self.end)
            self._offsets.append(self._offsets[-1] + len(self._section))
        self._held = len(self._saved) - 1

    def size(self) -> int:
        return self._offsets[-1]

    def read_at(self, length: int, start: int) -> bytes:
        parts = []
        for index in range(
            bisect_right(self._offsets, start) - 1,
            bisect_left(self._offsets, start + length),
        ):
            if index != self._held:
                decompressor, offset = self._saved[index]
                self._held, self._section = (
                    index,
                    self._inflate(decompressor.copy(), offset)[0],
                )
            relative_start = start - self._offsets[index]
            parts.append(
                self._section[max(relative_start, 0) : relative_start + length]
            )
        return b"".join(parts)

    def _inflate(self, decompressor, offset: int) -> tuple[bytes, int]:
        parts, size = [], 0
        while size < _SECTION_BYTES and not decompressor.eof:
            if not (compressed := self._source.read(offset, _READ_BYTES)):
                raise _CorruptDataError("gzip member is cut off")
            try:
                parts.append(decompressor.decompress(compressed))
            except zlib.error:
                raise _CorruptDataError("gzip member is corrupt") from None
            offset = offset + len(compressed) - len(decompressor.unused_data)
            size = size + len(parts[-1])
        return b"".join(parts), offset


def encode_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its content length and block digest, optionally as a standalone gzip member."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in {**fields, **integrity_fields}.items()
            ),
        ]
    )
    record = b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_FIRST_BYTE) if compress else record


def scan_records(file: pa.NativeFile) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped file. Together they cover every byte.

    After a validation error, scanning resumes at the next gzip member or version line that passes all checks. The
    search begins one byte after the start of the corrupt record, because its declared length cannot be trusted.

    A gzip member that fails its checksum is treated as entirely corrupt. A valid member is scanned like a plain file,
    and all of its entries report the member's start and end offsets.
    """
    return _scan(_BufferedFileReader(file), with_members=True)


def _scan(
    source: _BufferedFileReader, with_members: bool
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range = 0, None
    while offset < source.size:
        try:
            is_member = (
                with_members and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            entries = (
                _read_member_entries(source, offset)
                if is_member
                else [_parse_record(source, offset)]
            )
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(
                offset, source.size, str(error)
            )
            offset = _find_next_record_start(source, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        for entry in entries:
            yield entry
        offset, corrupt_range = entry.end, None
    if corrupt_range:
        yield corrupt_range


def _find_next_record_start(source: _BufferedFileReader, start: int) -> int:
    for offset in range(start, source.size, _READ_BYTES):
        if match := _RECORD_START.search(source.read(offset, 2 * _READ_BYTES)):
            return offset + match.start()
    return source.size


def _read_member_entries(
    source: _BufferedFileReader, start: int
) -> Iterator[Record | CorruptRange]:
    member = _GzipMemberReader(source, start)
    entries = _scan(_BufferedFileReader(member), with_members=False)
    # Corrupt ranges are never adjacent, so a member with any valid record has one among its first two entries.
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        raise _CorruptDataError(
            first_entries[0].problem if first_entries else "gzip member is empty"
        )

    def with_member_offsets(entry: Record | CorruptRange) -> Record | CorruptRange:
        if isinstance(entry, CorruptRange):
            return CorruptRange(
                start,
                member.end,
                f"{entry.problem} (inflated bytes {entry.start} to {entry.end})",
            )
        return entry._replace(start=start, end=member.end)

    return map(with_member_offsets, chain(first_entries, entries))


def _parse_record(source: _BufferedFileReader, start: int) -> Record:
    header = source.read(start, _READ_BYTES)
    if not (version := _VERSION_LINE.match(header)):
        raise _CorruptDataError("no version line")
    while BLANK_LINE not in header:
        if b"\0" in header or start + len(header) == source.size:
            raise _CorruptDataError("header is cut off")
        header = source.read(start, 2 * len(header))
    header = header[: header.index(BLANK_LINE)]
    fields = _parse_header_fields(header[version.end() :].decode(errors="replace"))

    block_start = start + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    if source.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptDataError("block does not end at its stated length")
    block = source.read(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptDataError("block does not match its digest")
    return Record(start, block_start + length + len(BLANK_LINE), fields, block)


def _parse_header_fields(header: str) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n"):
        if not (field := _FIELD.fullmatch(line)):
            raise _CorruptDataError("header has a malformed line")
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if (name := field[1].lower()) in fields and name in _MANDATORY_FIELDS:
            raise _CorruptDataError(f"header repeats {name}")
        fields[name] = field[2].strip()
    if missing := [name for name in _MANDATORY_FIELDS if name not in fields]:
        raise _CorruptDataError(f"header lacks {missing[0]}")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("length is not a number")
    return fields


def _digest_matches(labelled_digest: str, content: bytes) -> bool:
    """Verify a hex or Base32 digest. Returns True if the digest is missing or its algorithm is unsupported."""
    algorithm, _, expected = labelled_digest.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
