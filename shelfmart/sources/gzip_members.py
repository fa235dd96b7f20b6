"""Read lines from any byte offset of a gzip file, skipping corrupt members.

A collector appends each page as a separate gzip *member*. A member starts with magic bytes and ends
with a checksum (RFC 1952), so a reader can resynchronize from any offset by trying each occurrence
of the magic bytes. The same scan splits a large file across tasks and skips partial data left by an
interrupted write. Text cannot contain the magic bytes, so a line is never mistaken for a member.
"""

import gzip
import re
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The gzip ID bytes plus the deflate method byte, the FNAME flag, and the fixed header size.
MAGIC = b"\x1f\x8b\x08"
HAS_NAME = 0x08
HEADER_BYTES = 10
# The member trailer holds the checksum and the uncompressed size.
TRAILER_BYTES = 8

# Reads are buffered one window at a time. Scanning and decompression run one block at a time.
WINDOW_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 16 * 1024
# Members up to this size are buffered until their checksum is verified. Larger ones are verified
# first and then decompressed again. This also caps the bytes copied from a corrupt range.
MAX_HELD_BYTES = 128 * 1024 * 1024
# Target uncompressed member size for writes. Deflate has a 32 KB window, so larger members would
# barely improve compression.
MEMBER_BYTES = 256 * 1024


def compress_to_members(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Compress lines into small, independently readable members, split at line boundaries."""
    content = bytearray()
    for line in lines:
        content += line + b"\n"
        if len(content) >= MEMBER_BYTES:
            yield gzip.compress(content, zlib.Z_DEFAULT_COMPRESSION, mtime=0)
            content.clear()
    if content:
        yield gzip.compress(content, zlib.Z_DEFAULT_COMPRESSION, mtime=0)


class Member(NamedTuple):
    """The byte range and decompressed content of a valid member."""

    start: int
    end: int
    blocks: Iterable[bytes]


class Entry(NamedTuple):
    """A corrupt range at ``offset``, or a line that ends in the member at ``offset``.

    ``position`` is the line's index among the lines that end in that member.
    """

    offset: int
    position: int
    content: bytes
    torn_bytes: int = 0
    has_line_end: bool = False


class GzipMembers:
    """A reader for the first ``size`` bytes of a seekable file. Concurrent appends are ignored.

    A corrupt member yields no lines. With ``rescue``, a multi-line member that is only truncated
    yields the lines that end before the truncation point, without checksum verification.
    """

    def __init__(self, file: BinaryIO, size: int, rescue: bool = False):
        self._file, self._rescue = file, rescue
        self.size = size
        self._window_start, self._window = 0, b""

    def entries(self, start: int, end: int, is_member_start: bool) -> Iterator[Entry]:
        """Yield a byte range's entries. Adjacent ranges yield each entry exactly once, in order.

        Unless ``start`` is a known member boundary, everything through the first newline belongs
        to the previous range, which reads past its own end. This lets a line span members.
        """
        first_member = self._next_member(start, self.size if is_member_start else end)
        if not (first_member or is_member_start):
            return
        should_emit = is_member_start
        for entry in self._entries_from(
            start if is_member_start else first_member.start, first_member
        ):
            if should_emit:
                yield entry
            if entry.has_line_end:
                if entry.offset >= end:
                    return
                should_emit = True

    def whole_until(self, min_offset: int) -> int:
        """Scan backwards and return the end offset of the last valid member.

        Returns ``min_offset`` if no valid member starts at or after it.
        """
        for stop in range(self.size, min_offset, -WINDOW_BYTES):
            for start in reversed(
                list(self._headers(max(stop - WINDOW_BYTES, min_offset), stop))
            ):
                if member := self._member_at(start):
                    return member.end
        return min_offset

    def _entries_from(self, at: int, member: Member | None) -> Iterator[Entry]:
        line_parts: list[bytes] = []
        while at < self.size:
            if corrupt_bytes := (member.start if member else self.size) - at:
                yield Entry(
                    at,
                    0,
                    self._read(at, min(corrupt_bytes, MAX_HELD_BYTES)),
                    corrupt_bytes,
                )
                recovered = (
                    self._lines_before_cut(at, at + corrupt_bytes)
                    if self._rescue
                    else ()
                )
                yield from (
                    Entry(at, *indexed_line) for indexed_line in enumerate(recovered, 1)
                )
            if not member:
                return
            offset, at, position = member.start, member.end, 0
            for block in member.blocks:
                *terminated_parts, remainder = block.split(b"\n")
                for part in terminated_parts:
                    yield Entry(
                        offset,
                        position,
                        b"".join([*line_parts, part]),
                        has_line_end=True,
                    )
                    line_parts, position = [], position + 1
                line_parts.append(remainder)
            member = self._next_member(at, self.size)
            if any(line_parts) and (not member or member.start > at):
                yield Entry(offset, position, b"".join(line_parts))
                line_parts = []

    def _lines_before_cut(self, start: int, stop: int) -> Iterator[bytes]:
        """Recover lines from a truncated member.

        Only lines followed by more text are recovered, so a single-line member yields nothing.
        """
        # Another corrupt member from the same writer may follow, with the same header flags.
        header_prefix = self._read(start, len(MAGIC) + 1)
        headers = self._headers(start + 1, stop)
        matches = (
            at for at in headers if self._read(at, len(header_prefix)) == header_prefix
        )
        reader = GzipMembers(self._file, next(matches, stop))
        if not reader._is_cut_short(start):
            return
        buffer = bytearray()
        with suppress(EOFError):
            for block, _ in reader._unpack(start):
                buffer += block
                if (end := buffer.rfind(b"\n", -len(block) - 1, -1)) >= 0:
                    yield from bytes(buffer[:end]).split(b"\n")
                    del buffer[: end + 1]

    def _is_cut_short(self, start: int) -> bool:
        """Return whether a member is truncated, reaching EOF without any other error."""
        try:
            deque(self._unpack(start), maxlen=0)
        except (zlib.error, EOFError) as error:
            return isinstance(error, EOFError)
        return False

    def _next_member(self, start: int, stop: int) -> Member | None:
        return next(
            filter(None, map(self._member_at, self._headers(start, stop))), None
        )

    def _headers(self, start: int, stop: int) -> Iterator[int]:
        """Yield the offsets of candidate member headers in a range."""
        for at in range(start, stop, BLOCK_BYTES):
            block = self._read(at, min(BLOCK_BYTES, stop - at) + len(MAGIC) - 1)
            yield from (at + match.start() for match in re.finditer(MAGIC, block))

    def _member_at(self, start: int) -> Member | None:
        buffered_blocks, total_bytes = [], 0
        try:
            for block, end in self._unpack(start):
                total_bytes += len(block)
                if total_bytes <= MAX_HELD_BYTES:
                    buffered_blocks.append(block)
        except (zlib.error, EOFError):
            return None
        if self._swallows_header(start):
            return None
        lazy_blocks = (block for block, _ in self._unpack(start))
        return Member(
            start,
            end,
            buffered_blocks if total_bytes <= MAX_HELD_BYTES else lazy_blocks,
        )

    def _swallows_header(self, start: int) -> bool:
        """Return whether a truncated header reads the next header as part of its FNAME field."""
        header = self._read(start, 1024)
        name_end = header.find(b"\0", HEADER_BYTES) if header[3] & HAS_NAME else 0
        return self._next_member(start + 1, start + name_end) is not None

    def _unpack(self, at: int) -> Iterator[tuple[bytes, int]]:
        """Decompress one member, yielding each block with the file offset consumed so far."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof:
            if not (compressed := self._read(at, BLOCK_BYTES)):
                raise EOFError
            block = decompressor.decompress(compressed)
            at += len(compressed) - len(decompressor.unused_data)
            yield block, at

    def _read(self, start: int, count: int) -> bytes:
        end = min(start + count, self.size)
        if (
            not self._window_start
            <= start
            <= end
            <= self._window_start + len(self._window)
        ):
            self._file.seek(start)
            self._window_start, self._window = start, self._file.read(
                max(count, WINDOW_BYTES)
            )
        return self._window[start - self._window_start : end - self._window_start]
