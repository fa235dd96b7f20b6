"""Split page archive files into byte ranges, and read each task's ranges as batches of lines.

Spark's built-in readers cannot split a gzip file, and its writers produce one member per file, so
tasks access the files through PyArrow instead.
"""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from shelfmart.sources.gzip_members import (
    TRAILER_BYTES,
    Entry,
    GzipMembers,
    compress_to_members,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_LABEL = "(?:collection_date|file_name)="
APPEND_PREFIX = "seq-"

# Each row is a line, or a corrupt byte range if ``torn_bytes`` is greater than 0.
LINE_SCHEMA = (
    "file_name string, path string, line_seq bigint, offset bigint, position bigint, "
    "line binary, torn_bytes bigint"
)
# Number of low bits of ``line_seq`` that hold the line index. The high bits hold the range number.
LINE_BITS = 33

MIN_RANGE_BYTES = 16 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_BYTES_PER_ROW = 256


class ByteRange(NamedTuple):
    """A numbered split of the file span being read, which runs from ``first`` to ``last``."""

    number: int
    path: str
    start: int
    end: int
    first: int
    last: int


class ArchiveFolder:
    """An archive folder at an absolute Hadoop path. All other paths are relative to it."""

    def __init__(self, root: str):
        scheme, _, location = root.partition(":")
        if scheme == "file":
            self.system = fs.LocalFileSystem()
            self.root = location
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self.system, self.root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, '/:@')}"
            )

    def file_sizes(self, prefix: str = "") -> dict[str, int]:
        """Return file sizes for entries whose names, after any label, start with ``prefix``."""
        pattern = re.compile(f"(?:{ENTRY_LABEL})?{prefix}")
        pending = [
            entry
            for entry in self._listing(self.root)
            if pattern.match(entry.base_name)
        ]
        sizes = {}
        while pending:
            info = pending.pop()
            if info.is_file:
                sizes[info.path.removeprefix(self.root).lstrip("/")] = info.size
            else:
                pending += self._listing(info.path)
        return sizes

    def whole_until(self, path: str, min_offset: int, size: int) -> int:
        """Return the end offset of the last valid member, skipping bytes before ``min_offset``."""
        with self._open(path) as file:
            return GzipMembers(file, size).whole_until(min_offset)

    def trailer(self, path: str, end: int) -> str:
        """Return the hex trailer of a member assumed to end at ``end``, or "" if out of bounds."""
        with self._open(path) as file:
            if not TRAILER_BYTES <= end <= file.size():
                return ""
            return file.read_at(TRAILER_BYTES, end - TRAILER_BYTES).hex()

    def read(
        self, ranges: Iterable[ByteRange], rescue: bool = True
    ) -> Iterator[pa.RecordBatch]:
        """Yield the lines and corrupt bytes in ``ranges``, in batches of a few megabytes."""
        for range_id, path, start, end, span_start, span_end in ranges:
            line_seq = range_id << LINE_BITS
            with self._open(path) as file:
                members = GzipMembers(file, span_end, rescue)
                for entries in _batch_entries(
                    members.entries(start, end, start == span_start)
                ):
                    yield _to_record_batch(
                        self._entry_name(path), path, line_seq, entries
                    )
                    line_seq += len(entries)

    def write(self, path: str, lines: Iterable[bytes]) -> None:
        """Atomically write a multi-member gzip file, overwriting any earlier attempt's output."""
        temp_path = f"{self.root}/_draft-{uuid.uuid4().hex}"
        target = f"{self.root}/{path}"
        with self.system.open_output_stream(temp_path, compression=None) as file:
            file.writelines(compress_to_members(lines))
        self.system.create_dir(target.rpartition("/")[0])
        self.system.move(temp_path, target)

    def _entry_name(self, path: str) -> str:
        partition_pattern = rf"/{ENTRY_LABEL}([^/]+)/(?:{APPEND_PREFIX}\d+/)?[^/]+$"
        match = re.search(partition_pattern, f"{self.root}/{path}")
        return unquote(match[1]) if match else path.rpartition("/")[2]

    def _listing(self, folder: str) -> list[fs.FileInfo]:
        infos = self.system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [
            info
            for info in infos
            if not re.search(r"^[_.]|\._COPYING_$", info.base_name)
        ]

    def _open(self, path: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.root}/{path}")


def plan_tasks(
    spans: Mapping[str, tuple[int, int]], cores: int, max_task_bytes: int
) -> list[list[ByteRange]]:
    """Split the file spans into equally sized tasks, enough to use all cores.

    Spans are concatenated in path order and split at fixed intervals, so a large file is spread
    across many tasks and small files are packed into one.
    """
    total_bytes = sum(span_end - span_start for span_start, span_end in spans.values())
    task_bytes = min(max(total_bytes // cores + 1, MIN_RANGE_BYTES), max_task_bytes)
    tasks, range_ids, remaining_bytes = [], count(), 0
    for path, (span_start, span_end) in sorted(spans.items()):
        start = span_start
        while start < span_end:
            if not remaining_bytes:
                tasks.append([])
                remaining_bytes = task_bytes
            end = min(start + remaining_bytes, span_end)
            tasks[-1].append(
                ByteRange(next(range_ids), path, start, end, span_start, span_end)
            )
            remaining_bytes = remaining_bytes - (end - start)
            start = end
    return tasks


def _batch_entries(entries: Iterable[Entry]) -> Iterator[list[Entry]]:
    batch, size = [], 0
    for entry in entries:
        batch.append(entry)
        size += len(entry.content) + _BYTES_PER_ROW
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _to_record_batch(
    file_name: str, path: str, first_seq: int, entries: list[Entry]
) -> pa.RecordBatch:
    offsets, positions, contents, corrupt_bytes, _ = zip(*entries)
    return pa.record_batch(
        {
            "file_name": pa.repeat(file_name, len(entries)),
            "path": pa.repeat(path, len(entries)),
            "line_seq": range(first_seq, first_seq + len(entries)),
            "offset": offsets,
            "position": positions,
            "line": contents,
            "torn_bytes": corrupt_bytes,
        }
    )
