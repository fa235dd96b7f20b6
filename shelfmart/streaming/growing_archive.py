"""Streaming source for the lines of a gzip archive whose files are still being appended to.

Spark's file source reads each file only once. This source instead tracks a byte offset per file:
the end of its last complete gzip member. A micro-batch is the bytes between two offsets, read in
parallel ranges, so replays are deterministic. An incomplete member stays beyond the offset until
it is completed or a later member shows that it was truncated.

The offset also stores the last complete member's trailer (checksum and length). A replaced file,
such as a salvaged copy, has different bytes there, so it is not mistaken for an appended one.
"""

import json
import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shelfmart.sources import files
from shelfmart.sources.archive import max_task_bytes
from shelfmart.sources.archive_ranges import (
    APPEND_PREFIX,
    LINE_SCHEMA,
    ArchiveFolder,
    plan_tasks,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Offset = dict[str, dict[str, int | str]]


class FileState(NamedTuple):
    """A file's size, and the end offset and trailer of its last complete gzip member."""

    size: int = 0
    position: int = 0
    trailer: str = ""


def stream_lines(spark: SparkSession, root: str, checkpoint_dir: str) -> DataFrame:
    """Stream an archive's lines and corrupt byte ranges in the format of ``archive.read_lines``.

    A file may be deleted once it is read, but one that shrinks or is replaced fails the stream
    before more of it is read. File sizes are cached in ``checkpoint_dir``, so that a restart
    does not rescan files that have not grown.
    """
    # Without this, an availableNow run would terminate after replaying an interrupted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(GrowingArchive)
    return spark.readStream.format(GrowingArchive.name()).load(
        root=files.qualify_path(spark, root),
        notes=files.qualify_path(spark, checkpoint_dir),
        cores=spark.sparkContext.defaultParallelism,
        max_task_bytes=max_task_bytes(spark),
    )


class GrowingArchive(DataSource):
    """Spark data source for the archive, configured by ``stream_lines``."""

    @classmethod
    def name(cls) -> str:
        return "shelfmart_archive"

    def schema(self) -> str:
        return LINE_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return MemberReader(self.options)


class MemberReader(DataSourceStreamReader):
    """Tracks the end of each file's last complete gzip member and reads between those offsets."""

    def __init__(self, options: Mapping[str, str]):
        self._archive = ArchiveFolder(options["root"])
        self._notes = ArchiveFolder(options["notes"])
        self._task_limits = int(options["cores"]), int(options["max_task_bytes"])

    def initialOffset(self) -> Offset:
        return {"whole_until": {}}

    def latestOffset(self) -> Offset:
        cached_states = self._read_notes()
        states = {
            path: self._advanced(path, cached_states.get(path, FileState()), size)
            for path, size in sorted(self._archive.file_sizes().items())
        }
        if states != cached_states:
            with self._notes.system.open_output_stream(self._notes_file) as stream:
                stream.write(json.dumps(states).encode())
        return {
            "whole_until": {
                path: state.position for path, state in states.items() if state.position
            },
            "trailers": {
                path: state.trailer for path, state in states.items() if state.trailer
            },
        }

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        start_offsets = start["whole_until"]
        byte_ranges = {
            path: (start_offsets.get(path, 0), end_pos)
            for path, end_pos in end["whole_until"].items()
        }
        for path, trailer in start.get("trailers", {}).items():
            start_pos, end_pos = byte_ranges.get(path, (0, 0))
            if (
                start_pos != end_pos
                and self._archive.trailer(path, start_pos) != trailer
            ):
                raise OSError(
                    f"archive file {path} was replaced after {start_pos} bytes had been read"
                )
        return [
            InputPartition(task)
            for task in plan_tasks(byte_ranges, *self._task_limits) or [[]]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._archive.read(partition.value)

    def _advanced(self, path: str, previous: FileState, size: int) -> FileState:
        if size < previous.position:
            raise OSError(
                f"archive file {path} has shrunk from {previous.position} to {size} bytes"
            )
        if size == previous.size:
            return previous
        if f"/{APPEND_PREFIX}" in path:
            # Files from a numbered append are only published once they are complete.
            return FileState(size, size)
        if (
            previous.trailer
            and self._archive.trailer(path, previous.position) != previous.trailer
        ):
            raise OSError(
                f"archive file {path} was replaced since it had {previous.size} bytes"
            )
        position = self._archive.whole_until(path, previous.position, size)
        return FileState(size, position, self._archive.trailer(path, position))

    @property
    def _notes_file(self) -> str:
        return f"{self._notes.root}/archive_sizes.json"

    def _read_notes(self) -> dict[str, FileState]:
        """Load cached file states. A missing or truncated cache only costs a file tail rescan."""
        try:
            with self._notes.system.open_input_stream(self._notes_file) as stream:
                return {
                    path: FileState(*state)
                    for path, state in json.loads(stream.read()).items()
                }
        except (FileNotFoundError, ValueError):
            return {}
