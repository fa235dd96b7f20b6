"""Serialize rows for shuffling as *packs*: compressed Parquet blobs, one per target partition.

Shuffle compression is row-oriented and lightweight. Keys, prices and ranks take a fraction of the
space in a columnar format. Packing also sorts a bounded number of rows at a time, so it never spills.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANE = "lane"
PACK_SCHEMA = f"{LANE} int, pack binary"
# Buffering this many fact rows before packing takes about 60 MB.
MAX_WAITING_ROWS = 1_000_000


def packed(
    rows: DataFrame, order: Sequence[str], delta_cols: Sequence[str] = ()
) -> DataFrame:
    """Pack rows by ``lane`` within each input partition, sorting each pack by ``order``.

    ``delta_cols`` lists the integer columns to delta-encode. Their consecutive values should
    be close together in that sort order.
    """

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            sort_indices = pc.sort_indices(
                table, [(name, "ascending") for name in (LANE, *order)]
            )
            lanes, starts = np.unique(table[LANE].take(sort_indices), return_index=True)
            for lane, lane_indices in zip(
                lanes, np.split(sort_indices.to_numpy(), starts[1:])
            ):
                yield pack(
                    int(lane), table.drop_columns(LANE).take(lane_indices), delta_cols
                )

    return rows.mapInArrow(pack_lanes, PACK_SCHEMA)


def pack(lane: int, rows: pa.Table, delta_cols: Sequence[str] = ()) -> pa.RecordBatch:
    """Serialize rows from one lane into a single row matching ``PACK_SCHEMA``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        compression_level=6,
        use_dictionary=False,
        column_encoding=dict.fromkeys(delta_cols, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return pa.record_batch(
        {LANE: pa.array([lane], pa.int32()), "pack": [bytes(sink.getvalue())]}
    )


def unpack(
    packs: Iterable[pa.BinaryScalar], columns: list[str] | None = None
) -> pa.Table:
    """Deserialize one or more packs into a table, optionally reading only ``columns``."""
    files = (pq.ParquetFile(pa.BufferReader(payload.as_buffer())) for payload in packs)
    tables = (file.read(columns, use_threads=False) for file in files)
    return pa.concat_tables(tables).combine_chunks()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= MAX_WAITING_ROWS:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()
