"""Group large numbers of (key, document) postings using about five shuffle bytes each.

Shuffling one row per posting would cost several times the size of the source text. Instead, each
task buffers a few million postings and emits one row per bucket (the ``lane`` column), containing
the bucket's keys and delta-encoded document ids. When there are more buckets than one task can
fill, postings are first shuffled by bucket group and then repartitioned by bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmart.llm.arrays import Ragged, to_utf8_bytes, lengths_to_offsets, run_starts
from shelfmart.llm.frames import bounded_slices, iter_text_batches

GATHERED_POSTINGS = 2_000_000
MAX_DIRECT_LANES = 32_768
BUCKETS_PER_TASK = 8

_PACKED_SCHEMA = "lane long, keys binary, steps binary, leaps binary"
# Escape value in ``steps``: the delta needs more than a byte and is the next entry in ``leaps``.
_DELTA_ESCAPE = 255


class Postings(NamedTuple):
    """Parallel arrays of 32-bit bucket ids (``lanes``), keys and document ids."""

    lanes: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray


def aggregate_by_bucket(
    texts: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    n_buckets: int,
    aggregate: Callable[[np.ndarray, np.ndarray], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Extract postings from text batches and ``aggregate`` each bucket's 32-bit keys and ids."""
    buckets_per_group = math.isqrt(n_buckets)

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _buffer_and_pack_postings(
            map(extract_postings, iter_text_batches(batches))
        )

    def pack_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _buffer_and_pack_postings(
            Postings(
                buckets // buckets_per_group,
                buckets.astype(np.int64) << 32 | keys,
                doc_ids,
            )
            for buckets, keys, doc_ids in map(
                extract_postings, iter_text_batches(batches)
            )
        )

    def repack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _buffer_and_pack_postings(
            Postings((keys >> 32).astype(np.uint32), keys.astype(np.uint32), doc_ids)
            for keys, doc_ids in (_unpack(batch, np.int64) for batch in batches)
        )

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        return aggregate(*_unpack(rows.combine_chunks().to_batches()[0], np.uint32))

    if n_buckets <= MAX_DIRECT_LANES:
        packed = texts.mapInArrow(pack_by_bucket, _PACKED_SCHEMA)
    else:
        groups = texts.mapInArrow(pack_by_group, _PACKED_SCHEMA).hint(
            "rebalance", "lane"
        )
        packed = groups.sortWithinPartitions("lane").mapInArrow(
            repack_by_bucket, _PACKED_SCHEMA
        )
    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_buckets // BUCKETS_PER_TASK,
    )
    by_bucket = packed.repartition(n_tasks, "lane").groupBy("lane")
    return by_bucket.applyInArrow(aggregate_bucket, result_schema)


def _buffer_and_pack_postings(postings: Iterable[Postings]) -> Iterator[pa.RecordBatch]:
    buffer: list[Postings] = []
    for batch in postings:
        buffer.append(batch)
        if sum(len(part.keys) for part in buffer) >= GATHERED_POSTINGS:
            yield from _pack_postings(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield from _pack_postings(*map(np.concatenate, zip(*buffer)))


def _pack_postings(
    lanes: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    # NumPy sorts small integer types in linear time.
    order = np.argsort(
        lanes.astype(np.min_scalar_type(lanes.max(initial=0))), kind="stable"
    )
    lanes = lanes[order]
    keys = keys[order]
    doc_ids = doc_ids[order]
    starts = run_starts(lanes)
    offsets = np.append(starts, len(lanes))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    overflow_idx = np.flatnonzero((deltas < 0) | (deltas >= _DELTA_ESCAPE))
    overflows, deltas[overflow_idx] = deltas[overflow_idx], _DELTA_ESCAPE

    def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return Ragged(values.view(np.uint8), bounds * values.itemsize).to_bytes_array(
            pa.binary()
        )

    rows = pa.record_batch(
        {
            "lane": lanes[starts].astype(np.int64),
            "keys": to_binary(keys, offsets),
            "steps": to_binary(deltas.astype(np.uint8), offsets),
            "leaps": to_binary(overflows, np.searchsorted(overflow_idx, offsets)),
        }
    )
    return (rows[row_slice] for row_slice in bounded_slices(rows["keys"]))


def _unpack(rows: pa.RecordBatch, key_type: type) -> tuple[np.ndarray, np.ndarray]:
    keys, byte_deltas, overflows = (
        to_utf8_bytes(rows[column]) for column in ("keys", "steps", "leaps")
    )
    deltas = byte_deltas.values.astype(np.int64)
    deltas[byte_deltas.values == _DELTA_ESCAPE] = overflows.values.view(np.int64)
    prefix_sums = lengths_to_offsets(deltas)
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[byte_deltas.offsets[:-1]], byte_deltas.lengths
    )
    return keys.values.view(key_type), doc_ids
