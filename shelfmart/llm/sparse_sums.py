"""Sum sparse count vectors per group.

``Summarizer.sum`` does the same, but holds a dense vector for each group in each task. Here sums
stay sparse and are shuffled in index blocks, which handles both many groups and skewed groups.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmart.llm.arrays import Ragged, lists_to_ragged, run_starts

BLOCK_BITS = 16
# Approximate number of bytes of vectors a task buffers before emitting partial sums.
MAX_BUFFER_BYTES = 32 * 1024 * 1024

_INDEX_BITS = 32


def sum_vectors(vectors: DataFrame, group: list[str]) -> DataFrame:
    """Sum vectors of ``indices`` and integer ``values`` to a ``count`` per group and ``index``."""
    key_schema = ", ".join(f"{column} string" for column in group)
    blocks = vectors.select(*group, "indices", "values").mapInArrow(
        partial(_partial_sums, group),
        f"{key_schema}, block long, places array<int>, counts array<long>",
    )
    return blocks.groupBy(*group, "block").applyInArrow(
        _merged, f"{key_schema}, index long, count long"
    )


def _partial_sums(
    group: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for vectors in _coalesce_batches(batches):
        group_ids = (
            vectors.select(group)
            .to_pandas()
            .groupby(group, sort=False)
            .ngroup()
            .to_numpy()
        )
        indices = lists_to_ragged(vectors["indices"])
        packed_keys = (
            np.repeat(group_ids << _INDEX_BITS, indices.lengths) | indices.values
        )
        codes, unique_keys = pd.factorize(packed_keys, sort=True)
        counts = np.bincount(codes, lists_to_ragged(vectors["values"]).values).astype(
            np.int64
        )

        starts = run_starts(unique_keys >> BLOCK_BITS)
        offsets = np.append(starts, len(unique_keys))
        first_rows = np.unique(group_ids, return_index=True)[1][
            unique_keys[starts] >> _INDEX_BITS
        ]
        local_indices = (unique_keys % (1 << BLOCK_BITS)).astype(np.int32)
        yield pa.record_batch(
            {
                **{column: vectors[column].take(first_rows) for column in group},
                "block": unique_keys[starts] % (1 << _INDEX_BITS) >> BLOCK_BITS,
                "places": Ragged(local_indices, offsets).to_list_array(),
                "counts": Ragged(counts, offsets).to_list_array(),
            }
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= MAX_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1 << BLOCK_BITS, np.int64)
    for batch in batches:
        np.add.at(
            totals,
            lists_to_ragged(batch["places"]).values,
            lists_to_ragged(batch["counts"]).values,
        )
    local_indices = np.flatnonzero(totals)
    sums = batch.drop_columns(["block", "places", "counts"]).take(
        np.zeros_like(local_indices)
    )
    sums = sums.append_column(
        "index", pa.array(local_indices + (batch["block"][0].as_py() << BLOCK_BITS))
    )
    yield sums.append_column("count", pa.array(totals[local_indices]))
