"""Compact serialization of a large block's tiles for the shuffle to their comparison cells.

Each tile is compared with many others, so its texts are converted to shingle sets once and packed
into one row. Shingles unique to one member of the block cannot contribute to an overlap and are
kept only as a count. The rest are dictionary-encoded, most frequent first, and each set is
delta-encoded. For a near-duplicate almost all deltas are 1, so it compresses to little more than
its difference from the tile's typical text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import Ragged, lists_to_ragged
from shelfmart.llm.shingles import shingle_sets

TILE_KEY = ["block", "tile"]

_MEMBER_COLUMNS = ["doc_id", "tile", "copies", "blocks", "clique"]


def to_shingle_sets(seats: pa.Table, shingle_words: int) -> pa.Table:
    """Return tile members with their text replaced by ``n_shingles`` and ``shingles``."""
    sets = shingle_sets(seats["text"].combine_chunks(), shingle_words)
    members = seats.select(_MEMBER_COLUMNS).append_column(
        "n_shingles", pa.array(sets.lengths)
    )
    return members.append_column("shingles", sets.to_list_array())


def packed_tiles(seats: DataFrame, shingle_words: int) -> DataFrame:
    """Pack each tile's texts into one row of ``block``, ``tile``, ``partners`` and ``packed``."""

    def count_doc_freqs(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
        shingles, doc_freqs = np.unique(sets.values, return_counts=True)
        key_columns = {
            column: pa.repeat(tile[column][0], len(shingles)) for column in TILE_KEY
        }
        return pa.table(
            key_columns | {"shingle": shingles.view(np.int64), "holders": doc_freqs}
        )

    def pack_tile(tile: pa.Table, unshared: pa.Table) -> pa.Table:
        packed = pack(
            to_shingle_sets(tile, shingle_words),
            unshared["shingle"].to_numpy().view(np.uint64),
        )
        return tile.select([*TILE_KEY, "partners"])[:1].append_column(
            "packed", pa.array([packed])
        )

    unshared = (
        seats.groupBy(*TILE_KEY)
        .applyInArrow(
            count_doc_freqs, "block long, tile long, shingle long, holders long"
        )
        .groupBy("block", "shingle")
        .agg(F.sum("holders").alias("holders"), F.min("tile").alias("tile"))
        .where("holders = 1")
    )
    tiles = seats.groupBy(*TILE_KEY).cogroup(unshared.groupBy(*TILE_KEY))
    return tiles.applyInArrow(
        pack_tile, "block long, tile long, partners long, packed binary"
    )


def pack(members: pa.Table, unshared: np.ndarray) -> bytes:
    """Serialize ``to_shingle_sets`` rows without ``unshared``; ``n_shingles`` still counts them."""
    sets = lists_to_ragged(members["shingles"].combine_chunks())
    sets = sets.where(~np.isin(sets.values, unshared))
    shingles, codes, doc_freqs = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-doc_freqs, kind="stable")
    flat_indices = np.sort(
        sets.owners * len(shingles) + np.argsort(frequency_order)[codes]
    )
    deltas = np.diff(flat_indices, prepend=0)
    deltas = Ragged(
        deltas.astype(np.min_scalar_type(deltas.max(initial=0))), sets.offsets
    )

    table = members.drop_columns("shingles").append_column(
        "steps", deltas.to_list_array()
    )
    table = table.replace_schema_metadata(
        {b"shingles": shingles[frequency_order].tobytes()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    """Deserialize the rows written by ``pack``. Shingle order within a set is not guaranteed."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    table = pa.ipc.open_stream(packed, options=options).read_all()
    shingles = np.frombuffer(table.schema.metadata[b"shingles"], np.uint64)
    deltas = lists_to_ragged(table["steps"].combine_chunks())
    codes = np.cumsum(deltas.values, dtype=np.int64) - deltas.owners * len(shingles)
    sets = Ragged(shingles[codes], deltas.offsets)
    members = table.drop_columns("steps").replace_schema_metadata()
    return members.append_column("shingles", sets.to_list_array())
