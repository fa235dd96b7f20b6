"""Find trie nodes and aggregate their subtree totals in a single bottom-up pass.

An *entry* is a path of turn digests plus the partial totals for its last node. Every path starts
with a root digest, so position ``d`` is the node at depth ``d``. Entries are sorted by path, which
keeps each subtree contiguous. Within a range of entries, only nodes on the first or last path can
therefore have members outside that range. These nodes stay *open* and become the entries of a
later pass; all other nodes are *closed* and their totals are final.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    lists_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix_hashes,
)

DIGEST_BYTES = 16
TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
ENTRY_COLUMNS = ["path", "words", "conv_id", *TOTAL_COLUMNS, "ends_sha256"]

# Only open nodes have a path. A node that closes before its parent stores ``parent_key``, which
# matches the ``key`` the parent gets when it closes.
TRIE_NODE_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "words": pa.list_(pa.int32()),
        **dict.fromkeys(("conv_id", *TOTAL_COLUMNS), pa.int64()),
        "ends_sha256": pa.string(),
        **dict.fromkeys(("depth", "parent_conv_id"), pa.int64()),
        **dict.fromkeys(("key", "parent_key"), pa.binary()),
    }
)

# ``at`` indexes the flattened turns of all entries; ``ending`` indexes the entry that holds the
# node's ``ends_sha256`` digest.
_NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in (
            "at",
            "ending",
            "awaited",
            "conv_id",
            "parent_conv_id",
            *TOTAL_COLUMNS,
        )
    ]
)


def peel_stretch(
    batches: Iterable[pa.RecordBatch], is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted entries into trie nodes, carrying open nodes over between batches.

    If ``is_whole`` is true, the batches hold all remaining entries and every node is closed.
    """
    pending = []
    for batch in batches:
        closed_nodes, open_nodes = aggregate_trie_nodes(
            pa.concat_batches([*pending, _conform_to_node_schema(batch)]), False
        )
        pending = [open_nodes]
        yield closed_nodes
    for entries in pending:
        yield aggregate_trie_nodes(entries, True)[0] if is_whole else entries


def aggregate_trie_nodes(
    entries: pa.RecordBatch, is_whole: bool
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Aggregate a batch of entries and return its closed and open nodes.

    At each depth, the entries that end there are combined with the nodes one level deeper,
    truncated by one turn. Grouping them by prefix yields this level's nodes and subtree totals.
    """
    words = lists_to_ragged(entries["words"])
    digests = to_utf8_bytes(entries["path"]).values.view("<u8").reshape(-1, 2)
    depths = np.arange(len(digests)) - words.offsets[words.owners]
    keys = _prefix_keys(digests, depths)
    on_boundary = (
        np.zeros(len(keys), bool)
        if is_whole
        else _is_on_boundary_path(keys, depths, words)
    )

    terminal_nodes = _build_terminal_nodes(entries, words)[
        np.argsort(words.lengths, kind="stable")
    ]
    by_depth = Ragged(
        terminal_nodes, lengths_to_offsets(np.bincount(words.lengths - 1))
    ).rows()
    children = terminal_nodes[:0]
    closed_nodes = []
    open_nodes = []
    for level_terminals in reversed(by_depth):
        level, node_indices = _merge_partial_nodes(
            np.concatenate([_parent_contributions(children), level_terminals]), keys
        )
        children["parent_conv_id"] = level["conv_id"][node_indices[: len(children)]]
        open_nodes.append(level[on_boundary[level["at"]]])
        children = level[~on_boundary[level["at"]]]
        children["n_leaves"] += children["n_children"] == 0
        children["saved_tokens"] += (children["n_convs"] - 1) * words.values[
            children["at"]
        ]
        closed_nodes.append(children)

    closed_nodes = np.concatenate(closed_nodes)
    open_nodes = np.sort(np.concatenate(open_nodes), order="at")
    positions = closed_nodes["at"]
    has_open_parent = on_boundary[positions - 1]
    lengths = depths[open_nodes["at"]] + 1
    open_path_indices = concat_ranges(open_nodes["at"] + 1 - lengths, lengths)
    return (
        _nodes_to_batch(
            closed_nodes,
            entries,
            depth=depths[positions],
            parent_conv_id=pa.array(
                closed_nodes["parent_conv_id"],
                mask=has_open_parent | (depths[positions] == 0),
            ),
            key=_as_binary(
                keys[positions[closed_nodes["awaited"] > 0]], closed_nodes["awaited"]
            ),
            parent_key=_as_binary(
                keys[positions[has_open_parent] - 1], has_open_parent
            ),
        ),
        _nodes_to_batch(
            open_nodes,
            entries,
            path=_as_binary(digests[open_path_indices], lengths),
            words=Ragged(
                words.values[open_path_indices], lengths_to_offsets(lengths)
            ).to_list_array(),
        ),
    )


def _prefix_keys(digests: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Compute a 128-bit key per path prefix by summing its turn digests, each mixed with depth."""
    mixed = mix_hashes(mix_hashes(digests + mix_hashes(depths)[:, None]))
    sums = np.cumsum(mixed, axis=0)
    return sums - sums[np.arange(len(depths)) - depths]


def _is_on_boundary_path(
    keys: np.ndarray, depths: np.ndarray, paths: Ragged
) -> np.ndarray:
    """Return a mask of the positions whose node also lies on the first or last path."""
    on_boundary = np.zeros(len(keys), bool)
    for start, end in (paths.offsets[:2], paths.offsets[-2:]):
        on_boundary |= (keys == keys[np.minimum(start + depths, end - 1)]).all(axis=1)
    return on_boundary


def _build_terminal_nodes(entries: pa.RecordBatch, paths: Ragged) -> np.ndarray:
    nodes = np.zeros(len(entries), _NODE_DTYPE)
    nodes["at"] = paths.offsets[1:] - 1
    nodes["ending"] = np.where(
        entries["ends_sha256"].is_valid(), np.arange(len(entries)), -1
    )
    for name in ("conv_id", *TOTAL_COLUMNS):
        nodes[name] = entries[name]
    nodes["awaited"] = nodes["n_children"] > 0
    return nodes


def _parent_contributions(children: np.ndarray) -> np.ndarray:
    """Convert closed nodes into partial aggregates for their parents."""
    partials = children.copy()
    partials["at"] -= 1
    partials["ending"], partials["awaited"], partials["n_children"] = -1, 0, 1
    return partials


def _merge_partial_nodes(
    partials: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial aggregates by prefix key; return the nodes and each partial's node index."""
    order = np.lexsort(keys[partials["at"]].T)
    partials = partials[order]
    starts = run_starts(*keys[partials["at"]].T)
    nodes = partials[starts]
    reducers = {
        "at": np.minimum,
        "conv_id": np.minimum,
        "ending": np.maximum,
        "awaited": np.maximum,
    }
    for name, reducer in (reducers | dict.fromkeys(TOTAL_COLUMNS, np.add)).items():
        nodes[name] = reducer.reduceat(partials[name], starts)
    return nodes, np.searchsorted(starts, np.argsort(order), "right") - 1


def _as_binary(digests: np.ndarray, digests_per_row: np.ndarray) -> pa.Array:
    rows = Ragged(
        digests.reshape(-1).view(np.uint8),
        lengths_to_offsets(digests_per_row) * DIGEST_BYTES,
    )
    return rows.to_bytes_array(pa.binary())


def _nodes_to_batch(
    nodes: np.ndarray, entries: pa.RecordBatch, **extra_columns
) -> pa.RecordBatch:
    end_digests = entries["ends_sha256"].take(
        pa.array(nodes["ending"], mask=nodes["ending"] < 0)
    )
    aggregates = {name: nodes[name] for name in ("conv_id", *TOTAL_COLUMNS)}
    return _conform_to_node_schema(
        pa.record_batch(aggregates | {"ends_sha256": end_digests} | extra_columns)
    )


def _conform_to_node_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Conform a batch to ``TRIE_NODE_SCHEMA``, filling missing columns with nulls."""
    names = set(batch.schema.names)
    columns = [
        batch[f.name] if f.name in names else pa.nulls(len(batch), f.type)
        for f in TRIE_NODE_SCHEMA
    ]
    return pa.record_batch(columns, schema=TRIE_NODE_SCHEMA)
