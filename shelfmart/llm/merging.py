"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from shelfmart.llm.arrays import Ragged, lengths_to_offsets

# Vectorized merging takes about one iteration per symbol. Longer sequences use a heap, which
# applies the same merges in the same order; otherwise a megabyte without spaces would take hours.
MAX_VECTORIZED_LENGTH = 256

_NO_MERGE_RANK = 2**31 - 1
_TOMBSTONE = -1


class MergeTable:
    """Lookup table from a symbol pair to its merged token id and merge rank."""

    def __init__(
        self, ids: Mapping[str, int] | Mapping[bytes, int], rank_by_id: Sequence[int]
    ):
        pairs = {
            ids[token[:split]] << 32 | ids[token[split:]]: token_id
            for token, token_id in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._pairs = pd.Index(np.fromiter(pairs, np.int64))
        self._merged = np.fromiter(pairs.values(), np.int64)
        # A failed lookup returns index -1, which selects the trailing _NO_MERGE_RANK sentinel.
        self._ranks = np.append(
            np.asarray(rank_by_id, np.int64)[self._merged], _NO_MERGE_RANK
        )

    def merge(self, sequences: Ragged) -> Ragged:
        """Merge each sequence's lowest-ranked pair (leftmost on ties) until no merge applies."""
        merged = np.full(len(sequences.values), _TOMBSTONE, np.int32)
        lengths = sequences.lengths
        is_short = (lengths > 0) & (lengths <= MAX_VECTORIZED_LENGTH)
        indices = np.flatnonzero(np.repeat(is_short, lengths))
        merged[indices] = self._merge_in_step(
            sequences.values[indices], lengths[is_short]
        )
        if (lengths > MAX_VECTORIZED_LENGTH).any():
            ranks_and_ids = zip(self._ranks.tolist(), self._merged.tolist())
            rules = dict(zip(self._pairs.tolist(), ranks_and_ids))
            for row in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
                span = slice(*sequences.offsets[row : row + 2])
                merged[span] = _merge_from_heap(sequences.values[span].tolist(), rules)
        return Ragged(merged, sequences.offsets).where(merged != _TOMBSTONE)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply one merge per sequence per iteration, removing sequences as they finish."""
        result = np.full(len(symbols), _TOMBSTONE, np.int32)
        symbols = symbols.astype(np.int64)
        output_indices = positions = np.arange(len(symbols))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            pairs = np.append(
                self._pairs.get_indexer(symbols[:-1] << 32 | symbols[1:]), -1
            )
            pairs[offsets[1:] - 1] = -1
            priorities = self._ranks[pairs] << 32 | positions[: len(pairs)]
            best = np.minimum.reduceat(priorities, offsets[:-1])
            has_merge = best >> 32 != _NO_MERGE_RANK
            active = np.repeat(has_merge, lengths)
            result[output_indices[~active]] = symbols[~active]

            left = best[has_merge] & 0xFFFFFFFF
            symbols[left] = self._merged[pairs[left]]
            active[left + 1] = False
            symbols = symbols[active]
            output_indices = output_indices[active]
            lengths = lengths[has_merge] - 1
        return result


def _merge_from_heap(
    symbols: list[int], rules: Mapping[int, tuple[int, int]]
) -> list[int]:
    end = len(symbols)
    prev_index = list(range(-1, end))
    next_index = list(range(1, end + 1))

    def lookup_rule(left: int) -> tuple[int, int] | None:
        if left < 0 or next_index[left] == end or symbols[left] == _TOMBSTONE:
            return None
        return rules.get(symbols[left] << 32 | symbols[next_index[left]])

    heap = [rule[0] << 32 | left for left in range(end) if (rule := lookup_rule(left))]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 1 << 32)
        rule = lookup_rule(left)
        if rule is None or rule[0] != rank:
            continue
        right = next_index[left]
        symbols[left], symbols[right] = rule[1], _TOMBSTONE
        next_index[left], prev_index[next_index[right]] = next_index[right], left
        for position in (prev_index[left], left):
            if rule := lookup_rule(position):
                heapq.heappush(heap, rule[0] << 32 | position)
    return symbols
