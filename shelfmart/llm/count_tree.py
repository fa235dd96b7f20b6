"""Exact Jaccard similarity join over a bounded number of sets, using an R-tree of count vectors.

Tokens are hashed into groups, and each set is represented by its vector of per-group token counts.
The overlap of two sets is at most the sum of the element-wise minima of their vectors. Computed
against the upper corner of a bounding box, this bound holds for every point inside, so a search
can prune whole subtrees (Zhang, Wu, Wang and Xing, "A transformation-based framework for KNN set
similarity search", 2020). The remaining candidate pairs are verified against the original sets.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shelfmart.llm.arrays import Ragged, concat_ranges

FANOUT = 8
MIN_GROUPS, MAX_GROUPS = 16, 256

# Maximum number of array elements per batch of pairs.
_STEP_ELEMENTS = 1 << 18


class _Boxes(NamedTuple):
    """The bounding boxes of one tree level, each with its upper corner and min/max set size."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.upper), FANOUT)
        return _Boxes(
            np.maximum.reduceat(self.upper, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class CountTree:
    """A bulk-loaded R-tree. The children of box ``i`` start at ``i * FANOUT`` in the next level."""

    def __init__(self, points: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        sizes = points.sum(axis=1)[self._order]
        self._levels = [_Boxes(points[self._order], sizes, sizes)]
        while len(self._levels[0].upper) > FANOUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(
        self, probes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (probe, point) index pairs whose similarity upper bound meets the threshold."""
        probe = np.arange(len(probes))
        box = np.zeros(len(probes), np.int64)
        sizes = probes.sum(axis=1)
        for level in self._levels:
            n_children = np.minimum(FANOUT, len(level.upper) - box * FANOUT)
            probe = np.repeat(probe, n_children)
            box = concat_ranges(box * FANOUT, n_children)
            max_overlap = _paired_sums(np.minimum, probes, probe, level.upper, box)
            max_overlap = np.minimum(max_overlap, level.largest[box])
            # The best possible match has the shared tokens and as few others as the box allows.
            best_match_size = np.maximum(max_overlap, level.smallest[box])
            keep = is_similar(max_overlap, sizes[probe], best_match_size, threshold)
            probe, box = probe[keep], box[keep]
        return probe, self._order[box]


def count_vectors(sets: Ragged) -> np.ndarray:
    """Build a count vector per set of hashes, with about two tokens per group for a median set."""
    n_groups = int(np.clip(np.median(sets.lengths) // 2, MIN_GROUPS, MAX_GROUPS))
    flat_indices = sets.owners * n_groups + (sets.values % np.uint64(n_groups)).astype(
        np.int64
    )
    counts = np.bincount(flat_indices, minlength=len(sets.lengths) * n_groups)
    return counts.astype(np.int32).reshape(-1, n_groups)


def is_similar(
    overlap: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def intersection_sizes(sets: Ragged, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps of the values found in multiple sets."""
    if not len(a):
        return np.zeros(0, np.int64)
    _, value_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[value_ids] > 1
    bit = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    bitmaps = np.zeros((len(sets.lengths), bit.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (sets.owners[is_shared], bit // 64),
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    return _paired_sums(lambda x, y: np.bitwise_count(x & y), bitmaps, a, bitmaps, b)


def _paired_sums(
    combine: Callable, left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the row sums of ``combine(left[a], right[b])`` in batches."""
    sums = np.empty(len(a), np.int64)
    batch_size = max(_STEP_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = combine(left[a[batch]], right[b[batch]]).sum(
            axis=1, dtype=np.int32
        )
    return sums


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows into full subtrees, splitting top-down on the max-variance coordinate or size."""
    if len(rows) <= FANOUT:
        return rows
    axes = np.column_stack([points[rows].sum(axis=1), points[rows]])
    rows = rows[np.argsort(axes[:, axes.var(axis=0).argmax()], kind="stable")]
    split = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, part) for part in (rows[:split], rows[split:])]
    )
