"""Find overlaps within one block of texts by extending spaced seed hits on hashed words.

A hit aligns a document with an item. That alignment is a *diagonal*, and the two texts are compared
word by word along it. Processing is vectorized across diagonals, in chunks of bounded size.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import combinations, filterfalse, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from shelfmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    window_hashes,
)

# With these scores, an overlap extends as long as two out of three words match.
MATCH_SCORE, SUBSTITUTION_SCORE = 1, -2

# Approximate number of hits or word pairs per chunk.
STEP_ELEMENTS = 1 << 18

# Number of words an added mask selects, capped at the target overlaps' minimum match count.
MASK_WEIGHT = 6

# Masks are added until any longer overlap has a seed hit within this many leading words.
SEEDED_WITHIN = 24


class Overlaps(NamedTuple):
    """Parallel arrays of each overlap's document and item rows, start word in each, and size."""

    doc: np.ndarray
    item: np.ndarray
    doc_start: np.ndarray
    item_start: np.ndarray
    n_words: np.ndarray
    n_equal: np.ndarray


def masked_seeds(words: Ragged, mask: str) -> Ragged:
    """Return each window's seed, salted with the mask so seeds of different masks do not match."""
    values, offsets = window_hashes(
        words, tuple(i for i, bit in enumerate(mask) if bit == "1")
    )
    return Ragged(values ^ np.uint64(int(mask, 2)), offsets)


def find_missing_masks(masks: Sequence[str], min_equal: int, n_words: int) -> list[str]:
    """Return extra masks to seed every segment of up to ``n_words`` with ``min_equal`` matches.

    Masks are chosen greedily: among those that hit the shortest unseeded segment, pick the one
    that hits the most unseeded segments.
    """
    added, weight = [], min(MASK_WEIGHT, min_equal)
    unseeded = sorted(_iter_unseeded_prefixes(masks, min_equal, n_words), key=len)
    while unseeded:
        match_positions = [i for i, bit in enumerate(unseeded[0]) if bit == "1"][
            : 2 * weight
        ]
        candidates = {
            "".join("01"[i in selected] for i in range(selected[0], selected[-1] + 1))
            for selected in combinations(match_positions, weight)
        }
        missed = {
            mask: list(filterfalse(_compile_mask_pattern([mask]).search, unseeded))
            for mask in candidates
        }
        added.append(min(missed, key=lambda mask: (len(missed[mask]), len(mask), mask)))
        unseeded = missed[added[-1]]
    return added


def find_block_overlaps(
    docs: Ragged, items: Ragged, masks: Sequence[str], min_equal: np.ndarray
) -> Iterator[Overlaps]:
    """Yield the segments on hit diagonals with at least their item's ``min_equal`` matches."""
    doc_rows, item_rows = docs.owners, items.owners
    for doc_pos, item_pos in _find_hit_diagonals(docs, items, masks):
        doc, item = doc_rows[doc_pos], item_rows[item_pos]
        doc_starts = doc_pos - docs.offsets[doc]
        item_starts = item_pos - items.offsets[item]
        lengths = np.minimum(
            docs.lengths[doc] - doc_starts, items.lengths[item] - item_starts
        )
        for chunk in _steps(lengths):
            doc_words = docs.values[concat_ranges(doc_pos[chunk], lengths[chunk])]
            item_words = items.values[concat_ranges(item_pos[chunk], lengths[chunk])]
            matches = Ragged(
                doc_words == item_words, lengths_to_offsets(lengths[chunk])
            )
            for rows, offsets, *sizes in _find_maximal_segments(
                matches, min_equal[item[chunk]]
            ):
                indices = chunk.start + rows
                starts = doc_starts[indices] + offsets, item_starts[indices] + offsets
                yield Overlaps(doc[indices], item[indices], *starts, *sizes)


def _iter_unseeded_prefixes(
    masks: Sequence[str], min_equal: int, n_words: int
) -> Iterator[str]:
    """Yield the segment prefixes that no mask hits, as bit strings with a 1 per matching word."""
    has_seed = _compile_mask_pattern(masks).search
    stack = [("1", MATCH_SCORE, 0)]
    while stack:
        prefix, score, peak = stack.pop()
        if score < 0 or len(prefix) > n_words or has_seed(prefix):
            continue
        if len(prefix) == SEEDED_WITHIN or (
            score >= peak and prefix.count("1") >= min_equal
        ):
            yield prefix
        else:
            extensions = ("0", SUBSTITUTION_SCORE), ("1", MATCH_SCORE)
            stack += [
                (prefix + bit, score + delta, max(peak, score))
                for bit, delta in extensions
            ]


def _compile_mask_pattern(masks: Sequence[str]) -> re.Pattern[str]:
    return re.compile("|".join(masks).replace("0", "."))


def _find_hit_diagonals(
    docs: Ragged, items: Ragged, masks: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of each distinct hit diagonal's first word pair, in chunks of items."""
    doc_seeds, doc_positions = _seeds_with_positions(docs, masks)
    item_seeds, item_positions = _seeds_with_positions(items, masks)
    matched = np.flatnonzero(pd.Index(doc_seeds).isin(item_seeds))
    by_seed = matched[np.argsort(doc_seeds[matched])]
    by_position = np.argsort(item_positions)
    doc_seeds = doc_seeds[by_seed]
    doc_positions = doc_positions[by_seed]
    item_seeds = item_seeds[by_position]
    item_positions = item_positions[by_position]

    hit_starts = np.searchsorted(doc_seeds, item_seeds)
    n_hits = np.searchsorted(doc_seeds, item_seeds, "right") - hit_starts
    item_hits = Ragged(n_hits, np.searchsorted(item_positions, items.offsets))
    pos_in_doc = _positions_in_row(docs)
    pos_in_item = _positions_in_row(items)
    for item_chunk in _steps(item_hits.sums(n_hits)):
        seed_indices = np.arange(
            item_hits.offsets[item_chunk.start], item_hits.offsets[item_chunk.stop]
        )
        diagonals = np.zeros(0, np.int64)
        # Deduplicate per chunk: in repetitive text all seeds may match, on far fewer diagonals.
        for seed_chunk in _steps(n_hits[seed_indices]):
            indices = seed_indices[seed_chunk]
            doc_pos = doc_positions[concat_ranges(hit_starts[indices], n_hits[indices])]
            item_pos = np.repeat(item_positions[indices], n_hits[indices])
            shift = np.minimum(pos_in_doc[doc_pos], pos_in_item[item_pos])
            chunk_diagonals = (doc_pos - shift) * len(items.values) + item_pos - shift
            diagonals = pd.unique(np.append(diagonals, chunk_diagonals))
        yield np.divmod(diagonals, len(items.values))


def _find_maximal_segments(
    matches: Ragged, min_equal: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start, length and match count of each maximal segment with enough matches.

    A segment runs from a new minimum of the cumulative score to its last peak before the next
    minimum. The remainder after the peak is searched again, so a high-scoring segment cannot hide
    a lower-scoring one (Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
    subsequences", 1999).
    """
    cum_matches = lengths_to_offsets(matches.values)
    rows = np.arange(len(min_equal))
    starts = matches.offsets[:-1]
    ends = matches.offsets[1:]
    score_range = (MATCH_SCORE - SUBSTITUTION_SCORE) * len(cum_matches)
    while (
        is_active := cum_matches[ends] - cum_matches[starts]
        >= np.maximum(min_equal[rows], 1)
    ).any():
        rows = rows[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        positions = concat_ranges(starts, ends - starts + 1)
        range_ids = np.repeat(np.arange(len(rows)), ends - starts + 1)
        score = MATCH_SCORE * cum_matches[positions] + SUBSTITUTION_SCORE * (
            positions - cum_matches[positions]
        )
        # Shift each range's scores below the previous range's to reset the running minimum.
        minima = run_starts(np.minimum.accumulate(score - range_ids * score_range))
        spans = np.diff(minima, append=len(positions))
        is_peak = score == np.repeat(np.maximum.reduceat(score, minima), spans)
        peaks = np.maximum.reduceat(np.where(is_peak, positions, 0), minima)

        rows = rows[range_ids[minima]]
        starts = positions[minima]
        n_equal = cum_matches[peaks] - cum_matches[starts]
        has_enough_matches = n_equal >= np.maximum(min_equal[rows], 1)
        segments = rows, starts - matches.offsets[rows], peaks - starts, n_equal
        yield tuple(column[has_enough_matches] for column in segments)
        starts, ends = peaks, starts + spans - 1


def _seeds_with_positions(
    words: Ragged, masks: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds of all masks and each window's start position in ``words.values``."""
    seeds = [masked_seeds(words, mask) for mask in masks]
    positions = [
        concat_ranges(words.offsets[:-1], mask_seeds.lengths) for mask_seeds in seeds
    ]
    return np.concatenate([mask_seeds.values for mask_seeds in seeds]), np.concatenate(
        positions
    )


def _positions_in_row(words: Ragged) -> np.ndarray:
    return concat_ranges(np.zeros_like(words.lengths), words.lengths)


def _steps(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices whose sizes sum to about ``STEP_ELEMENTS``. Entries are never split."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // STEP_ELEMENTS).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))
