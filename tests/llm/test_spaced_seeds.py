"""Test within-block overlap detection against brute force on random, tiny-vocabulary texts."""

import random
from itertools import accumulate, chain, combinations, product

import numpy as np
import pytest

from shelfmart.llm import spaced_seeds
from shelfmart.llm.arrays import Ragged, lengths_to_offsets, mix_hashes
from shelfmart.llm.decontamination import MASKS

MIN_MATCHES = 7


def hash_texts(texts):
    words = np.array(list(chain(*texts)), np.uint64)
    return Ragged(
        mix_hashes(words + 1),
        lengths_to_offsets(np.array(list(map(len, texts)), np.int64)),
    )


def find_best_segments(matches, lo, hi):
    """Yield the top-scoring segment (longest on ties), then recurse to its left and right."""
    prefix_sums = [0, *accumulate(1 if is_match else -2 for is_match in matches)]
    spans = combinations(range(lo, hi + 1), 2)
    score, length, start = max(
        ((prefix_sums[b] - prefix_sums[a], b - a, a) for a, b in spans),
        default=(0,) * 3,
    )
    if score > 0:
        yield start, length
        yield from find_best_segments(matches, lo, start)
        yield from find_best_segments(matches, start + length, hi)


def brute_force_alignments(doc, item):
    for shift in range(1 - len(item), len(doc)):
        doc_offset, item_offset = max(shift, 0), max(-shift, 0)
        matches = [a == b for a, b in zip(doc[doc_offset:], item[item_offset:])]
        if any(
            all(bit == "0" or matches[seed_start + i] for i, bit in enumerate(mask))
            for mask in MASKS
            for seed_start in range(len(matches) - len(mask) + 1)
        ):
            for start, length in find_best_segments(matches, 0, len(matches)):
                if (n_matches := sum(matches[start : start + length])) >= MIN_MATCHES:
                    yield doc_offset + start, item_offset + start, length, n_matches


@pytest.mark.parametrize("step", [7, spaced_seeds.STEP_ELEMENTS])
@pytest.mark.parametrize("weights", [(1,), (1, 1), (4, 1), (6, 1, 1)])
def test_all_overlaps_are_found_once(monkeypatch, weights, step):
    monkeypatch.setattr(spaced_seeds, "STEP_ELEMENTS", step)
    rng = random.Random(sum(weights))
    docs, items = (
        [rng.choices(range(len(weights)), weights, k=n) for n in lengths]
        for lengths in ((0, 70, 5, 6, 0, 45, 12, 0), (30, 0, 3, 60, 9))
    )
    batches = spaced_seeds.find_block_overlaps(
        hash_texts(docs), hash_texts(items), MASKS, np.full(len(items), MIN_MATCHES)
    )
    expected = [
        (doc_row, item_row, *overlap)
        for (doc_row, doc), (item_row, item) in product(
            enumerate(docs), enumerate(items)
        )
        for overlap in brute_force_alignments(doc, item)
    ]
    assert expected
    assert sorted(overlap for batch in batches for overlap in zip(*batch)) == sorted(
        expected
    )
