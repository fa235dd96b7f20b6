"""The blended-spectrum presence kernel between texts and a fixed set of landmark texts.

The kernel counts the distinct character n-grams, of any length up to ``max_n``, that two texts
share, normalized by the geometric mean of their n-gram set sizes. N-grams are hashed into 2**20
slots, which bounds the landmarks' memory use regardless of text length.
"""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import Ragged, to_code_points, lengths_to_offsets, run_starts

SLOT_BITS = 20
# A text's index in its block and a slot are packed into 32 bits, so one sort deduplicates n-grams.
TEXTS_PER_BLOCK = 256
SLOTS_PER_PRODUCT = 2_048

# The odd 32-bit number nearest to 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)
_SPACE = ord(" ")


def ngram_sets(texts: pa.Array, max_n: int) -> Ragged:
    """Return the sorted hash slots of the distinct n-grams in each full text.

    Letters and combining marks are lowercased. Every run of other characters, and each end of the
    text, is treated as a single space.
    """
    starts = range(0, len(texts), TEXTS_PER_BLOCK)
    blocks = [
        _block_ngram_sets(texts[start : start + TEXTS_PER_BLOCK], max_n)
        for start in starts
    ]
    lengths = np.concatenate([block.lengths for block in blocks])
    return Ragged(
        np.concatenate([block.values for block in blocks]), lengths_to_offsets(lengths)
    )


@dataclass(frozen=True)
class Landmarks:
    """The ``slots`` used by any landmark, a slot-by-landmark presence bitmap, and the set sizes."""

    slots: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: Ragged) -> Self:
        slots, rows = np.unique(sets.values, return_inverse=True)
        bits = np.zeros((len(slots), (len(sets.lengths) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            bits, (rows, sets.owners // 8), (0x80 >> sets.owners % 8).astype(np.uint8)
        )
        return cls(slots, bits, sets.lengths)

    def kernel(self, sets: Ragged) -> np.ndarray:
        """Return the kernel values, from 0 to 1, with a row per set and a column per landmark."""
        slot_to_row = np.full(1 << SLOT_BITS, -1, np.int32)
        slot_to_row[self.slots] = np.arange(len(self.slots))
        slot_rows = Ragged(slot_to_row[sets.values], sets.offsets)
        slot_rows = slot_rows.where(slot_rows.values >= 0)
        shared_counts = []
        for start in range(0, len(sets.lengths), TEXTS_PER_BLOCK):
            offsets = slot_rows.offsets[start : start + TEXTS_PER_BLOCK + 1]
            block = Ragged(
                slot_rows.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            shared_counts.append(self._shared_grams(block))
        return np.concatenate(shared_counts) / np.sqrt(
            np.outer(sets.lengths, self.sizes)
        )

    def _shared_grams(self, block: Ragged) -> np.ndarray:
        """Count shared n-grams by multiplying block and landmark presence matrices in chunks."""
        is_used = np.zeros(len(self.slots), bool)
        is_used[block.values] = True
        bits = self.bits[is_used]
        presence = np.zeros((len(block.lengths), len(bits)), np.uint8)
        presence[block.owners, lengths_to_offsets(is_used)[block.values]] = 1
        counts = np.zeros((len(presence), len(self.sizes)), np.float32)
        for start in range(0, len(bits), SLOTS_PER_PRODUCT):
            chunk = slice(start, start + SLOTS_PER_PRODUCT)
            landmark_presence = np.unpackbits(
                bits[chunk], axis=1, count=len(self.sizes)
            )
            counts += presence[:, chunk].astype(np.float32) @ landmark_presence.astype(
                np.float32
            )
        return counts


def _block_ngram_sets(texts: pa.Array, max_n: int) -> Ragged:
    letters = _letters(texts)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << SLOT_BITS
    row_keys = np.repeat(row_prefixes[:-1], letters.lengths)
    hashes = np.zeros(len(row_keys), np.uint32)
    ngrams_by_length = []
    for offset in range(min(max_n, len(row_keys))):
        count = len(row_keys) - offset
        hashes = (hashes[:count] + letters.values[offset:]) * _MULTIPLIER
        ngrams = row_keys[:count] | (hashes >> (32 - SLOT_BITS))
        ngrams_by_length.append(
            _distinct(ngrams[row_keys[:count] == row_keys[offset:]])
        )
        hashes ^= hashes >> 15
    ngrams = _distinct(np.concatenate(ngrams_by_length))
    return Ragged(
        (ngrams % (1 << SLOT_BITS)).astype(np.int32),
        np.searchsorted(ngrams, row_prefixes),
    )


def _letters(texts: pa.Array) -> Ragged:
    code_points = to_code_points(pc.binary_join_element_wise(" ", texts, " ", ""))
    char_map = np.zeros(code_points.values.max() + 1, np.uint32)
    char_map[code_points.values] = _SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    letters = Ragged(char_map[code_points.values], code_points.offsets)
    keep = letters.values != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[letters.offsets[:-1]] = True
    return letters.where(keep)


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_starts(values)]
