"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    window_hashes,
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words is padded to a single shingle, and a
    text without words has no shingles.
    """
    words = split_words(pc.ascii_lower(texts)).hashes()
    offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, shingle_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = words.values

    shingles = window_hashes(Ragged(padded, offsets), range(shingle_words))
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])
