"""Vectorized pre-tokenization of text batches for byte-level BPE.

The split pattern distinguishes only letters, numbers, symbols and whitespace, so match boundaries
can be found by comparing adjacent array elements. The set of letters varies between Unicode
versions. This module uses tiktoken's version because it must reproduce tiktoken's token ids.
"""

import numpy as np
import pyarrow as pa
import tiktoken

from shelfmart.llm.arrays import (
    TokenizedTexts,
    Ragged,
    to_utf8_bytes,
    to_code_points,
    split_before_flags,
)

# Split pattern used with the rank files: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Maximum number of following characters that can affect a token boundary.
LOOKAHEAD = 2

_LETTER, _NUMBER, _SIGN, _SPACE, _EDGE = range(5)
# Sentinel placed before and after every text: one past the last valid code point.
_BOUNDARY_CODE_POINT = 0x110000


def pre_tokenise(texts: pa.Array) -> TokenizedTexts:
    """Split each text into the pre-tokens matched by ``SPLIT_PATTERN``."""
    data = to_utf8_bytes(texts)
    is_start = np.zeros(len(data.values), bool)
    is_start[data.values >> 6 != 0b10] = _find_token_starts(to_code_points(texts))
    return split_before_flags(data, is_start)


def pre_token_sizes(texts: pa.Array) -> Ragged:
    """Return the lengths of each text's pre-tokens, in code points."""
    code_points = to_code_points(texts)
    starts = np.flatnonzero(_find_token_starts(code_points))
    sizes = np.diff(starts, append=len(code_points.values)).astype(np.int32)
    return Ragged(sizes, np.searchsorted(starts, code_points.offsets))


def _find_token_starts(texts: Ragged) -> np.ndarray:
    """Return a mask of the code points that start a pre-token."""
    code_points = np.insert(texts.values, texts.offsets, _BOUNDARY_CODE_POINT)
    classes = _CHARACTER_CLASSES.table().take(code_points)
    is_start = np.zeros(len(code_points), bool)
    # A run of one character class forms a token, including one optional leading space.
    is_start[1:] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    # The last character of a whitespace run starts a new token unless it ends the text.
    is_start[:-1] |= (classes[:-1] == _SPACE) & (classes[1:] < _SPACE)

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start[classes != _EDGE]


class _CharacterClassTable:
    """Character class lookup table, built on first use or when pickled, and shipped with tasks."""

    _table: np.ndarray | None = None

    def table(self) -> np.ndarray:
        if self._table is None:
            self._table = _build_character_classes()
        return self._table

    def __getstate__(self) -> dict[str, np.ndarray]:
        return {"_table": self.table()}


_CHARACTER_CLASSES = _CharacterClassTable()


def _build_character_classes() -> np.ndarray:
    """Classify every code point, relying on tiktoken to drop text its pattern does not match."""
    all_chars = (
        np.r_[:0xD800, 0xE000:_BOUNDARY_CODE_POINT]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(_BOUNDARY_CODE_POINT + 1, _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        encoder = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = encoder.decode(encoder.encode_ordinary(all_chars))
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    classes[_BOUNDARY_CODE_POINT] = _EDGE
    return classes
