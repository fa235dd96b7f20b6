"""Text quality signals that measure how closely a text resembles prose."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    lengths_to_offsets,
    dictionary_encode_tokens,
    concat_ranges,
    mix_hashes,
    split_words,
    struct_array,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs twice or more, the first included",
    "n_lines": "lines with a word",
    "n_shouted_words": "words of two or more characters whose letters are all capitals",
    "n_letterless_words": "words without a letter",
    "n_stuttered_words": "words that equal the word before",
}


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``SIGNALS`` for each text."""
    words = split_words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    word_bytes = to_utf8_bytes(words.distinct)
    has_letter = pc.match_substring_regex(words.distinct, r"\pL")
    lines = _encode_nonblank_lines(texts)
    return struct_array(
        n_words=words.codes.lengths,
        word_chars=words.totals(lengths),
        n_symbols=words.totals(
            word_bytes.sums(np.isin(word_bytes.values, list(SYMBOLS)))
        ),
        n_dup_lines=lines.sums(
            pd.Index(lines.owners << 32 | lines.values).duplicated()
        ),
        n_repeat_words=words.codes.sums(
            in_repeated_window(words.hashes(), REPEAT_WINDOW_WORDS)
        ),
        n_lines=lines.lengths,
        n_shouted_words=words.totals(
            np.asarray(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        n_letterless_words=words.totals(pc.invert(has_letter)),
        n_stuttered_words=words.codes.sums(equals_previous(words.codes)),
    )


def in_repeated_window(words: Ragged, window_size: int) -> np.ndarray:
    """Return a mask of the hashed words covered by a window that repeats within the same row."""
    windows = window_hashes(words, range(window_size))
    keys = windows.values + mix_hashes(windows.owners)
    sorted_keys = np.sort(keys)
    is_repeated = pd.Index(keys).isin(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    )
    starts = concat_ranges(words.offsets[:-1], windows.lengths)[is_repeated]
    is_covered = np.zeros(len(words.values), bool)
    for position in range(window_size):
        is_covered[starts + position] = True
    return is_covered


def equals_previous(words: Ragged) -> np.ndarray:
    """Return a mask of the values that equal the previous value in the same row."""
    is_repeated = np.zeros(len(words.values) + 1, bool)
    is_repeated[1:-1] = words.values[1:] == words.values[:-1]
    is_repeated[words.offsets] = False
    return is_repeated[:-1]


def _encode_nonblank_lines(texts: pa.Array) -> Ragged:
    """Dictionary-encode each text's non-blank lines, so identical lines share a code."""
    split = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_tokens(
        split.flatten(), lengths_to_offsets(pc.list_value_length(split).to_numpy())
    )
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.distinct)).to_numpy() > 0
    )
    return lines.codes.where(has_word[lines.codes.values])
