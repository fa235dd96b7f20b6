"""Ragged NumPy arrays and tokenisation helpers for vectorised processing of text batches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer or boolean array aligned with ``values``."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_list_array(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes_array(self, dtype: pa.DataType) -> pa.Array:
        """Convert rows of bytes to an Arrow string or binary array without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(dtype, len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def lists_to_ragged(lists: pa.ListArray) -> Ragged:
    """Convert numeric Arrow lists to a ragged array. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(lists.flatten().to_numpy(), lengths_to_offsets(lengths))


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def to_code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = str(to_utf8_bytes(texts).values.data, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. ``codes`` has one row per text, with indices into ``distinct``.

    Tokens repeat, so expensive results are computed once per distinct token and then looked up.
    """

    distinct: pa.Array
    codes: Ragged

    def totals(self, token_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's tokens, given one value per distinct token."""
        return self.codes.sums(np.asarray(token_values)[self.codes.values])

    def joined(self, token_rows: Ragged) -> Ragged:
        """Concatenate the rows of each text's tokens, given one row per distinct token."""
        values = token_rows.to_list_array().take(self.codes.values).flatten().to_numpy()
        return Ragged(values, lengths_to_offsets(self.totals(token_rows.lengths)))

    def hashes(self) -> Ragged:
        """Return the 64-bit hash of every token."""
        return Ragged(
            hash_strings(self.distinct)[self.codes.values], self.codes.offsets
        )


def dictionary_encode_tokens(tokens: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    """Dictionary-encode the tokens of all texts."""
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)
    )


def split_before_flags(texts: Ragged, is_token_start: np.ndarray) -> TokenizedTexts:
    """Split rows of bytes into tokens, starting a new token at each flagged byte."""
    is_boundary = np.append(is_token_start, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    tokens = Ragged(texts.values, boundaries).to_bytes_array(pa.string())
    return dictionary_encode_tokens(tokens, np.searchsorted(boundaries, texts.offsets))


def find_flagged_runs(rows: Ragged, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of flagged values. Runs never span rows."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[rows.offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words on ASCII whitespace."""
    data = to_utf8_bytes(texts)
    in_word = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    starts, ends = find_flagged_runs(data, in_word)
    words = Ragged(
        data.values[in_word], lengths_to_offsets(ends - starts)
    ).to_bytes_array(pa.string())
    return dictionary_encode_tokens(words, np.searchsorted(starts, data.offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit hashes."""
    mixed = hashes.astype(np.uint64, copy=False) * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(words: Ragged, positions: tuple[int, ...] | range) -> Ragged:
    """Hash the words at the given positions of each sliding window that fits within a row."""
    last_position = positions[-1]
    n_windows = max(len(words.values) - last_position, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for position in positions:
        hashes += words.values[position : position + n_windows]
        hashes = mix_hashes(hashes)
    lengths = np.maximum(words.lengths - last_position, 0)
    return Ragged(
        hashes[concat_ranges(words.offsets[:-1], lengths)], lengths_to_offsets(lengths)
    )
