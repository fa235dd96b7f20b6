"""Text encoding with the ``tokenizers`` library, caching the token ids of each word."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    split_before_flags,
    lengths_to_offsets,
    concat_ranges,
)

MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_TOKEN_IDS = 5_000_000
ENCODE_BATCH_SIZE = 128

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class WordEncoder:
    """Caching encoder that matches the tokenizer's full-text output, adding no special tokens.

    A plain byte-level tokenizer never merges across two kinds of boundary: before a space not
    followed by whitespace, and between an ASCII letter and an ASCII non-letter. Texts are split
    into words at these boundaries, and token ids are cached per word. Any other tokenizer
    bypasses the cache and encodes full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark allocates this task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        added_token_chars = "".join(token.content for token in added_tokens.values())
        self._words_are_apart = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and " " not in added_token_chars
            and not any(
                t.lstrip or t.rstrip or t.single_word for t in added_tokens.values()
            )
        )

        # A byte-level token string has one character per byte.
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

        byte_values = np.arange(256)
        self._is_letter = np.array([bytes([value]).isalpha() for value in byte_values])
        self._ends_word = (byte_values < 128) & ~self._is_letter
        self._ends_word[list(added_token_chars.encode())] = False
        self._is_no_space = (byte_values > 0x20) & ~np.isin(
            byte_values, _WHITESPACE_LEAD_BYTES
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._words_are_apart:
            return self._ask_library(texts)
        data = to_utf8_bytes(texts)
        starts_word = self._opening_spaces(data.values)
        follows_letter = self._is_letter.take(data.values[:-1])
        starts_word[1:] |= follows_letter & self._ends_word.take(data.values[1:])
        words = split_before_flags(data, starts_word)
        return words.joined(self._ids_of(words.distinct))

    def _forget(self) -> None:
        self._numbers: dict[bytes, int] = {}
        self._ids = Ragged(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def _ids_of(self, words: pa.Array) -> Ragged:
        if (
            len(self._numbers) > MAX_CACHED_WORDS
            or len(self._ids.values) > MAX_CACHED_TOKEN_IDS
        ):
            self._forget()
        word_to_index, (values, offsets) = self._numbers, self._ids
        word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        indices = np.array(
            [word_to_index.setdefault(word, len(word_to_index)) for word in word_bytes],
            np.int64,
        )
        new_ids = self._encode_words(
            to_utf8_bytes(words.filter(indices >= len(offsets) - 1))
        )
        offsets = np.append(offsets, len(values) + new_ids.offsets[1:])
        values = np.append(values, new_ids.values)
        self._ids = Ragged(values, offsets)
        lengths = offsets[indices + 1] - offsets[indices]
        return Ragged(
            values[concat_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, concatenating space-prefixed ones into runs to reduce per-call overhead."""
        starts = words.offsets[:-1]
        continues_run = self._opening_spaces(words.values)[starts] & (words.lengths > 1)
        continues_run[::ENCODE_BATCH_SIZE] = False
        runs = Ragged(
            words.values, np.append(starts[~continues_run], len(words.values))
        )
        ids = self._ask_library(runs.to_bytes_array(pa.string())).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def _opening_spaces(self, data: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(data), bool)
        flags[:-1] = (data[:-1] == 0x20) & self._is_no_space.take(data[1:])
        return flags

    def _ask_library(self, texts: pa.Array) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return Ragged(
            np.fromiter(chain(*ids), np.int32),
            lengths_to_offsets([len(row) for row in ids]),
        )
