"""Token counts for a SentencePiece BPE model, using vectorised merges applied in rank order."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    to_code_points,
    split_before_flags,
    lengths_to_offsets,
)
from shelfmart.llm.frames import batch_udf, select_texts
from shelfmart.llm.merging import MergeTable

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

# Detects models that normalise text, collapse spaces, lack byte fallback or are not BPE.
_PROBE_TEXT = "  Ｗide ﬁligree,   \t\n unhyphenatedcompounding 20417 thndingst 𓀀𓀁 "


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    The count matches SentencePiece's for the full text, excluding BOS and EOS tokens; strings
    such as ``<s>`` are treated as plain text. Null or empty text has zero tokens. Null and
    duplicate ids are passed through, and empty input gives an empty result. Requires no shuffle.
    """
    n_tokens = batch_udf(PieceCounter(model_path).count, "long")("text")
    n_bytes = F.octet_length("text").cast("long")
    counts = select_texts(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


class PieceCounter:
    """Token counter for BPE models with byte fallback and no normalisation.

    Raises ``ValueError`` for any other model.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        self._size = model.get_piece_size()
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(self._size)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        scores = np.array([model.get_score(i) for i in range(self._size)])
        self._table = MergeTable(vocab, np.unique(-scores, return_inverse=True)[1])

        characters = [piece for piece in vocab if len(piece) == 1]
        self._characters = pd.Index(np.array([ord(c) for c in characters], np.uint32))
        self._character_ids = np.array([vocab[c] for c in characters])
        # Symbol ``size + n`` is an out-of-vocabulary character encoded as 1 + n byte tokens.
        self._tokens_of = np.append(np.ones(self._size, np.int64), [1, 2, 3, 4])
        self._never_merges = np.ones(len(self._tokens_of), bool)
        mergeable_chars = {c for piece in vocab if len(piece) > 1 for c in piece}
        self._never_merges[[vocab[c] for c in characters if c in mergeable_chars]] = (
            False
        )

        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or self.count(pa.array([_PROBE_TEXT]))[0].as_py() != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. A pre-token is a word with its leading spaces."""
        prefixed = pc.replace_substring(
            pc.binary_replace_slice(texts, 0, 0, " "), _SPACE_MARK, " "
        )
        data = to_utf8_bytes(prefixed)
        is_space = data.values == ord(" ")
        pre_tokens = split_before_flags(data, is_space & ~np.roll(is_space, 1))
        counts = pre_tokens.totals(
            self._count_pre_tokens(to_code_points(pre_tokens.distinct))
        )
        return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0))

    def _count_pre_tokens(self, pre_tokens: Ragged) -> np.ndarray:
        char_indices = self._characters.get_indexer(pre_tokens.values)
        extra_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], pre_tokens.values, "right"
        )
        symbols = np.where(
            char_indices >= 0,
            self._character_ids[char_indices],
            self._size + extra_bytes,
        )

        # Split at unmergeable symbols to keep sequences short in scripts that use no spaces.
        starts_sequence = np.append(self._never_merges[symbols], True)
        starts_sequence[pre_tokens.offsets] = True
        boundaries = np.flatnonzero(starts_sequence)
        merged = self._table.merge(Ragged(symbols, boundaries))
        token_offsets = lengths_to_offsets(self._tokens_of[merged.values])[
            merged.offsets
        ]
        return np.diff(token_offsets[np.searchsorted(boundaries, pre_tokens.offsets)])
