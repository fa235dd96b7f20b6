"""Byte-level BPE encoding over overlapping chunks, and decoding back to bytes.

Each text is split into overlapping chunks that are pre-tokenised independently, on any executor.
A chunk may start in the middle of a pre-token, but the split pattern has no lookbehind: once a
chunk shares a boundary with the preceding text, all of its later boundaries are correct. Chunks
are merged at that boundary and the resulting pre-tokens are encoded.
"""

import base64
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.evaluation import evaluate_once
from shelfmart.llm.arrays import (
    TokenizedTexts,
    Ragged,
    to_utf8_bytes,
    lists_to_ragged,
    lengths_to_offsets,
    dictionary_encode_tokens,
)
from shelfmart.llm.frames import batch_udf, row_key, select_texts
from shelfmart.llm.merging import MergeTable
from shelfmart.llm.pre_tokens import LOOKAHEAD, pre_token_sizes, pre_tokenise


class ByteVocabulary:
    """A BPE vocabulary loaded from a rank file with one base64 token and its rank (id) per line."""

    def __init__(self, ranks_path: str):
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_id = {rank: token for token, rank in ids.items()}
        self._tokens = pa.array(
            [by_id.get(i) for i in range(max(by_id) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._table = MergeTable(ids, range(len(self._tokens)))

    def encode(self, pre_tokens: TokenizedTexts) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip BPE merging."""
        data = to_utf8_bytes(pre_tokens.distinct)
        matched_ids = pc.index_in(pre_tokens.distinct.cast(pa.binary()), self._tokens)
        is_token = np.asarray(matched_ids.is_valid())
        symbols = self._byte_ids[data.values]
        keep = np.repeat(~is_token, data.lengths)
        starts = data.offsets[:-1][is_token]
        symbols[starts], keep[starts] = matched_ids.drop_null().to_numpy(), True
        ids = self._table.merge(Ragged(symbols, data.offsets).where(keep))
        return pre_tokens.joined(ids).to_list_array()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to its concatenated token bytes, or null if any id is unknown."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), b""
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without special tokens.

    Chunks start every ``chunk_chars`` characters and extend ``overlap`` characters into the next;
    neither setting affects the result. Single-chunk texts are encoded map-side, so only long texts
    are shuffled. A null or empty text yields no ids. Null or duplicate ``doc_id`` values and
    duplicate rows are preserved, and empty input gives an empty result.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap must not be negative"
        )

    def encode_single_chunks(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(pre_tokenise(texts))

    @F.arrow_udf("array<int>")
    def encode_merged_chunks(texts: pa.Array, chunk_sizes: pa.Array) -> pa.Array:
        pre_tokens = (
            merge_chunk_pre_tokens(
                text.as_py(), lists_to_ragged(sizes.values).rows(), chunk_chars
            )
            for text, sizes in zip(texts, chunk_sizes)
        )
        return vocabulary.encode(_to_tokenized_texts(pre_tokens))

    texts = select_texts(docs)
    is_long = F.octet_length("text") > chunk_chars + overlap
    ids = evaluate_once(batch_udf(encode_single_chunks, "array<int>")("text"))
    short_docs = texts.where(~is_long).select("doc_id", ids.alias("ids"))
    long_docs = (
        _pre_tokenise_chunks(texts.where(is_long), chunk_chars, overlap)
        .select(
            "doc_id", "copies", encode_merged_chunks("text", "chunk_sizes").alias("ids")
        )
        .select(
            F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id"), "ids"
        )
    )
    return short_docs.unionByName(long_docs)


def decode_ids(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode a list of token ids to raw bytes, which may end partway through a character.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    return batch_udf(vocabulary.decode, "binary")(ids)


def merge_chunk_pre_tokens(
    text: str, chunk_sizes: list[np.ndarray], chunk_chars: int
) -> list[str]:
    """Reconstruct a text's pre-tokens from the pre-token sizes of each of its chunks.

    If a chunk does not share the last confirmed boundary (e.g. when a pre-token is longer than
    the overlap), it is pre-tokenised again from that boundary.
    """
    bounds = [0]
    for chunk_index, sizes in enumerate(chunk_sizes):
        offsets = chunk_index * chunk_chars + lengths_to_offsets(sizes)
        last, stop = bounds[-1], offsets[-1]
        if len(sizes) == 1 and stop < len(text):
            continue
        if last not in offsets:
            offsets = last + lengths_to_offsets(
                pre_token_sizes(pa.array([text[last:stop]])).values
            )
        safe_stop = stop if stop == len(text) else stop - LOOKAHEAD
        bounds += offsets[(offsets > last) & (offsets <= safe_stop)].tolist()
    return [text[start:end] for start, end in zip(bounds, bounds[1:])]


def _pre_tokenise_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return distinct rows with their row count (``copies``) and per-chunk pre-token sizes."""
    # Use possessive quantifiers because the JVM's greedy ones recurse on mixed-width characters.
    chunk_pattern = f"(?s)(?=(.{{1,{chunk_chars + overlap}}}+)).{{1,{chunk_chars}}}+"
    chunks = F.posexplode(F.regexp_extract_all("text", F.lit(chunk_pattern)))
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", "own_text", "sizes"))
    )
    return (
        texts.withColumn("row", row_key(texts))
        .select("doc_id", "row", chunks.alias("number", "chunk"))
        .groupBy("doc_id", "row", "number", "chunk")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumn("sizes", batch_udf(_pre_token_size_lists, "array<int>")("chunk"))
        .withColumn("own_text", F.substring("chunk", 1, chunk_chars))
        .groupBy("doc_id", "row", "copies")
        .agg(sorted_chunks.alias("chunks"))
        .select(
            "doc_id",
            "copies",
            F.array_join("chunks.own_text", "").alias("text"),
            F.col("chunks.sizes").alias("chunk_sizes"),
        )
    )


def _pre_token_size_lists(chunks: pa.Array) -> pa.Array:
    return pre_token_sizes(chunks).to_list_array()


def _to_tokenized_texts(texts: Iterable[list[str]]) -> TokenizedTexts:
    # Convert one text at a time because Python strings use ten times the memory of Arrow strings.
    arrays = [pa.array(pre_tokens, pa.string()) for pre_tokens in texts]
    return dictionary_encode_tokens(
        pa.concat_arrays(arrays), lengths_to_offsets([len(array) for array in arrays])
    )
