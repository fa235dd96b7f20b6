import base64
import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfmart.llm import queries
from shelfmart.llm.bit_packing import bit_width, pack, unpack
from shelfmart.llm.byte_bpe import (
    ByteVocabulary,
    decode_ids,
    encode_texts,
    merge_chunk_pre_tokens,
)
from shelfmart.llm.inputs import tokenizer_path
from shelfmart.llm.pre_tokens import SPLIT_PATTERN, pre_token_sizes, pre_tokenise
from shelfmart.llm.token_counts import PieceCounter, count_tokens
from shelfmart.llm.token_files import read_id_range, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_random_texts,
    to_sorted_tuples,
    generate_text,
    read_stored_rows,
)

PARTS = [
    *(" ", "  ", " " * 19, "\n", "\r\n", "\t", " ", "　", "\x1c", "\x85", "▁"),
    *(
        "the",
        "ing",
        "a",
        "aaaa",
        "l",
        "ll",
        "re",
        "s",
        "'",
        "Über",
        "漢字",
        "🙂",
        "𓀀",
        "\x00",
    ),
    *("1", "2024", ".", "...", "=" * 9, "<s>", "<0x41>", "<|endoftext|>"),
]
SENTENCEPIECE_PATH = tokenizer_path("piece_bpe_32k.model")
TIKTOKEN_PATH = tokenizer_path("byte_bpe_50k.tiktoken")
TOKENIZER_JSON_PATH = tokenizer_path("byte_bpe_50k.json")


def load_tiktoken_encoder(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def to_little_endian_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=SENTENCEPIECE_PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(TIKTOKEN_PATH)


def test_piece_counter_matches_sentencepiece(pieces):
    texts = generate_random_texts(3000, PARTS) + generate_random_texts(
        200, list("aeinrst"), longest=600
    )
    counts = PieceCounter(SENTENCEPIECE_PATH).count(pa.array(texts))
    assert counts.to_pylist() == [len(ids) for ids in pieces.encode(texts)]


def test_count_tokens_handles_edge_cases(odd_docs, no_docs, pieces):
    max_tokens = len(pieces.encode(generate_text(5, 60)))
    sizes = [
        (i, len((t or "").encode()), len(pieces.encode(t or "")))
        for i, t in EDGE_CASE_ROWS
    ]
    expected = [(*row, row[2] > max_tokens) for row in sizes]
    assert to_sorted_tuples(
        count_tokens(odd_docs, SENTENCEPIECE_PATH, max_tokens)
    ) == to_sorted_tuples(expected)
    assert count_tokens(no_docs, SENTENCEPIECE_PATH).collect() == []


def test_token_counts_query_matches_sentencepiece(spark, small_dir, pieces):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    sizes = [(i, len(text.encode()), len(pieces.encode(text))) for i, text in rows]
    expected = [(*row, row[2] > 4096) for row in sizes]
    assert to_sorted_tuples(queries.token_counts(spark, small_dir)) == to_sorted_tuples(
        expected
    )


def test_pre_tokens_match_split_pattern():
    texts = generate_random_texts(3000, PARTS) + generate_random_texts(
        5000, list("'''  \nstrevmldS1."), longest=12
    )
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    distinct_pre_tokens, codes = pre_tokenise(pa.array(texts))
    assert [
        distinct_pre_tokens.take(row).to_pylist() for row in codes.rows()
    ] == expected
    sizes = pre_token_sizes(pa.array(texts)).to_list_array()
    assert sizes.to_pylist() == [list(map(len, pre_tokens)) for pre_tokens in expected]


def test_unicode_character_classes_match_tiktoken(vocabulary):
    # A symbol's pre-token includes the following apostrophe, so misclassifying a character
    # changes the token ids even if it appears in no BPE merge.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    texts = [
        "".join(f"a{chr(code_point)}'s" for code_point in code_points[n::500])
        for n in range(500)
    ]
    encoded = vocabulary.encode(pre_tokenise(pa.array(texts))).to_pylist()
    encode = load_tiktoken_encoder(TIKTOKEN_PATH)
    assert [n for n, text in enumerate(texts) if encoded[n] != encode(text)] == []


@pytest.mark.parametrize(
    "chunk_chars, overlap", [(1, 0), (2, 1), (5, 3), (7, 20), (16, 8)]
)
def test_merged_pre_tokens_are_independent_of_chunk_boundaries(chunk_chars, overlap):
    for text in generate_random_texts(400, PARTS):
        chunks = [
            text[start:][: chunk_chars + overlap]
            for start in range(0, len(text), chunk_chars)
        ]
        sizes = [
            np.array([len(p) for p in regex.findall(SPLIT_PATTERN, c)]) for c in chunks
        ]
        assert merge_chunk_pre_tokens(text, sizes, chunk_chars) == regex.findall(
            SPLIT_PATTERN, text
        )


@pytest.mark.parametrize(
    "ranks", [TIKTOKEN_PATH, tokenizer_path("byte_bpe_multi_50k.tiktoken")]
)
def test_encoding_with_small_chunks_matches_tiktoken(spark, ranks):
    rows = list(enumerate(generate_random_texts(500, PARTS)))
    encode = load_tiktoken_encoder(ranks)
    encoded = encode_texts(
        make_documents_df(spark, rows), ByteVocabulary(ranks), chunk_chars=24, overlap=8
    )
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (i, encode(text)) for i, text in rows
    )


def test_encode_decode_round_trip_handles_edge_cases(odd_docs, no_docs, vocabulary):
    encode = load_tiktoken_encoder(TIKTOKEN_PATH)
    round_trip = encode_texts(odd_docs, vocabulary).withColumn(
        "bytes", decode_ids("ids", vocabulary)
    )
    assert to_sorted_tuples(round_trip) == to_sorted_tuples(
        (i, encode(t or ""), (t or "").encode()) for i, t in EDGE_CASE_ROWS
    )
    assert encode_texts(no_docs, vocabulary).collect() == []


def test_decoding_returns_raw_bytes_or_null_for_invalid_ids(spark, vocabulary):
    partial_char_ids = load_tiktoken_encoder(TIKTOKEN_PATH)("𓀀")[:1]
    id_lists = [None, [], partial_char_ids, [1, 50_256], [-1], [None]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row[0] for row in df.select(decode_ids("ids", vocabulary)).collect()]
    assert decoded == [b"", b"", b"\xf0", None, None, None]


def test_bpe_round_trip_query_matches_tiktoken(spark, small_dir):
    encode = load_tiktoken_encoder(TIKTOKEN_PATH)
    expected = []
    for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text"):
        digests = (
            hashlib.sha256(b).hexdigest()
            for b in (to_little_endian_bytes(encode(text)), text.encode())
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, small_dir)
    ) == to_sorted_tuples(expected)


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("width", range(1, 32))
def test_bit_packing_round_trips_every_slice(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 20), (1 << width) - 1
    )
    packed_int = sum(int(value) << index * width for index, value in enumerate(ids))
    packed = pack(ids, width)
    assert packed == packed_int.to_bytes((len(ids) * width + 7) // 8, "little")
    for start in range(len(ids) + 1):
        for stop in range(start, len(ids) + 1):
            assert (
                unpack(packed, width, start, stop).tolist() == ids[start:stop].tolist()
            )


@pytest.mark.parametrize(
    "path", [TOKENIZER_JSON_PATH, tokenizer_path("word_bpe_49k.json")]
)
def test_token_files_store_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, setting, path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = EDGE_CASE_ROWS + list(enumerate(generate_random_texts(400, PARTS), 100))
    output_dir = str(tmp_path)
    tokenizer = Tokenizer.from_file(path)
    eos_id = 70_000
    write_token_files(
        make_documents_df(spark, rows), output_dir, path, eos_id, block_ids=300
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for i, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert spark.read.parquet(f"{output_dir}/blocks").first().width == 17

    docs_in_range = read_token_files(spark, output_dir, doc_range=(5, 130))
    assert to_sorted_tuples(docs_in_range) == to_sorted_tuples(
        row for row in actual if 5 <= (row.doc_id or 0) <= 130
    )
    stream = [token for row in actual for token in row.ids]
    for start, stop in [
        (0, 1),
        (7, 7),
        (actual[60].start + 1, actual[300].start),
        (-5, 10**9),
    ]:
        parts = read_id_range(spark, output_dir, start, stop).orderBy("start").collect()
        assert [token for part in parts for token in part.ids] == stream[
            max(start, 0) : stop
        ]


def test_token_files_allow_empty_input_and_reject_overwrite(
    spark, no_docs, odd_docs, tmp_path
):
    write_token_files(no_docs, str(tmp_path), TOKENIZER_JSON_PATH, 2)
    with pytest.raises(AnalysisException):
        write_token_files(odd_docs, str(tmp_path), TOKENIZER_JSON_PATH, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_id_range(spark, str(tmp_path), 0, 10).collect() == []


def test_packed_token_files_query_matches_reference(spark, small_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_JSON_PATH)
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(to_little_endian_bytes(ids)))
        )
        start += len(ids)
    assert to_sorted_tuples(
        queries.packed_token_files(spark, small_dir)
    ) == to_sorted_tuples(expected)
