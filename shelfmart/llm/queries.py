"""Queries that run each text operator on a full table, with the signature ``(spark, data_dir)``.

For operators with large output, such as token ids or spans, the query returns sizes and digests
so that runs or implementations can be compared.
"""

import hashlib
import zlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lists_to_ragged
from shelfmart.llm.byte_bpe import ByteVocabulary, decode_ids, encode_texts
from shelfmart.llm.conversation_trie import build_prefix_trie
from shelfmart.llm.decontamination import contamination_report
from shelfmart.llm.frames import batch_udf
from shelfmart.llm.inputs import (
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
    read_pages,
    tokenizer_path,
)
from shelfmart.llm.jaccard_join import cluster_near_duplicates
from shelfmart.llm.language_id import identify_languages, train_language_model
from shelfmart.llm.quality_model import grade_documents, train_quality_model
from shelfmart.llm.quality_rules import apply_rules, calibrate_cutoffs
from shelfmart.llm.source_divergence import audit_sources
from shelfmart.llm.token_counts import count_tokens
from shelfmart.llm.token_files import read_token_files, write_token_files
from shelfmart.llm.toxicity import score_toxicity, train_toxicity_model
from shelfmart.llm.url_filter import UrlRule, classify_urls
from shelfmart.sources.scratch import create_scratch_folder

END_OF_DOCUMENT_ID = 2
TOXIC_FROM_SCORE = 0.7

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over 4,096 tokens."""
    return count_tokens(
        read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model")
    )


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed ids; read back each document's offset, length and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, output_dir, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest_of_ids(zlib.crc32, "long").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing some word substitutions."""
    return contamination_report(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return classify_urls(read_pages(spark, data_dir), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard threshold 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    vocabulary = ByteVocabulary(tokenizer_path("byte_bpe_50k.tiktoken"))
    return encode_texts(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest_of_ids(lambda raw: hashlib.sha256(raw).hexdigest(), "string").alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be above grade 0.

    The grades are 0 for junk, 1 for toxic prose and 2 for other prose. Labels for the ``held_out``
    third of the documents are excluded from training.
    """
    grade_sql = (
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN if(toxic = 1, 1, 2) END"
    )
    ratings = _read_training_labels(spark, data_dir).selectExpr(
        "doc_id", f"{grade_sql} AS grade"
    )
    docs = read_documents(spark, data_dir)
    graded = grade_documents(docs, train_quality_model(docs, ratings, n_grades=3))
    return graded.withColumn("held_out", _is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the ``held_out`` third."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM_SCORE).cast("int").alias("predicted"),
        "n_matches",
        "density",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and rule results, using cutoffs calibrated per language."""
    docs = read_documents(spark, data_dir)
    return apply_rules(
        docs, calibrate_cutoffs(docs, read_labels(spark, data_dir))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rules"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its members and the words saved by sharing it."""
    return build_prefix_trie(read_conversations(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances per language and each source's top ten distinctive terms."""
    return audit_sources(read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, data_dir).where(~_is_held_out())


def _digest_of_ids(hash_fn: Callable[[bytes], int | str], result_type: str) -> Column:
    """Hash each row's ``ids``, serialized as little-endian unsigned 32-bit integers."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_fn(ids.astype("<u4").tobytes())
                for ids in lists_to_ragged(id_lists).rows()
            ]
        )

    return batch_udf(hash_batch, result_type)("ids")
