"""Document quality classifier using ordinal regression on hashed text features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    hash_strings,
    lists_to_ragged,
    mix_hashes,
    split_words,
    struct_array,
)
from shelfmart.llm.frames import (
    batch_udf,
    expand_struct,
    sample_labelled_documents,
    select_texts,
)
from shelfmart.llm.ordinal import MAX_STEPS, OrdinalModel, SparseRows, fit_ordinal
from shelfmart.llm.text_signals import equals_previous, in_repeated_window
from shelfmart.sources.scratch import materialize

FEATURE_BITS = 18


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    max_rows: int = 10_000,
    max_features: int = 4_000_000,
    penalty: float = 0.01,
    max_steps: int = MAX_STEPS,
) -> OrdinalModel:
    """Train on ``ratings`` with a ``doc_id`` and a ``grade`` from 0 (worst) to ``n_grades - 1``.

    Features are computed on the executors. Documents are sampled in id hash order, up to
    ``max_rows`` documents and ``max_features`` non-zero features in total. Null ids and null or
    out-of-range grades are dropped. With no ratings, every text has probability 0.5 of being above
    grade 0. Warns if the fit does not converge within ``max_steps``.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")

    def featurize_batch(texts: pa.Array) -> pa.Array:
        (columns, offsets), values = extract_text_features(texts)
        return struct_array(
            columns=Ragged(columns.astype(np.int32), offsets).to_list_array(),
            values=Ragged(values, offsets).to_list_array(),
        )

    features_udf = batch_udf(featurize_batch, "columns array<int>, values array<float>")
    valid_ratings = ratings.where(F.col("grade").between(0, n_grades - 1))
    sample = sample_labelled_documents(docs, valid_ratings, "grade", max_rows)
    sample = materialize(
        sample.select("doc_id", "label", expand_struct(features_udf("text")))
    )
    running_total = F.sum(F.size("columns")).over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    train_ids = sample.select("doc_id", running_total.alias("so_far")).where(
        F.col("so_far") <= max_features
    )
    table = (
        sample.join(F.broadcast(train_ids), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    columns, values = (
        lists_to_ragged(table[name].combine_chunks()) for name in ("columns", "values")
    )
    rows = SparseRows(
        Ragged(columns.values.astype(np.intp), columns.offsets), values.values
    )
    grades = table["label"].to_numpy()
    return fit_ordinal(rows, grades, n_grades, 1 << FEATURE_BITS, penalty, max_steps)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    The tail probability is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Null text is scored as an empty string. Null and duplicate ids are passed
    through, and empty input gives an empty result. Requires no shuffle.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be between 1 and {len(model.thresholds)}")

    def grade_batch(texts: pa.Array) -> pa.Array:
        tail_probs = model.tails(extract_text_features(texts))
        return struct_array(
            expected_grade=tail_probs.sum(axis=1),
            tail_probability=tail_probs[:, min_grade - 1],
        )

    grade_udf = batch_udf(grade_batch, "expected_grade double, tail_probability double")
    return (
        select_texts(docs)
        .select("doc_id", expand_struct(grade_udf("text")))
        .withColumn("kept", F.col("tail_probability") >= min_probability)
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each hashed feature's relative frequency among a text's words.

    Each word contributes three features: its lowercase form, its shape, and whether it repeats
    the previous word or is part of a repeated phrase.
    """
    words = split_words(texts)
    codes = words.codes
    repetition = 1 + equals_previous(codes) + 2 * in_repeated_window(words.hashes(), 4)
    buckets = (
        _hash_to_bucket(hash_strings(pc.utf8_lower(words.distinct)))[codes.values],
        _hash_to_bucket(_word_shapes(words.distinct) << 3)[codes.values],
        _hash_to_bucket(repetition),
    )
    row_bits = codes.owners << FEATURE_BITS
    keys, counts = np.unique(
        np.concatenate([row_bits | b for b in buckets]), return_counts=True
    )
    rows = keys >> FEATURE_BITS
    columns = Ragged(
        keys % (1 << FEATURE_BITS), np.searchsorted(rows, np.arange(len(texts) + 1))
    )
    return SparseRows(columns, np.sqrt(counts / codes.lengths[rows]).astype(np.float32))


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Bit-pack each word's length bucket, case, character class and trailing punctuation."""
    word_bytes = to_utf8_bytes(words)
    is_symbol = np.array(
        [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
    )
    last_byte = word_bytes.values[word_bytes.offsets[1:] - 1].astype(np.int64)
    shapes = np.frexp(word_bytes.lengths)[1].astype(np.int64) << 8 | np.where(
        is_symbol[last_byte], last_byte, 0
    )
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = shapes << 1 | np.asarray(predicate(words))
    return shapes


def _hash_to_bucket(features: np.ndarray) -> np.ndarray:
    return (mix_hashes(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
