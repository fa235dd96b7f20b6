"""Shared Spark helpers for input cleaning, Arrow batch sizing and joins."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lengths_to_offsets, run_starts

# Small enough that a batch's result, up to twice as large, fits in the worker's socket buffer.
# A worker blocked on a write stops reading, so a socket that is full in both directions can stall.
BATCH_BYTES = 768 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows have only a few numeric columns, so this amounts to tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def clean_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, cleaned ``text`` and any extra columns, and cap the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, clean_text().alias("text"), *extra_cols)


def row_key(docs: DataFrame) -> Column:
    """Hash id and text into a 128-bit row key that works even with null or duplicate ids."""
    key_cols = docs["doc_id"].cast("long"), docs["text"].cast("string")
    return F.struct(
        F.xxhash64(*key_cols).alias("high"),
        F.xxhash64(F.lit(1), *key_cols).alias("low"),
    )


def bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Split texts or lists into slices of about ``BATCH_BYTES``, never splitting a single value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    starts = run_starts(offsets // BATCH_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in batches bounded by total ``text`` size."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            yield batch[row_slice]


def batch_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded batches of texts or lists."""

    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[row_slice]) for row_slice in bounded_slices(values)]
        )

    return F.arrow_udf(apply_in_batches, result_type)


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of downstream filters."""
    return F.inline(F.array(struct))


def broadcast_if_small(
    keys: DataFrame, entries_per_row: Column | None = None
) -> DataFrame:
    """Count a narrow table and broadcast it if small, so that joins avoid shuffling the texts.

    For rows that contain arrays, pass ``entries_per_row`` to count entries instead of rows.
    """
    size = (
        keys.count()
        if entries_per_row is None
        else keys.agg(F.sum(entries_per_row)).first()[0] or 0
    )
    return F.broadcast(keys) if size <= MAX_BROADCAST_KEYS else keys


def prefilter_by_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id`` if ``ids`` can be broadcast; otherwise return ``texts`` unchanged.

    This avoids processing texts that a later join on narrow rows would drop anyway.
    """
    if ids.count() > MAX_BROADCAST_KEYS:
        return texts
    return texts.join(F.broadcast(ids), "doc_id", "left_semi")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null ids and labels are excluded. Texts are deduplicated, keeping the minimum id and the
    maximum label.
    """
    texts = select_texts(docs)
    sampled_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .dropna()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
