"""Store a corpus as a stream of bit-packed token ids, with random access by document or position.

A token file directory holds two Parquet tables, so writes use Spark's commit protocol and work
on any file system. Each row of ``blocks`` holds one or more complete documents:

=========================  ===============================================================
``shard``, ``offset``      the writer's partition id, and the token offset in that shard
``first_doc, last_doc``    the minimum and maximum document id
``doc_ids, doc_ends``      the document ids and their end offsets within the block
``n_ids, width, packed``   ``n_ids`` ids of ``width`` bits, packed by ``bit_packing``
=========================  ===============================================================

``shards`` stores each shard's global token offset as ``shard_start``. It is written last, so its
presence marks the directory as complete.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm.arrays import Ragged, run_starts
from shelfmart.llm.bit_packing import bit_width, pack, unpack
from shelfmart.llm.frames import limit_arrow_batch_size, iter_text_batches, select_texts
from shelfmart.llm.word_encoder import WordEncoder

ROW_GROUP_BYTES = 16 * 1024 * 1024

_BLOCK_SCHEMA = "offset long, doc_ids array<long>, doc_ends array<long>, n_ids long, width long, packed binary"
_STORED_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, shard int, first_doc long, last_doc long"


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 65_536,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Token ids are packed at the minimum bit width for the vocabulary, in blocks of about
    ``block_ids`` tokens. Null or empty text produces only ``end_id``. Null document ids sort
    first, and rows with duplicate ids are all kept, ordered by text hash. Empty input writes
    files with no documents. Fails if ``token_dir`` already contains token files.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    width = bit_width(max_token_id + 1)
    # Each worker keeps its copy of this list for the whole stage, so its word cache is reused.
    encoders = docs.sparkSession.sparkContext.broadcast([])

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in iter_text_batches(batches):
            if not encoders.value:
                encoders.value.append(WordEncoder(tokenizer_json))
            ids = _append_end_id(encoders.value[0].encode(batch["text"]), end_id)
            yield _pack_blocks(batch["doc_id"], ids, offset, width, block_ids)
            offset += len(ids.values)

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .withColumns(
            {"first_doc": F.array_min("doc_ids"), "last_doc": F.array_max("doc_ids")}
        )
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.enable.dictionary", False)
        .parquet(f"{token_dir}/blocks", compression="none")
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read_blocks(docs.sparkSession, token_dir)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .select(
            "shard",
            F.coalesce(F.sum("n_ids").over(preceding_shards), F.lit(0)).alias(
                "shard_start"
            ),
        )
        .write.parquet(f"{token_dir}/shards")
    )


def read_token_files(
    spark: SparkSession, token_dir: str, doc_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset and ``ids``, including the end id.

    If ``doc_range`` (inclusive) is given, only the blocks that overlap it are read.
    """

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            offsets = np.array([0, *block["doc_ends"]])
            ids = Ragged(
                unpack(block["packed"], block["width"], 0, block["n_ids"]), offsets
            )
            doc_ids = pa.array(block["doc_ids"], pa.int64())
            starts = block["start"] + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "ids": ids.to_list_array()}
            )

    blocks = _read_blocks_with_offsets(spark, token_dir)
    doc_filter = F.lit(True)
    if doc_range:
        first, last = doc_range
        blocks = blocks.where(
            (F.col("last_doc") >= first) & (F.col("first_doc") <= last)
        )
        doc_filter = F.col("doc_id").between(first, last)
    return blocks.mapInArrow(
        unpack_documents, "doc_id long, start long, ids array<int>"
    ).where(doc_filter)


def read_id_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one row of ``start`` and ``ids`` per block."""

    def unpack_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            slice_start = max(start - block["start"], 0)
            slice_stop = min(stop - block["start"], block["n_ids"])
            ids = unpack(block["packed"], block["width"], slice_start, slice_stop)
            yield pa.record_batch(
                {"start": [block["start"] + slice_start], "ids": [ids]}
            )

    # Filter on literal shard bounds so Parquet statistics can skip the other shards' files.
    first_shard, last_shard = (
        _read_shards(spark, token_dir)
        .select(
            F.max(F.when(F.col("shard_start") <= start, F.col("shard"))),
            F.max(F.when(F.col("shard_start") < stop, F.col("shard"))),
        )
        .first()
    )
    block_stop = F.col("start") + F.col("n_ids")
    return (
        _read_blocks_with_offsets(spark, token_dir)
        .where(F.col("shard").between(first_shard or 0, last_shard))
        .where(F.greatest("start", F.lit(start)) < F.least(block_stop, F.lit(stop)))
        .mapInArrow(unpack_ranges, "start long, ids array<int>")
    )


def _append_end_id(ids: Ragged, end_id: int) -> Ragged:
    values = np.insert(ids.values, ids.offsets[1:], end_id)
    return Ragged(values, ids.offsets + np.arange(len(ids.offsets)))


def _pack_blocks(
    doc_ids: pa.Array, ids: Ragged, offset: int, width: int, block_ids: int
) -> pa.RecordBatch:
    doc_offsets = np.append(run_starts(ids.offsets[:-1] // block_ids), len(doc_ids))
    blocks = Ragged(ids.values, ids.offsets[doc_offsets])
    doc_ends = ids.offsets[1:] - np.repeat(blocks.offsets[:-1], np.diff(doc_offsets))
    return pa.record_batch(
        {
            "offset": offset + blocks.offsets[:-1],
            "doc_ids": Ragged(doc_ids, doc_offsets).to_list_array(),
            "doc_ends": Ragged(doc_ends, doc_offsets).to_list_array(),
            "n_ids": blocks.lengths,
            "width": np.full(len(blocks.lengths), width),
            "packed": [pack(block, width) for block in blocks.rows()],
        }
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _read_blocks(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_STORED_BLOCK_SCHEMA).parquet(f"{token_dir}/blocks")


def _read_shards(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema("shard int, shard_start long").parquet(
        f"{token_dir}/shards"
    )


def _read_blocks_with_offsets(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read blocks with their global ``start`` offset, broadcasting ``shards`` (one row per file)."""
    limit_arrow_batch_size(spark)
    blocks = _read_blocks(spark, token_dir).join(
        F.broadcast(_read_shards(spark, token_dir)), "shard"
    )
    return blocks.withColumn("start", F.col("shard_start") + F.col("offset"))
