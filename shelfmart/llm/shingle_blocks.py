"""Assign documents to blocks so that every similar pair shares at least one block.

Order all shingles globally, rarest first. Two sets with a Jaccard similarity of ``t`` must share
one of the first ``n - ceil(t * n) + 1`` shingles of each (the prefix filter of Chaudhuri, Ganti
and Kaushik, 2006). Most documents have only unique shingles in that prefix and need no block at
all; common passages sort last and generate no candidate pairs.

The other documents are assigned to the block of each prefix shingle's *leader*, the lowest
document id containing it. Near-duplicates share leaders, so a document is assigned to a few blocks
rather than one per shingle. Shingles are ordered by *level*, the bit length of their document
frequency minus one, and then by leader. The ordering affects the number of comparisons but never
which pairs are found.

Computing document frequencies requires a shuffle of all shingles, as packed 32-bit keys in buckets
of bounded size (see ``lanes``). Colliding keys count as one shingle, which keeps the filter exact.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import Ragged, run_starts, mix_hashes, struct_array
from shelfmart.llm.frames import batch_udf, expand_struct
from shelfmart.llm.lanes import Postings, aggregate_by_bucket
from shelfmart.llm.shingles import shingle_sets

SHINGLES_PER_BUCKET = 2_000_000
MIN_BUCKETS = 256

# A shingle is hot if it occurs in at least HOT_HOLDERS documents, counting only the batches
# where at least FEW_HOLDERS documents contain it.
HOT_HOLDERS, FEW_HOLDERS = 256, 3
MAX_HOT_SHINGLES = 500_000

_PROFILE_SCHEMA = "n_shingles long, fingerprint binary, recurring array<struct<shingle long, holders long>>"
# Keys with this bit set are derived from a hash. All others index the hot shingle table.
_ORDINARY = np.uint32(1 << 31)


def profile_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's ``n_shingles``, set ``fingerprint`` and ``recurring`` shingles.

    A recurring shingle occurs in several documents of a batch and is recorded on only one of them.
    """

    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        shingles, doc_freqs = np.unique(sets.values, return_counts=True)
        shingles = shingles[doc_freqs >= FEW_HOLDERS]
        doc_freqs = doc_freqs[doc_freqs >= FEW_HOLDERS]
        positions = np.zeros(len(shingles) + 1, np.int64)
        positions[pd.Index(shingles).get_indexer(sets.values)] = np.arange(
            len(sets.values)
        )
        order = np.argsort(positions[:-1])
        recurring = struct_array(
            shingle=shingles[order].view(np.int64), holders=doc_freqs[order]
        )
        doc_offsets = np.searchsorted(positions[order], sets.offsets)
        return struct_array(
            n_shingles=sets.lengths,
            fingerprint=pa.array([xxhash.xxh3_128_digest(row) for row in sets.rows()]),
            recurring=Ragged(recurring, doc_offsets).to_list_array(),
        )

    return texts.select(
        "doc_id", expand_struct(batch_udf(profile_batch, _PROFILE_SCHEMA)("text"))
    )


def assign_prefix_blocks(
    texts: DataFrame,
    profiles: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the rows of ``sets`` that need comparison, each with a sorted list of ``blocks``.

    ``sets`` has one ``doc_id`` per distinct set, with its ``n_shingles`` and ``copies``. Among
    near-duplicates of one text, the least edited have the highest ``mean_level``.
    """
    doc_window = Window.partitionBy("doc_id")
    frequency_window = doc_window.orderBy(F.desc("level"), "leader")
    # A (level, leader) group overlaps the prefix if the cumulative shingle count, most frequent
    # first, is at least ``t * n``.
    in_prefix = (
        F.col("this_or_commoner") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return (
        _count_shared_shingles(texts, profiles, shingle_words)
        .groupBy("doc_id", "level", "leader")
        .agg(F.sum("shingles").alias("shingles"))
        .join(sets, "doc_id")
        .withColumn("this_or_commoner", F.sum("shingles").over(frequency_window))
        .withColumn(
            "mean_level",
            F.expr("sum(level * shingles)").over(doc_window) / F.col("n_shingles"),
        )
        .where(in_prefix)
        .groupBy("doc_id", "n_shingles", "copies", "mean_level")
        .agg(F.sort_array(F.collect_set("leader")).alias("blocks"))
    )


def _count_shared_shingles(
    texts: DataFrame, profiles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return partial counts of each document's shared ``shingles`` by ``level`` and ``leader``.

    A hot shingle would skew its bucket. Its level and leader are precomputed, so its postings
    need not be co-located and are distributed across all buckets by document id.
    """
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(MIN_BUCKETS, total_shingles // SHINGLES_PER_BUCKET)
    hot_table = (
        profiles.select("doc_id", F.inline("recurring"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("doc_id").alias("leader"))
        .where(F.col("holders") >= HOT_HOLDERS)
        .orderBy(F.desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_shingles = pd.Index(hot_table["shingle"].to_numpy().view(np.uint64))
    hot_doc_freqs = hot_table["holders"].to_numpy()
    hot_leaders = hot_table["leader"].to_numpy()

    def build_postings(batch: pa.RecordBatch) -> Postings:
        sets = shingle_sets(batch["text"], shingle_words)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.lengths)
        hot_indices = hot_shingles.get_indexer(sets.values)
        is_hot = hot_indices >= 0
        keys = sets.values.astype(np.uint32) | _ORDINARY
        bucket_hashes = sets.values
        keys[is_hot], bucket_hashes[is_hot] = hot_indices[is_hot], mix_hashes(
            doc_ids[is_hot]
        )
        buckets = (bucket_hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(
            32
        )
        return Postings(buckets.astype(np.uint32), keys, doc_ids)

    def count_bucket(keys: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
        order = np.argsort(keys)
        keys, doc_ids = keys[order], doc_ids[order]
        starts = run_starts(keys)
        run_lengths = np.diff(starts, append=len(keys))
        doc_freqs = run_lengths.copy()
        leaders = np.minimum.reduceat(doc_ids, starts)
        is_hot = keys[starts] < _ORDINARY
        hot_indices = keys[starts[is_hot]]
        doc_freqs[is_hot], leaders[is_hot] = (
            hot_doc_freqs[hot_indices],
            hot_leaders[hot_indices],
        )
        is_shared = doc_freqs > 1
        group_keys = {
            "doc_id": doc_ids[np.repeat(is_shared, run_lengths)],
            "level": np.repeat(
                np.frexp(doc_freqs[is_shared] - 1)[1], run_lengths[is_shared]
            ),
            "leader": np.repeat(leaders[is_shared], run_lengths[is_shared]),
        }
        grouped = pa.table(group_keys).group_by(list(group_keys), use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns(
            [*group_keys, "shingles"]
        )

    output_schema = "doc_id long, level int, leader long, shingles long"
    return aggregate_by_bucket(
        texts, build_postings, n_buckets, count_bucket, output_schema
    )
