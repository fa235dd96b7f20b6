"""Partition blocks of any size into cells small enough to join in a single task.

An oversized block is split into tiles, and each pair of tiles is a *cell*. The cost is quadratic
in the block size, so most members of a large near-duplicate group are separated out first. Each
member is compared with a representative text of the group, the *pivot*. The intersection of two
sets includes every pivot shingle present in both, so members close enough to the pivot are
guaranteed to match each other. They form a *clique* and only need to be compared with members
outside it.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.count_tree import is_similar
from shelfmart.llm.frames import broadcast_if_small
from shelfmart.llm.shingles import shingle_sets
from shelfmart.sources.scratch import materialize

TILE_SHINGLES = 400_000


def assign_cliques(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    tile_documents: int,
) -> DataFrame:
    """Add ``clique``: the pivot id of the member's largest block, or null if not in a clique."""

    @F.arrow_udf("boolean")
    def is_near_pivot(member_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        sets = shingle_sets(member_texts, shingle_words)
        encoded = pivot_texts.dictionary_encode()
        pivot_sets = shingle_sets(encoded.dictionary, shingle_words).rows()
        # Lower bound on the overlap of any two sets this close to the pivot.
        min_overlaps = [
            2 * len(np.intersect1d(row, pivot_sets[i], assume_unique=True))
            - len(pivot_sets[i])
            for row, i in zip(sets.rows(), encoded.indices.to_pylist())
        ]
        return pa.array(
            is_similar(np.array(min_overlaps), sets.lengths, sets.lengths, threshold)
        )

    block_members = members.withColumn("block", F.explode("blocks"))
    pivot = F.max_by("doc_id", F.struct("mean_level", "doc_id")).alias("pivot")
    block_sizes = block_members.groupBy("block").agg(
        F.count("*").alias("members"), pivot
    )
    large_blocks = materialize(block_sizes.where(F.col("members") > tile_documents))
    if large_blocks.isEmpty():
        return members.withColumn("clique", F.lit(None).cast("long"))

    pivots = materialize(
        block_members.join(large_blocks, "block")
        .groupBy("doc_id")
        .agg(F.max_by("pivot", F.struct("members", "block")).alias("clique"))
    )
    candidates = materialize(texts.join(broadcast_if_small(pivots), "doc_id"))
    pivot_texts = materialize(
        candidates.join(
            large_blocks, F.col("doc_id") == F.col("pivot"), "left_semi"
        ).selectExpr("doc_id AS clique", "text AS pivot_text")
    )
    matches = candidates.join(pivot_texts, "clique").where(
        is_near_pivot("text", "pivot_text")
    )
    return materialize(
        members.join(matches.select("doc_id", "clique"), "doc_id", "left")
    )


def count_clique_edges(members: DataFrame) -> DataFrame:
    """Return each member's in-clique edge count (``n_links``) and the clique's min id, ``root``."""
    in_clique = members.where("clique IS NOT NULL")
    totals = materialize(
        in_clique.groupBy("clique").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("total")
        )
    )
    return in_clique.join(totals, "clique").selectExpr(
        "doc_id", "root", "total - copies AS n_links"
    )


def cell_seats(members: DataFrame, tile_documents: int) -> DataFrame:
    """Assign each member a ``tile`` per block and collect the assignments in ``seats``.

    A tile is compared with the first ``partners`` tiles of its block, and ``is_alone`` marks
    single-tile blocks. A block's largest clique occupies its last tiles, which do not need to be
    compared with each other.
    """

    def count_tiles(n_documents: Column, n_shingles: Column) -> Column:
        load = F.greatest(n_documents / tile_documents, n_shingles / TILE_SHINGLES)
        return F.least(F.ceil(load), n_documents)

    block_members = members.withColumn("block", F.explode("blocks"))
    largest_clique = """max(if(clique IS NULL, struct(0L AS n, 0L AS shingles, clique),
                               struct(n, shingles, clique))) AS settled"""
    blocks = materialize(
        block_members.groupBy("block", "clique")
        .agg(
            F.count("*").alias("n"),
            F.sum("n_shingles").alias("shingles"),
            F.expr("min(blocks[0]) AS earliest"),
            F.expr("max(blocks[0]) AS latest"),
        )
        .groupBy("block")
        .agg(
            F.sum("n").alias("n"),
            F.sum("shingles").alias("shingles"),
            F.expr(largest_clique),
            F.expr(
                "min(earliest) = max(latest) AND max(latest) < block AS all_met_earlier"
            ),
        )
        .where("n > greatest(settled.n, 1) AND NOT all_met_earlier")
        .select(
            "block",
            F.col("settled.clique").alias("settled_clique"),
            count_tiles(
                F.expr("n - settled.n"), F.expr("shingles - settled.shingles")
            ).alias("open"),
            count_tiles(F.col("settled.n"), F.col("settled.shingles")).alias("settled"),
        )
    )
    tile = """if(clique = settled_clique,
                 open + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), open))"""
    assignment = F.struct(
        "block",
        F.expr(tile).alias("tile"),
        F.expr("if(clique = settled_clique, open, open + settled)").alias("partners"),
        F.expr("open + settled = 1").alias("is_alone"),
    )
    return (
        block_members.join(blocks, "block")
        .groupBy("doc_id", "copies", "blocks", "clique")
        .agg(F.collect_list(assignment).alias("seats"))
    )
