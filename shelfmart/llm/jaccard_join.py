"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are counted and deduplicated to one representative.
2. ``shingle_blocks`` assigns the distinct sets to blocks without missing any similar pair.
3. ``block_cells`` splits the blocks into cells of bounded size, skipping pairs within a clique of
   near-identical documents, whose edges are known without comparison. Each text is shuffled only
   to its own tile. Tiles of multi-tile blocks are then sent to their cells as ``tile_packs``.
4. In each cell, ``count_tree`` finds similar pairs using an R-tree of count vectors. A cell
   emits a count and one edge per document rather than every pair.
5. The edges from all cells and cliques are merged into connected components.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lists_to_ragged
from shelfmart.llm.block_cells import cell_seats, count_clique_edges, assign_cliques
from shelfmart.llm.count_tree import (
    CountTree,
    count_vectors,
    is_similar,
    intersection_sizes,
)
from shelfmart.llm.frames import broadcast_if_small, select_texts
from shelfmart.llm.shingle_blocks import assign_prefix_blocks, profile_sets
from shelfmart.llm.tile_packs import to_shingle_sets, packed_tiles, unpack
from shelfmart.operators.graphs import connected_components
from shelfmart.sources.scratch import materialize

TILE_DOCUMENTS = 512
# Packed tiles are small but expensive to join, so size tasks by tile count rather than bytes.
TILES_PER_TASK = 128

_EDGE_COUNTS_SCHEMA = "doc_id long, root long, n_links long"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents share an edge if their sets (see ``shingle_sets``) have a Jaccard similarity of
    at least ``threshold``. ``n_links`` counts a document's edges, including exact duplicates, and
    ``component_id`` is the minimum id in its connected component, or its own id if isolated.

    A null text or one without words has an empty set and no edges. Rows are deduplicated by id,
    keeping the lexicographically greatest text, and rows with a null id are dropped. Empty input
    gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = _deduplicate_by_id(select_texts(docs).dropna(subset="doc_id"))
    profiles = materialize(profile_sets(texts, shingle_words))
    distinct_sets = materialize(
        profiles.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    members = materialize(
        assign_prefix_blocks(texts, profiles, distinct_sets, shingle_words, ratio)
    )
    members = assign_cliques(members, texts, shingle_words, ratio, tile_documents)
    assignments = materialize(cell_seats(members, tile_documents))
    edge_counts = materialize(
        _compute_cell_edges(texts, assignments, shingle_words, ratio)
    )

    edge_counts = edge_counts.unionByName(count_clique_edges(members))
    clusters = materialize(
        distinct_sets.join(_compute_connected_components(edge_counts), "doc_id", "left")
    ).select(
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
    return profiles.join(clusters, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest-id row, with all columns, of each ``cluster_near_duplicates`` cluster.

    Rows are deduplicated by id, keeping one with the lexicographically greatest text. Rows with a
    null id or no words belong to no cluster and are all kept.
    """
    clusters = cluster_near_duplicates(docs, threshold, shingle_words)
    drop_ids = materialize(clusters.where("doc_id != component_id").select("doc_id"))
    unique_docs = _deduplicate_by_id(docs)
    return unique_docs.join(
        broadcast_if_small(drop_ids),
        unique_docs["doc_id"] == drop_ids["doc_id"],
        "left_anti",
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per id. Only rows with duplicate ids are aggregated."""
    keyed_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        keyed_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids))
    unique_rows, duplicate_rows = (
        keyed_docs.join(
            duplicate_ids, keyed_docs["doc_id"] == duplicate_ids["doc_id"], how
        )
        for how in ("left_anti", "left_semi")
    )
    max_text_row = F.max_by(
        F.struct("*"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    deduplicated = (
        duplicate_rows.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")
    )
    return unique_rows.union(deduplicated).union(docs.where(F.col("doc_id").isNull()))


def _compute_cell_edges(
    texts: DataFrame, assignments: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Run ``_join_cell`` on every cell. Single-tile blocks are joined without packing."""

    def join_texts(key: tuple, cell: pa.Table) -> pa.Table:
        return _join_cell(
            to_shingle_sets(cell, shingle_words), key[0].as_py(), 0, 0, threshold
        )

    def join_packed_tiles(key: tuple, packed_rows: pa.Table) -> pa.Table:
        cell = pa.concat_tables(map(unpack, packed_rows["packed"].to_pylist()))
        return _join_cell(cell, *(part.as_py() for part in key), threshold)

    def get_assigned_texts(condition: str) -> DataFrame:
        selected = assignments.withColumn(
            "seats", F.expr(f"filter(seats, seat -> {condition})")
        )
        selected = selected.where("size(seats) > 0")
        rows = texts.join(
            broadcast_if_small(selected, F.size("seats") + F.size("blocks")), "doc_id"
        )
        return rows.select(
            "doc_id", "text", "copies", "blocks", "clique", F.inline("seats")
        )

    edges = (
        get_assigned_texts("seat.is_alone")
        .groupBy("block")
        .applyInArrow(join_texts, _EDGE_COUNTS_SCHEMA)
    )
    tiles = assignments.select(F.inline("seats")).where("NOT is_alone").distinct()
    if not (n_tile_replicas := tiles.agg(F.sum("partners")).first()[0]):
        return edges

    n_tasks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_tile_replicas // TILES_PER_TASK,
    )
    cell_keys = ["block", "low_tile", "high_tile"]
    return edges.unionByName(
        packed_tiles(get_assigned_texts("NOT seat.is_alone"), shingle_words)
        .withColumn("other", F.expr("explode(sequence(0L, partners - 1))"))
        .withColumn("low_tile", F.least("tile", "other"))
        .withColumn("high_tile", F.greatest("tile", "other"))
        .select(*cell_keys, "packed")
        .repartition(n_tasks, *cell_keys)
        .groupBy(*cell_keys)
        .applyInArrow(join_packed_tiles, _EDGE_COUNTS_SCHEMA)
    )


def _join_cell(
    cell: pa.Table, block: int, low_tile: int, high_tile: int, threshold: Fraction
) -> pa.Table:
    """Return each matched document's edge count ``n_links`` and component ``root`` in this cell."""
    cell = cell.sort_by("doc_id")
    doc_ids, copies, tiles, sizes = (
        cell[column].to_numpy() for column in ("doc_id", "copies", "tile", "n_shingles")
    )
    sets = lists_to_ragged(cell["shingles"].combine_chunks())

    # Pruned shingles never match, so each side counts them in a separate dimension.
    shared = count_vectors(sets)
    unshared = sizes - sets.lengths
    zeros = np.zeros_like(sizes)
    points = np.column_stack([shared, unshared, zeros]).astype(shared.dtype)
    probes = np.column_stack([shared, zeros, unshared]).astype(shared.dtype)
    build_rows = np.flatnonzero(tiles == low_tile)
    probe_rows = np.flatnonzero(tiles == high_tile)
    probe_idx, build_idx = CountTree(points[build_rows]).search(
        probes[probe_rows], threshold
    )
    a = probe_rows[probe_idx]
    b = build_rows[build_idx]
    if low_tile == high_tile:
        a, b = a[a < b], b[a < b]

    # Count each pair once: in its clique if it has one, otherwise in its first shared block.
    cliques = (
        cell["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    no_shared_clique = (cliques[a] != cliques[b]) | (cliques[a] < 0)
    a, b = a[no_shared_clique], b[no_shared_clique]
    blocks = lists_to_ragged(cell["blocks"].combine_chunks())
    is_first_block = intersection_sizes(blocks.where(blocks.values < block), a, b) == 0
    a, b = a[is_first_block], b[is_first_block]
    similar = is_similar(intersection_sizes(sets, a, b), sizes[a], sizes[b], threshold)
    a, b = a[similar], b[similar]

    n_links = np.zeros(len(doc_ids), np.int64)
    np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
    roots = doc_ids[_find_component_roots(len(doc_ids), a, b)]
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _compute_connected_components(edge_counts: DataFrame) -> DataFrame:
    """Return each matched representative's ``component_id`` and ``n_links`` to other sets."""
    edges = edge_counts.where("doc_id != root").selectExpr("doc_id AS a", "root AS b")
    labels = materialize(
        connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    degrees = edge_counts.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    return labels.join(component_ids, "label").join(degrees, "doc_id").drop("label")
