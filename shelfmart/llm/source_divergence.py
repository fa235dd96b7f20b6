"""Measure term distribution divergence between a language's sources and find distinctive terms.

All arithmetic uses integers. A *group* is the documents of one language and source. Each group
has a smoothed relative frequency, in parts per billion, for every term in its language's
vocabulary. The distance between two frequencies ``p`` and ``q`` is the triangular discrimination,
``(p - q)**2 // (p + q)``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import Ragged, lists_to_ragged
from shelfmart.llm.term_counts import GROUP, select_group_texts, count_frequent_terms
from shelfmart.sources.scratch import materialize

SCALE = 1_000_000_000
SMOOTHING = 2

# A task compares two tiles of sources on one block of terms, so its size is independent of the
# total number of sources and terms.
SOURCES_PER_TILE = 64
TERMS_PER_BLOCK = 8_192


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` rows for each group.

    A language's vocabulary is the terms that occur in at least ``min_docs`` of its documents.
    Where ``part`` is ``pair``, the item is another source of the language and the value is the
    distance over the whole vocabulary. Where it is ``term``, the items are the ``top_terms`` terms
    most overrepresented in the group relative to its language. Items are ranked by descending
    value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty, duplicate rows are all counted, and other
    columns are ignored. Groups without terms are still compared, and all distances are 0 in a
    language with an empty vocabulary. Empty input returns no rows. A task must fit the terms of
    its longest text in memory.
    """
    counts = materialize(count_frequent_terms(docs, min_docs))
    lang_counts = materialize(
        counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"))
    )
    groups = materialize(
        _compute_group_totals(select_group_texts(docs), counts, lang_counts)
    )
    freqs = counts.join(groups, GROUP).withColumn(
        "p", _smoothed_frequency("count", "group_total")
    )
    distinctive_terms = (
        freqs.join(lang_counts, ["lang", "term"])
        .withColumn("q", _smoothed_frequency("in_lang", "lang_total"))
        .where("p > q")
        .selectExpr(*GROUP, "term AS item", "(p - q) * (p - q) div (p + q) AS value")
    )
    pairs = _rank_items(_compute_pairwise_distances(freqs, groups), "pair")
    return pairs.union(
        _rank_items(distinctive_terms, "term").where(F.col("rank") <= top_terms)
    )


def _compute_group_totals(
    texts: DataFrame, counts: DataFrame, lang_counts: DataFrame
) -> DataFrame:
    """Return each group's totals, its language's totals, and its frequency for an absent term."""
    groups = texts.select(*GROUP).distinct()
    lang_totals = lang_counts.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total")
    )
    return (
        groups.join(
            counts.groupBy(*GROUP).agg(F.sum("count").alias("group_total")),
            GROUP,
            "left",
        )
        .join(groups.groupBy("lang").agg(F.count("*").alias("n_sources")), "lang")
        .join(lang_totals, "lang", "left")
        .fillna(0)
        .withColumn("floor", _smoothed_frequency("0", "group_total"))
    )


def _smoothed_frequency(count: str, total: str) -> Column:
    scaled = f"CAST({count} + {SMOOTHING} AS decimal(20, 0)) * {SCALE}"
    return F.expr(
        f"1 + {scaled} div greatest({total} + {SMOOTHING} * n_terms, {SMOOTHING})"
    )


def _compute_pairwise_distances(freqs: DataFrame, groups: DataFrame) -> DataFrame:
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_BLOCK), F.lit(1))
    n_tiles = F.ceil(F.col("n_sources") / SOURCES_PER_TILE)
    vectors = freqs.groupBy(
        *GROUP, F.pmod(F.xxhash64("term"), n_blocks).alias("block")
    ).agg(F.collect_list(F.struct("term", "p")).alias("entries"))
    cells = (
        groups.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .join(vectors, [*GROUP, "block"], "left")
        .withColumn("tile", F.pmod(F.xxhash64("source"), n_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .selectExpr(
            *(*GROUP, "block", "tile", "partner", "floor", "entries.term", "entries.p"),
            "sort_array(array(tile, partner)) AS cell",
            "if(block = 0, n_terms, 0) AS n_terms",
        )
    )
    return (
        cells.groupBy("lang", "block", "cell")
        .applyInArrow(
            _compute_cell_distances,
            "lang string, source string, item string, value long",
        )
        .groupBy(*GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_cell_distances(cell: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distances between the sources of two tiles.

    The first block adds a baseline that treats every term as absent from both sources. Each source
    then adds a correction for the terms it contains, halved where the other source also contains
    the term and adds the other half. The cost therefore scales with the number of stored entries
    rather than the vocabulary size.
    """
    floors, tiles, partner_tiles = (
        cell[name].to_numpy() for name in ("floor", "tile", "partner")
    )
    freqs = lists_to_ragged(cell["p"].combine_chunks())
    terms = cell["term"].combine_chunks().flatten().dictionary_encode()
    columns = Ragged(terms.indices.to_numpy(), freqs.offsets)
    freq_matrix = np.zeros((len(cell), len(terms.dictionary)), np.int64)
    freq_matrix[columns.owners, columns.values] = freqs.values

    is_pair = np.equal.outer(partner_tiles, tiles) & ~np.eye(len(cell), dtype=bool)
    baseline = _chi_square_distance(floors[:, None], floors)
    corrections = np.zeros_like(baseline)
    for source, (term_indices, source_freqs) in enumerate(
        zip(columns.rows(), freqs.rows())
    ):
        others = np.flatnonzero(is_pair[source])
        other_freqs = freq_matrix[np.ix_(others, term_indices)]
        distances = _chi_square_distance(
            source_freqs, np.maximum(other_freqs, floors[others, None])
        )
        deltas = distances - baseline[source, others, None]
        corrections[source, others] = np.where(other_freqs > 0, deltas, 2 * deltas).sum(
            axis=1
        )

    values = cell["n_terms"][0].as_py() * baseline + (corrections + corrections.T) // 2
    sources, items = np.nonzero(is_pair)
    pairs = (
        cell.select(GROUP)
        .take(sources)
        .append_column("item", cell["source"].take(items))
    )
    return pairs.append_column("value", pa.array(values[is_pair]))


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
