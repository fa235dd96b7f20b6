"""Detect benchmark contamination in training documents using spaced seeds.

A seed is the hash of the words that a mask selects from a window; skipped positions are wildcards.
Document seeds are joined with benchmark item seeds, and the two texts are compared word by word
around each hit, allowing for substitutions. Extra masks are added based on item length, so that
every qualifying overlap contains a seed.

The corpus is scanned once and is not shuffled. A size-capped Bloom filter of the benchmark seeds
removes nearly all clean documents before the join, so neither side has to be small.

The join matches documents to *groups* of items rather than individual items, and each group's
documents are split into *blocks* of bounded size. This limits fan-out and skew: a common phrase
shared by thousands of items produces one row per document and group, and a passage that appears
in a third of the corpus is spread across many blocks.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    Ragged,
    lists_to_ragged,
    mix_hashes,
    split_words,
    struct_array,
)
from shelfmart.llm.frames import (
    batch_udf,
    broadcast_if_small,
    clean_text,
    expand_struct,
    row_key,
    iter_text_batches,
    select_texts,
)
from shelfmart.llm.spaced_seeds import (
    SEEDED_WITHIN,
    Overlaps,
    find_block_overlaps,
    masked_seeds,
    find_missing_masks,
)
from shelfmart.sources.scratch import materialize

# A 1 marks a word that must match. At least one of these masks matches any twelve-word passage
# with two substitutions, and any longer passage with every fourth word substituted.
MASKS = ("111111", "1110111", "11110011", "110010111", "1101010011")

FILTER_BITS_PER_SEED = 128
FILTER_PROBES = 4
MAX_FILTER_BITS = 1 << 28

# Approximate number of words per block from each side of the join.
ITEM_WORDS_PER_GROUP = 250_000
DOC_WORDS_PER_BLOCK = 500_000

_WORDS_AND_SEEDS_SCHEMA = "words array<long>, seeds array<long>"
_ROW_KEY_SCHEMA = "doc_id long, row struct<high long, low long>"
_OVERLAP_SCHEMA = "doc_id long, item_id long, doc_start long, item_start long, n_words long, n_equal long"

# Maps a block's documents, items and their overlaps to output rows.
_OverlapReporter = Callable[
    [pa.Table, pa.Table, Iterator[Overlaps]], Iterator[pa.RecordBatch]
]


class OverlapRule(NamedTuple):
    """Overlap threshold: ``min_equal`` matching words, or ``min_item_share`` of a short item.

    Extra masks are added for overlaps that ``masks`` does not cover. An item shorter than every
    mask gets a mask of its own length and requires an exact, contiguous match. Items with fewer
    than ``min_item_words`` words could appear in any text, so their overlaps are reported but
    only mark a document as contaminated if the item is the entire document.
    """

    min_equal: int = 10
    min_item_share: float = 0.8
    masks: Sequence[str] = MASKS
    min_item_words: int = 5


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find passages shared by documents and benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the zero-based word offsets ``doc_start`` and ``item_start``,
    the length ``n_words`` and the number of matching words ``n_equal``. Words are lowercased runs
    of letters, marks and digits, so punctuation and formatting do not affect matching. Chinese and
    Japanese are written without spaces, so each of their characters is treated as a word.

    Null or empty texts and empty tables on either side produce no matches. Null ids are passed
    through. Duplicate documents and items are reported once.
    """
    return _verify_blocks(docs, benchmark, rule, _list_overlaps, _OVERLAP_SCHEMA)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlaps`` and ``most_equal`` for each row.

    ``most_equal`` is the highest number of matching words in any overlap. Each row is evaluated
    on its own text, regardless of id. Null and empty texts are clean, and empty input gives an
    empty result. A task needs 8 bytes per word per mask for its longest text.
    """
    overlap_stats = materialize(
        _summarise_row_overlaps(docs, benchmark, rule)
        .groupBy("row")
        .agg(
            F.max("contaminated").alias("contaminated"),
            F.sum("n_overlaps").alias("n_overlaps"),
            F.max("most_equal").alias("most_equal"),
        )
    )
    return (
        select_texts(docs, row_key(docs).alias("row"))
        .join(overlap_stats, "row", "left")
        .fillna({"contaminated": False, "n_overlaps": 0, "most_equal": 0})
        .select("doc_id", "contaminated", "n_overlaps", "most_equal")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags as contaminated, keeping all columns."""
    contaminated = _summarise_row_overlaps(docs, benchmark, rule).where("contaminated")
    row_keys = materialize(contaminated.select("row").distinct())
    return docs.join(
        broadcast_if_small(row_keys), row_key(docs) == row_keys["row"], "left_anti"
    )


def _summarise_row_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the contamination flag and overlap statistics per matching row and item group."""
    schema = (
        f"{_ROW_KEY_SCHEMA}, contaminated boolean, n_overlaps long, most_equal long"
    )
    reporter = partial(_count_overlaps, min_item_words=rule.min_item_words)
    return _verify_blocks(docs, benchmark, rule, reporter, schema)


def _verify_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    reporter: _OverlapReporter,
    schema: str,
) -> DataFrame:
    extra_masks = _find_additional_masks(benchmark, rule)
    masks = (*rule.masks, *extra_masks)

    def verify_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        is_item = block["row"].is_null().to_numpy()
        candidates = block.filter(~is_item)
        items = block.filter(is_item)
        doc_words = _read_word_hashes(candidates)
        item_words = _read_word_hashes(items)
        min_equal = np.minimum(rule.min_equal, rule.min_item_share * item_words.lengths)
        is_short = item_words.lengths < min(map(len, rule.masks))
        min_equal = np.where(is_short, item_words.lengths, min_equal)
        overlaps = find_block_overlaps(doc_words, item_words, masks, min_equal)
        yield from reporter(candidates, items, overlaps)

    blocks = _build_candidate_blocks(docs, benchmark, masks, extra_masks)
    return blocks.groupBy("group", "block").applyInArrow(verify_block, schema)


def _find_additional_masks(benchmark: DataFrame, rule: OverlapRule) -> dict[str, range]:
    """Map each mask needed beyond ``rule.masks`` to the item lengths it applies to.

    Low-weight masks produce many false positives, so they are not applied to items longer than
    those that need them.
    """
    count_words = batch_udf(
        lambda batch: pa.array(_hash_normalised_words(batch).lengths), "long"
    )
    lengths = benchmark.select(count_words(clean_text())).distinct().collect()
    min_mask_length = min(map(len, rule.masks))
    extra_masks, covered = {}, None
    for length in sorted((n for (n,) in lengths if n >= min_mask_length), reverse=True):
        min_equal = max(math.ceil(min(rule.min_equal, rule.min_item_share * length)), 1)
        if (required := (min_equal, min(length, SEEDED_WITHIN))) != covered:
            missing = find_missing_masks((*rule.masks, *extra_masks), *required)
            covered = required
            extra_masks |= dict.fromkeys(missing, range(min_mask_length, length + 1))
    for length in sorted(n for (n,) in lengths if 0 < n < min_mask_length):
        existing_range = extra_masks.get("1" * length, range(length + 1))
        extra_masks["1" * length] = range(length, existing_range.stop)
    return extra_masks


def _build_candidate_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: Sequence[str],
    item_lengths: Mapping[str, range] | None = None,
) -> DataFrame:
    """Return document and item ``words`` by ``group`` and ``block``. Items have a null ``row``."""
    texts = select_texts(docs, row_key(docs).alias("row"))
    seed_udf = batch_udf(
        lambda batch: _extract_words_and_seeds(batch, masks, None, item_lengths),
        _WORDS_AND_SEEDS_SCHEMA,
    )
    seeded_items = benchmark.select(
        F.col("item_id").cast("long"), expand_struct(seed_udf(clean_text()))
    )
    items = materialize(seeded_items.distinct())
    n_item_words = items.agg(F.sum(F.size("words"))).first()[0] or 0
    n_groups = F.lit(n_item_words // ITEM_WORDS_PER_GROUP + 1)
    items = items.withColumn("group", F.pmod(F.xxhash64("item_id", "words"), n_groups))
    item_seeds = items.select("group", F.explode("seeds").alias("seed"))

    candidates = _filter_candidates(
        texts, masks, _build_bloom_filter(item_seeds, n_item_words * len(masks))
    )
    hits = materialize(
        candidates.select(
            "row", F.size("words").alias("n_words"), F.explode("seeds").alias("seed")
        )
        .join(item_seeds.distinct(), "seed")
        .drop("seed")
        .distinct()
    )
    n_blocks = F.ceil(F.sum("n_words") / DOC_WORDS_PER_BLOCK).alias("n_blocks")
    groups = broadcast_if_small(hits.groupBy("group").agg(n_blocks))
    # Deduplicate to avoid skew: identical rows all hash to the same block.
    doc_side = (
        candidates.join(hits.join(groups, "group"), "row")
        .select(
            "group",
            F.pmod("row.low", "n_blocks").alias("block"),
            "doc_id",
            "row",
            "words",
        )
        .dropDuplicates(["group", "row"])
    )
    item_side = items.join(groups, "group").selectExpr(
        "group", "explode(sequence(0L, n_blocks - 1)) AS block", "item_id", "words"
    )
    return doc_side.unionByName(item_side, allowMissingColumns=True)


def _filter_candidates(
    texts: DataFrame, masks: Sequence[str], bloom_filter: np.ndarray
) -> DataFrame:
    """Return rows with a Bloom filter hit, with the matching ``seeds`` and all their ``words``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words, seeds = _extract_words_and_seeds(
                batch["text"], masks, bloom_filter
            ).flatten()
            rows = batch.drop_columns("text").append_column("words", words)
            yield rows.append_column("seeds", seeds).filter(
                pc.greater(pc.list_value_length(seeds), 0)
            )

    return materialize(
        texts.mapInArrow(
            filter_batches, f"{_ROW_KEY_SCHEMA}, {_WORDS_AND_SEEDS_SCHEMA}"
        )
    )


def _list_overlaps(
    suspects: pa.Table, items: pa.Table, found: Iterator[Overlaps]
) -> Iterator[pa.RecordBatch]:
    doc_ids = suspects["doc_id"].combine_chunks()
    item_ids = items["item_id"].combine_chunks()
    for doc_idx, item_idx, *span_columns in found:
        columns = [doc_ids.take(doc_idx), item_ids.take(item_idx), *span_columns]
        yield pa.record_batch(columns, ["doc_id", "item_id", *Overlaps._fields[2:]])


def _count_overlaps(
    suspects: pa.Table, items: pa.Table, found: Iterator[Overlaps], min_item_words: int
) -> Iterator[pa.RecordBatch]:
    doc_lengths, item_lengths = (
        pc.list_value_length(t["words"]).to_numpy() for t in (suspects, items)
    )
    n_overlaps, max_equal, max_item_length = np.zeros((3, len(suspects)), np.int64)
    for overlaps in found:
        np.add.at(n_overlaps, overlaps.doc, 1)
        np.maximum.at(max_equal, overlaps.doc, overlaps.n_equal)
        np.maximum.at(max_item_length, overlaps.doc, item_lengths[overlaps.item])
    columns = {name: suspects[name] for name in ("doc_id", "row")}
    columns["contaminated"] = max_item_length >= np.minimum(min_item_words, doc_lengths)
    summary = pa.table(columns | {"n_overlaps": n_overlaps, "most_equal": max_equal})
    yield from summary.filter(n_overlaps > 0).to_batches()


def _read_word_hashes(rows: pa.Table) -> Ragged:
    values, offsets = lists_to_ragged(rows["words"].combine_chunks())
    return Ragged(values.view(np.uint64), offsets)


def _hash_normalised_words(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of letters, marks and digits, and each single CJK character."""
    tokens = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+", " "
    )
    normalised = pc.replace_substring_regex(
        normalised, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return tokens.joined(split_words(normalised).hashes())


def _extract_words_and_seeds(
    texts: pa.Array,
    masks: Sequence[str],
    bloom_filter: np.ndarray | None,
    lengths: Mapping[str, range] | None = None,
) -> pa.StructArray:
    """Return each text's words and distinct seeds, applying the Bloom filter to the seeds if given.

    A mask listed in ``lengths`` only applies to texts whose word count is in its range.
    """
    words = _hash_normalised_words(texts)
    seed_pairs = []
    for mask in masks:
        seeds = masked_seeds(words, mask)
        if bloom_filter is None:
            positions = np.arange(len(seeds.values))
        else:
            positions = _probe_bloom_filter(seeds.values, bloom_filter)
        text_idx = np.searchsorted(seeds.offsets, positions, "right") - 1
        if lengths and mask in lengths:
            in_range = (words.lengths >= lengths[mask].start) & (
                words.lengths < lengths[mask].stop
            )
            positions = positions[in_range[text_idx]]
            text_idx = text_idx[in_range[text_idx]]
        seed_pairs.append(
            np.column_stack([text_idx, seeds.values[positions].view(np.int64)])
        )
    text_idx, values = np.unique(np.concatenate(seed_pairs), axis=0).T
    return struct_array(
        words=Ragged(words.values.view(np.int64), words.offsets).to_list_array(),
        seeds=Ragged(
            values, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ).to_list_array(),
    )


def _build_bloom_filter(item_seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter as a byte array. Reaching the size cap only adds false positives."""
    n_bits = min(
        1 << max(n_seeds * FILTER_BITS_PER_SEED, 64).bit_length(), MAX_FILTER_BITS
    )

    @F.arrow_udf("array<long>")
    def compute_bit_positions(seeds: pa.Array) -> pa.Array:
        hashes = seeds.to_numpy()
        bits = np.empty((len(seeds), FILTER_PROBES), np.int64)
        for probe in range(FILTER_PROBES):
            hashes, bits[:, probe] = _next_probe(hashes, n_bits)
        return Ragged(
            bits.ravel(), np.arange(len(seeds) + 1) * FILTER_PROBES
        ).to_list_array()

    nonzero_words = (
        item_seeds.select(F.explode(compute_bit_positions("seed")).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that the Bloom filter might contain."""
    positions = np.arange(len(seeds))
    for _ in range(FILTER_PROBES):
        seeds, bits = _next_probe(seeds, 8 * len(bloom_filter))
        hits = np.flatnonzero(
            bloom_filter.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
        )
        seeds, positions = seeds[hits], positions[hits]
    return positions


def _next_probe(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix_hashes(hashes)
    return hashes, hashes.view(np.int64) & (n_bits - 1)
