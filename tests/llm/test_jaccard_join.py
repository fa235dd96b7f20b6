import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfmart.llm import (
    frames,
    jaccard_join,
    lanes,
    queries,
    shingle_blocks,
    tile_packs,
)
from shelfmart.llm.count_tree import CountTree, count_vectors, is_similar
from shelfmart.llm.frames import select_texts
from shelfmart.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfmart.llm.shingles import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    replace_words,
    read_stored_rows,
)


def brute_force_jaccard_join(rows, percent=75, width=5):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {i: {i} for i in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    return to_sorted_tuples(
        (i, len(shingles[i]), min(clusters[i]), degrees[i]) for i in shingles
    )


def generate_near_duplicate_corpus():
    """Generate exact duplicates, a large near-duplicate cluster, a long chain and boilerplate."""
    rng = random.Random(1)
    passages = [generate_text(f"passage {n}", rng.randint(6, 40)) for n in range(6)]
    chain_words = generate_text("chain", 400).split()
    texts = [generate_text("copy", 30)] * 40 + [
        generate_text("copy", 30).upper().replace(" ", "\n ")
    ]
    texts += [
        replace_words(generate_text(0, 90), rng.sample(range(90), n % 5), f"e{n}")
        for n in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 6)]
    texts += [
        " ".join(
            [
                *rng.sample(passages, rng.randint(1, 4)),
                generate_text(n, rng.choice([0, 1, 3, 50])),
            ]
        )
        for n in range(200)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(120)]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


@pytest.mark.parametrize(
    "percent, width, tile_documents", [(75, 5, 512), (75, 5, 24), (50, 2, 60)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, percent, width, tile_documents
):
    if tile_documents < 512:
        monkeypatch.setattr(shingle_blocks, "HOT_HOLDERS", 20)
        monkeypatch.setattr(shingle_blocks, "MAX_HOT_SHINGLES", 120)
        monkeypatch.setattr(lanes, "MAX_DIRECT_LANES", 16)
        monkeypatch.setattr(lanes, "GATHERED_POSTINGS", 1_000)
    rows = generate_near_duplicate_corpus()
    clusters = cluster_near_duplicates(
        make_documents_df(spark, rows), percent / 100, width, tile_documents
    )
    assert to_sorted_tuples(clusters) == brute_force_jaccard_join(rows, percent, width)


def test_clustering_handles_edge_cases_and_similarity_at_threshold(spark, no_docs):
    words = generate_text(1, 12).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, "É"),
        (22, "é"),
        (23, "a b"),
        (24, "a  b"),
        (25, "ab"),
    ]
    rows += [
        (30, " ".join(words)),
        (31, " ".join(words[:10])),
        (32, " ".join(words[3:])),
    ]
    max_text_by_id = dict(sorted((i, text or "") for i, text in rows if i is not None))
    actual = to_sorted_tuples(cluster_near_duplicates(make_documents_df(spark, rows)))
    assert actual == brute_force_jaccard_join(max_text_by_id.items())
    assert {(31, 6, 30, 1), (32, 5, 32, 0), (2, 0, 2, 0), (20, 1, 4, 1)} <= set(actual)
    assert cluster_near_duplicates(no_docs).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, replace_words(text, {50})),
        (4, text),
        (7, "b"),
        (7, "a"),
        (7, "b"),
    ]
    docs = make_documents_df(spark, [*rows, (None, text), (8, None), (9, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [rows[1], (7, "b"), (None, text), (8, None), (9, "")]
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )


def test_shared_boilerplate_creates_no_prefix_blocks(spark):
    texts = select_texts(
        make_documents_df(
            spark,
            [
                (n, f"{generate_text(n, 40)} {generate_text(-1e9, 60)}")
                for n in range(400)
            ],
        )
    )
    profiles = shingle_blocks.profile_sets(texts, 5)
    set_sizes = profiles.selectExpr("doc_id", "n_shingles", "1 AS copies")
    assert shingle_blocks.assign_prefix_blocks(
        texts, profiles, set_sizes, 5, Fraction(3, 4)
    ).isEmpty()


def test_large_clique_is_counted_without_pairwise_comparison(spark, monkeypatch):
    text = generate_text(1, 120)
    assignments = []
    original_cell_seats = jaccard_join.cell_seats
    rows = [(n, replace_words(text, {n % 120}, f"e{n}")) for n in range(600)]
    rows += [(600, text), (601, text), (602, replace_words(text, {20, 50, 80}))]
    monkeypatch.setattr(
        jaccard_join,
        "cell_seats",
        lambda *args: assignments.append(original_cell_seats(*args)) or assignments[0],
    )
    assert to_sorted_tuples(
        cluster_near_duplicates(make_documents_df(spark, rows), tile_documents=20)
    ) == brute_force_jaccard_join(rows)
    assert assignments[0].selectExpr("inline(seats)").groupBy().sum("partners").first()[
        0
    ] < 3 * len(rows)


def generate_edited_copies(count):
    """Generate copies with 3 of 120 words replaced, so many pairs match but form no clique."""
    rng = random.Random(2)
    text = generate_text(1, 120)
    return [
        (n, replace_words(text, rng.sample(range(120), 3), f"e{n}"))
        for n in range(count)
    ]


def test_text_is_sent_to_one_tile_per_block_regardless_of_tile_pair_count(
    spark, monkeypatch
):
    rows, tile_inputs, original_packed_tiles = (
        generate_edited_copies(400),
        [],
        jaccard_join.packed_tiles,
    )
    # Add pairs that share an edit; their documents usually fall in different tiles.
    rows += [
        (1_000 + n, replace_words(text, {7, 60}, f"f{n}")) for n, text in rows[:40]
    ]
    monkeypatch.setattr(
        jaccard_join,
        "packed_tiles",
        lambda *args: tile_inputs.append(args[0]) or original_packed_tiles(*args),
    )
    clusters = cluster_near_duplicates(
        make_documents_df(spark, rows), tile_documents=32
    )
    assert to_sorted_tuples(clusters) == brute_force_jaccard_join(rows)
    n_texts, n_assignments, max_partners = (
        tile_inputs[0]
        .selectExpr("count(*)", "count(DISTINCT doc_id, block)", "max(partners)")
        .first()
    )
    assert n_texts == n_assignments and max_partners > 10


@pytest.mark.parametrize("most_holders", [0, 1, 512])
def test_tile_packing_preserves_sizes_and_drops_only_excluded_shingles(most_holders):
    tile_rows = [
        {
            "doc_id": n,
            "text": text,
            "tile": 0,
            "copies": 1,
            "blocks": [0],
            "clique": None,
        }
        for n, text in generate_edited_copies(512)
    ]
    tile = tile_packs.to_shingle_sets(pa.Table.from_pylist(tile_rows), 5)
    doc_shingles = [set(row) for row in tile["shingles"].to_pylist()]
    doc_freq = Counter(shingle for row in doc_shingles for shingle in row)
    excluded = {shingle for shingle, count in doc_freq.items() if count <= most_holders}

    packed = tile_packs.pack(tile, np.array(list(excluded), np.uint64))
    unpacked = tile_packs.unpack(packed)
    assert unpacked.drop_columns("shingles") == tile.drop_columns("shingles")
    assert list(map(set, unpacked["shingles"].to_pylist())) == [
        row - excluded for row in doc_shingles
    ]
    assert not excluded or len(packed) < 40 * len(tile_rows)


@pytest.mark.parametrize("max_broadcast", [0, frames.MAX_BROADCAST_KEYS])
def test_deduplicate_by_id_keeps_max_text(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", max_broadcast)
    unchanged_rows = [(1, "a"), (2, None), (None, "b"), (None, "b")]
    docs = make_documents_df(
        spark, [*unchanged_rows, (3, "c"), (3, "d"), (3, None), *[(4, None)] * 50]
    )
    deduplicated = jaccard_join._deduplicate_by_id(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == to_sorted_tuples(
        [*unchanged_rows, (3, "d"), (4, None)]
    )


def test_count_tree_returns_exactly_the_pairs_passing_the_overlap_bound():
    texts = [text for _, text in generate_near_duplicate_corpus() if text.strip()]
    vectors = count_vectors(shingle_sets(pa.array(texts), 5))
    threshold = Fraction(3, 4)
    sizes = vectors.sum(axis=1)
    overlap_bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    candidate_mask = is_similar(overlap_bounds, sizes[:, None], sizes, threshold)
    assert sorted(zip(*CountTree(vectors).search(vectors, threshold))) == list(
        zip(*candidate_mask.nonzero())
    )
    assert candidate_mask.mean() < 0.15


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_jaccard_join(
        read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert to_sorted_tuples(queries.near_duplicates(spark, medium_dir)) == expected
