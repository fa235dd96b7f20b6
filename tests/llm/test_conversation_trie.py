"""Test the prefix trie against a dict-based reference. All conversation turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmart.llm import conversation_trie, queries
from shelfmart.llm.conversation_trie import WORD_PATTERN, build_prefix_trie
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_sorted_tuples,
    generate_text,
    read_stored_rows,
)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "path", "step", "depth"], F.lit("extra"))
    )


def reference_trie(rows, conv_ids=()):
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(
            f"{len(role.encode())}:{role}:{text}".encode()
        ).hexdigest()
        sort_key = (turn is not None, turn, role, digest)
        conversations.setdefault(conv_id, []).append((sort_key, (role, text)))
    conversations.pop(None, None)

    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn for _, turn in sorted(turns))
        terminal_ids[path].append(str(conv_id))
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])

    leaf_counts = defaultdict(int)
    words_saved = defaultdict(int)
    for path, ids in ids_by_prefix.items():
        n_words = len(re.findall(WORD_PATTERN, path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not children[path]
            words_saved[path[:depth]] += (len(ids) - 1) * n_words
    return to_sorted_tuples(
        (ids[0], len(path), ids_by_prefix[path[:-1]][0] if path else None, len(ids))
        + (len(children[path]), leaf_counts[path], words_saved[path])
        + (hashlib.sha256(",".join(terminal_ids[path]).encode()).hexdigest(),)
        for path, ids in ids_by_prefix.items()
    )


def generate_branching_conversations(count, max_turns, seed=0):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            turn,
            rng.choice("uua"),
            rng.choice(["yes", "yes", "yes", "not at all", ""]),
        )
        for conv_id in rng.sample(range(-500, 500_000), count)
        for turn in range(rng.randint(1, max_turns))
    ]


def test_shared_first_turn_maps_to_single_node(spark):
    rows = [(conv_id, 0, "user", "good morning") for conv_id in (10, 9, 3)]
    rows += [(3, 1, "assistant", "hello"), (4, 0, "assistant", "good morning")]
    nodes = {
        (row.conv_id, row.depth): row
        for row in build_prefix_trie(make_turns_df(spark, rows)).collect()
    }
    assert set(nodes) == {(3, 0), (3, 1), (3, 2), (4, 1)}
    assert nodes[3, 0][2:] == (None, 4, 2, 2, 4, hashlib.sha256(b"").hexdigest())
    assert nodes[3, 1][2:] == (3, 3, 1, 1, 4, hashlib.sha256(b"9,10").hexdigest())


@pytest.mark.parametrize(
    ("batch_rows", "per_task"), [(10_000, 1_000_000), (7, 1_000_000), (3, 9)]
)
def test_trie_is_independent_of_task_and_batch_boundaries(
    spark, setting, monkeypatch, batch_rows, per_task
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.setattr(conversation_trie, "OPEN_NODES_PER_TASK", per_task)
    rows = generate_branching_conversations(600, 9)
    assert to_sorted_tuples(
        build_prefix_trie(make_turns_df(spark, rows))
    ) == reference_trie(rows)


def test_handles_long_conversations_branching_at_many_depths(spark):
    rows = [
        (conv_id, turn, "user", "again" if turn < 7 * conv_id else f"end {conv_id}")
        for conv_id in range(60)
        for turn in range(7 * conv_id + conv_id % 3)
    ]
    assert to_sorted_tuples(
        build_prefix_trie(make_turns_df(spark, rows))
    ) == reference_trie(rows)


def test_handles_edge_case_rows_and_empty_conversations(spark):
    rows = [
        *[(1, None, None, None), (1, 0, "user", "a\x0bb c\x85d"), (2, 5, "", "")],
        *[
            (3, 0, "user", "tie"),
            (3, 0, "user", "other tie"),
            (3, 0, "assistant", "tie"),
        ],
        *[(4, 0, "user", "twice")] * 2,
        *[(5, 0, "a:", "b"), (6, 0, "a", ":b"), (None, 0, "user", "lost")],
        *[(conv_id, 0, "user", generate_text(1, 200_000)) for conv_id in (-7, 2**62)],
    ]
    conv_ids = spark.createDataFrame([(1,), (8,), (8,), (-9,), (None,)], "conv_id long")
    assert to_sorted_tuples(
        build_prefix_trie(make_turns_df(spark, rows), conv_ids)
    ) == reference_trie(rows, [8, -9])
    assert to_sorted_tuples(
        build_prefix_trie(make_turns_df(spark, []), conv_ids)
    ) == reference_trie([], [1, 8, -9])
    assert to_sorted_tuples(build_prefix_trie(make_turns_df(spark, []))) == []


def test_matches_reference_on_stored_conversations(spark, medium_dir):
    rows = read_stored_rows(
        medium_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert to_sorted_tuples(
        queries.conversation_trie(spark, medium_dir)
    ) == reference_trie(rows)
