"""Build a trie of conversations to find shared prefixes and the savings from deduplicating them.

Texts are hashed map-side. Distinct conversations are then range-partitioned and sorted, so even a
prefix shared by most of them causes no skew, and each task aggregates its partition bottom-up
(see ``peeling``). The few nodes that span partitions are sorted and aggregated again, so the
number of shuffles does not depend on the depth of the trie.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmart.llm.frames import limit_arrow_batch_size
from shelfmart.llm.peeling import (
    DIGEST_BYTES,
    ENTRY_COLUMNS,
    TRIE_NODE_SCHEMA,
    TOTAL_COLUMNS,
    peel_stretch,
)
from shelfmart.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Duplicate conversations are grouped into buckets spanning at most 2**16 consecutive ids.
ID_RUN_BITS = 16
OPEN_NODES_PER_TASK = 1_000_000

Batches = Iterable[pa.RecordBatch]


def build_prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per distinct prefix of turns, including the empty root at ``depth`` 0.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conv_ids`` can list additional conversations; those without turns end at the root.
    A node's *members* are the conversations that start with its prefix. Output columns:

    - ``conv_id`` is the smallest member id and, together with ``depth``, identifies the node;
    - ``parent_conv_id`` is the ``conv_id`` of its parent, or null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the
      leaves of its subtree;
    - ``saved_tokens`` is the number of words saved in its subtree by storing each node once;
    - ``ends_sha256`` hashes the ids of the members that end here, ascending and comma-separated.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Ties are broken by
    role, then by digest; duplicate rows count as repeated turns. Rows with a null ``conv_id`` are
    dropped, and empty input gives an empty result. Each text is scanned once and reduced to 20
    bytes regardless of length. A task must hold those bytes for at least one full conversation.
    """
    limit_arrow_batch_size(turns.sparkSession)
    buckets = _group_duplicate_conversations(
        _paths(turns, conv_ids)
    ).repartitionByRange("path")
    passes = [
        _aggregate_trie_partitions(
            buckets,
            lambda batches: peel_stretch(_add_running_id_digests(batches), False),
        )
    ]
    n_tasks = math.inf
    while n_tasks > 1:
        open_nodes = passes[-1].where("path IS NOT NULL").select(*ENTRY_COLUMNS)
        required_tasks = math.ceil(open_nodes.count() / OPEN_NODES_PER_TASK)
        n_tasks = max(int(min(required_tasks, n_tasks / 2)), 1)
        partitioned = open_nodes.repartitionByRange(n_tasks, "path")
        passes.append(
            _aggregate_trie_partitions(
                partitioned, partial(peel_stretch, is_whole=n_tasks == 1)
            )
        )

    nodes = reduce(DataFrame.union, passes).where("path IS NULL")
    parents = nodes.where("length(key) > 0").selectExpr(
        "key AS parent_key", "conv_id AS parent"
    )
    needs_parent = F.length("parent_key") > 0
    resolved = nodes.where(needs_parent).join(parents, "parent_key")
    return (
        nodes.where(~needs_parent)
        .unionByName(
            resolved.withColumn("parent_conv_id", F.col("parent")).drop("parent")
        )
        .select("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "ends_sha256")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )


def _paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's turn digests (``path``) and per-turn word counts (``words``)."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    step = F.struct(
        "turn",
        role.alias("role"),
        F.substring(digest, 1, 2 * DIGEST_BYTES).alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).alias("words"),
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    root_digest = F.lit("00" * DIGEST_BYTES)
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.concat(root_digest, F.array_join("steps.digest", ""))).alias(
                "path"
            ),
            F.array_prepend("steps.words", 0).alias("words"),
        )
    )


def _group_duplicate_conversations(paths: DataFrame) -> DataFrame:
    """Aggregate duplicates into one row per distinct conversation and id bucket."""
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    return paths.groupBy(
        "path", "words", F.shiftright("conv_id", ID_RUN_BITS).alias("run")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.array_join(ids, ",").cast("binary").alias("ids"),
        *(F.lit(0).cast("long").alias(name) for name in TOTAL_COLUMNS[1:]),
    )


def _aggregate_trie_partitions(
    df: DataFrame, aggregate: Callable[[Batches], Batches]
) -> DataFrame:
    sorted_df = df.sortWithinPartitions("path", "conv_id")
    return materialize(
        sorted_df.mapInArrow(aggregate, from_arrow_schema(TRIE_NODE_SCHEMA))
    )


def _add_running_id_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Add a running digest of the conversation ids for each path. Aggregation keeps the last."""
    previous_path, hasher = None, hashlib.sha256()
    for batch in batches:
        digests = []
        for path, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist()):
            if path == previous_path:
                hasher.update(b"," + ids)
            else:
                previous_path, hasher = path, hashlib.sha256(ids)
            digests.append(hasher.hexdigest())
        yield batch.append_column("ends_sha256", pa.array(digests, pa.string()))
