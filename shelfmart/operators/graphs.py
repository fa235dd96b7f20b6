"""Join-based chain traversal and connected components in a logarithmic number of passes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.sources.scratch import materialize

# Each pass multiplies the path length by this factor and costs GROWTH_PER_PASS - 1 joins.
GROWTH_PER_PASS = 4


def follow_chains(heads: DataFrame, edges: DataFrame) -> DataFrame:
    """Traverse the edges from ``node`` to ``next_node``, starting at each ``head``.

    Heads must be distinct and each node must have at most one outgoing edge. A path can be any
    length and ends when there is no outgoing edge or a node would be revisited. Returns ``head``,
    ``node`` and a 1-based ``position``.

    Uses pointer jumping. The state holds the first ``stride`` nodes of each path, plus a shortcut
    (a row with a null position) from every node to the one ``stride`` steps ahead. Each pass
    follows the shortcuts several times to extend both the paths and the shortcuts.
    """
    state = materialize(
        heads.selectExpr("head", "head AS node", "1L AS position").unionByName(
            edges.selectExpr("node AS head", "next_node AS node", "NULL AS position")
        )
    )
    hop_cols = [f"hop_{i}" for i in range(GROWTH_PER_PASS)]
    stride = 1
    while stride == 1 or not state.where(F.col("position") == stride).isEmpty():
        shortcuts = state.where("position IS NULL")
        hops_df = state.withColumn(hop_cols[0], F.col("node"))
        for hop_col in hop_cols[1:]:
            # Unmatched rows keep their current node, since null join keys would cause skew.
            hops_df = hops_df.join(
                shortcuts.selectExpr("head AS node", f"node AS {hop_col}"),
                "node",
                "left",
            ).withColumn("node", F.coalesce(hop_col, "node"))
        state = materialize(
            hops_df.select(
                "head",
                "position",
                F.posexplode(F.array(*hop_cols)).alias("taken", "node"),
            )
            .where(
                f"node IS NOT NULL AND (position IS NOT NULL OR taken = {len(hop_cols) - 1})"
            )
            .groupBy("head", "node", F.isnull("position").alias("is_shortcut"))
            .agg(F.expr(f"min(position + taken * {stride}L) AS position"))
            .drop("is_shortcut")
        )
        stride *= GROWTH_PER_PASS
    return state.where("position IS NOT NULL")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` in the undirected edges (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each pass relabels a node as the lowest-hashing node among itself and its
    neighbours. The graph is expected to shrink by a constant factor per pass regardless of its
    topology, and no component is ever collected into a single task.
    """
    label_mappings = []
    edges = materialize(edges)
    for seed in count():
        labels = materialize(
            edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
            .withColumn(
                "pick", F.expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(pick, struct(xxhash64({seed}, pick), pick)) AS label"))
        )
        label_mappings.append(labels)
        edges = materialize(
            edges.join(labels.toDF("a", "new_a"), "a")
            .join(labels.toDF("b", "new_b"), "b")
            .where("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        components = labels.join(
            components.toDF("label", "later"), "label", "left"
        ).selectExpr("node", "coalesce(later, label) AS label")
    return components
