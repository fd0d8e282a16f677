"""Subtree totals for a parent-child hierarchy of any depth, which may contain cycles.

Uses pointer jumping: each node points to its ancestor 1, 2, 4, ... levels up and propagates its
partial sum to it. This takes O(log n) iterations and never builds the transitive closure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from batchbook.functions.amounts import zero_if_null
from batchbook.operators.components import connected_components
from batchbook.operators.joins import lookup
from batchbook.sources.scratch import materialize


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each node and all of its descendants.

    ``nodes`` has a unique ``node``, its ``parent`` (a node, or null for a root) and non-null
    measures. The result has ``node``, ``root``, ``depth`` and the sums. Root and depth are null
    for nodes whose parent chain leads into a cycle.
    """
    nodes = materialize(nodes)
    state = nodes.select(
        "node",
        col("parent").alias("ancestor"),
        coalesce("parent", "node").alias("root"),
        col("parent").isNotNull().cast("long").alias("depth"),
        *measures,
    )
    # The set of distinct ancestors shrinks every iteration until only nodes on cycles remain.
    prev_n_ancestors = None
    n_ancestors = _distinct_ancestors(state).count()
    while n_ancestors not in (0, prev_n_ancestors):
        state = materialize(_jump_pointers(state, measures))
        prev_n_ancestors = n_ancestors
        n_ancestors = _distinct_ancestors(state).count()
    if n_ancestors:
        state = _resolve_cycles(state, nodes, measures)

    has_root = col("ancestor").isNull()
    return state.select(
        "node",
        *[when(has_root, col(name)).alias(name) for name in ("root", "depth")],
        *measures,
    )


def _distinct_ancestors(state: DataFrame) -> DataFrame:
    return state.select(col("ancestor").alias("node")).dropna().distinct()


def _jump_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    descendant_sums = state.groupBy(col("ancestor").alias("node")).agg(
        *[F.sum(name).alias(f"below_{name}") for name in measures]
    )
    ancestor_state = state.select("node", "ancestor", "root", "depth").toDF(
        "ancestor", "next_ancestor", "next_root", "next_depth"
    )
    return lookup(
        lookup(state, descendant_sums, ["node"]), ancestor_state, ["ancestor"]
    ).select(
        "node",
        col("next_ancestor").alias("ancestor"),
        coalesce("next_root", "root").alias("root"),
        (col("depth") + zero_if_null("next_depth")).alias("depth"),
        *[
            (col(name) + zero_if_null(f"below_{name}"))
            .cast(state.schema[name].dataType)
            .alias(name)
            for name in measures
        ],
    )


def _resolve_cycles(
    state: DataFrame, nodes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Assign each node on a cycle the total of its connected component, counting each node once."""
    rootless_nodes = nodes.join(
        state.where(col("ancestor").isNotNull()), "node", "left_semi"
    )
    labels = connected_components(
        rootless_nodes.select("node", "parent").toDF("a", "b")
    )
    members = materialize(
        rootless_nodes.join(labels, "node", "left").withColumn(
            "cycle", coalesce("component", "node")
        )
    )
    sums = [F.sum(name).alias(f"cycle_{name}") for name in measures]
    cycle_nodes = members.select("node", "cycle").join(
        _distinct_ancestors(state), "node"
    )
    cycle_nodes = lookup(cycle_nodes, members.groupBy("cycle").agg(*sums), ["cycle"])
    return lookup(state, cycle_nodes, ["node"]).withColumns(
        {
            name: coalesce(f"cycle_{name}", name).cast(state.schema[name].dataType)
            for name in measures
        }
    )
