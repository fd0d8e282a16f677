"""Connected components of a graph, by randomized contraction.

Each iteration maps every node to the node with the smallest hash among itself and its neighbors.
The graph shrinks by a constant factor per iteration regardless of topology, so even long chains
converge in O(log n) iterations. See Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from batchbook.operators.joins import HotKeys, lookup, salted_lookup
from batchbook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its ``component`` label for each node in the edge list (a, b).

    The label is one of the component's nodes. Nodes with only self-loops are omitted.
    """
    edges = _deduplicate_edges(edges)
    leader_maps = []
    while not leader_maps or not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        hot_keys_by_endpoint = {
            endpoint: HotKeys(edges, [endpoint], ["a", "b"]) for endpoint in ("a", "b")
        }
        for endpoint, hot_keys in hot_keys_by_endpoint.items():
            edges = lookup(
                edges,
                leaders.withColumnRenamed("node", endpoint),
                [endpoint],
                hot=hot_keys,
            )
            edges = edges.withColumn(endpoint, col("component")).drop("component")
        edges = _deduplicate_edges(edges)

    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        final_labels = labels.toDF("component", "final")
        labels = salted_lookup(
            leaders, final_labels, ["component"], "left", ["node"]
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, ignoring direction."""
    non_loops = edges.where(col("a") != col("b"))
    normalized = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("winner")
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("component"))
    )
