"""Detect duplicate customer and supplier records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    min_by,
    struct,
)

from batchbook.functions.text import fold_name
from batchbook.operators.components import connected_components
from batchbook.operators.edit_distance import build_single_edit_edges
from batchbook.operators.joins import lookup, salted_lookup
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables


def party_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parties whose names are transitively linked by an edit distance of one.

    Case, accents and extra whitespace are normalized first. The shortest name is the cluster's
    canonical name, and customers and suppliers are clustered separately.
    """
    parties = materialize(
        Tables(spark, data_dir)
        .party_records.where(col("doctype").isin("Customer", "Supplier"))
        .distinct()
        .select(col("doctype").alias("scope"), "name", fold_name("name").alias("text"))
    ).withColumn("node", concat_ws(":", "scope", "text"))
    components = connected_components(
        build_single_edit_edges(parties.drop("name").distinct())
    )
    members = lookup(parties, components, ["node"]).select(
        col("scope").alias("doctype"),
        "name",
        coalesce("component", "node").alias("cluster"),
    )
    members = materialize(members)
    clusters = members.groupBy("cluster").agg(
        min_by("name", struct(length("name"), "name")).alias("cluster_name"),
        count("*").alias("cluster_size"),
    )
    return salted_lookup(members, clusters, ["cluster"], "inner", ["name"]).drop(
        "cluster"
    )
