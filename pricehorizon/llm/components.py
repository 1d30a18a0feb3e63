"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricehorizon.llm.steps import settle, settle_as_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable id, given a two-column edge list.

    The smallest node of each component has no row. Each iteration hooks a node's smaller neighbours onto
    the smallest of them and then applies one step of pointer jumping, until only star graphs remain.
    High-degree nodes only go through aggregations and joins of materialized tables, where Spark handles skew.
    """
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("lower")
    )
    edges = settle(oriented.where(F.col("node") != F.col("lower")))
    while True:
        parents = settle_as_table(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        needs_relink = F.col("lower") != F.col("parent")
        with_ancestors = edges.join(parents, "node").join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        observation = Observation()
        update_count = F.count_if(
            needs_relink | F.col("grandparent").isNotNull()
        ).alias("moves")
        updated_edges = with_ancestors.groupBy(
            F.when(needs_relink, F.col("lower")).otherwise(F.col("node")).alias("node"),
            F.coalesce("grandparent", "parent").alias("lower"),
        ).agg(update_count)
        edges = settle(
            updated_edges.observe(observation, F.sum("moves").alias("moves")).drop(
                "moves"
            )
        )
        if edges.isEmpty() or not observation.get["moves"]:
            return edges.toDF("node", "component")
