"""Hierarchies represented as child-to-parent edges, allowing multiple parents and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import skew_join
from reelwise.sources.scratch import materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (`id`, `ancestor`) pair of distinct nodes with the `depth` of its shortest path.

    `edges` has the columns `id` and `ancestor`. Uses path doubling: once all paths up to some length
    are known, a longer shortest path of up to twice that length is a path of exactly that length
    followed by a known one. The number of joins is therefore logarithmic in the depth.
    """
    not_self_loop = F.col("id") != F.col("ancestor")
    closure = frontier = materialize(
        edges.filter(not_self_loop).distinct().withColumn("depth", F.lit(1))
    )
    path_length = 1
    while not frontier.isEmpty():
        prefixes = frontier.select("id", F.col("ancestor").alias("via"))
        extended_paths = (
            skew_join(prefixes, closure.withColumnRenamed("id", "via"), "via")
            .filter(not_self_loop)
            .groupBy("id", "ancestor")
            .agg((F.min("depth") + path_length).alias("depth"))
        )
        new_paths = materialize(
            extended_paths.join(closure, ["id", "ancestor"], "left_anti")
        )
        path_length *= 2
        closure = closure.union(new_paths)
        frontier = new_paths.filter(F.col("depth") == path_length)
    return closure


def filter_reachable_edges(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Keep the edges a path from `start_nodes` might use: those leaving a start node or any node's ancestor."""
    candidate_nodes = (
        start_nodes.select("id").union(edges.select("ancestor")).distinct()
    )
    return edges.join(candidate_nodes, "id", "left_semi")


def roll_up(
    df: DataFrame, column: str, value_col: str, closure: DataFrame
) -> DataFrame:
    """Compute the count and mean of `value_col` for each tag and all its ancestors in `closure`.

    A row counts once per `family`, however many paths reach it; `n_direct` counts the rows tagged
    with the family itself. Rows with the same set of tags are pre-aggregated before being exploded.
    """
    tag_sets = materialize(
        df.filter(F.size(column) > 0)
        .groupBy(F.sort_array(F.array_distinct(column)).alias("tags"))
        .agg(F.count(value_col).alias("n"), F.sum(value_col).alias("total"))
        .filter("n > 0")
        .withColumn("tag_set", F.monotonically_increasing_id())
    )
    tag_set_cols = ("tag_set", "n", "total")
    direct_tags = tag_sets.select(*tag_set_cols, F.explode("tags").alias("id"))
    inherited_tags = skew_join(direct_tags, closure.select("id", "ancestor"), "id")
    memberships = direct_tags.selectExpr(
        *tag_set_cols, "id AS family", "n AS n_direct"
    ).union(inherited_tags.selectExpr(*tag_set_cols, "ancestor", "0L"))
    return (
        memberships.groupBy(*tag_set_cols, "family")
        .agg(F.max("n_direct").alias("n_direct"))
        .groupBy("family")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_direct").alias("n_direct"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
    )
