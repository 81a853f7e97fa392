"""Distributed connected components over a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import lookup_join
from reelwise.session import ship_package
from reelwise.sources.scratch import IterationCheckpoint, materialize

EDGES = "node long, root long"

_EDGE_BATCH_SIZE = 1_000_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (`node`, `root`) to one from each node to the smallest node in its component.

    The smallest node itself gets no row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until only stars remain; the iteration count is roughly logarithmic in the longest path. Both use
    partial aggregation and salted joins, so no task collects all neighbors of a high-degree node.
    """
    ship_package(edges.sparkSession)
    checkpoint = IterationCheckpoint()
    while True:
        edges = checkpoint.replace(
            edges.distinct().mapInArrow(_contract_local_edges, EDGES)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint.replace(_large_star(edges)))


def min_id_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component's minimum `first_id` for each of the `nodes` (`node`, `first_id`) that has an edge."""
    leaves = connected_components(edges)
    members = leaves.union(
        leaves.select(F.col("root").alias("node"), "root").distinct()
    )
    members = materialize(nodes.select("node", "first_id").join(members, "node"))
    min_ids = members.groupBy("root").agg(F.min("first_id").alias("reachable_id"))
    return lookup_join(members, min_ids, "root", "inner").select("node", "reachable_id")


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, in batches that fit in task memory."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _to_star_batch(buffer)
            buffer = []
    if buffer:
        yield _to_star_batch(buffer)


def _to_star_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    return pa.record_batch(list(to_star_edges(*endpoints)), names=["node", "root"])


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the endpoint's smallest neighbor as `parent`. Edges point to smaller nodes, so local minima get null."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    return lookup_join(
        edges, parents.withColumnRenamed("node", endpoint_col), endpoint_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_parent(edges, "root").selectExpr(
        "node", "coalesce(parent, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_parent(edges, "node").selectExpr(
        "if(root = parent, node, root) AS node", "parent AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.count("*").alias("degree"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return not degrees.filter("is_leaf AND degree > 1").count()
