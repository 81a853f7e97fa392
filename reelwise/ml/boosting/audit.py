"""Inspect a boosted model through per-node training statistics and feature importances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.ml.boosting.estimator import TreeEnsemble
from reelwise.ml.boosting.residuals import Tree
from reelwise.operators.blocks import sum_batches
from reelwise.operators.frames import create_local_df
from reelwise.operators.joins import with_empty_groups, with_totals

_NODE_SCHEMA = "tree int, node int, feature string, threshold double, n long, value double, gain double"


def node_table(
    model: TreeEnsemble, train_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per node reached by the training data, computed in a single pass.

    Tree 0 is the initial prediction. Node k routes rows with `feature` <= `threshold` to node 2k and
    the rest to node 2k + 1. `value` is the mean residual of the node's `n` rows after the preceding
    trees, and `gain` is the reduction in squared error from its split.
    """
    leaf_stats_by_tree = sum_batches(
        train_df.select("features", "label"), partial(_leaf_sums, model.trees)
    )
    trees = enumerate(zip(model.trees, leaf_stats_by_tree, strict=True))
    rows = (
        (tree_id, *node)
        for tree_id, (tree, leaf_stats) in trees
        for node in _iter_subtree_nodes(tree, leaf_stats, feature_names)
    )
    return create_local_df(train_df.sparkSession, rows, _NODE_SCHEMA)


def gain_shares(nodes_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return each feature's number of `splits`, summed `gain` and `share` of total gain, by descending gain."""
    by_feature = nodes_df.dropna(subset="feature").groupBy("feature")
    split_stats_df = by_feature.agg(
        F.count("*").alias("splits"), F.sum("gain").alias("gain")
    )
    gains_df = with_empty_groups(
        split_stats_df,
        ["feature"],
        ([name] for name in feature_names),
        ["splits", "gain"],
    )
    shares_df = with_totals(gains_df, nodes_df.agg(F.sum("gain").alias("total")))
    return shares_df.selectExpr(
        *gains_df.columns, "try_divide(gain, total) AS share"
    ).orderBy(F.desc("gain"), "feature")


def _leaf_sums(
    trees: Sequence[Tree], features: np.ndarray, residual: np.ndarray
) -> list[np.ndarray]:
    columns = np.ascontiguousarray(features.T)
    leaf_stats_by_tree = []
    for tree in trees:
        leaf_ids = tree.leaves(columns)
        leaf_stats_by_tree.append(
            np.array(
                [
                    np.bincount(leaf_ids, weights, len(tree.value))
                    for weights in (None, residual)
                ]
            )
        )
        residual = residual - tree.value[leaf_ids]
    return leaf_stats_by_tree


def _iter_subtree_nodes(
    tree: Tree,
    leaf_stats: np.ndarray,
    feature_names: Sequence[str],
    split_index: int = 1,
    node_id: int = 1,
) -> Iterator[tuple]:
    """Yield statistics for each node in the subtree at `split_index`, skipping splits with an empty child."""
    count, residual_sum = leaf_stats.sum(axis=1)
    if leaf_stats.shape[1] == 1:
        yield node_id, None, None, int(count), residual_sum / count, 0.0
        return
    child_stats = np.hsplit(leaf_stats, 2)
    (left_count, left_sum), (right_count, right_sum) = (
        stats.sum(axis=1) for stats in child_stats
    )
    if not left_count or not right_count:
        child = int(right_count > 0)
        yield from _iter_subtree_nodes(
            tree, child_stats[child], feature_names, 2 * split_index + child, node_id
        )
        return
    gain = (
        left_count
        * right_count
        / count
        * (left_sum / left_count - right_sum / right_count) ** 2
    )
    yield node_id, feature_names[tree.feature[split_index]], tree.cut[split_index], int(
        count
    ), residual_sum / count, gain
    for child in (0, 1):
        yield from _iter_subtree_nodes(
            tree,
            child_stats[child],
            feature_names,
            2 * split_index + child,
            2 * node_id + child,
        )
