"""Model tests based on brute-force references, closed-form solutions and holdout accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.ml import split
from reelwise.ml.base import ConvergenceWarning
from reelwise.ml.sparse_ridge import SparseRidge
from reelwise.ml.target_encoding import target_encode
from reelwise.operators.blocks import Blocks, sum_batches
from reelwise.operators.frames import create_local_df
from tests.examples import collect_column, make_examples
from tests.support import collect_by_key, collect_sorted_tuples


def test_holdout_split_is_balanced_and_deterministic_by_key(spark):
    split_df = split.holdout_split(spark.range(4000), "id")
    fold_sizes = dict(collect_sorted_tuples(split_df.groupBy("fold").count()))
    assert abs(fold_sizes.pop(None) - 1000) < 2 * math.sqrt(4000)
    assert (
        sorted(fold_sizes) == [0, 1, 2, 3, 4]
        and max(fold_sizes.values()) - min(fold_sizes.values()) < 120
    )
    assert (
        collect_sorted_tuples(split.holdout_split(spark.range(50).repartition(7), "id"))
        == collect_sorted_tuples(split_df)[:50]
    )
    assert (
        collect_sorted_tuples(split.holdout_split(spark.range(50), "id", seed="other"))
        != collect_sorted_tuples(split_df)[:50]
    )


def test_tree_aggregation_merges_partial_sums(spark):
    blocks = Blocks.of(spark.range(1000), rows=1000, row_bytes=3 * 1024**2)
    assert blocks.partitions > 16
    assert blocks.sum(lambda block: [block[0].sum()]) == [499_500]
    assert sum_batches(
        spark.range(1000, numPartitions=20), lambda ids: [ids.sum()]
    ) == [499_500]


def brute_force_tree_predictions(train_features, labels, test_features):
    """Return the predictions of a fully grown regression tree, using an exhaustive split search at each node."""
    splits = []
    for feature, values in enumerate(train_features.T):
        distinct = np.unique(values)
        for threshold in (distinct[1:] + distinct[:-1]) / 2:
            child_labels = (labels[values <= threshold], labels[values > threshold])
            splits.append(
                (
                    sum(child.var() * len(child) for child in child_labels),
                    feature,
                    threshold,
                )
            )
    predictions = np.full(len(test_features), labels.mean())
    if splits:
        _, feature, threshold = min(splits)
        for compare in (np.less_equal, np.greater):
            train_mask = compare(train_features[:, feature], threshold)
            test_mask = compare(test_features[:, feature], threshold)
            predictions[test_mask] = brute_force_tree_predictions(
                train_features[train_mask], labels[train_mask], test_features[test_mask]
            )
    return predictions


@pytest.mark.parametrize("model", [SparseRidge(max_steps=1)])
def test_fit_warns_when_iteration_limit_is_reached(spark, model):
    features = np.random.default_rng(8).integers(0, 4, (60, 2))
    train_df = make_examples(spark, features, features[:, 0] ** 2 - features[:, 1])
    with pytest.warns(ConvergenceWarning):
        model.fit(train_df.withColumn("tags", F.col("features").cast("array<string>")))


def numeric_gradient(loss, weights):
    return np.array(
        [
            (loss(weights + step) - loss(weights - step)) / 2e-6
            for step in 1e-6 * np.eye(len(weights))
        ]
    )


def solve_reference_svr(kernel, labels, c, epsilon):
    """Return the SVR dual weights and intercept, using coordinate descent with the intercept as a Lagrange multiplier."""
    weights = np.zeros(len(labels))
    intercept = 0.0
    augmented_kernel = kernel + 1
    for _ in range(600):
        for i in range(len(labels)):
            residual = (
                labels[i]
                - intercept
                - augmented_kernel[i] @ weights
                + augmented_kernel[i, i] * weights[i]
            )
            weights[i] = np.clip(
                np.sign(residual)
                * max(abs(residual) - epsilon, 0)
                / augmented_kernel[i, i],
                -c,
                c,
            )
        intercept += weights.sum()
    return weights, intercept


def test_sparse_ridge_solves_the_normal_equations(spark):
    rng = np.random.default_rng(6)
    has_tag = rng.random((60, 4)) < [0.9, 0.5, 0.2, 0.05]
    labels = has_tag @ [0.5, -1, 2, 3] + rng.normal(size=60)
    rows = [
        (n, labels[n], [str(tag) for tag in np.flatnonzero(has_tag[n])] * 2)
        for n in range(60)
    ]
    train_df = create_local_df(
        spark, rows, "row_id long, label double, tags array<string>"
    )
    model = SparseRidge(penalty=2.0, tolerance=1e-6).fit(train_df)
    design = has_tag.astype(float)
    weights = np.linalg.solve(
        design.T @ design + 2 * np.eye(4), design.T @ (labels - labels.mean())
    )
    unseen_tag_df = train_df.withColumn("tags", F.array_append("tags", "unseen"))
    assert collect_column(
        model.transform(unseen_tag_df), "prediction"
    ) == pytest.approx(design @ weights + labels.mean())


@pytest.fixture
def tagged(spark):
    """Return a DataFrame whose tag arrays each hold one null and up to eight of 300 tags, skewed towards low IDs."""
    tags_expr = "transform(sequence(0, 8), n -> if(n > 0, string(int(300 * pow(pmod(hash(id, n), 997) / 997, 3))), NULL))"
    return spark.range(20_000).selectExpr(
        "id AS row_id", f"{tags_expr} AS tags", "sqrt(tags[1]) + id % 3 AS label"
    )


def test_ridge_iteration_shuffles_only_per_tag_data(spark, tagged, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    cumulative_bytes = [get_shuffle_write_bytes()]
    for steps in (1, 4):
        with pytest.warns(ConvergenceWarning):
            SparseRidge(max_steps=steps, tolerance=1e-9).fit(tagged)
        cumulative_bytes.append(get_shuffle_write_bytes())
    one_step_bytes, four_step_bytes = np.diff(cumulative_bytes)
    assert one_step_bytes > 100_000 and (four_step_bytes - one_step_bytes) / 3 < 25_000


def test_ridge_weights_are_independent_of_block_size_and_checkpoint_interval(
    spark, tagged, monkeypatch
):
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    weights = dict(SparseRidge().fit(tagged).weights.collect())
    monkeypatch.setattr("reelwise.ml.sparse_ridge._BLOCK_LINKS", 40_000)
    monkeypatch.setattr("reelwise.ml.sparse_ridge._STEPS_PER_CHECKPOINT", 1)
    assert len(weights) > 250 and dict(
        SparseRidge().fit(tagged).weights.collect()
    ) == pytest.approx(weights)
    assert (
        SparseRidge()
        .fit(tagged.withColumn("tags", F.slice("tags", 1, 1)))
        .weights.isEmpty()
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_target_encoding_does_not_leak_own_label(spark):
    rows = [(n, ["shared" if n % 2 else f"own{n}"], float(n % 2)) for n in range(40)]
    rows += [(40, ["shared", "unseen"], None), (41, None, None)]
    films_df = create_local_df(spark, rows, "key int, cast array<string>, label double")
    encoded = collect_by_key(
        target_encode(films_df, "key", ["cast"], "label", prior_rows=5), "key"
    )
    assert all(
        (encoded[n]["cast_sum"] > 0.3) if n % 2 else (encoded[n]["cast_sum"] == 0)
        for n in range(40)
    )
    assert (encoded[40]["cast_sum"], encoded[40]["cast_mean"]) == pytest.approx(
        (0.4, 0.2)
    )
    assert encoded[41]["cast_sum"] == 0
