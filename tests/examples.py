"""Helpers for converting between NumPy arrays and the DataFrames used by the models."""

import numpy as np

from reelwise.operators.frames import create_local_df
from tests.support import collect_sorted_tuples


def make_examples(spark, features, labels=None):
    features = np.asarray(features, float)
    labels = np.zeros(len(features)) if labels is None else np.asarray(labels, float)
    rows = zip(range(len(features)), features.tolist(), labels.tolist(), strict=True)
    return create_local_df(
        spark, rows, "row_id long, features array<double>, label double"
    )


def collect_column(df, name):
    """Collect one column as a NumPy array, ordered by `row_id`."""
    return np.array(
        [value for _, value in collect_sorted_tuples(df.select("row_id", name))]
    )


def r2(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)
