"""Target encoding of tags, which lets tree models use high-cardinality features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.ml.split import FOLDS, assign_fold
from reelwise.operators.joins import lookup_join
from reelwise.operators.tags import explode_distinct_tags
from reelwise.sources.scratch import materialize


def target_encode(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label: str,
    prior_rows: float = 10.0,
) -> DataFrame:
    """Add `X_sum` and `X_mean`, the sum and mean of a row's tag lifts, for each array column X.

    A tag's lift is the mean label of its rows minus the global mean, smoothed towards 0 by
    `prior_rows`. Rows with a null label are encoded but do not contribute to the lifts. Labelled
    rows are encoded out-of-fold to prevent target leakage.
    """
    centred_df = df.select(
        key,
        assign_fold(key).alias("fold"),
        (F.col(label) - df.agg(F.avg(label)).scalar()).alias("excess"),
        *columns,
    )
    exploded_df = explode_distinct_tags(centred_df, [key, "fold", "excess"], columns)
    # The extra last fold is empty, so excluding it gives the lift over all labelled rows.
    lift_exprs = (
        f"coalesce(sum(IF(fold != {fold}, excess, NULL)), 0)"
        f" / (count_if(fold != {fold}) + {float(prior_rows)}D)"
        for fold in range(FOLDS + 1)
    )
    grouped = exploded_df.dropna(subset=["excess"]).groupBy("field", "tag")
    lifts_df = materialize(
        grouped.agg(F.expr(f"array({', '.join(lift_exprs)}) AS lifts"))
    )
    lift = F.expr(f"coalesce(lifts[IF(excess IS NULL, {FOLDS}, fold)], 0)")
    # Round away floating-point noise from summation order, which could move a row across a tree split.
    agg_exprs = (
        F.round(agg_fn(F.when(F.col("field") == name, lift)), 6).alias(
            f"{name}_{suffix}"
        )
        for name in columns
        for suffix, agg_fn in (("sum", F.sum), ("mean", F.avg))
    )
    encoded_df = (
        lookup_join(exploded_df, lifts_df, ["field", "tag"])
        .groupBy(key)
        .agg(*agg_exprs)
    )
    return df.join(encoded_df, key, "left").fillna(0, encoded_df.columns[1:])
