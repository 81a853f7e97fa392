"""Deterministic data splits. A row's assignment depends only on its key and the seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
VALIDATION_SHARE = 0.25


def _hash_uniform(key: str, seed: str, chunk_index: int) -> Column:
    """Map one of the four independent 32-bit chunks of the key's MD5 digest to a value in [0, 1)."""
    digest = F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))
    return (
        F.conv(F.substring(digest, 8 * chunk_index + 1, 8), 16, 10).cast("double")
        / 2**32
    )


def is_validation(
    key: str, fraction: float = VALIDATION_SHARE, seed: str = ""
) -> Column:
    """Flag about `fraction` of the keys: by default, those whose digest starts with 0 to 3."""
    return _hash_uniform(key, seed, 0) < fraction


def assign_fold(key: str, num_folds: int = FOLDS, seed: str = "") -> Column:
    return F.floor(_hash_uniform(key, seed, 1) * num_folds).cast("int")


def holdout_split(
    df: DataFrame,
    key: str,
    fraction: float = VALIDATION_SHARE,
    num_folds: int = FOLDS,
    seed: str = "",
) -> DataFrame:
    """Add an `is_validation` flag and assign a `fold` to each training row."""
    flagged_df = df.withColumn("is_validation", is_validation(key, fraction, seed))
    return flagged_df.withColumn(
        "fold", F.when(~F.col("is_validation"), assign_fold(key, num_folds, seed))
    )


def assemble_features(
    df: DataFrame,
    key: str,
    target: str,
    features: Sequence[str],
    split_by: str | None = None,
) -> DataFrame:
    """Project `df` to the model input schema, deriving `is_validation` from `split_by` (default: `key`)."""
    return df.select(
        F.col(key).cast("long").alias("row_id"),
        is_validation(split_by or key).alias("is_validation"),
        F.col(target).cast("double").alias("label"),
        F.expr(
            f"array({', '.join(f'double(`{name}`)' for name in features)}) AS features"
        ),
    )


def split_train_validation(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.filter("NOT is_validation"), examples.filter("is_validation")
