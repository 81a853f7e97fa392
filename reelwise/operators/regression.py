"""Pearson correlation and ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.distributions import correlation_pvalue
from reelwise.operators.frames import create_local_df, nan_to_null
from reelwise.operators.joins import with_empty_groups, with_totals
from reelwise.operators.moments import correlations, moments

LINEAR_FIT_COLUMNS = ("n", "slope", "intercept", "r", "stderr", "pvalue")
_PAIR_KEYS = ("col_x", "col_y")

# With at least this many columns, one matrix product per batch is faster than one aggregate per pair.
_WIDE_THRESHOLD = 8

ColumnPairs = Sequence[tuple[str, str]]


def regression_aggregates() -> list[Column]:
    """Return aggregates over non-null (`x`, `y`) points: `n`, the means and the centred sums of products.

    Sums involving a constant column are set to exactly 0, regardless of floating-point error.
    """
    return [
        F.expr("count(*) AS n"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr("IF(min(x) < max(x), regr_sxx(y, x), 0) AS sxx"),
        F.expr("IF(min(y) < max(y), regr_syy(y, x), 0) AS syy"),
        F.expr("IF(min(x) < max(x) AND min(y) < max(y), regr_sxy(y, x), 0) AS sxy"),
    ]


def fit_linear_regression(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress `y` on `x` per group and return `LINEAR_FIT_COLUMNS`. Undefined statistics are null.

    `stderr` is the slope's standard error and `pvalue` is the two-sided p-value for a zero slope.
    """
    points = df.select(
        *by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    return (
        points.dropna(subset=["x", "y"])
        .groupBy(*by)
        .agg(*regression_aggregates())
        .selectExpr(
            "*",
            "try_divide(sxy, sxx) AS slope",
            "CASE WHEN sxx * syy > 0 THEN greatest(-1, least(1, sxy / sqrt(sxx * syy))) END AS r",
        )
        .selectExpr(
            "*",
            "mean_y - slope * mean_x AS intercept",
            """CASE WHEN n > 2 AND sxx > 0
                    THEN sqrt(greatest(0, syy - slope * sxy) / sxx / (n - 2)) END AS stderr""",
        )
        .withColumn("pvalue", correlation_pvalue(F.col("r"), F.col("n") - 2))
        .select(*by, *LINEAR_FIT_COLUMNS)
    )


def stack_column_pairs(
    df: DataFrame, pairs: ColumnPairs, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one (`x`, `y`) point per column pair (`col_x`, `col_y`)."""
    points = (
        F.struct(
            F.lit(x).alias("col_x"),
            F.lit(y).alias("col_y"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )
        for x, y in pairs
    )
    return df.select(*keep, F.inline(F.array(*points)))


def fit_pairwise_regressions(df: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Run `fit_linear_regression` for several column pairs in one pass. A pair without points has `n` = 0."""
    return with_empty_groups(
        fit_linear_regression(stack_column_pairs(df, pairs), "x", "y", _PAIR_KEYS),
        _PAIR_KEYS,
        pairs,
        ["n"],
    )


def with_fitted_values(
    points: DataFrame, fits: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `fitted` and `residual` to (`x`, `y`) points, using a single fit or one per column pair."""
    coefficients = fits.select(*by, "slope", "intercept")
    return (
        with_totals(points, coefficients, by)
        .withColumn("fitted", F.expr("intercept + slope * x"))
        .select(*points.columns, "fitted", F.expr("y - fitted AS residual"))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and `r` for every ordered column pair, using pairwise-complete rows."""
    if len(columns) >= _WIDE_THRESHOLD:
        vectors = df.select(F.array(*columns).cast("array<double>").alias("vector"))
        stats = moments(vectors, "vector")
        if stats.rows and stats.complete:
            r = np.clip(correlations(vectors, "vector", stats), -1, 1)
            np.fill_diagonal(r, 1)
            has_variance = stats.deviation > 0
            cells = (
                (
                    x,
                    y,
                    stats.rows,
                    float(r[i, j]) if has_variance[i] and has_variance[j] else None,
                )
                for (i, x), (j, y) in product(enumerate(columns), repeat=2)
            )
            return create_local_df(
                df.sparkSession, cells, "col_x string, col_y string, n long, r double"
            )
    upper_triangle = fit_pairwise_regressions(
        nan_to_null(df), list(combinations_with_replacement(columns, 2))
    )
    swapped_pair = F.struct(
        F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y")
    )
    return upper_triangle.select(
        F.inline(F.array_distinct(F.array(F.struct(*_PAIR_KEYS), swapped_pair))),
        "n",
        "r",
    )
