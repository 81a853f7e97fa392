"""Approximate aggregations with mergeable sketches: tasks shuffle fixed-size summaries instead of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.frames import stack_measures
from reelwise.operators.tags import explode_tags

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small sets are counted almost exactly.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of size k has a rank error under 3 / k with 99% confidence, and almost always under this value / k.
_QUANTILE_ERROR = 10
_QUANTILE_SIZES = range(8, 2**16)

# Sketches are merged in this many groups first, so that no task has to read all of them.
_MERGE_GROUPS = 256

_ROW_COUNT = "_rows"


def approx_distinct_per_tag(
    df: DataFrame, column: str, distinct_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact `n_rows` and approximate distinct counts for each `tag` of an array column.

    `distinct_cols` maps each output column name to the array column whose distinct elements it counts.
    """
    tagged_df = df.select(
        F.explode(F.array_distinct(column)).alias("group"),
        F.array(F.lit("")).alias(_ROW_COUNT),
        *distinct_cols.values(),
    )
    exploded_df = explode_tags(
        tagged_df, ["group"], [_ROW_COUNT, *distinct_cols.values()]
    )
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tag"), _DISTINCT_SKETCH_BITS)
    field_stats = (
        exploded_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group", "field", "merge_group")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("group", "field")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
        )
    )

    def sum_for_field(field: str, metric_col: str) -> Column:
        return F.sum(F.when(F.col("field") == field, F.col(metric_col)).otherwise(0))

    estimates = (
        sum_for_field(field, "estimate").alias(name)
        for name, field in distinct_cols.items()
    )
    return field_stats.groupBy(F.col("group").alias("tag")).agg(
        sum_for_field(_ROW_COUNT, "n").alias("n_rows"), *estimates
    )


def approx_frequent_tags(
    df: DataFrame, columns: Sequence[str], share: float = 0.001
) -> DataFrame:
    """Find the tags that account for about `share` or more of the `total` occurrences in their `field`.

    Every tag that reaches `share` is reported, and none below half of it. The error in the count
    `estimate` is less than a quarter of `share` times `total`.
    """
    # A frequent-items sketch that tracks k items overcounts by under 2.7 / k of the total.
    max_items_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    return (
        explode_tags(df, [], columns)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(tag, {max_items_tracked}) AS sketch"),
        )
        .groupBy("field")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("field", f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF("field", "tag", "estimate", "total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("total"))
    )


def approx_quantiles_per_tag(
    df: DataFrame,
    column: str,
    measures: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per `tag` and `measure`. Each is an observed value within `rank_error` of the target rank."""
    if (
        not 0 < rank_error < 1
        or (sketch_size := math.ceil(_QUANTILE_ERROR / rank_error))
        not in _QUANTILE_SIZES
    ):
        raise ValueError(f"no quantile sketch has a rank error of {rank_error}")
    tagged_df = df.select(F.explode(F.array_distinct(column)).alias("tag"), *measures)
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    return (
        stack_measures(tagged_df, measures, keep=["tag"])
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("tag", "measure", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy("tag", "measure")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "tag",
            "measure",
            "n",
            F.lit(list(percents)).alias("percent"),
            estimates.alias("estimate"),
        )
        .select("tag", "measure", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("tag", "measure", "percent", "n", "estimate")
    )
