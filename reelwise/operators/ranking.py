"""Global row indexes and running totals, without a single-partition window.

Rows are range-partitioned and counted within each partition. Range boundaries are resampled on
every execution, so the result is materialized before per-partition totals are collected for the offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.lists import long_array
from reelwise.operators.frames import create_local_df
from reelwise.sources.scratch import materialize

_RANGE_ID = "_range"

# The low bits of a monotonically increasing ID hold the row index within its partition.
_ROW_INDEX_MASK = 2**33 - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`. Ties are broken arbitrarily."""
    # The input partition ID breaks ties, so that a heavily duplicated key can span several ranges.
    partitioned_df = df.withColumn(
        _RANGE_ID, F.spark_partition_id()
    ).repartitionByRange(*order_by, _RANGE_ID)
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    indexed_df = partitioned_df.sortWithinPartitions(*order_by).withColumns(
        {_RANGE_ID: F.spark_partition_id(), output_col: local_index}
    )
    return _add_range_offsets(indexed_df, output_col, F.count("*"))


def with_running_total(
    df: DataFrame, order_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column `count_col`. `order_by` must be unique."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID, F.spark_partition_id()
    )
    window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_range_offsets(
        partitioned_df.withColumn(output_col, F.sum(count_col).over(window)),
        output_col,
        F.sum(count_col),
    )


def with_reverse_running_min(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of the double `value_col` over the current and all later rows. `order_by` must be unique."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID, F.spark_partition_id()
    )
    reverse_window = Window.partitionBy(_RANGE_ID).orderBy(*map(F.desc, order_by))
    materialized_df = materialize(
        partitioned_df.withColumn(output_col, F.min(value_col).over(reverse_window))
    )
    range_mins = dict(
        materialized_df.groupBy(_RANGE_ID).agg(F.min(value_col)).collect()
    )
    range_ids_desc = sorted(range_mins, reverse=True)
    suffix_mins = zip(
        range_ids_desc[1:],
        accumulate((range_mins[range_id] for range_id in range_ids_desc[:-1]), min),
        strict=True,
    )
    suffix_mins_df = create_local_df(
        df.sparkSession, suffix_mins, f"{_RANGE_ID} int, _later double"
    )
    return (
        materialized_df.join(suffix_mins_df, _RANGE_ID, "left")
        .withColumn(output_col, F.least(output_col, "_later"))
        .drop(_RANGE_ID, "_later")
    )


def compute_partition_offsets(sizes: Mapping[int, int]) -> list[int]:
    """Return the total size of all preceding partitions for each partition ID."""
    return list(
        accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0)
    )


def _add_range_offsets(
    partitioned_df: DataFrame, output_col: str, range_total: Column
) -> DataFrame:
    materialized_df = materialize(partitioned_df)
    offsets = compute_partition_offsets(
        dict(materialized_df.groupBy(_RANGE_ID).agg(range_total).collect())
    )
    return materialized_df.withColumn(
        output_col, F.col(output_col) + F.get(long_array(offsets), _RANGE_ID)
    ).drop(_RANGE_ID)
