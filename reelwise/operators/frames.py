"""Helpers for reshaping DataFrames and for inspecting or tuning their query plans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

# Spark does not divide files into splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 1024**2
_MIN_BYTES_PER_TASK = 128 * 1024


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count NaN as a value and propagate it through sums."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def stack(columns: Mapping[str, Column], key_col: str, value_col: str) -> Column:
    """Return a generator column that unpivots `columns` into one (`key_col`, `value_col`) row per entry."""
    structs = (
        F.struct(F.lit(key).alias(key_col), col.alias(value_col))
        for key, col in columns.items()
    )
    return F.inline(F.array(*structs))


def stack_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric `columns` into rows of `keep`, `measure` and `value`, dropping null and NaN values."""
    measures = stack(
        {name: F.col(name).cast("double") for name in columns}, "measure", "value"
    )
    return df.select(*keep, measures).where("value IS NOT NULL AND NOT isnan(value)")


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column whose expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    it does not push those filters down past a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_partition_count(df: DataFrame) -> int:
    """Return the final stage's partition count. This runs the upstream stages, which a `collect` then reuses."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across idle cores before expensive per-row work. Large inputs are unchanged."""
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 + 2 * size_bytes // _MIN_SPLIT_BYTES
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as scores or coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
