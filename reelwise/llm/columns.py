"""Helpers for operators that add columns to an input DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelwise.llm.arrays import bounded_slices
from reelwise.session import ship_package

# Per-character arrays use tens of times as much memory as the text batch itself.
_TEXT_BATCH_BYTES = 2 * 1024**2
_STRIPES_PER_TASK = 4


def private_name(purpose: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def text_batch_slices(
    texts: pa.Array, limit: int = _TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of whole texts, each holding at most `limit` bytes plus one additional text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    df: DataFrame, text_col: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column of `df` in size-limited batches, treating null as an empty string."""
    ship_package(df.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts):
        results = [
            func(texts[batch_slice]).cast(arrow_type)
            for batch_slice in text_batch_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(F.coalesce(text_col, F.lit("")))


def with_offset(
    df: DataFrame,
    group_col: str,
    key_col: str,
    amount: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add the running total of `amount` per `group_col`, excluding the current row. The group may be null.

    The order is pseudorandom and depends only on `key_col` and `seed`; rows with equal keys are adjacent.
    To avoid skew, each group is split into hash ranges (stripes) that are distributed across all tasks.
    """
    stripe_col = private_name("stripe")
    base_col = private_name("base")
    stripe_bits = (
        _STRIPES_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    key_hash = F.xxhash64(F.lit(seed), key_col)
    striped_df = df.withColumn(
        stripe_col,
        F.struct(
            F.col(group_col).alias("of"),
            F.shiftright(key_hash, 64 - stripe_bits).alias("number"),
        ),
    )

    stripe_window = Window.partitionBy(f"{stripe_col}.of").orderBy(
        f"{stripe_col}.number"
    )
    stripe_totals = striped_df.groupBy(stripe_col).agg(F.sum(amount).alias("total"))
    stripe_offsets = stripe_totals.select(
        stripe_col,
        (F.sum("total").over(stripe_window) - F.col("total")).alias(base_col),
    )

    row_window = (
        Window.partitionBy(stripe_col)
        .orderBy(key_hash, key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col(base_col) + F.sum(amount).over(row_window) - amount
    return (
        striped_df.join(stripe_offsets, stripe_col)
        .withColumn(output_col, offset)
        .drop(stripe_col, base_col)
    )
