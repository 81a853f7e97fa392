"""NumPy computation on bounded blocks of rows, for matrix operations that Spark SQL does not support."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from reelwise.operators.frames import get_partition_count
from reelwise.session import ship_package

# Approximate upper bound on the partial sums merged by one task or collected to the driver.
FAN_IN = 16
_MIN_PARTITION_ROWS = 4_000
PARTITION_BYTES = 128 * 1024**2
_BLOCK_SCHEMA = StructType().add("block", BinaryType())

Sums = Sequence[np.ndarray]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or to a matrix if it holds lists of equal length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return (
        column.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), -1 if len(column) else 0)
    )


def from_numpy(values: np.ndarray) -> pa.Array:
    """Convert a vector to an Arrow column, or a matrix to a column of lists."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def slices(rows: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, rows, step))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `rows` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def sum_elementwise(terms: Iterable[Sums]) -> Sums:
    """Return the element-wise sum of equal-length sequences of arrays."""
    total: Sums = ()
    for term in terms:
        total = (
            [a + b for a, b in zip(total, term, strict=True)] if total else list(term)
        )
    return total


def pack(blocks: Iterable[Any]) -> pa.Array:
    """Serialize blocks to a binary column so that Spark can cache, shuffle and join them as rows."""
    return pa.array(
        [pickle.dumps(block, pickle.HIGHEST_PROTOCOL) for block in blocks], pa.binary()
    )


def unpack(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    return (pickle.loads(value.as_buffer()) for value in column)


@cache
def settle_worker() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Spark runs GC after every task, and traversing the imported libraries takes longer than a short pass over the data.
    """
    gc.collect()
    gc.freeze()


def apply_to_matrix(
    df: DataFrame,
    column: str,
    matrix_fn: Callable[[np.ndarray], np.ndarray],
    result_type: str,
) -> Column:
    """Apply `matrix_fn` to an array column of `df`, passing each batch of rows as a matrix."""
    ship_package(df.sparkSession)

    def transform_batch(batch):
        return from_numpy(matrix_fn(to_numpy(batch)))

    return F.arrow_udf(transform_batch, result_type)(column)


@dataclass(frozen=True)
class Blocks:
    """A distributed table of blocks, each built from at most one Arrow batch of rows.

    Use it as a context manager to cache the blocks across multiple passes.
    """

    frame: DataFrame
    partitions: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rows: int,
        row_bytes: int,
        prepare_fn: Callable[..., Any] | None = None,
    ) -> Blocks:
        """Split `df` into blocks: tuples of one array per column, optionally transformed by `prepare_fn`.

        The row count `rows` and the per-row size `row_bytes` determine the number of partitions.
        """
        spark = df.sparkSession
        ship_package(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, rows // _MIN_PARTITION_ROWS
        )
        num_partitions = max(
            2, parallelism, math.ceil(rows * row_bytes / PARTITION_BYTES)
        )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                arrays = tuple(map(to_numpy, batch.columns))
                yield _as_batch(prepare_fn(*arrays) if prepare_fn else arrays)

        return cls(
            df.repartition(num_partitions).mapInArrow(build_blocks, _BLOCK_SCHEMA),
            num_partitions,
        )

    def __enter__(self) -> Blocks:
        self.frame.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    def sum(self, map_fn: Callable[[Any], Sums]) -> Sums:
        """Apply `map_fn` to each block and sum the resulting arrays, which must have fixed shapes."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            return _sum_to_batch(map(map_fn, _iter_blocks(batches)))

        return _merge_partial_sums(
            self.frame.mapInArrow(sum_partition, _BLOCK_SCHEMA), self.partitions
        )


def sum_batches(df: DataFrame, map_fn: Callable[..., Sums]) -> Sums:
    """Sum `map_fn` of each batch's columns, like a single-pass `Blocks.sum` without repartitioning `df`."""
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_to_batch(
            map_fn(*map(to_numpy, batch.columns)) for batch in filter(len, batches)
        )

    partial_sums = df.mapInArrow(sum_partition, _BLOCK_SCHEMA)
    return _merge_partial_sums(partial_sums, get_partition_count(partial_sums))


def _merge_partial_sums(partial_sums: DataFrame, num_partitions: int) -> Sums:
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
            lambda batches: _sum_to_batch(_iter_blocks(batches)), _BLOCK_SCHEMA
        )
    return sum_elementwise(pickle.loads(row.block) for row in partial_sums.collect())


def _sum_to_batch(terms: Iterable[Sums]) -> Iterator[pa.RecordBatch]:
    if total := sum_elementwise(terms):
        yield _as_batch(total)


def _as_batch(block: Any) -> pa.RecordBatch:
    return pa.record_batch({"block": pack([block])})


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    for batch in batches:
        yield from unpack(batch["block"])
