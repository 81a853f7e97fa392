"""Ridge regression on multi-hot encoded tags, with the weights stored in a distributed table.

Rows are partitioned into blocks and tags into shards, and both stay cached in their partitions. Each
solver iteration shuffles only one value in each direction per distinct tag in a block.
"""

from __future__ import annotations

import math
import pickle
import warnings
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.ml.base import ConvergenceWarning, Fitted, Learner, require_rows
from reelwise.operators.blocks import pack, settle_worker, to_numpy, unpack
from reelwise.operators.joins import shuffled_lookup_join
from reelwise.session import ship_package
from reelwise.sources.scratch import IterationCheckpoint, materialize

# Approximate block size bounds, in nonzero (row, tag) entries. Blocks shrink below the maximum to use idle cores.
_BLOCK_LINKS = 4_000_000
_SMALLEST_BLOCK_LINKS = 100_000

# Interval for checkpointing solver state to shared storage. Lost shards are recomputed from the checkpoint.
_STEPS_PER_CHECKPOINT = 16

_PART_SCHEMA = "number long, part binary"


class _Block(NamedTuple):
    """A row block of the sparse design matrix.

    `row` holds the row index of each nonzero entry, grouped by tag, and `counts` holds the number of
    entries per tag. `shards` maps each shard id to its contiguous slice of tags.
    """

    row: np.ndarray
    counts: np.ndarray
    shards: dict[int, slice]

    @classmethod
    def of(cls, tag_usage: pa.Table) -> _Block:
        tag_usage = tag_usage.sort_by([("shard", "ascending"), ("slot", "ascending")])
        rows_by_tag = tag_usage["rows"].combine_chunks()
        row_indices = to_numpy(rows_by_tag.flatten().dictionary_encode().indices)
        return cls(
            row_indices,
            to_numpy(rows_by_tag.value_lengths()),
            _slices_by_value(tag_usage["shard"]),
        )

    def products(
        self, directions: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return this block's contribution to the product of the Gram matrix and search direction, per shard."""
        direction = np.concatenate([directions[shard_id] for shard_id in self.shards])
        row_scores = np.bincount(self.row, direction.repeat(self.counts))
        tag_sums = np.add.reduceat(
            row_scores[self.row], self.counts.cumsum() - self.counts
        )
        return (
            (shard_id, tag_sums[tag_slice])
            for shard_id, tag_slice in self.shards.items()
        )


class _Shard(NamedTuple):
    """Solver state for a partition of tags. `slots` maps each block id to the vector indices it uses."""

    slots: dict[int, np.ndarray]
    scale: np.ndarray
    residual: np.ndarray
    weight: np.ndarray
    direction: np.ndarray
    product: np.ndarray | None = None

    @classmethod
    def of(cls, tag_usage: pa.Table, penalty: float) -> _Shard:
        tag_usage = tag_usage.sort_by([("block", "ascending"), ("slot", "ascending")])
        slots = to_numpy(tag_usage["slot"])
        counts, residual = (
            np.bincount(slots, to_numpy(tag_usage[name]))
            for name in ("count", "residual")
        )
        slots_by_block = {
            block_id: slots[tag_slice]
            for block_id, tag_slice in _slices_by_value(tag_usage["block"]).items()
        }
        return cls(
            slots_by_block,
            counts + penalty,
            residual,
            np.zeros(len(counts)),
            residual / (counts + penalty),
        )

    def directions(self) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (block_id, self.direction[slots]) for block_id, slots in self.slots.items()
        )

    def with_product(
        self, partial_products: dict[int, np.ndarray], penalty: float
    ) -> _Shard:
        """Return a copy with `product` set to the regularized Gram matrix times `direction`."""
        product = penalty * self.direction
        for block_id, slots in self.slots.items():
            product[slots] += partial_products[block_id]
        return self._replace(product=product)

    def figures(self) -> np.ndarray:
        scaled_residual = self.residual / self.scale
        product = self.product
        product_norm_sq = product @ (product / self.scale)
        return np.array(
            [
                self.residual @ scaled_residual,
                self.direction @ product,
                scaled_residual @ product,
                product_norm_sq,
            ]
        )

    def advanced(self, step: float, momentum: float) -> _Shard:
        residual = self.residual - step * self.product
        weights = self.weight + step * self.direction
        return _Shard(
            self.slots,
            self.scale,
            residual,
            weights,
            residual / self.scale + momentum * self.direction,
        )


@dataclass(eq=False)
class SparseRidge(Learner):
    """Estimator that models `label` as its mean plus a weight for each distinct element of `tags`.

    Solves the normal equations by conjugate gradient, with a Jacobi preconditioner based on tag
    frequency. The Gram matrix is never materialized: each matrix-vector product is a sum per row
    followed by a sum per tag. The L2 `penalty` is equivalent to adding that many rows per tag, each
    with the mean label.
    """

    key: str = "row_id"
    penalty: float = 10.0
    max_steps: int = 1_000
    tolerance: float = 0.02

    def _fit(self, train_df: DataFrame) -> TagWeights:
        spark = train_df.sparkSession
        ship_package(spark)
        tags_expr = "array_compact(array_distinct(tags)) AS tags"
        indexed_df = materialize(
            train_df.selectExpr(
                "monotonically_increasing_id() AS row", "label", tags_expr
            )
        )
        num_rows, label_mean, num_nonzeros = indexed_df.selectExpr(
            "count(*)", "avg(label)", "ifnull(sum(array_size(tags)), 0)"
        ).collect()[0]
        require_rows(num_rows)
        target_parallelism = min(
            spark.sparkContext.defaultParallelism, num_nonzeros // _SMALLEST_BLOCK_LINKS
        )
        num_partitions = max(
            2, target_parallelism, math.ceil(num_nonzeros / _BLOCK_LINKS)
        )

        tag_usage_df = materialize(
            _aggregate_tag_usage(indexed_df, label_mean, num_partitions)
        )
        blocks_df = _build_parts(
            tag_usage_df.select("block", "shard", "slot", "rows"),
            "block",
            num_partitions,
            _Block.of,
        )
        shards_df = _build_parts(
            tag_usage_df.drop("tag", "rows"),
            "shard",
            num_partitions,
            partial(_Shard.of, penalty=self.penalty),
        )
        cached_rdds = [
            _partition_and_cache(blocks_df, num_partitions),
            _partition_and_cache(shards_df, num_partitions),
        ]
        try:
            solution_df = _serialize_parts(
                spark,
                self._solve(spark, cached_rdds).mapValues(lambda shard: shard.weight),
            )
            weights_df = solution_df.mapInArrow(
                _weight_rows, "shard long, slot long, weight double"
            )
            tag_lookup_df = (
                tag_usage_df.filter("is_first")
                .select("shard", "slot", "tag")
                .hint("merge")
            )
            return TagWeights(
                self.key,
                label_mean,
                materialize(
                    weights_df.join(tag_lookup_df, ["shard", "slot"])["tag", "weight"]
                ),
            )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _solve(self, spark: SparkSession, cached_rdds: list[RDD]) -> RDD:
        """Run conjugate gradient and return the shards with their final weights.

        `cached_rdds` holds the blocks followed by the solver states still in use, and is updated in place.
        """
        (blocks, state), threshold, checkpoint = (
            cached_rdds,
            None,
            IterationCheckpoint(),
        )
        for iteration in range(1, self.max_steps + 1):
            partial_products = _exchange_vectors(
                state.mapValues(_Shard.directions), blocks, _Block.products
            )
            state = _exchange_vectors(
                partial_products,
                state,
                partial(_Shard.with_product, penalty=self.penalty),
            )
            cached_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            residual_norm_sq, curvature, cross_term, product_norm_sq = (
                state.values().map(_Shard.figures).fold(np.zeros(4), np.add).tolist()
            )
            while len(cached_rdds) > 2:
                cached_rdds.pop(1).unpersist()
            if not curvature:
                break
            threshold = threshold or residual_norm_sq * self.tolerance**2
            step = residual_norm_sq / curvature
            new_residual_norm_sq = (
                residual_norm_sq - 2 * step * cross_term + step * step * product_norm_sq
            )
            state = state.mapValues(
                partial(
                    _Shard.advanced,
                    step=step,
                    momentum=new_residual_norm_sq / residual_norm_sq,
                )
            )
            if new_residual_norm_sq <= threshold:
                break
            if iteration % _STEPS_PER_CHECKPOINT == 0:
                cached_rdds.append(
                    state := _partition_and_cache(
                        checkpoint.replace(_serialize_parts(spark, state)),
                        state.getNumPartitions(),
                    )
                )
        else:
            warnings.warn(
                f"no convergence after {self.max_steps} steps",
                ConvergenceWarning,
                stacklevel=2,
            )
        return state


@dataclass(eq=False)
class TagWeights(Fitted):
    """Model fitted by `SparseRidge`. Tags not seen during training are ignored."""

    key: str
    intercept: float
    weights: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            self.key, F.explode(F.array_distinct("tags")).alias("tag")
        )
        # Decimal sums are order-independent, so identical tag sets get exactly the same prediction.
        weight_sum = F.expr(
            "double(sum(cast(weight AS decimal(28, 12)))) AS prediction"
        )
        scores_df = (
            shuffled_lookup_join(exploded_df, self.weights, "tag", "inner")
            .groupBy(self.key)
            .agg(weight_sum)
        )
        scored_df = df.join(scores_df, self.key, "left")
        return scored_df.withColumn(
            "prediction", F.coalesce("prediction", F.lit(0.0)) + self.intercept
        )


def _aggregate_tag_usage(
    df: DataFrame, label_mean: float, num_partitions: int
) -> DataFrame:
    """Aggregate `rows`, `count` and `residual` per (`block`, `tag`), and assign each tag a `shard` and `slot`."""
    exploded_df = (
        df.withColumn("block", F.pmod(F.hash("row"), F.lit(num_partitions)))
        .repartitionById(num_partitions, "block")
        .select(
            "block",
            "row",
            (F.col("label") - label_mean).cast("double").alias("label"),
            F.explode("tags").alias("tag"),
        )
    )
    tag_window = Window.partitionBy("shard").orderBy("tag")
    return (
        exploded_df.groupBy("block", "tag")
        .agg(
            F.expr("collect_list(row) AS rows"),
            F.expr("count(*) AS count"),
            F.sum("label").alias("residual"),
        )
        .withColumns(
            {
                "residual": F.zeroifnull("residual"),
                "shard": F.pmod(F.hash("tag"), F.lit(num_partitions)),
            }
        )
        .repartitionById(num_partitions, "shard")
        .withColumn("slot", F.dense_rank().over(tag_window) - 1)
        .withColumn("is_first", ~F.lag("tag").over(tag_window).eqNullSafe(F.col("tag")))
    )


def _slices_by_value(sorted_column: pa.ChunkedArray) -> dict[int, slice]:
    """Map each distinct value in a sorted column to the slice it occupies."""
    values, starts, counts = np.unique(
        to_numpy(sorted_column), return_index=True, return_counts=True
    )
    return dict(
        zip(
            values.tolist(),
            map(slice, starts.tolist(), (starts + counts).tolist()),
            strict=True,
        )
    )


def _build_parts(
    tag_usage_df: DataFrame,
    partition_col: str,
    num_partitions: int,
    build: Callable[[pa.Table], Any],
) -> DataFrame:
    def build_part(group):
        return pa.table(
            {"number": [group[partition_col][0].as_py()], "part": pack([build(group)])}
        )

    return (
        tag_usage_df.repartitionById(num_partitions, partition_col)
        .groupBy(partition_col)
        .applyInArrow(build_part, _PART_SCHEMA)
    )


def _serialize_parts(spark: SparkSession, parts: RDD) -> DataFrame:
    return spark.createDataFrame(parts.mapValues(pickle.dumps), _PART_SCHEMA)


def _partition_and_cache(serialized_df: DataFrame, num_partitions: int) -> RDD:
    """Deserialize blocks or shards and cache them partitioned by id, so later cogroups don't shuffle them."""
    return (
        serialized_df.rdd.mapValues(pickle.loads)
        .partitionBy(num_partitions)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _exchange_vectors(
    messages: RDD, parts: RDD, receive: Callable[[Any, dict[int, np.ndarray]], Any]
) -> RDD:
    """Shuffle vectors to their destinations and call `receive` with each part and its vectors, keyed by sender id."""

    def process_part(
        group: tuple[Iterable[Any], Iterable[tuple[int, np.ndarray]]],
    ) -> Any:
        settle_worker()
        (part,), vectors = group
        return receive(part, dict(vectors))

    num_partitions = parts.getNumPartitions()
    by_destination = messages.flatMap(
        lambda message: (
            (destination_id, (message[0], vector))
            for destination_id, vector in message[1]
        )
    )
    return parts.cogroup(
        by_destination.partitionBy(num_partitions), num_partitions
    ).mapValues(process_part)


def _weight_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, weights in zip(
            batch["number"].to_pylist(), unpack(batch["part"]), strict=True
        ):
            slots = np.arange(len(weights))
            yield pa.record_batch(
                {
                    "shard": np.full_like(slots, shard_id),
                    "slot": slots,
                    "weight": weights,
                }
            )
