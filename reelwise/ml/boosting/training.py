"""Distributed training of gradient-boosted trees on Spark.

Rows are partitioned into shards and model fits into groups. Each task holds one shard for one group
as cached blocks: the binned features of a batch of rows, followed by each fit's residuals for them.
In each pass, every fit submits one statistics query (a `Question`). Tasks compute partial histograms,
which are merged per fit by tree aggregation, and the final reducer computes the result, such as the
best splits. Only these results are collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelwise.ml.boosting.binning import Binning
from reelwise.ml.boosting.booster import Booster
from reelwise.ml.boosting.questions import Question
from reelwise.ml.boosting.residuals import Residuals, Tree
from reelwise.operators.blocks import (
    FAN_IN,
    PARTITION_BYTES,
    coalesce_batches,
    settle_worker,
    to_numpy,
    unpack,
)
from reelwise.session import ship_package
from reelwise.settings import BOOSTING_SHARD_ROWS
from reelwise.sources.scratch import IterationCheckpoint, materialize_with_settings

# Each task has a fixed overhead, so groups grow until all can run concurrently. A task holds one histogram per fit.
_FITS_PER_TEAM, _MOST_FITS_PER_TEAM = 30, 120

# Each block requires a full histogram, so batches are coalesced until they hold this many rows.
_BLOCK_ROWS = 75_000

# Each pass first applies the trees added since the residuals were cached, so the cache is refreshed
# periodically. Some refreshes are checkpointed to shared storage, from which lost blocks can be recomputed.
_PASSES_PER_REFRESH = 24
_REFRESHES_PER_CHECKPOINT = 6

# With this many residuals per task, reapplying the same trees soon costs more than refreshing the cache.
_MANY_RESIDUALS = 1_000_000
_PASSES_PER_EARLY_RENEWAL = 8

# Blocks are copied several times between the cache and Python, which is far cheaper in batches of about this size.
_BATCH_BYTES = 256 * 1024

# A pass has fixed partitioning and a few large rows, so AQE, codegen and detailed explain output only add overhead.
_PASS_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "parquet.page.size.row.check.min": "1",
}

# `task` is a block's target partition, and `place` is its sequence number within the task that produced it.
_BLOCK_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("task", "place", "fit")]
).add("block", BinaryType())
_ARROW_BLOCK_SCHEMA = pa.schema(
    zip(_BLOCK_SCHEMA.names, [pa.int64()] * 3 + [pa.binary()], strict=True)
)

# Sentinel fit id for blocks of binned features, which all fits share.
_ALL_FITS = -1


class Fit(NamedTuple):
    """A model trained on all rows outside the `held_out` fold."""

    booster: Booster
    held_out: int | None


class _BinnedRows(NamedTuple):
    """Binned features for a batch of rows sorted by fold, with each fold's row range."""

    bins: np.ndarray
    folds: dict[int, range]

    def held_out_last(self, values: np.ndarray, fold: int | None) -> np.ndarray:
        return np.roll(values, -self.folds.get(fold, range(0)).stop, axis=-1)

    def trained(self, fold: int | None) -> int:
        return self.bins.shape[1] - len(self.folds.get(fold, ()))


class _FitRequest(NamedTuple):
    """Per-fit state sent to a task. `trees` holds the trees not yet applied to the cached residuals."""

    held_out: int | None
    trees: list[Tree]
    question: Question | None


# A group's requests (passed as `orders`) and the blocks of one of its tasks, both keyed by fit id.
_FitRequests = dict[int, _FitRequest]
_KeyedBlocks = Iterable[tuple[int, Any]]
_Step = Callable[[_FitRequests, _KeyedBlocks], _KeyedBlocks]


class Training:
    """Context manager that caches the rows of `train_df` (`features`, `label`, `fold`) with each fit's residuals."""

    def __init__(
        self, train_df: DataFrame, binning: Binning, fits: Sequence[Fit]
    ) -> None:
        spark = train_df.sparkSession
        ship_package(spark)
        self._fits = fits
        self._subtracted = [0] * len(fits)
        self._passes = 0
        num_cores = spark.sparkContext.defaultParallelism
        concurrent_groups = min(math.ceil(len(fits) / _FITS_PER_TEAM), num_cores // 2)
        self._teams = max(concurrent_groups, math.ceil(len(fits) / _MOST_FITS_PER_TEAM))
        fits_per_group = math.ceil(len(fits) / self._teams)
        cores_per_group = max(1, num_cores // self._teams)
        # Each shard shuffles a full histogram per fit, so don't add shards for cores the groups already occupy.
        target_parallelism = min(
            cores_per_group, binning.rows // BOOSTING_SHARD_ROWS.of(spark)
        )
        row_bytes = 2 * binning.features + 8 * fits_per_group
        self._shards = max(
            2, target_parallelism, math.ceil(binning.rows * row_bytes / PARTITION_BYTES)
        )
        self._deciders = self._teams * min(fits_per_group, cores_per_group)
        self._renews_early = (
            binning.rows * fits_per_group >= _MANY_RESIDUALS * self._shards
        )

        sharded_df = materialize_with_settings(
            train_df.select("features", "label", "fold"), _PASS_SETTINGS
        ).repartition(self._shards)
        blocks = sharded_df.mapInArrow(
            partial(_build_initial_blocks, binning, self._orders([None] * len(fits))),
            _BLOCK_SCHEMA,
        )
        self._cached = [self._in_place(blocks).persist()]
        self._checkpoints = IterationCheckpoint()

    def __enter__(self) -> Training:
        return self

    def __exit__(self, *_: object) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def grow(self) -> None:
        """Run training passes until no booster has a pending query."""
        boosters = [fit.booster for fit in self._fits]
        while any(queries := [booster.question for booster in boosters]):
            for booster, result in zip(boosters, self.ask(queries), strict=True):
                booster.receive(result)

    def ask(self, queries: Sequence[Question | None]) -> list[Any]:
        """Evaluate each fit's query, if any, against its up-to-date residuals in a single pass."""
        self._passes += 1
        refresh_early = (
            self._renews_early and self._passes % _PASSES_PER_EARLY_RENEWAL == 0
        )
        if refresh_early or self._passes % _PASSES_PER_REFRESH == 0:
            self._renew()
        requests = self._orders(queries)
        blocks = self._cached[-1]
        step = _compute_histograms
        num_shards = self._shards
        num_senders = self._teams
        if idle_fit_ids := [
            str(fit_id) for fit_id, query in enumerate(queries) if query is None
        ]:
            blocks = blocks.filter(f"fit NOT IN ({', '.join(idle_fit_ids)})")
        while num_shards > 1:
            num_shards = math.ceil(num_shards / FAN_IN)
            blocks = _partition_by_task(
                _run_step(
                    step, requests, blocks, num_senders, self._deciders, num_shards
                ),
                num_shards * self._deciders,
            )
            step = _merge_histograms
            num_senders = self._deciders
        results: list[Any] = [None] * len(queries)
        for row in _run_step(
            _choose_splits, requests, blocks, num_senders, 1, 1
        ).collect():
            results[row.fit] = pickle.loads(row.block)
        # This pass populated the cache for the latest blocks, so older versions can be unpersisted.
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return results

    def _renew(self) -> None:
        requests = self._orders([None] * len(self._fits))
        blocks = _run_step(
            _update_residuals,
            requests,
            self._cached[-1],
            self._teams,
            self._teams,
            self._shards,
        )
        self._subtracted = [len(fit.booster.trees) for fit in self._fits]
        if self._passes % (_PASSES_PER_REFRESH * _REFRESHES_PER_CHECKPOINT) == 0:
            blocks = self._in_place(self._checkpoints.replace(blocks))
        self._cached.append(blocks.persist())

    def _orders(self, queries: Sequence[Question | None]) -> list[bytes]:
        """Serialize each group's requests separately so that a task deserializes only its own."""
        states = zip(self._fits, self._subtracted, queries, strict=True)
        requests = [
            _FitRequest(fit.held_out, fit.booster.trees[num_applied:], query)
            for fit, num_applied, query in states
        ]
        indexed_requests = list(enumerate(requests))
        return [
            pickle.dumps(dict(indexed_requests[group_id :: self._teams]))
            for group_id in range(self._teams)
        ]

    def _in_place(self, blocks: DataFrame) -> DataFrame:
        """Partition bin and residual blocks by task and restore their original order within each partition."""
        return _partition_by_task(
            blocks, self._shards * self._teams
        ).sortWithinPartitions("place")


def _partition_by_task(blocks: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition blocks by task id. The group of a task or fit is its id modulo the number of groups."""
    return blocks.repartitionById(num_tasks, F.expr("int(task)"))


def _build_initial_blocks(
    binning: Binning, orders: list[bytes], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_task_id = TaskContext.get().partitionId() * len(orders)

    def generate_blocks() -> Iterator[tuple[int, int, Any]]:
        for features, labels, folds in (
            map(to_numpy, batch.columns)
            for batch in coalesce_batches(batches, _BLOCK_ROWS)
        ):
            fold_order = np.argsort(folds, kind="stable")
            bins, labels = binning.apply(features[fold_order], labels[fold_order])
            fold_ranges = zip(
                *np.unique(folds[fold_order], return_index=True, return_counts=True),
                strict=True,
            )
            binned_rows = _BinnedRows(
                bins,
                {
                    fold.item(): range(start, start + size)
                    for fold, start, size in fold_ranges
                },
            )
            for task_id, requests in enumerate(
                map(pickle.loads, orders), first_task_id
            ):
                yield task_id, _ALL_FITS, binned_rows
                # Emit fits with the same held-out fold consecutively so they can reuse the reordered bins.
                for fit_id in sorted(
                    requests, key=lambda fit_id: requests[fit_id].held_out or 0
                ):
                    yield task_id, fit_id, binned_rows.held_out_last(
                        labels, requests[fit_id].held_out
                    )

    return _as_batches(generate_blocks())


def _run_step(
    step: _Step,
    orders: list[bytes],
    blocks: DataFrame,
    num_senders: int,
    num_receivers: int,
    num_shards: int,
) -> DataFrame:
    """Run `step` in `num_senders` tasks per shard, routing its output to `num_shards` shards of `num_receivers` tasks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        settle_worker()
        task_id = TaskContext.get().partitionId()
        first_receiver = task_id // num_senders % num_shards * num_receivers
        inputs = (
            row
            for batch in batches
            for row in zip(
                batch["fit"].to_pylist(), unpack(batch["block"]), strict=True
            )
        )
        outputs = step(pickle.loads(orders[task_id % len(orders)]), inputs)
        return _as_batches(
            (
                first_receiver
                + (task_id if fit_id == _ALL_FITS else fit_id) % num_receivers,
                fit_id,
                block,
            )
            for fit_id, block in outputs
        )

    return blocks.mapInArrow(process_partition, _BLOCK_SCHEMA)


def _as_batches(blocks: Iterable[tuple[int, int, Any]]) -> Iterator[pa.RecordBatch]:
    """Serialize (task id, fit id, block) tuples into Arrow record batches, buffering small blocks together."""
    buffer, buffered_bytes = [], 0
    for position, (task_id, fit_id, block) in enumerate(blocks):
        serialized = pickle.dumps(block, pickle.HIGHEST_PROTOCOL)
        buffer.append(
            {"task": task_id, "place": position, "fit": fit_id, "block": serialized}
        )
        buffered_bytes += len(serialized)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _ARROW_BLOCK_SCHEMA)


def _with_bins(orders: _FitRequests, blocks: _KeyedBlocks) -> _KeyedBlocks:
    """Yield the cached blocks, pairing each fit's residuals with the preceding block of binned features."""
    for fit_id, block in blocks:
        if fit_id == _ALL_FITS:
            binned_rows = block
            get_bins = lru_cache(1)(partial(block.held_out_last, block.bins))
            yield fit_id, binned_rows
        else:
            fold = orders[fit_id].held_out
            yield fit_id, Residuals(get_bins(fold), block, binned_rows.trained(fold))


def _update_residuals(orders: _FitRequests, blocks: _KeyedBlocks) -> _KeyedBlocks:
    for fit_id, block in _with_bins(orders, blocks):
        yield fit_id, (
            block if fit_id == _ALL_FITS else block.less(orders[fit_id].trees).residual
        )


def _compute_histograms(orders: _FitRequests, blocks: _KeyedBlocks) -> _KeyedBlocks:
    active_blocks = (
        (fit_id, block)
        for fit_id, block in _with_bins(orders, blocks)
        if fit_id != _ALL_FITS and orders[fit_id].question
    )
    return _merge_histograms(
        orders,
        (
            (fit_id, orders[fit_id].question.count(block.less(orders[fit_id].trees)))
            for fit_id, block in active_blocks
        ),
    )


def _merge_histograms(_: _FitRequests, counts: _KeyedBlocks) -> _KeyedBlocks:
    merged: dict[int, Any] = {}
    for fit_id, histogram in counts:
        merged[fit_id] = merged[fit_id] + histogram if fit_id in merged else histogram
    return merged.items()


def _choose_splits(orders: _FitRequests, counts: _KeyedBlocks) -> _KeyedBlocks:
    return (
        (fit_id, orders[fit_id].question.decide(histogram))
        for fit_id, histogram in _merge_histograms(orders, counts)
    )
