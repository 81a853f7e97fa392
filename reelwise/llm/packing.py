"""Pack documents into training sequences and report a lower bound on the sequence count.

Pieces are packed with best-fit decreasing within partitions of consecutive rows, so a mixed stream
stays mixed. A partition that meets its lower bound is optimal and final. In the other partitions,
pieces from underfilled sequences are repartitioned and repacked. Packing uses only the lengths;
token ids are shuffled once, when they are joined to their placements.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import long_array
from reelwise.llm.arrays import expand_runs, lengths_to_offsets
from reelwise.llm.bins import best_fit_decreasing, lower_bound
from reelwise.llm.columns import private_name, text_batch_slices
from reelwise.llm.tokenizing import shared_encoder
from reelwise.operators.frames import repartition_if_small
from reelwise.operators.ranking import compute_partition_offsets
from reelwise.session import ship_package
from reelwise.sources.scratch import materialize

# The number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_SEQUENCE_BITS = 24
_PLACEMENT_SCHEMA = "row long, length long, partition long, sequence_id long, offset long, filled boolean, bound long, gap long"


@dataclass(frozen=True)
class Packing:
    """Packed `pieces`, plus `certificates` with the sequence count (`sequences`) and `lower_bound` per `partition`."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one training row per `sequence_id`, with the concatenated `ids` and the `offsets` of its pieces."""
        sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
        ids = F.aggregate(
            sorted_pieces["ids"],
            F.lit(b""),
            lambda acc, piece_ids: F.concat(acc, piece_ids),
        )
        return self.pieces.groupBy("sequence_id").agg(
            ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
        )


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and return rows of `key`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split; the first piece may be shorter and the rest are full.
    `ids` holds little-endian 32-bit integers. A null or empty text produces only `end_id`. Duplicate rows
    and rows with a null key each produce their own pieces. Other columns are ignored, and empty input
    produces no pieces. The tokenizer file only needs to exist on the driver.
    """
    ship_package(docs.sparkSession)
    texts = repartition_if_small(
        docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    )
    tokenize_and_split = partial(
        _cut,
        definition=Path(tokenizer_path).read_text("utf-8"),
        capacity=capacity,
        end_id=end_id,
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema).withColumnRenamed("id", key)


def pack(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 100_000,
    max_repack_rounds: int = 3,
) -> Packing:
    """Assign each row a `sequence_id` and an `offset` within that sequence, replacing any such columns.

    Every `length` must be between 1 and `capacity`, or the job fails. Rows of equal length are placed
    in input order, and duplicates are kept. Repacking runs for up to `max_repack_rounds` rounds and stops
    once a round fails to reduce the sequence count; it never increases the count. Other columns pass
    through unchanged, and empty input produces no sequences.
    """
    if capacity < 1 or not 0 < pieces_per_partition <= 2 ** (_SEQUENCE_BITS - 1):
        raise ValueError(
            f"the capacity must be positive, and a partition at most {2 ** (_SEQUENCE_BITS - 1)} pieces"
        )
    ship_package(pieces.sparkSession)
    index_col = private_name("row")
    indexed, num_pieces = _with_row_index(
        pieces.drop("sequence_id", "offset"), index_col
    )
    pending = indexed.select(
        F.col(index_col).alias("row"),
        F.col("length").cast("long"),
        F.col(index_col).alias("sequence_id"),
    )
    packed = _pack_partitions(
        pending.withColumn("partition", F.expr(f"row div {pieces_per_partition}")),
        capacity,
    )
    finalized = []
    num_partitions = math.ceil(num_pieces / pieces_per_partition)
    for _ in range(max_repack_rounds):
        pending = packed.filter("gap > 0 AND NOT filled")
        num_pieces, num_sequences = pending.agg(
            F.count("*"), F.count_if(F.col("offset") == 0)
        ).first()
        if not num_pieces:
            break
        num_new_partitions = math.ceil(num_pieces / pieces_per_partition)
        reassigned = pending.withColumn(
            "partition",
            num_partitions + F.pmod(F.xxhash64("sequence_id"), num_new_partitions),
        )
        finalized.append(packed.filter("gap = 0 OR filled"))
        packed = _pack_partitions(reassigned, capacity)
        num_partitions = num_partitions + num_new_partitions
        if packed.filter("offset = 0").count() == num_sequences:
            break

    placements = reduce(DataFrame.union, finalized, packed)
    # After repacking, a partition that missed its bound retains only full sequences, so their count is optimal.
    bound = F.when(F.bool_and("filled"), F.count("*")).otherwise(F.max("bound"))
    sequence_starts = placements.filter("offset = 0")
    return Packing(
        indexed.join(
            placements.select(F.col("row").alias(index_col), "sequence_id", "offset"),
            index_col,
        ).drop(index_col),
        sequence_starts.groupBy("partition").agg(
            F.count("*").alias("sequences"), bound.alias("lower_bound")
        ),
    )


def _cut(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"])
    ):
        ids, offsets = shared_encoder(definition).encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_runs(-(-doc_lengths // capacity))
        ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        token_bytes = pa.Array.from_buffers(
            pa.large_binary(), len(doc_idx), buffers
        ).cast(pa.binary())
        columns = [
            docs["id"].take(doc_idx),
            piece_idx.astype(np.int32),
            ends - lengths,
            lengths,
            token_bytes,
        ]
        yield pa.record_batch(columns, names=["id", "piece", "start", "length", "ids"])
    # The Python worker is reused after this task, and Arrow would otherwise hold freed memory in later stages.
    pa.default_memory_pool().release_unused()


def _with_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with a zero-based index in input order, along with its row count."""
    materialized = materialize(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    counts = dict(materialized.groupBy(partition_id).count().collect())
    row_index = F.get(
        long_array(compute_partition_offsets(counts)), partition_id
    ) + F.col(index_col).bitwiseAND(2**_ROW_BITS - 1)
    return materialized.withColumn(index_col, row_index), sum(counts.values())


def _pack_partitions(df: DataFrame, capacity: int) -> DataFrame:
    partitions = df.select("row", "length", "partition", "sequence_id").groupBy(
        "partition"
    )
    return materialize(
        partitions.applyInArrow(
            lambda pieces: _pack_partition(pieces, capacity), _PLACEMENT_SCHEMA
        )
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack one partition with best-fit decreasing, keeping the existing assignment if it uses fewer sequences."""
    pieces = pieces.sort_by("row")
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    _, existing_bins = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), existing_bins, key=np.max)
    loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1] - lengths_to_offsets(loads)[bins[order]]
    )
    bound = np.full(len(bins), lower_bound(lengths, capacity))
    return pa.table(
        {
            "row": pieces["row"],
            "length": lengths,
            "partition": pieces["partition"],
            "sequence_id": pieces["partition"].to_numpy() << _SEQUENCE_BITS | bins,
            "offset": offsets,
            "filled": loads[bins] == capacity,
            "bound": bound,
            "gap": len(loads) - bound,
        }
    )
