"""Partition lines of text into shards of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ranking import compute_partition_offsets

# Target shard size as a fraction of the limit, leaving headroom for the line that crosses the boundary.
_FILL_FACTOR = 0.9


def partition_by_bytes(
    lines: DataFrame, max_bytes: int, min_shards: int = 1
) -> DataFrame:
    """Repartition a scan of `line` rows so that each non-empty partition is one shard.

    A shard holds at most `max_bytes` and at most 1 / `min_shards` of the text, including
    newlines, unless it is a single line. Each line's shard is derived from its global byte
    offset, so only one shuffle of the text is needed. The input is read twice, so it must come
    directly from a file scan.
    """
    sized_df = lines.selectExpr("line", "octet_length(line) + 1L AS size")
    partition_sizes = dict(
        sized_df.groupBy(F.spark_partition_id()).sum("size").collect()
    )
    partition_offsets = compute_partition_offsets(partition_sizes)
    total_bytes = sum(partition_sizes.values())
    max_shard_bytes = min(max_bytes, total_bytes // min_shards)
    target_bytes = max(1, int(max_shard_bytes * _FILL_FACTOR))

    def add_end_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start_offset = current_offset = (
            partition_offsets[partition_id]
            if partition_id in partition_sizes
            else total_bytes
        )
        for batch in filter(len, batches):
            end_offsets = pc.cumulative_sum(batch["size"], start=current_offset)
            current_offset = end_offsets[-1].as_py()
            yield batch.append_column("end", end_offsets)
        if current_offset - start_offset != partition_sizes.get(partition_id, 0):
            raise RuntimeError(
                "the input changed, or was split differently, after it had been measured"
            )

    start_offset = F.col("end") - F.col("size")
    range_id = F.expr(f"(end - size) DIV {target_bytes}")
    # Only the last line starting in a byte range can overflow it. That line goes to the next, odd-numbered shard.
    overflows = (F.col("end") - range_id * target_bytes > max_shard_bytes) & (
        start_offset % target_bytes > 0
    )
    shard_id = (2 * range_id + overflows.cast("int")).cast("int")
    offsets_df = sized_df.mapInArrow(
        add_end_offsets, "line string, size long, end long"
    )
    return offsets_df.repartitionById(
        2 * (total_bytes // target_bytes + 1), shard_id
    ).select("line")
