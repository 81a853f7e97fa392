"""Pairwise comparison within buckets, split into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import run_offsets
from reelwise.operators.joins import lookup_join
from reelwise.session import ship_package
from reelwise.sources.scratch import materialize

TileFunction = Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]]


def map_tiles(
    members: DataFrame, tile_func: TileFunction, schema: str, part_rows: int
) -> DataFrame:
    """Apply `tile_func` to batches of complete tiles of `members` (`bucket`, `node`, ...) and their offsets.

    A bucket with up to `part_rows` members is a single tile. Larger buckets are hash-partitioned into
    parts of about that size. Each part and each pair of parts forms a tile, which can run on any task.
    Any two members of a bucket therefore share exactly one tile that either has a single `part` or
    holds them in different parts.

    Members with the same non-null value in the optional `clique` column need not be compared. The
    largest clique of an oversized bucket gets dedicated parts, which are paired only with the parts
    outside that clique.
    """
    ship_package(members.sparkSession)
    with_clique_df = (
        members
        if "clique" in members.columns
        else members.withColumn("clique", F.lit(None).cast("int"))
    )
    oversized_buckets = (
        with_clique_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("max(struct(nvl2(clique, count, 0) AS rows, clique)) AS largest"),
        )
        .filter(F.col("rows") > part_rows)
        .selectExpr(
            "bucket",
            "largest.clique AS apart",
            f"ceil((rows - largest.rows) / {part_rows}) AS open_parts",
            f"ceil(largest.rows / {part_rows}) AS clique_parts",
        )
    )
    tiled_df = (
        lookup_join(with_clique_df, materialize(oversized_buckets), "bucket")
        .fillna({"open_parts": 1, "clique_parts": 0})
        .filter("open_parts > 0")
        .selectExpr(
            "*",
            "if(clique = apart, open_parts + pmod(hash(node), clique_parts), pmod(hash(node), open_parts)) AS part",
            "explode(sequence(0, open_parts + if(clique = apart, 0, clique_parts) - 1)) AS other",
        )
        .selectExpr(
            *members.columns,
            "part",
            "greatest(part, other) * open_parts + least(part, other) AS tile",
        )
    )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _iter_complete_tiles(batches):
            yield from tile_func(rows, offsets)

    return (
        tiled_df.repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(map_partition, schema)
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield complete tiles and their offsets, buffering each batch's last tile as it may continue in the next."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        offsets = run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[:-1]
        buffered = rows.slice(offsets[-1]).to_batches()
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    if buffered:
        rows = pa.Table.from_batches(buffered)
        yield rows, np.array([0, len(rows)])
