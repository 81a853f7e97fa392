"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.columns import private_name, with_offset
from reelwise.session import ship_package

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard: the last index below `num_shards` in its jump sequence."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        next_shard = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def compute_shard(df: DataFrame, key: str, num_shards: int) -> Column:
    """Compute a zero-based shard id that depends only on `num_shards` and the string value of `key`.

    Needs no lookup table or shuffle. Adding a shard moves one in `num_shards` + 1 keys, all of them
    to the new shard. Null is hashed like any other key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"cannot make {num_shards} shards")
    ship_package(df.sparkSession)

    def hash_batch(hashes):
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(hash_batch, "int")(F.xxhash64(F.col(key).cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", order: str | None = None
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the zero-based row number within the shard.

    Rows with the same key, including null, share a shard, and duplicate rows get consecutive slots.
    Slots follow a deterministic pseudorandom ordering of the `order` column, which defaults to the
    key. For a skewed key, such as a host, set `order` to a row id so that even a single shard is
    numbered by many tasks. Text and all other columns pass through unread, and empty input gives
    empty output.
    """
    shard_col = private_name("shard")
    slot_col = private_name("slot")
    sharded_df = with_offset(
        df.withColumn(shard_col, compute_shard(df, key, num_shards)),
        shard_col,
        order or key,
        F.lit(1),
        slot_col,
    )
    return sharded_df.drop("shard", "slot").withColumnsRenamed(
        {shard_col: "shard", slot_col: "slot"}
    )


def get_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with `old_shard` and `new_shard`."""
    shard_cols = {
        "old_shard": compute_shard(df, key, num_shards),
        "new_shard": compute_shard(df, key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")
