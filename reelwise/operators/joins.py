"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import long_array
from reelwise.operators.frames import estimate_size_bytes, create_local_df
from reelwise.settings import JOIN_ROWS_PER_KEY

# Keys beyond this limit each hold under 0.1% of the rows and are joined unsalted.
_MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 2_500

# Salt buckets are hash-partitioned, so they must be small to spread evenly across tasks.
_SALT_BUCKETS_PER_LIMIT = 16
_SALT, _MATCHED = "_salt", "_matched"

# Maps each hot key's hash to its number of salt buckets.
SaltCounts = dict[int, int]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an 'inner' or 'left' join where both sides may have duplicate and skewed keys.

    A side within the broadcast threshold is broadcast by Spark and needs no skew handling.
    Otherwise hot keys are detected by sampling. Their rows are distributed across salt buckets
    on the side with more of them and replicated to every bucket on the other. Sampling only
    affects partitioning: the result always matches a regular join.

    `keys_like` is a DataFrame with roughly the same keys as `left` that is cheaper to sample.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join does inner and left joins, not {how!r}")
    keys = _as_list(on)
    if can_broadcast(right) or (how == "inner" and can_broadcast(left)):
        return left.join(right, keys, how)
    non_null_right = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    hot_keys = _find_hot_keys(
        F.xxhash64(*keys), left if keys_like is None else keys_like, non_null_right
    )
    return _salted_join(left, right, keys, how, *hot_keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like `skew_join`, for a `lookup_df` with one row per key. Also supports 'left_semi' and 'left_anti'."""
    keys = _as_list(on)
    if can_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    hot_keys = _find_hot_keys(F.xxhash64(*keys), df if keys_like is None else keys_like)
    return _salted_join(df, lookup_df, keys, how, *hot_keys)


def shuffled_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but force a sort-merge join, for a `lookup_df` far larger than Spark estimates."""
    keys = _as_list(on)
    return _salted_join(
        df, lookup_df.hint("merge"), keys, how, *_find_hot_keys(F.xxhash64(*keys), df)
    )


def multi_lookup_join(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Perform a left `lookup_join` on each key column in `lookups`, detecting all hot keys in one scan."""
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not can_broadcast(lookup_df)
    ]
    hot_keys = (
        _find_hot_keys(F.explode(F.array(*map(F.xxhash64, shuffle_keys))), df)[0]
        if shuffle_keys
        else {}
    )
    for key, lookup_df in lookups.items():
        df = _salted_join(
            df, lookup_df, [key], "left", hot_keys if key in shuffle_keys else {}, {}
        )
    return df


def left_join_all(df: DataFrame, *joins: tuple[DataFrame, str]) -> DataFrame:
    """Left-join each (table, join key in `df`) pair in order. On name collisions, keep the earlier column."""
    joined_df = df
    for right, key in joins:
        duplicate_cols = [
            name for name in right.columns if name in joined_df.columns and name != key
        ]
        joined_df = skew_join(
            joined_df, right.drop(*duplicate_cols), key, "left", keys_like=df
        )
    return joined_df


def with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of `totals` to every row.

    `totals` has a single row, or one per value of `by`. Because it is broadcast, those values
    must be a fixed set defined in code, such as column names, and not derived from the data.
    """
    if by:
        return df.join(F.broadcast(totals), list(by))
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def with_empty_groups(
    summary: DataFrame,
    by: Sequence[str],
    groups: Iterable[Sequence[str]],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add a row for each of the `groups` missing from `summary`, with 0 in `count_cols` and null elsewhere.

    `summary` must have at most one row per group. Groups are string values of the `by` columns.
    """
    expected_groups = create_local_df(
        summary.sparkSession, groups, ", ".join(f"{name} string" for name in by)
    )
    return expected_groups.join(F.broadcast(summary), list(by), "left").fillna(
        0, list(count_cols)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _find_hot_keys(
    key_hash: Column, left: DataFrame, right: DataFrame | None = None
) -> tuple[SaltCounts, SaltCounts]:
    """Return (left, right) salt bucket counts, assigning each hot key to the side with more of its rows."""
    spark = left.sparkSession
    max_rows_per_key = JOIN_ROWS_PER_KEY.of(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows_per_key)

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        hashes = df.select(key_hash.alias("key"), F.lit(is_left).alias("on_left"))
        return hashes.sample(fraction, seed=int(is_left))

    sample = sample_keys(left, True)
    if right is not None:
        sample = sample.union(sample_keys(right, False))
    n_left, n_right = (
        F.greatest(F.count_if(side) / fraction, F.lit(1.0))
        for side in (F.col("on_left"), ~F.col("on_left"))
    )
    hot_keys = (
        sample.groupBy("key")
        .agg((n_left * n_right).alias("rows"), (n_left >= n_right).alias("on_left"))
        .filter(F.col("rows") > max_rows_per_key)
        .orderBy(F.desc("rows"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    max_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts: dict[bool, SaltCounts] = {True: {}, False: {}}
    for key, estimated_rows, is_left in hot_keys:
        salt_counts[is_left][key] = min(
            max_buckets,
            math.ceil(_SALT_BUCKETS_PER_LIMIT * estimated_rows / max_rows_per_key),
        )
    return salt_counts[True], salt_counts[False]


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    left_hot_keys: SaltCounts,
    right_hot_keys: SaltCounts,
) -> DataFrame:
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, keys, how)
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    left = _add_salt(left, keys, left_hot_keys, right_hot_keys)
    right = _add_salt(right, keys, right_hot_keys, left_hot_keys)
    if how != "left" or not right_hot_keys:
        return left.join(right, [*keys, _SALT], how).drop(_SALT)
    # A replicated left row has matches in some salt buckets, so drop its null-padded copies from the others.
    joined_df = left.join(right.withColumn(_MATCHED, F.lit(True)), [*keys, _SALT], how)
    return joined_df.filter(
        F.col(_MATCHED).isNotNull() | ~_is_hot_key(keys, right_hot_keys)
    ).drop(_SALT, _MATCHED)


def _add_salt(
    df: DataFrame, keys: list[str], split_keys: SaltCounts, replicated_keys: SaltCounts
) -> DataFrame:
    # Hashing the input partition ID spreads out duplicate rows. Unlike a random salt, it does not
    # depend on row order, so a retried task assigns every row to the same bucket.
    row_hash = F.hash(F.spark_partition_id(), *_get_hashable_columns(df)).cast("long")
    zero = F.lit(0).cast("long")
    salts = (
        F.when(
            _is_hot_key(keys, split_keys),
            F.array(F.pmod(row_hash, _salt_count(keys, split_keys))),
        )
        .when(
            _is_hot_key(keys, replicated_keys),
            F.sequence(zero, _salt_count(keys, replicated_keys) - 1),
        )
        .otherwise(F.array(zero))
    )
    return df.withColumn(_SALT, salts).withColumn(_SALT, F.explode(_SALT))


def _get_hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns that Spark can hash."""
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return ["`{}`".format(name.replace("`", "``")) for name in names]


def _is_hot_key(keys: list[str], salt_counts: SaltCounts) -> Column:
    if not salt_counts:
        return F.lit(False)
    return F.expr(
        f"xxhash64(`{'`, `'.join(keys)}`) IN ({', '.join(f'{key}L' for key in salt_counts)})"
    )


def _salt_count(keys: list[str], salt_counts: SaltCounts) -> Column:
    counts_by_hash = F.map_from_arrays(
        long_array(salt_counts), long_array(salt_counts.values())
    )
    return F.try_element_at(counts_by_hash, F.xxhash64(*keys))
