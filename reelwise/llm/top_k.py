"""Exact top-k inner product search using no-random-access (NRA) aggregation (Fagin, Lotem and Naor, 2003).

Candidates are partitioned into blocks, each with one list per dimension, sorted by descending magnitude.
The lists are scanned in order. No unread entry is larger than the next one in its list, which gives
lower and upper bounds on every score. A query terminates once no candidate outside its top k has an
upper bound that reaches the k-th lower bound. Only the top k are scored exactly, and Spark merges the
per-block results.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.llm.vectors import is_finite, to_matrix
from reelwise.operators.blocks import slices
from reelwise.session import ship_package
from reelwise.sources.scratch import materialize

_BOUNDS_BATCH_SIZE = 1 << 19


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 256,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (one-based), `match_id` and `score`.

    Each component x is quantized to floor(`scale` * x). The score is the exact inner product, and
    overflowing a long raises an error. Ties go to the smaller key. Keys must be integers, and
    self-matches are excluded. Rows with a null key or vector, or a null or non-finite component, are
    skipped. Rows are deduplicated by key, keeping the smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and the result is empty if either input is empty.

    Each task holds one query block and one candidate block, each with about `block_values` values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    query_df, candidate_df = (
        materialize(_quantize_vectors(df, key, vector, scale))
        for df in (queries, candidates)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (query_df, candidate_df)
    ]
    width = max(max_dim or 1 for _, max_dim in shapes)
    query_blocks, candidate_blocks = (
        max(math.ceil(num_rows * width / block_values), 1) for num_rows, _ in shapes
    )

    query_df = query_df.select(
        "*",
        _hash_bucket(query_blocks).alias("lane"),
        _explode_buckets(candidate_blocks).alias("block"),
    )
    candidate_df = candidate_df.select(
        "*",
        _explode_buckets(query_blocks).alias("lane"),
        _hash_bucket(candidate_blocks).alias("block"),
    )
    search = partial(_search_block, k=k + 1, width=width)
    cogrouped = query_df.groupBy("lane", "block").cogroup(
        candidate_df.groupBy("lane", "block")
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: search(left, right),
        "query_id long, match_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "match_id")
    )
    ranked_df = matches.filter("query_id != match_id").select(
        "query_id", rank.alias("rank"), "match_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


class SortedLists:
    """Matrix columns sorted by descending magnitude, with the state of a sequential scan over them."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._rows = np.argsort(-np.abs(matrix), axis=0)
        self._values = np.take_along_axis(matrix, self._rows, axis=0)
        self._seen = np.zeros_like(matrix)
        self._unseen = np.ones_like(matrix)
        self.depth = 0

    def __len__(self) -> int:
        return len(self._rows)

    def read_on(self) -> None:
        """Scan two thirds of each list's remaining entries. Updating bounds after every entry is too expensive."""
        scan_range = slice(self.depth, len(self) - (len(self) - self.depth) // 3)
        np.put_along_axis(
            self._seen, self._rows[scan_range], self._values[scan_range], axis=0
        )
        np.put_along_axis(self._unseen, self._rows[scan_range], 0, axis=0)
        self.depth = scan_range.stop

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on score * len(self) - row, which breaks ties by lowest row index."""
        frontier = np.abs(self._values[self.depth]) if self.depth < len(self) else 0
        partial_scores = queries * len(self) @ self._seen[rows].T - rows
        max_error = np.abs(queries) * frontier * len(self) @ self._unseen[rows].T
        return partial_scores - max_error, partial_scores + max_error


def find_top_k_rows(
    queries: np.ndarray, sorted_lists: SortedLists, k: int
) -> np.ndarray:
    """Find the `k` rows with the largest inner products for each query, using only score bounds."""
    top_rows = np.empty((len(queries), k), np.intp)
    batches = slices(len(queries), max(_BOUNDS_BATCH_SIZE // len(sorted_lists), 1))
    all_query_idx = np.arange(len(queries))
    all_rows = np.arange(len(sorted_lists))
    pending = [(all_query_idx[batch], all_rows) for batch in batches]
    while pending:
        sorted_lists.read_on()
        active, pending = pending, []
        for query_idx, rows in active:
            lower, upper = sorted_lists.bounds(queries[query_idx], rows)
            is_candidate = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            is_resolved = np.count_nonzero(is_candidate, axis=1) == k
            top_rows[query_idx[is_resolved]] = rows[
                np.nonzero(is_candidate[is_resolved])[1]
            ].reshape(-1, k)
            if not is_resolved.all():
                pending.append(
                    (
                        query_idx[~is_resolved],
                        rows[is_candidate[~is_resolved].any(axis=0)],
                    )
                )
    return top_rows


def _quantize_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    valid_df = df.filter(F.col(key).isNotNull() & is_finite(vector))
    return valid_df.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(quantized).alias("vector")
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_block(asked: pa.Table, offered: pa.Table, k: int, width: int) -> pa.Table:
    if not len(asked) or not len(offered):
        return pa.table(
            dict.fromkeys(("query_id", "match_id", "score"), pa.array([], pa.int64()))
        )
    offered, k = offered.sort_by("id"), min(k, len(offered))
    queries, candidates = _to_exact_dtype(
        to_matrix(asked["vector"], width), to_matrix(offered["vector"], width)
    )
    top_rows = find_top_k_rows(queries, SortedLists(candidates), k).T
    scores = np.concatenate(
        [(queries * candidates[rows]).sum(axis=1) for rows in top_rows]
    )
    return pa.table(
        {
            "query_id": np.tile(asked["id"].to_numpy(), k),
            "match_id": pc.take(offered["id"], top_rows.ravel()),
            "score": scores.astype(np.int64),
        }
    )


def _to_exact_dtype(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 if it represents every bound exactly, and otherwise to Python integers."""
    score_bound = np.abs(queries.astype(float)).max(axis=0) @ np.abs(
        candidates.astype(float)
    ).max(axis=0)
    dtype = float if (score_bound + 1) * len(candidates) < 2**51 else object
    return queries.astype(dtype), candidates.astype(dtype)
