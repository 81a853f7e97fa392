"""Near-duplicate text detection using SimHash (Charikar, 2002) with bit-sliced comparison.

Fingerprints within Hamming distance r differ in at most r bands, for any number of bands. Distinct
fingerprints are therefore bucketed by every combination of all but r bands (Manku, Jain and Das Sarma,
2007) and compared within each bucket, 64 at a time. Larger corpora use more bands to keep buckets small.
No matching pair is missed. Each task emits only a spanning forest of its edges, and finding them never
shuffles the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelwise.llm.bit_planes import BITS, find_hamming_pairs, from_bits, to_bits
from reelwise.llm.columns import map_texts, private_name
from reelwise.llm.components import EDGES, min_id_per_component, to_star_edges
from reelwise.llm.tiles import map_tiles
from reelwise.operators.frames import repartition_if_small
from reelwise.operators.joins import lookup_join
from reelwise.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1

# Approximate cost of shuffling a fingerprint to one more bucket, measured in candidate comparisons.
_SHUFFLE_COST = 2_048


def simhash_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    part_rows: int = 32_768,
    bands: int | None = None,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` (a long) and `component_id`, its connected component's minimum key.

    Fingerprints are linked if their Hamming distance is at most `radius`. A text shorter than a
    shingle counts as one shingle. A null text or one without words gets fingerprint 0 and is linked
    as usual. Duplicate rows are preserved. Rows with a null key are also linked, and their
    `component_id` is null only if the component has no non-null key. Long texts are not truncated,
    and tied bit votes resolve to 0. Other columns are ignored, and empty input gives empty output.

    Buckets larger than `part_rows` are split across tasks. The number of `bands` affects only
    performance, never the result, and is selected by `choose_num_bands` by default.
    """
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"a shingle needs a word, and the radius must be from 0 to {BITS - 1}"
        )
    if bands is not None and not radius < bands <= BITS:
        raise ValueError(f"the bands must be more than the radius and at most {BITS}")
    texts = repartition_if_small(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    )
    fingerprint = map_texts(
        texts,
        "text",
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    hashed_df = materialize(texts.select("id", fingerprint.alias("node")))
    nodes = materialize(
        hashed_df.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
    )

    members = _assign_buckets(
        nodes, bands or choose_num_bands(nodes.count(), radius), radius
    )
    edges = map_tiles(members, partial(_find_links, radius=radius), EDGES, part_rows)
    groups = (
        nodes.join(min_id_per_component(nodes, edges), "node", "left")
        .filter("copies > 1 OR reachable_id IS NOT NULL")
        .select("node", F.coalesce("reachable_id", "first_id").alias("group_id"))
    )
    return lookup_join(hashed_df, materialize(groups), "node").select(
        F.col("id").alias(key),
        F.col("node").alias("fingerprint"),
        F.coalesce("group_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest key in each `simhash_groups` component unchanged.

    The key identifies a document: among rows with the same key, one with the smallest text is kept.
    All rows with a null key are kept. Texts are joined only against the keys to drop or deduplicate,
    so they are not shuffled as long as those keys can be broadcast.
    """
    key_col = private_name("key")
    row_col = private_name("row")
    keyed_df = docs.withColumn(key_col, F.col(key))
    groups = simhash_groups(keyed_df, key_col, text, shingle_words, radius).dropna(
        subset=key_col
    )
    key_stats = groups.groupBy(key_col).agg(
        F.expr(f"bool_or({key_col} = component_id) AS kept"), F.expr("count(*) AS rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    unaffected_df = lookup_join(
        keyed_df, affected_keys.select(key_col), key_col, "left_anti"
    ).drop(key_col)
    duplicate_keys = affected_keys.filter("kept").select(key_col)
    if duplicate_keys.isEmpty():
        return unaffected_df
    min_text_row = F.min_by(F.struct("*"), F.struct(text)).alias(row_col)
    deduplicated_df = (
        lookup_join(keyed_df, duplicate_keys, key_col, "left_semi")
        .groupBy(key_col)
        .agg(min_text_row)
    )
    return unaffected_df.union(deduplicated_df.select(f"{row_col}.*").drop(key_col))


def choose_num_bands(num_fingerprints: int, radius: int) -> int:
    """Return the band count with the lowest estimated cost.

    More bands replicate each fingerprint to more buckets, but give fewer false positives per bucket.
    """

    def estimate_cost(bands: int) -> float:
        false_positives = num_fingerprints / 2 ** (BITS * (bands - radius) / bands)
        return math.comb(bands, radius) * (_SHUFFLE_COST + false_positives)

    return min(range(radius + 1, BITS + 1), key=estimate_cost)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = [
        _majority_bits(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(from_bits(np.array(fingerprint_bits)).astype(np.int64))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the per-bit majority vote over the text's shingle hashes.

    On bytes, Python lowercases only A to Z and splits only on ASCII whitespace (space and codes 9 to 13).
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        votes += to_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * votes > len(hashes)


def _assign_buckets(nodes: DataFrame, bands: int, radius: int) -> DataFrame:
    """Emit one row per node and combination of bands that must match.

    `code` is the fingerprint rotated so that bands outside the bucket key are compared first.
    """
    starts = [BITS * band // bands for band in range(bands + 1)]
    entries = []
    for i, key_bands in enumerate(combinations(range(bands), bands - radius)):
        bucket = F.xxhash64(
            F.lit(i),
            *(_extract_bits(starts[band], starts[band + 1]) for band in key_bands),
        )
        next_bands = ((band + 1) % bands for band in key_bands)
        rotation = next(
            (starts[band] for band in next_bands if band not in key_bands), 0
        )
        code = F.shiftrightunsigned("node", rotation).bitwiseOR(
            F.shiftleft("node", BITS - rotation)
        )
        entries.append(F.struct(bucket.alias("bucket"), code.alias("code")))
    return nodes.select("node", F.inline(F.array(*entries)))


def _extract_bits(low: int, high: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft("node", BITS - high), BITS - (high - low))


def _find_links(
    members: pa.Table, offsets: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    nodes = members["node"].to_numpy()
    for left, right in find_hamming_pairs(
        members["code"].to_numpy().view(np.uint64), offsets, radius
    ):
        yield pa.record_batch(
            list(to_star_edges(nodes[left], nodes[right])), names=["node", "root"]
        )
