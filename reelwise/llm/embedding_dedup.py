"""Near-duplicate detection for embeddings, using a similarity join on spherical-cap filters.

Identical vectors are deduplicated first, and links within large near-duplicate cliques are counted
directly. All other pairs go through two stages. First, only 32-byte sign sketches are shuffled to each
filter's bucket to find candidates. Then only candidate vectors are shuffled and compared exactly. Each
task emits link counts and a spanning forest, so pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelwise.llm.arrays import expand_runs, lengths_to_offsets
from reelwise.llm.bit_planes import BITS, from_bits
from reelwise.llm.cap_filters import CapFilters
from reelwise.llm.cliques import CliqueCenters, count_clique_links
from reelwise.llm.components import min_id_per_component, to_star_edges
from reelwise.llm.tiles import map_tiles
from reelwise.llm.vectors import is_finite, to_matrix, normalize_rows
from reelwise.operators.blocks import slices
from reelwise.operators.joins import lookup_join
from reelwise.session import ship_package
from reelwise.sources.schemas import INT, LONG, make_struct_type
from reelwise.sources.scratch import materialize

_SKETCH = tuple(f"sketch_{word}" for word in range(4))
_SKETCH_BITS = BITS * len(_SKETCH)
_SKETCH_MISS_RATE = 1e-6
_DECODE_BATCH_SIZE = 2_048
_DECODED_SCHEMA = make_struct_type(
    node=LONG,
    copies=LONG,
    clique=INT,
    **dict.fromkeys(_SKETCH, LONG),
    filters=ArrayType(LONG),
)


def embedding_groups(
    embeddings: DataFrame,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    part_rows: int = 1_024,
) -> DataFrame:
    """Return each row's key, `n_links` to other rows, and `component_id`, the minimum key in its component.

    Pairs with similarity below `cosine`, in double precision, are never linked. A pair exactly at the
    threshold is found with probability `recall`, closer pairs with higher probability, and identical
    vectors always. Vectors that are null, empty, all zero, or contain a null or non-finite element get
    no links, and vectors of different lengths are never linked. Duplicate rows are all returned and
    linked to each other. A row with a null key is linked too; its `component_id` is null only if its
    component has no non-null key. Other columns are ignored, and empty input gives an empty result.

    A filter's bucket is split across several tasks if it has more than `part_rows` vectors.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
    ship_package(embeddings.sparkSession)
    is_valid = is_finite("vector") & F.exists("vector", lambda x: x != 0)
    digest = F.struct(
        F.xxhash64("vector").alias("low"),
        F.xxhash64(F.size("vector"), "vector").alias("high"),
    )
    vectors_df = embeddings.select(
        F.col(key_col).alias("id"), F.col(vector_col).alias("vector")
    )
    vectors_df = vectors_df.withColumn("digest", F.when(is_valid, digest))
    nodes = materialize(
        vectors_df.dropna(subset="digest")
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    filters = CapFilters.design(num_nodes, width or 1, cosine, recall, seed)

    links_df = materialize(_verified_links(nodes, filters, cosine, part_rows))
    component_ids = min_id_per_component(nodes, links_df.select("node", "root"))
    linked_nodes = (
        links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(component_ids, "node")
    )
    groups = (
        nodes.join(linked_nodes, "node", "left")
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .where("links > 0")
        .select(
            "digest", "links", F.coalesce("reachable_id", "first_id").alias("group_id")
        )
    )
    return lookup_join(
        vectors_df.select("id", "digest"), materialize(groups), "digest"
    ).select(
        F.col("id").alias(key_col),
        F.zeroifnull("links").alias("n_links"),
        F.coalesce("group_id", "id").alias("component_id"),
    )


def _verified_links(
    nodes: DataFrame, filters: CapFilters, cosine: float, part_rows: int
) -> DataFrame:
    """Return rows of a `node`, a partial `links` count weighted by neighbors' `copies`, and a connected `root`."""
    decode = partial(
        _decode, filters=filters, hubs=CliqueCenters.find(nodes, filters.width, cosine)
    )
    decoded = materialize(
        nodes.select("node", "copies", "vector").mapInArrow(decode, _DECODED_SCHEMA)
    )
    sketches = decoded.select(
        "node", "clique", *_SKETCH, F.explode("filters").alias("bucket")
    )
    screen = partial(_screen_candidates, radius=_sketch_radius(cosine))
    sketch_matches = map_tiles(
        sketches, screen, "node long, clique int, bucket long, company long", part_rows
    )
    # Among buckets where a vector has the same candidate set, keep only the first. Its candidates keep it too.
    deduped_buckets = sketch_matches.groupBy("node", "clique", "company").agg(
        F.min("bucket").alias("bucket")
    )
    candidates = (
        deduped_buckets.groupBy("node", "clique")
        .agg(F.collect_set("bucket").alias("filters"))
        .join(nodes, "node")
    )
    members = (
        materialize(candidates)
        .withColumn("bucket", F.explode("filters"))
        .selectExpr(
            "bucket",
            "node",
            "clique",
            "copies",
            "vector",
            "filter(filters, other -> other < bucket) AS earlier",
        )
    )
    verify = partial(_verify_candidates, width=filters.width, cosine=cosine)
    return map_tiles(
        members, verify, "node long, links long, root long", part_rows
    ).union(count_clique_links(decoded))


def _decode(
    batches: Iterator[pa.RecordBatch], filters: CapFilters, hubs: CliqueCenters
) -> Iterator[pa.RecordBatch]:
    hyperplanes = np.random.default_rng(filters.seed).standard_normal(
        (filters.width, _SKETCH_BITS)
    )
    for nodes in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in slices(len(batch), _DECODE_BATCH_SIZE)
    ):
        unit_vectors = normalize_rows(to_matrix(nodes["vector"], filters.width))
        sketch = from_bits(
            (unit_vectors @ hyperplanes > 0).reshape(len(unit_vectors), -1, BITS)
        ).astype(np.int64)
        row, filter_ids = filters.passing(unit_vectors)
        filter_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row, minlength=len(unit_vectors))).astype(
                np.int32
            ),
            filter_ids,
        )
        clique = hubs.clique_of(
            unit_vectors, nodes["vector"].value_lengths().to_numpy()
        )
        yield pa.record_batch(
            [nodes["node"], nodes["copies"], clique, *sketch.T, filter_lists],
            names=_DECODED_SCHEMA.names,
        )


def _sketch_radius(cosine: float) -> int:
    """Return the sketch Hamming radius. A random hyperplane separates two vectors with probability angle / pi."""
    flip_prob = math.acos(cosine) / math.pi
    num_bits = _SKETCH_BITS
    pmf = [
        math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
        for n in range(num_bits)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - _SKETCH_MISS_RATE))


def _screen_candidates(
    members: pa.Table, offsets: np.ndarray, radius: int
) -> list[pa.RecordBatch]:
    """Return members with a sketch match in their tile, with a checksum of their candidate set in `company`."""
    sketch = [members[name].to_numpy().view(np.uint64) for name in _SKETCH]
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    node_hash = hash_array(members["node"].to_numpy()) | 1
    checksum, left, clique = (
        np.zeros(len(members), np.uint64),
        np.arange(len(members)),
        _get_clique_ids(members),
    )
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < tile_end[left]]
        matches = left[
            sum(np.bitwise_count(word[left] ^ word[left + gap]) for word in sketch)
            <= radius
        ]
        matches = matches[clique[matches] != clique[matches + gap]]
        checksum[matches] += node_hash[matches + gap]
        checksum[matches + gap] += node_hash[matches]
    screened = members.select(["node", "clique", "bucket"]).append_column(
        "company", pa.array(checksum.view(np.int64))
    )
    return screened.filter(checksum > 0).to_batches()


def _verify_candidates(
    members: pa.Table, offsets: np.ndarray, width: int, cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact cosine similarity, counting each pair once, in its first shared bucket."""
    unit_vectors = normalize_rows(to_matrix(members["vector"], width))
    earlier = members["earlier"].combine_chunks()
    node, copies, part = (
        members[name].to_numpy() for name in ("node", "copies", "part")
    )
    length = members["vector"].combine_chunks().value_lengths().to_numpy()
    clique = _get_clique_ids(members)
    earlier_offsets = lengths_to_offsets(earlier.value_lengths().to_numpy())
    earlier_filters = earlier.flatten().to_numpy()
    links = np.zeros(len(node), np.int64)
    root = node.copy()
    for start, stop in pairwise(offsets.tolist()):
        tile = slice(start, stop)
        bounds = earlier_offsets[start : stop + 1]
        pair_mask = np.triu(
            ~_pairwise_overlap(
                earlier_filters[bounds[0] : bounds[-1]], np.diff(bounds)
            ),
            1,
        )
        pair_mask &= clique[tile, None] != clique[tile]
        if not pair_mask.any():
            continue
        if (is_cross_part := part[tile, None] != part[tile]).any():
            pair_mask &= is_cross_part
        is_match = (
            pair_mask
            & (unit_vectors[tile] @ unit_vectors[tile].T >= cosine)
            & (length[tile, None] == length[tile])
        )
        links[tile] = (is_match | is_match.T) @ copies[tile]
        leaf_idx, root_idx = to_star_edges(*np.nonzero(is_match))
        root[start + leaf_idx] = node[start + root_idx]
    yield pa.record_batch({"node": node, "links": links, "root": root}).filter(
        links > 0
    )


def _get_clique_ids(members: pa.Table) -> np.ndarray:
    """Return each member's clique ID, using NaN for nulls so that they never compare equal."""
    return members["clique"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _pairwise_overlap(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which pairs of the sets concatenated in `values` intersect."""
    distinct, column = np.unique(values, return_inverse=True)
    membership = np.zeros((len(lengths), len(distinct)), np.float32)
    membership[expand_runs(lengths)[0], column] = 1
    return membership @ membership.T > 0
