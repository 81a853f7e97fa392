from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwise.llm.columns import with_offset
from reelwise.llm.components import EDGES, connected_components, to_star_edges
from reelwise.llm.sampling import labelled_sample
from reelwise.llm.tiles import map_tiles
from reelwise.operators.frames import create_local_df
from tests.llm.samples import brute_force_components
from tests.support import collect_records, collect_sorted_tuples


def brute_force_component_roots(edges, num_nodes):
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    return [
        (node, root)
        for node, root in enumerate(brute_force_components(range(num_nodes), adjacency))
        if node != root
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_star_edges_point_to_smallest_node_in_component(edges):
    actual = to_star_edges(*np.array(edges, int).reshape(-1, 2).T)
    assert list(zip(*actual, strict=True)) == brute_force_component_roots(edges, 20)


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, as_if_large
):
    path = np.random.default_rng(0).permutation(120).tolist()
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(130, 190)),
        (125, 125),
        (121, 122),
        (122, 121),
    ]
    assert collect_sorted_tuples(
        connected_components(create_local_df(spark, edges, EDGES))
    ) == brute_force_component_roots(edges, 200)


def get_tile_sizes_and_pairs(members_df):
    def summarize_tiles(rows, offsets):
        tiles = [
            rows.slice(start, stop - start).to_pydict()
            for start, stop in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "nodes": [tile["node"] for tile in tiles],
                "parts": [tile["part"] for tile in tiles],
            }
        )

    tiles = collect_records(
        map_tiles(
            members_df,
            summarize_tiles,
            "nodes array<long>, parts array<long>",
            part_rows=10,
        )
    )
    pair_counts = Counter(
        (left, right)
        for tile in tiles
        for (left, left_part), (right, right_part) in combinations(
            sorted(zip(*tile.values(), strict=True)), 2
        )
        if left_part != right_part or len(set(tile["parts"])) == 1
    )
    return [len(tile["nodes"]) for tile in tiles], pair_counts


def test_skewed_bucket_is_split_and_each_pair_is_compared_once(spark, as_if_large):
    members = [(0, node) for node in range(90)] + [
        (node // 3, node) for node in range(90, 150)
    ]
    sizes, pair_counts = get_tile_sizes_and_pairs(
        create_local_df(spark, members, "bucket long, node long")
    )
    assert pair_counts == Counter(
        (left[1], right[1])
        for left, right in combinations(members, 2)
        if left[0] == right[0]
    )
    assert max(sizes) < 40


def test_clique_is_compared_with_non_members_without_being_replicated(spark):
    members = [(0, node, {0: None, 1: None, 2: 8}.get(node, 7)) for node in range(203)]
    members += [(1, node, 7) for node in range(3, 203)]
    sizes, pair_counts = get_tile_sizes_and_pairs(
        create_local_df(spark, members, "bucket long, node long, clique int")
    )
    assert pair_counts == Counter(
        (non_member, other)
        for non_member in range(3)
        for other in range(non_member + 1, 203)
    )
    assert sum(sizes) == 200 + 3 * 21


def test_offsets_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 2) AS side", "id % 5 + 1 AS size"
    )
    actual = collect_sorted_tuples(
        with_offset(df, "side", "id", F.col("size"), "start")
    )
    for side in (None, 0, 1):
        starts, sizes = np.array(
            sorted((start, size) for _, group, size, start in actual if group == side)
        ).T
        assert (starts == np.cumsum(sizes) - sizes).all()
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sorted_tuples(
            with_offset(df.repartition(7), "side", "id", F.col("size"), "start")
        )
        == actual
    )


def test_samples_are_bounded_balanced_and_deduplicated(spark):
    rows = [(f"common {n:03}" + "x" * 90, "a") for n in range(300)] + [
        (f"rare {n}", "b") for n in range(3)
    ] * 20
    rows += [(None, "a"), ("no label", None), ("y" * 10_000, "b")]
    labelled_df = create_local_df(spark, rows, "text string, label string")
    texts, labels = labelled_sample(labelled_df, 4_000)
    assert sum(map(len, texts)) <= 4_000
    assert Counter(labels) == {"a": 12, "b": 3}
    assert labelled_sample(labelled_df.repartition(5), 4_000) == (texts, labels)
