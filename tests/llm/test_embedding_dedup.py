from itertools import product

import numpy as np
import pytest

from reelwise.llm.cap_filters import CapFilters, ProductCode, cap_height
from reelwise.llm.cliques import CliqueCenters
from reelwise.llm.embedding_dedup import embedding_groups
from reelwise.llm.vectors import normalize_rows
from tests.llm.samples import (
    make_embeddings,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is `cosine`."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("width", "blocks"), [(64, 2), (20, 3), (2, 2)])
def test_list_decoding_returns_exactly_the_codewords_above_cap_height(width, blocks):
    rng = np.random.default_rng(0)
    code = ProductCode.random(width, blocks, 9, rng)
    unit_vectors = normalize_rows(rng.standard_normal((40, width)))
    codewords = np.array([np.concatenate(words) for words in product(*code.words)])
    assert np.linalg.norm(codewords, axis=1) == pytest.approx(1)
    expected = np.argwhere(unit_vectors @ code.rotation @ codewords.T > 0.2)
    assert len(expected) > 40 and np.array_equal(
        np.column_stack(code.decode(unit_vectors, 0.2)), expected
    )


def test_cap_covers_requested_fraction_of_sphere():
    unit_vectors = normalize_rows(
        np.random.default_rng(1).standard_normal((200_000, 16))
    )
    assert (unit_vectors[:, 0] > cap_height(16, 0.01)).mean() == pytest.approx(
        0.01, rel=0.1
    )


@pytest.mark.parametrize("vectors", [1_000, 10**6, 10**9])
def test_pairs_at_similarity_threshold_share_a_bucket_at_every_scale(vectors):
    rng = np.random.default_rng(2)
    filters = CapFilters.design(vectors, 64, 0.9, 0.999, seed=0)
    base = normalize_rows(rng.standard_normal((1_000, 64)))
    assignments = [
        set(zip(*filters.passing(unit_vectors), strict=True))
        for unit_vectors in (base, rotate_to_cosine(rng, base, 0.9))
    ]
    assert len({row for row, _ in assignments[0] & assignments[1]}) >= 990
    assert (
        len(assignments[0])
        / 1_000
        * vectors
        / (filters.codes * filters.choices**filters.blocks)
        < 20
    )


@pytest.mark.parametrize("tightness", [0.96, 0.977])
def test_groups_match_brute_force_with_near_duplicate_cluster(
    spark, as_if_large, tightness
):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((100, 32)))
    neighbours = rotate_to_cosine(rng, base[:20], 0.93)
    cluster = rotate_to_cosine(rng, np.repeat(base[50:51], 70, axis=0), tightness)
    cluster[:6] = rotate_to_cosine(rng, np.repeat(base[50:51], 6, axis=0), 0.92)
    below_threshold = rotate_to_cosine(rng, base[20:40], 0.8999)
    vectors = np.vstack(
        [
            base,
            neighbours,
            rotate_to_cosine(rng, neighbours, 0.93),
            below_threshold,
            cluster,
            cluster[:5],
            7 * base[60:63],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected = sorted(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            brute_force_components(ids, adjacency),
            strict=True,
        )
    )
    assert (
        collect_sorted_tuples(
            embedding_groups(make_embeddings(spark, vectors, ids), part_rows=16)
        )
        == expected
    )


def test_large_near_duplicate_cluster_forms_one_clique(spark):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((9_000, 32)))
    vectors[:3_000] = rotate_to_cosine(rng, np.repeat(vectors[:1], 3_000, axis=0), 0.99)
    nodes_df = make_embeddings(spark, vectors).selectExpr(
        "xxhash64(vec_id) AS digest", "embedding AS vector"
    )
    centers = CliqueCenters.find(nodes_df, 32, 0.9)
    assert (
        centers.clique_of(vectors, np.full(9_000, 32)).to_pylist()
        == [0] * 3_000 + [None] * 6_000
    )


def test_handles_degenerate_vectors_and_null_or_duplicate_ids(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    vectors = [
        *invalid_vectors,
        [1.0, 1.0, 0.0],
        [1.0, 1.0],
        [1.0, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [-1.0, 5.0],
    ]
    ids = [*range(10), 11, 11, 10, None, None]
    df = with_conflicting_columns(
        make_embeddings(spark, vectors, ids), "vector", "digest", "n_links"
    )
    duplicate_rows = [(10, 3, 10), (11, 3, 10), (11, 3, 10)]
    assert collect_sorted_tuples(embedding_groups(df)) == [
        (None, 0, None),
        (None, 3, 10),
        *((n, 0, n) for n in range(10)),
        *duplicate_rows,
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_tuples(embedding_groups(make_embeddings(spark, []))) == []
