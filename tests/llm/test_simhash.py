import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelwise.llm.bit_planes import find_hamming_pairs
from reelwise.llm.queries import simhash_duplicates
from reelwise.llm.simhash import choose_num_bands, drop_near_duplicates, simhash_groups
from reelwise.sources.tables import read_table
from tests.llm.samples import (
    make_documents,
    physical_plan,
    make_random_text,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import run_sql, collect_sorted_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(ids, texts, radius):
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    component_ids = brute_force_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    return sorted(
        zip(ids, fingerprints.astype(np.int64).tolist(), component_ids, strict=True)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_hamming_distance(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 4, np.uint64)[rng.integers(0, 4, 400)]
    for _ in range(radius + 1):
        fingerprints ^= rng.integers(0, 2, 400, np.uint64) << rng.integers(
            0, 64, 400, np.uint64
        )
    offsets = np.array([0, 1, 3, 64, 65, 128, 330, 400])
    bucket_ids = np.searchsorted(offsets, np.arange(400), "right")
    expected = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
        & (bucket_ids[:, None] == bucket_ids)
    )
    assert len(expected) and np.array_equal(
        np.hstack(list(find_hamming_pairs(fingerprints, offsets, radius))).T, expected
    )


@pytest.mark.parametrize(
    ("radius", "bands"), [(0, None), (2, None), (2, 4), (3, 6), (5, None)]
)
def test_groups_match_brute_force_with_skewed_buckets(spark, radius, bands):
    rng = np.random.default_rng(0)
    base_text = make_random_text(rng, 500)
    texts = [f"{base_text} {make_random_text(rng, 1 + n % 9)}" for n in range(90)] + [
        make_random_text(rng, 30) for _ in range(30)
    ] * 2
    ids = rng.permutation(len(texts)).tolist()
    groups_df = simhash_groups(
        make_documents(spark, texts, ids), radius=radius, part_rows=6, bands=bands
    )
    assert collect_sorted_tuples(groups_df) == reference_groups(ids, texts, radius)


def test_expected_bucket_size_stays_bounded_as_corpus_grows():
    assert choose_num_bands(0, 2) == choose_num_bands(10**9, 2) == 3
    for num_fingerprints in (10**power for power in range(16)):
        num_bands = choose_num_bands(num_fingerprints, 2)
        assert num_fingerprints / 2 ** (64 * (num_bands - 2) / num_bands) < 2_100


def test_simhash_groups_handles_edge_case_texts(spark, as_if_large):
    long_text = "one two three four " * 40_000
    texts = [None, "", " \t\n", "Word", "word ", "two words", "É a b", "é a b"]
    texts += ["a\u00a0b\x1cc d", "a\x0bb\x0cc\rd", long_text]
    actual = collect_sorted_tuples(
        simhash_groups(
            with_conflicting_columns(
                make_documents(spark, texts), "fingerprint", "component_id"
            )
        )
    )
    assert actual == reference_groups(range(len(texts)), texts, 2)
    assert [component_id for *_, component_id in actual] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    texts = ["a b c", "A  B C", "a b c", "other", "other", "a b c", "alone"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [5, 3, 3, 9, 9, None, None]), "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id")) == [
        (None,),
        (None,),
        (3,),
        (9,),
    ]
    assert collect_sorted_tuples(
        simhash_groups(docs).filter("doc_id IS NULL").select("component_id")
    ) == [(None,), (3,)]


def test_deduplication_handles_hot_keys_and_null_keys(spark, as_if_large):
    texts = (
        [f"version {n:02d}" for n in range(40, 0, -1)]
        + ["nameless"] * 30
        + ["copy"] * 20
    )
    docs = with_conflicting_columns(
        make_documents(spark, texts, [7] * 40 + [None] * 30 + list(range(10, 30))),
        "kept",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "nameless")
    ] * 30 + [(7, "version 01"), (10, "copy")]


def test_texts_are_not_shuffled_when_few_documents_are_dropped(spark, small_warehouse):
    plan = physical_plan(
        drop_near_duplicates(read_table(spark, small_warehouse, "documents"))
    )
    assert "LeftAnti" in plan and "partitioning" not in plan.lower()


def test_empty_table_has_no_groups(spark):
    assert collect_sorted_tuples(simhash_groups(make_documents(spark, []))) == []


def test_query_matches_brute_force(spark, warehouse):
    ids, texts = zip(
        *(
            row.values()
            for row in run_sql("SELECT doc_id, text FROM documents", warehouse)
        ),
        strict=True,
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(ids, texts, 2)
    ]
    assert collect_sorted_tuples(simhash_duplicates(spark, warehouse)) == expected
