from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwise.llm.queries import document_shards
from reelwise.llm.sharding import assign_shards, jump_hash, get_moved_rows
from tests.llm.samples import make_documents, with_conflicting_columns
from tests.support import collect_records, run_sql, collect_sorted_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_published_algorithm(keys, num_shards):
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
        reference_jump_hash(key, num_shards) for key in keys
    ]


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    moved_rows = collect_records(get_moved_rows(spark.range(30_000), 24, 30, "id"))
    assert len(moved_rows) == pytest.approx(30_000 * 6 / 30, rel=0.05)
    assert {row["new_shard"] for row in moved_rows} == set(range(24, 30))


def test_hot_key_maps_to_one_shard_with_contiguous_slots(spark, as_if_large):
    pages = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS host"
    )
    sharded_df = assign_shards(pages, 5, key="host", order="id")
    assert_contiguous_slots(collect_records(sharded_df))
    assert sharded_df.filter("host = 'hot'").select("shard").distinct().count() == 1
    assert collect_sorted_tuples(
        assign_shards(pages.repartition(3), 5, key="host", order="id")
    ) == collect_sorted_tuples(sharded_df)


def test_assign_shards_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [None, "", "x" * 2_000_000, "a", "a"], [None, None, 1, 2, 2]
        ),
        "shard",
        "SLOT",
    )
    rows = collect_records(assign_shards(docs, 3))
    assert_contiguous_slots(rows)
    assert len(rows) == 5 and len({(row["doc_id"], row["shard"]) for row in rows}) == 3
    assert list(rows[0]) == [*docs.drop("shard", "slot").columns, "shard", "slot"]
    assert collect_records(assign_shards(docs.limit(0), 3)) == []


def test_query_returns_shard_and_size_for_every_document(spark, warehouse):
    rows = collect_records(document_shards(spark, warehouse))
    expected_sizes = run_sql(
        "SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents", warehouse
    )
    assert {row["doc_id"]: row["size"] for row in rows} == dict(
        row.values() for row in expected_sizes
    )
    assert_contiguous_slots(rows)
    assert {row["shard"] for row in rows} == set(range(24))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {24}
