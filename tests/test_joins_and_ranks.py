"""Tests that salted joins and range-partitioned ranking match plain joins and a global sort."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelwise.operators.frames import create_local_df
from reelwise.operators.joins import (
    left_join_all,
    multi_lookup_join,
    lookup_join,
    skew_join,
)
from reelwise.operators.ranking import with_row_index, with_running_total
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_keyed_df(spark, value_col, key_counts):
    rows = [(key, i % 5) for key, count in key_counts.items() for i in range(count)]
    return create_local_df(spark, rows, f"key string, {value_col} int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_handles_hot_keys_on_either_side(spark, how):
    left = make_keyed_df(
        spark,
        "a",
        {"left": 40, "right": 2, "both": 9, "alone": 20, "cold": 1, None: 15},
    )
    right = make_keyed_df(
        spark,
        "b",
        {"left": 2, "right": 40, "both": 12, "other": 20, "cold": 1, None: 30},
    )
    assert collect_sorted_tuples(
        skew_join(left, right, "key", how)
    ) == collect_sorted_tuples(left.join(right, "key", how))


def test_multi_lookup_join_supports_map_columns_and_special_column_names(spark):
    df = make_keyed_df(spark, "a", {"hot": 40, "cold": 1, None: 9}).selectExpr(
        "*", "map(1, a) AS m", "a AS `b.c d`"
    )
    lookups = {
        "key": make_keyed_df(spark, "b", {"hot": 1}),
        "a": create_local_df(spark, [(0, "x"), (1, "y")], "a int, c string"),
    }
    expected_df = df.join(lookups["key"], "key", "left").join(lookups["a"], "a", "left")
    assert collect_sorted_tuples(
        multi_lookup_join(df, lookups)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_hot_keys(spark, how):
    df = make_keyed_df(spark, "a", {"hot": 40, "unknown": 30, "cold": 1, None: 15})
    lookup_df = make_keyed_df(spark, "b", {"hot": 1, "cold": 1, "unused": 1, None: 1})
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.reelwise.join.rowsPerKey": 500})
    skewed_df = spark.range(30_000, numPartitions=60).select(
        F.expr("IF(id % 3 = 0, 0L, id) AS id")
    )
    joined_df = lookup_join(
        skewed_df, spark.range(30_000).withColumn("known", F.lit(True)), "id"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).agg(F.count("known"))
        )
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 7_000


def test_left_join_all_keeps_left_column_on_name_collision(spark):
    films_df = create_local_df(
        spark, [("k", "mine"), ("none", "too")], "key string, id string"
    )
    scores_df = create_local_df(
        spark, [("k", "theirs", 1), ("k", None, 2)], "key string, id string, score int"
    )
    enriched_df = left_join_all(films_df, (scores_df, "key"))
    assert collect_sorted_tuples(enriched_df) == [
        ("k", "mine", 1),
        ("k", "mine", 2),
        ("none", "too", None),
    ]


def test_row_index_orders_strings_by_code_point(spark):
    texts = [f"Q{i}" for i in range(300)] + ["", " ", "q1", "é", "￮", "😀"]
    random.Random(0).shuffle(texts)
    indexed_df = with_row_index(
        create_local_df(spark, [(text,) for text in texts], "text string"),
        ["text"],
        "place",
    )
    assert collect_sorted_tuples(indexed_df) == [
        (text, index) for index, text in enumerate(sorted(texts))
    ]


def test_running_total_accumulates_across_range_partitions(spark):
    counts = [i * 7 % 11 for i in range(200)]
    df = create_local_df(spark, reversed(list(enumerate(counts))), "value int, n long")
    assert [
        total
        for *_, total in collect_sorted_tuples(
            with_running_total(df, ["value"], "n", "total")
        )
    ] == [*accumulate(counts)]


def test_row_index_handles_empty_input(spark):
    assert collect_sorted_tuples(with_row_index(spark.range(0), ["id"], "place")) == []
