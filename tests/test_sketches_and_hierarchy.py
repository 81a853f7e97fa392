"""Tests that compare sketch estimates with exact results, and the transitive closure with breadth-first search."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from reelwise.operators import hierarchy, sketches
from reelwise.operators.frames import create_local_df
from reelwise.operators.tags import count_tags
from reelwise.queries import statistics, tags
from reelwise.queries.shared_sql import MOVIE_RATINGS
from tests.support import (
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


def test_approx_distinct_people_per_genre_is_within_tolerance(spark, warehouse):
    exact_counts = run_sql(
        """SELECT tag, count(*) AS n_movies, len(list_distinct(flatten(list(cast_member)))) AS actors,
                  len(list_distinct(flatten(list(director)))) AS directors
           FROM (SELECT *, unnest(list_distinct(genre)) AS tag FROM movies) GROUP BY tag""",
        warehouse,
    )
    estimates = collect_by_key(tags.approx_distinct_cast(spark, warehouse), "tag")
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row["tag"]]["n_movies"] == row["n_movies"]
        for column in ("actors", "directors"):
            assert estimates[row["tag"]][column] == pytest.approx(
                row[column], rel=0.05, abs=2 if row[column] else 0
            )


def test_approx_distinct_handles_duplicates_empty_strings_and_null_arrays(spark):
    films_df = create_local_df(
        spark,
        [(["a", "a"], ["", ""]), (["b"], None)],
        "genre array<string>, cast array<string>",
    )
    assert collect_sorted_tuples(
        sketches.approx_distinct_per_tag(films_df, "genre", {"n": "cast"})
    ) == [("a", 1, 1), ("b", 1, 0)]


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    films_df = spark.range(400_000, numPartitions=7).selectExpr(
        "array(string(id), concat('common', int(pow(id % 4000, 0.7))), IF(id % 3 = 0, 'hot', string(-id))) AS cast"
    )
    total = 1_200_000
    exact_counts = dict(
        collect_sorted_tuples(count_tags(films_df, "cast").filter("n_entries > 10"))
    )
    estimates = collect_by_key(
        sketches.approx_frequent_tags(films_df, ["cast"], share=0.001), "tag"
    )
    heavy_hitters = {
        tag for tag, count in exact_counts.items() if count >= 0.001 * total
    }
    assert len(heavy_hitters) > 10 and heavy_hitters <= estimates.keys()
    for tag, row in estimates.items():
        assert exact_counts[tag] >= 0.0005 * total
        assert abs(row["estimate"] - exact_counts[tag]) <= 0.00025 * total
        assert row["total"] == total


def test_frequent_catalog_tags_match_exact_frequencies(spark, warehouse):
    frequent_tags = collect_sorted_tuples(tags.approx_frequent_tags(spark, warehouse))
    estimates = {(field, tag): estimate for field, tag, estimate, _ in frequent_tags}
    for row in collect_records(
        tags.tag_frequencies(spark, warehouse).filter("field != 'genre'")
    ):
        estimate = estimates.pop((row["field"], row["tag"]), None)
        assert (
            estimate == row["n_entries"]
            if row["percent"] >= 0.1
            else row["percent"] >= 0.05 or estimate is None
        )
    assert not estimates


def test_approx_quantiles_are_within_rank_error(spark, warehouse):
    values = defaultdict(list)
    for row in run_sql(
        f"SELECT *, unnest(list_distinct(genre)) AS tag FROM {MOVIE_RATINGS}", warehouse
    ):
        for measure in ("audience_average", "audience_ratings"):
            if row[measure] is not None:
                values[row["tag"], measure].append(row[measure])
    quantiles = collect_sorted_tuples(
        statistics.approx_rating_quantiles(spark, warehouse)
    )
    assert len(quantiles) == 5 * len(values)
    for tag, measure, percent, n, estimate in quantiles:
        sorted_values = sorted(values[tag, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * percent / 100 <= max_rank + 0.001 * n + 1


def test_approx_quantiles_are_accurate_when_input_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_GROUPS", 3)
    films_df = spark.range(600_000, numPartitions=7).selectExpr(
        "array('a', 'a') AS genre", "id", "double('nan') AS odd"
    )
    quantiles = collect_sorted_tuples(
        sketches.approx_quantiles_per_tag(
            films_df, "genre", ["id", "odd"], [10, 50, 90]
        )
    )
    assert [row[:4] for row in quantiles] == [
        ("a", "id", percent, 600_000) for percent in (10, 50, 90)
    ]
    assert [row[4] for row in quantiles] == pytest.approx(
        [60_000, 300_000, 540_000], abs=600
    )
    assert (
        collect_sorted_tuples(
            sketches.approx_quantiles_per_tag(films_df.limit(0), "genre", ["id"], [50])
        )
        == []
    )


def shortest_paths(edges):
    paths = []
    for start in {child for child, _ in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            paths += [(start, ancestor, depth) for ancestor in frontier]
    return sorted(paths)


def test_transitive_closure_handles_chains_cycles_and_shortcuts(spark, as_if_large):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(37)] + [(3, 7), (20, 15), (5, 5), (0, 1)]
    edges += [(rng.randrange(50, 70), rng.randrange(50, 75)) for _ in range(30)]
    closure_df = hierarchy.transitive_closure(
        create_local_df(spark, edges, "id int, ancestor int")
    )
    assert collect_sorted_tuples(closure_df) == shortest_paths(edges)


def test_roll_up_counts_each_row_once_per_ancestor(spark):
    edges = [
        ("noir", "crime"),
        ("heist", "crime"),
        ("crime", "fiction"),
        ("fiction", "crime"),
    ]
    closure_df = hierarchy.transitive_closure(
        create_local_df(spark, edges, "id string, ancestor string")
    )
    rows = [
        (["noir", "heist", "noir"], 4.0),
        (["heist", "noir"], 4.0),
        (["crime", "noir"], 1.0),
        (None, 5.0),
    ]
    films_df = create_local_df(spark, rows, "genre array<string>, score double")
    rollup_df = hierarchy.roll_up(films_df, "genre", "score", closure_df)
    assert collect_sorted_tuples(rollup_df) == [
        ("crime", 3, 1, 3),
        ("fiction", 3, 0, 3),
        ("heist", 2, 2, 4),
        ("noir", 3, 3, 3),
    ]
