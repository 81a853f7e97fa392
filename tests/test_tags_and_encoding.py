"""Tests for exploding, counting, pruning and encoding tag arrays."""

import pytest

from reelwise.operators import tags
from reelwise.operators.frames import create_local_df
from tests.support import collect_sorted_tuples


def make_genre_df(spark, *genre_lists):
    return create_local_df(
        spark, enumerate(genre_lists), "key int, genre array<string>"
    )


def test_explode_preserves_position_and_flags_first_occurrence(spark):
    exploded_df = tags.explode_tags_with_first_flag(
        make_genre_df(spark, ["b", "a", "b", "b"], None, []), ["key"], ["genre"]
    )
    assert collect_sorted_tuples(exploded_df.drop("key", "field")) == [
        (0, "b", True),
        (1, "a", True),
        (2, "b", False),
        (3, "b", False),
    ]


def test_explode_and_collect_round_trip(spark, as_if_large):
    films_df = make_genre_df(spark, ["b", "a", "b"], [str(i % 7) for i in range(1500)])
    exploded_df = tags.explode_tags(films_df, ["key"], ["genre"]).repartition(5)
    assert collect_sorted_tuples(
        tags.collect_tags(exploded_df, ["key"], ["genre"])
    ) == collect_sorted_tuples(films_df)


def test_tag_frequencies_count_occurrences_and_rows(spark):
    frequencies_df = tags.compute_tag_frequencies(
        make_genre_df(spark, ["a", "a", "b"], ["a"], None), ["genre"]
    )
    assert collect_sorted_tuples(frequencies_df) == [
        ("genre", "a", 3, 2, 75.0),
        ("genre", "b", 1, 1, 25.0),
    ]


def test_prune_by_share_threshold_is_inclusive(spark):
    films_df = make_genre_df(
        spark,
        ["on"] * 33,
        ["below"] * 32,
        ["below", "rest", "on"],
        ["rest"] * 932,
        None,
    )
    pruned_by_key = dict(
        collect_sorted_tuples(tags.prune_tags_by_share(films_df, "genre", 3.4))
    )
    assert pruned_by_key == {0: ["on"] * 33, 2: ["rest", "on"], 3: ["rest"] * 932}


def test_prune_by_share_returns_empty_when_no_tag_meets_threshold(spark):
    assert (
        collect_sorted_tuples(
            tags.prune_tags_by_share(make_genre_df(spark, ["a"], ["b"]), "genre", 60)
        )
        == []
    )


def test_rejects_zero_min_share(spark):
    with pytest.raises(ValueError, match="use a count"):
        tags.get_tags_by_min_share(make_genre_df(spark, ["a"]), "genre", 0)


def test_prune_by_count_threshold_is_inclusive(spark, as_if_large):
    films_df = make_genre_df(
        spark, *[["below", "on"]] * 28, ["on", "x", "on"], ["below"], None
    )
    pruned_df = tags.prune_tags_by_count(films_df, ["key"], "genre", 30)
    assert collect_sorted_tuples(pruned_df) == [
        *((key, ["on"]) for key in range(28)),
        (28, ["on", "on"]),
    ]
    assert collect_sorted_tuples(
        tags.prune_tags_by_count(pruned_df, ["key"], "genre", 30)
    ) == collect_sorted_tuples(pruned_df)


def test_label_tags_preserves_unmatched_tags(spark):
    labels_df = create_local_df(
        spark, [("a", "Same"), ("b", "Same"), ("c", "")], "tag string, label string"
    )
    labeled_df = tags.label_tags(
        make_genre_df(spark, ["b", "x", "a", "c"], None), "key", ["genre"], labels_df
    )
    assert collect_sorted_tuples(labeled_df) == [
        (0, ["Same", "x", "Same", ""]),
        (1, None),
    ]
