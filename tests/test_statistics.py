"""Tests that compare the statistical operators with worked examples and brute-force references."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from reelwise.operators import effects, regression
from reelwise.operators.frames import create_local_df
from tests.support import collect_by_key, collect_records, collect_sorted_tuples

NAN = math.nan


def compute_genre_effects(spark, rows):
    films_df = create_local_df(spark, rows, "score double, genre array<string>")
    return collect_by_key(effects.tag_effects(films_df, ["genre"], "score"), "tag")


def test_mann_whitney_matches_worked_example(spark):
    rows = [
        (4.5, ["a"]),
        (4.0, ["a", "b", "a"]),
        (4.0, ["b"]),
        (3.0, ["a"]),
        (2.5, ["b"]),
        (3.0, ["c"]),
    ]
    report = compute_genre_effects(spark, [*rows, (None, ["a"]), (NAN, ["b"])])
    expected = {
        "a": (3, 3, 3.833333, 3.166667, 0.666667, 7.0, 0.898933, 0.184344, 0.368688),
        "b": (3, 3, 3.5, 3.5, 0.0, 4.0, 0.0, 0.5, 1.0),
        "c": (1, 5, 3.0, 3.6, -0.6, 1.5, 0.301511, 0.381512, 0.763025),
    }
    for tag, stats in expected.items():
        assert [
            report[tag][column] for column in effects.TEST_COLUMNS
        ] == pytest.approx(stats, abs=1e-6)


def test_mann_whitney_matches_brute_force_pair_count(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.randrange(40) / 4, rng.choices("abcdef", k=rng.randrange(4)) or None)
        for _ in range(300)
    ]
    tie_correction = sum(
        count**3 - count for count in Counter(score for score, _ in rows).values()
    )
    report = compute_genre_effects(spark, rows)
    assert sorted(report) == list("abcdef")
    for tag, row in report.items():
        with_tag, without_tag = (
            [s for s, genre in rows if (tag in (genre or ())) == has_tag]
            for has_tag in (True, False)
        )
        u = sum((a > b) + (a == b) / 2 for a in with_tag for b in without_tag)
        n_pairs = len(with_tag) * len(without_tag)
        z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
            n_pairs / 12 * (301 - tie_correction / (300 * 299))
        )
        assert (row["u"], row["z"], row["mean_without"]) == pytest.approx(
            (u, z, fmean(without_tag))
        )


def test_mann_whitney_is_undefined_for_empty_group_or_constant_scores(spark):
    report = compute_genre_effects(
        spark, [(0.1, ["all", "one"]), (0.1, ["all"]), (0.1, ["all"])]
    )
    assert [
        report["all"][column] for column in ("n_without", "mean_without", "u", "z")
    ] == [0, None, 0, None]
    assert [
        report["one"][column] for column in ("u", "z", "pvalue", "pvalue_two_sided")
    ] == [1, None, None, None]


def test_two_sided_pvalue_is_one_for_tag_with_no_effect(spark):
    stats = compute_genre_effects(spark, [(1.0, None), (2.0, ["a"]), (3.0, None)])["a"]
    assert stats["z"] < 0 and stats["pvalue"] < 0.5 and stats["pvalue_two_sided"] == 1


def test_mann_whitney_pvalue_is_unchanged_when_groups_are_swapped(spark):
    rows = [
        (True, 3.0, None),
        (True, 5.0, None),
        (False, 1.0, None),
        (False, 3.0, None),
        (False, 2.0, None),
    ]
    scores_df = create_local_df(
        spark, [*rows, (None, 9.0, 1.0)], "flag boolean, a double, b double"
    )
    original = collect_by_key(
        effects.mann_whitney_test(scores_df, "flag", ["a", "b"]), "measure"
    )
    swapped = collect_by_key(
        effects.mann_whitney_test(
            scores_df.withColumn("flag", ~scores_df.flag), "flag", ["a"]
        ),
        "measure",
    )
    assert (original["a"]["u"], swapped["a"]["u"]) == (5.5, 0.5)
    assert original["a"]["pvalue"] == swapped["a"]["pvalue"]
    assert (
        original["b"]["n_with"],
        original["b"]["n_without"],
        original["b"]["z"],
    ) == (0, 0, None)


def test_false_discovery_rate_matches_benjamini_hochberg(spark, as_if_large):
    pvalues = [0.01, 0.04, 0.03, 0.005, 0.04, 0.9, None]
    pvalues_df = create_local_df(
        spark, enumerate(pvalues), "tag int, pvalue_two_sided double"
    )
    qvalues = [
        qvalue
        for *_, qvalue in collect_sorted_tuples(
            effects.with_false_discovery_rate(pvalues_df)
        )
    ]
    assert qvalues == pytest.approx([0.03, 0.048, 0.048, 0.03, 0.048, 0.9, None])


def test_sort_report_puts_null_differences_last(spark):
    report_df = create_local_df(
        spark, [("a", None), ("b", -1.0), ("c", 2.0)], "tag string, difference double"
    )
    assert [row["tag"] for row in collect_records(effects.sort_report(report_df))] == [
        "c",
        "b",
        "a",
    ]


def test_linear_regression_handles_regular_and_degenerate_groups(spark):
    groups = {
        "plain": [(1, 2), (2, 3), (3, 5), (4, 4), (None, 1), (5, NAN)],
        "exact": [(1, 3), (2, 1), (3, -1)],
        "flat": [(1, 0.1), (2, 0.1), (3, 0.1)],
        "upright": [(0.1, 1), (0.1, 2), (0.1, 3)],
        "two": [(0, 1), (1, 3)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    fits_df = regression.fit_linear_regression(
        create_local_df(spark, rows, "name string, a double, b double"),
        "a",
        "b",
        ["name"],
    )
    assert {name: stats for name, *stats in collect_sorted_tuples(fits_df)} == {
        "plain": pytest.approx([4, 0.8, 1.5, 0.8, 0.424264, 0.2]),
        "exact": pytest.approx([3, -2, 5, -1, 0, 0], abs=1e-7),
        "flat": pytest.approx([3, 0, 0.1, None, 0, None]),
        "upright": [3, None, None, None, None, None],
        "two": pytest.approx([2, 2, 1, 1, None, None]),
    }


def test_correlation_matrix_uses_pairwise_complete_observations(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, 1.0, 0.1, None),
        (4.0, 7.0, 0.1, NAN),
        (NAN, 9.0, 0.3, 1.0),
    ]
    scores_df = create_local_df(spark, rows, "a double, b double, c double, d double")
    matrix = {
        (x, y): (n, r)
        for x, y, n, r in collect_sorted_tuples(
            regression.correlation_matrix(scores_df, scores_df.columns)
        )
    }
    assert len(matrix) == 16
    assert (
        matrix["a", "b"]
        == matrix["b", "a"]
        == pytest.approx((3, np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1]))
    )
    assert (matrix["a", "c"], matrix["a", "d"], matrix["d", "d"]) == (
        (3, None),
        (0, None),
        (1, None),
    )


def test_wide_correlation_matrix_is_shift_and_scale_invariant(spark, as_if_large):
    original = np.random.default_rng(0).normal(size=(400, 8)).cumsum(axis=1)
    transformed = np.column_stack(
        [(original + 1e6) * 10.0 ** np.arange(-12, 12, 3), np.full(400, 0.1)]
    )
    wide_df = create_local_df(
        spark, transformed.tolist(), ", ".join(f"c{i} double" for i in range(9))
    )
    actual = np.array(
        [
            r
            for *_, r in collect_sorted_tuples(
                regression.correlation_matrix(wide_df, wide_df.columns)
            )
        ],
        float,
    ).reshape(9, 9)
    assert actual[:8, :8] == pytest.approx(np.corrcoef(original.T), abs=1e-8)
    assert np.isnan(actual[8]).all() and np.isnan(actual[:, 8]).all()
