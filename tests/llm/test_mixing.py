import re
from collections import Counter
from fractions import Fraction
from operator import itemgetter

import pytest

from reelwise.llm import mixing
from reelwise.llm.mixing import fixed_weights, mixed_stream, pfair_mix, tempered_weights
from reelwise.llm.queries import source_schedule
from reelwise.operators.frames import create_local_df
from reelwise.sources.scratch import materialize
from tests.llm.samples import physical_plan, with_conflicting_columns
from tests.support import collect_records, collect_sorted_tuples


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_local_df(spark, enumerate(sources), "doc_id long, source string")


def collect_mixture_rows(scheduled_df):
    return sorted(
        collect_records(scheduled_df.select("mix.*").filter("in_mixture")),
        key=itemgetter("slot"),
    )


def reference_schedule(weights, sizes):
    """Build an earliest-deadline-first schedule slot by slot, stopping when the selected source has no blocks left."""
    period = sum(weights.values())
    slot_counts = Counter()
    schedule = []
    while True:
        released = [
            name
            for name, weight in weights.items()
            if slot_counts[name] * period // weight <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda name: (
                -(-(slot_counts[name] + 1) * period // weights[name]),
                name,
            ),
        )
        if slot_counts[next_source] == sizes[next_source]:
            return schedule
        slot_counts[next_source] += 1
        schedule.append(next_source)


def assert_proportional_allocation(rows):
    assert [row["slot"] for row in rows] == list(range(len(rows)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    shares = {
        row["lane"]: Fraction(row["share"]).limit_denominator(10_000) for row in rows
    }
    slot_counts = Counter()
    for num_slots, row in enumerate(rows, 1):
        slot_counts[row["lane"]] += 1
        assert all(
            abs(slot_counts[source] - share * num_slots) < 1
            for source, share in shares.items()
        )


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 2}, dict.fromkeys("bcdef", 1) | {"a": 17}, {"a": 1}],
)
def test_slots_match_reference_schedule(spark, as_if_large, weights):
    sizes = {name: 200 if name == "a" else 45 for name in weights}
    scheduled_df = pfair_mix(make_corpus(spark, sizes), fixed_weights(spark, weights))
    rows = collect_mixture_rows(scheduled_df)
    assert [row["lane"] for row in rows] == reference_schedule(weights, sizes)
    assert_proportional_allocation(rows)
    assert scheduled_df.select("mix.slot").distinct().count() == sum(sizes.values())


def test_tempered_weights_downsample_dominant_source_and_retain_small_sources(spark):
    docs_df = make_corpus(
        spark, {"hot": 6_400, "warm": 400, "cool": 400, None: 3, "tiny": 2, "tinier": 1}
    )
    weights_df = tempered_weights(docs_df)
    targets = {"hot": 4_644, "warm": 400, "cool": 400, None: 3, "tiny": 2, "tinier": 1}
    assert dict(collect_sorted_tuples(weights_df)) == targets
    rows = collect_mixture_rows(pfair_mix(docs_df, weights_df))
    assert_proportional_allocation(rows)
    assert Counter(row["lane"] for row in rows[: sum(targets.values())]) == targets
    assert Counter(row["lane"] for row in rows) == pytest.approx(targets, rel=0.01)


def test_each_of_600_sources_reaches_its_target_count(spark):
    sizes = {f"s{n:03}": 19 if n % 2 else 1 for n in range(600)}
    docs_df = make_corpus(spark, sizes)
    rows = collect_mixture_rows(pfair_mix(docs_df, tempered_weights(docs_df)))
    targets = {name: min(size, 16) for name, size in sizes.items()}
    assert Counter(row["lane"] for row in rows[: sum(targets.values())]) == targets
    assert len(rows) < sum(sizes.values())
    assert [row["slot"] for row in rows] == list(range(len(rows)))
    for row in rows:
        share = Fraction(targets[row["lane"]], 5_100)
        assert share * row["slot"] - 1 < row["block"] < share * (row["slot"] + 1)


def test_rare_sources_are_fully_retained_in_million_row_corpus(spark):
    source_expr = "CASE WHEN id < 200 THEN 'rare' WHEN id >= 203 THEN string(id % 20) END AS source"
    docs_df = spark.range(1_000_203).selectExpr("id AS doc_id", source_expr)
    scheduled_df = materialize(
        pfair_mix(docs_df, tempered_weights(docs_df)).select("source", "mix.*")
    )
    sampled_counts = dict(
        collect_sorted_tuples(
            scheduled_df.filter("in_mixture").groupBy("source").count()
        )
    )
    assert (sampled_counts.get("rare"), sampled_counts.get(None)) == (200, 3)
    on_time_df = scheduled_df.filter("release <= slot AND slot < deadline")
    assert collect_sorted_tuples(
        on_time_df.selectExpr("count(DISTINCT slot)", "max(horizon)")
    ) == [(1_000_203, sum(sampled_counts.values()))]


@pytest.mark.parametrize(
    "amounts",
    [[401, 97, 97, 60, 33, 13, 7, 7, 7, 2, 1, 1], [1, 1, 2, 3, 5, 5, 44, 190, 4_500]],
)
def test_segmented_schedule_matches_reference(spark, monkeypatch, amounts):
    monkeypatch.setattr(mixing, "_STRETCH_SLOTS", 1)
    weights = {f"s{n:02}": weight for n, weight in enumerate(amounts)}
    sizes = {name: weight * 3 // 2 + 1 for name, weight in weights.items()}
    rows = collect_mixture_rows(
        pfair_mix(make_corpus(spark, sizes), fixed_weights(spark, weights))
    )
    assert [row["lane"] for row in rows] == reference_schedule(weights, sizes)
    assert_proportional_allocation(rows)


def test_schedule_is_exact_when_period_far_exceeds_corpus_size(spark):
    weights = {"a": 3 * 10**17 + 1, "b": 2 * 10**17, "c": 10**16 + 7}
    sizes = {"a": 500, "b": 300, "c": 20}
    rows = collect_mixture_rows(
        pfair_mix(make_corpus(spark, sizes), fixed_weights(spark, weights))
    )
    assert [row["lane"] for row in rows] == reference_schedule(weights, sizes)


def test_groups_rows_into_blocks_by_size_column(spark):
    docs_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id < 100, 'long', 'short') AS source",
        "if(id < 100, 20, 5) AS n",
    )
    mixed_df = mixed_stream(
        docs_df,
        fixed_weights(spark, {"long": 0.25, "short": 0.75}),
        size="n",
        block_size=20,
    )
    assert collect_sorted_tuples(mixed_df.groupBy("source").sum("n")) == [
        ("long", 500),
        ("short", 1_500),
    ]
    assert [row["source"] for row in collect_records(mixed_df)[:13]].count("long") == 1


def test_mixed_stream_is_ordered_by_slot_across_balanced_partitions(spark):
    docs_df = spark.range(900, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id < 600, 'a', 'b') AS source"
    )
    weights = {"a": 3, "b": 2}
    rows = collect_records(
        mixed_stream(docs_df, fixed_weights(spark, weights)).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    assert [row["source"] for row in rows] == reference_schedule(
        weights, {"a": 600, "b": 300}
    )
    assert set(Counter(row["task"] for row in rows).values()) == {107, 108}


def test_mixed_stream_shuffles_text_twice_and_assigns_duplicates_distinct_slots(
    spark, as_if_large
):
    docs_df = spark.range(300).selectExpr(
        "nullif(id % 40, 0) AS doc_id", "if(id % 5 > 0, 'a', NULL) AS source"
    )
    docs_df = materialize(
        docs_df.selectExpr(
            "*", "concat('text ', doc_id) AS text", "map('a', doc_id) AS `a.b`"
        )
    )
    weights_df = fixed_weights(spark, {"a": 7, None: 4})
    mixed_df = mixed_stream(docs_df, weights_df, seed=3)
    scheduled_df = (
        pfair_mix(docs_df, weights_df, seed=3)
        .filter("mix.in_mixture")
        .orderBy("mix.slot")
        .drop("mix")
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        mixed_df._jdf.queryExecution(), "formatted"
    )
    assert (
        sum(
            "text#" in shuffle_input
            for shuffle_input in re.findall(r"\) Exchange\nInput (.*)", plan)
        )
        == 2
    )
    assert 100 < len(
        rows := collect_records(mixed_df)
    ) < 300 and rows == collect_records(scheduled_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unlisted"), (4, "muted")]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string"),
        "mix",
        "slot",
        "period",
    )
    weights_df = fixed_weights(spark, {"a": 3, None: 2, "muted": 0, "absent": 9})
    scheduled_df = pfair_mix(docs_df, weights_df)
    assert scheduled_df.columns == docs_df.columns and scheduled_df.count() == 6
    assert [row["lane"] for row in collect_mixture_rows(scheduled_df)] == [
        "a",
        None,
        "a",
        None,
        "a",
    ]
    assert collect_sorted_tuples(
        scheduled_df.filter("source = 'muted'").select("mix.slot", "mix.in_mixture")
    ) == [(None, False)]
    assert mixed_stream(docs_df, tempered_weights(docs_df)).columns == docs_df.columns
    assert (
        collect_records(pfair_mix(docs_df.limit(0), tempered_weights(docs_df.limit(0))))
        == []
    )


@pytest.mark.parametrize("weight", [2**62, -1, None])
def test_rejects_overflowing_negative_or_null_weights(spark, weight):
    weights_df = create_local_df(
        spark, [("a", 2**62), ("b", weight)], "source string, weight long"
    )
    with pytest.raises(ValueError, match="at most"):
        pfair_mix(make_corpus(spark, {"a": 1}), weights_df)


def test_source_schedule_is_proportional_and_uses_no_python_udfs(
    spark, warehouse, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    schedule_df = source_schedule(spark, warehouse)
    assert not any(
        keyword in plan
        for plan in [*plans, physical_plan(schedule_df)]
        for keyword in ("Python", "Arrow", "RDD")
    )
    assert schedule_df.count() == 1_000
    assert_proportional_allocation(
        sorted(
            collect_records(schedule_df.filter("in_mixture")), key=itemgetter("slot")
        )
    )
