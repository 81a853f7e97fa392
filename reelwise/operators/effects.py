"""Compare rows with a tag against all other rows, using means and the Mann-Whitney U test.

The rows with a tag and their complement always form the same population, so the population is
aggregated and ranked once and the complement's statistics are derived by subtraction. The cost
scales with the number of tag occurrences rather than with tags times rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.distributions import normal_upper_tail
from reelwise.operators.frames import stack_measures
from reelwise.operators.joins import lookup_join, with_empty_groups, with_totals
from reelwise.operators.ranking import with_reverse_running_min, with_running_total
from reelwise.operators.tags import explode_distinct_tags, get_tags_by_min_count
from reelwise.sources.scratch import materialize

MEAN_COLUMNS = ("n_with", "n_without", "mean_with", "mean_without", "difference")
TEST_COLUMNS = (*MEAN_COLUMNS, "u", "z", "pvalue", "pvalue_two_sided")

# Synthetic field added to every row, so that the population is counted along with the tags.
_POPULATION = "_everyone"


def with_complement_means(sums: DataFrame) -> DataFrame:
    """Add `MEAN_COLUMNS`, given `n_with` and `sum_with` and the population's `n_all`, `sum_all`."""
    return sums.selectExpr(
        "*",
        "n_all - n_with AS n_without",
        "try_divide(sum_with, n_with) AS mean_with",
        "try_divide(sum_all - sum_with, n_all - n_with) AS mean_without",
    ).selectExpr("*", "mean_with - mean_without AS difference")


def complement_means(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the mean with and without each non-null `tag`, per `field` of the scalar `columns`."""
    sums = materialize(
        df.dropna(subset=[value_col])
        .unpivot([value_col], list(columns), "field", "tag")
        .groupBy("field", "tag")
        .agg(F.count("*").alias("n_with"), F.sum(value_col).alias("sum_with"))
    )
    totals = sums.groupBy("field").agg(
        F.sum("n_with").alias("n_all"), F.sum("sum_with").alias("sum_all")
    )
    means = with_complement_means(
        with_totals(sums.dropna(subset=["tag"]), totals, ["field"])
    )
    return means.select("field", "tag", *MEAN_COLUMNS)


def tag_effects(df: DataFrame, columns: Sequence[str], value_col: str) -> DataFrame:
    """Test each `tag` of each array `field` against all other rows that have a value.

    A row counts once per tag, and rows without tags are included in the population.
    """
    valid_df = df.dropna(subset=[value_col]).select(
        F.col(value_col).cast("double").alias("value"),
        F.array(F.lit("")).alias(_POPULATION),
        *columns,
    )
    exploded_df = explode_distinct_tags(valid_df, ["value"], [_POPULATION, *columns])
    counts = materialize(
        exploded_df.groupBy("field", "tag", "value").agg(F.count("*").alias("n"))
    )
    is_population = F.col("field") == _POPULATION
    population_counts = counts.filter(is_population).select("value", "n")
    return _compute_rank_test(
        counts.filter(~is_population), population_counts, ["field", "tag"]
    )


def frequent_tag_effects(
    df: DataFrame, column: str, value_col: str, min_count: int
) -> DataFrame:
    """Test each `tag` with at least `min_count` occurrences, among the rows that have any such tag."""
    indexed_df = materialize(
        df.selectExpr(
            "monotonically_increasing_id() AS row",
            f"double({value_col}) AS value",
            column,
        )
    )
    exploded_df = indexed_df.dropna(subset=["value"]).select(
        "row", "value", F.explode(F.array_distinct(column)).alias("tag")
    )
    frequent_df = lookup_join(
        exploded_df,
        get_tags_by_min_count(indexed_df, column, min_count),
        "tag",
        "left_semi",
    )
    tag_counts = frequent_df.groupBy("tag", "value").agg(F.count("*").alias("n"))
    return _compute_rank_test(
        materialize(tag_counts),
        frequent_df.groupBy("value").agg(F.count_distinct("row").alias("n")),
        ["tag"],
    )


def mann_whitney_test(
    df: DataFrame, flag_col: str, measures: Sequence[str]
) -> DataFrame:
    """Run one test per `measure`, comparing rows where `flag_col` is true with those where it is false."""
    counts = materialize(
        stack_measures(df.dropna(subset=[flag_col]), measures, keep=[flag_col])
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"), F.count_if(flag_col).alias("flagged"))
    )
    flagged_counts = counts.select("measure", "value", F.col("flagged").alias("n"))
    results = _compute_rank_test(
        flagged_counts, counts.drop("flagged"), [], by=["measure"]
    )
    return with_empty_groups(
        results, ["measure"], zip(measures), ["n_with", "n_without", "u"]
    )


def with_false_discovery_rate(
    results: DataFrame, pvalue_col: str = "pvalue_two_sided"
) -> DataFrame:
    """Add the Benjamini-Hochberg `qvalue`: the false discovery rate among results at least this significant.

    With thousands of tags, hundreds pass an uncorrected test by chance. Undefined tests are not counted.
    """
    results = materialize(results)
    counts = (
        results.dropna(subset=[pvalue_col])
        .groupBy(pvalue_col)
        .agg(F.count("*").alias("n"))
    )
    ranked_df = with_running_total(counts, [pvalue_col], "n", "rank")
    bounds = ranked_df.withColumn(
        "bound",
        F.col(pvalue_col) * ranked_df.agg(F.max("rank")).scalar() / F.col("rank"),
    )
    qvalues = with_reverse_running_min(bounds, [pvalue_col], "bound", "qvalue").select(
        pvalue_col, "qvalue"
    )
    return lookup_join(results, qvalues, pvalue_col).select(*results.columns, "qvalue")


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by `difference` descending with nulls last, then by `tag`."""
    return report.orderBy(F.desc_nulls_last("difference"), "tag")


def _compute_rank_test(
    tag_counts: DataFrame,
    population_counts: DataFrame,
    tag_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `TEST_COLUMNS` from the counts `n` of each `value`, per tag and in the whole population.

    `by` identifies separate populations, which are ranked consecutively in one global ordering.
    """
    ranked_df = with_running_total(population_counts, [*by, "value"], "n", "last_rank")
    totals = ranked_df.groupBy(*by).agg(
        F.expr("sum(n) AS n_all"),
        F.expr("sum(n * value) AS sum_all"),
        F.expr("sum(pow(n, 3) - n) AS ties"),
        F.expr("count(*) AS n_values"),
        F.expr("min(last_rank - n) AS ranked_before"),
    )
    mid_ranks = ranked_df.selectExpr(
        *by, "value", "last_rank - (n - 1) / 2 AS mid_rank"
    )
    sums = (
        lookup_join(tag_counts, mid_ranks, [*by, "value"], "inner")
        .groupBy(*by, *tag_cols)
        .agg(
            F.expr("sum(n) AS n_with"),
            F.expr("sum(n * value) AS sum_with"),
            F.expr("sum(n * mid_rank) AS rank_sum"),
        )
    )
    test_stats = (
        with_complement_means(with_totals(sums, totals, by))
        .selectExpr(
            "*",
            "rank_sum - n_with * (ranked_before + (n_with + 1) / 2) AS u",
            "double(n_with) * n_without AS pairs",
            "n_all + 1 - try_divide(ties, double(n_all) * (n_all - 1)) AS untied",
        )
        .selectExpr(
            "*",
            """CASE WHEN pairs > 0 AND n_values > 1
                    THEN (abs(u - pairs / 2) - 0.5) / sqrt(pairs * untied / 12) END AS z""",
        )
    )
    z = F.col("z")
    return (
        test_stats.withColumn("pvalue", normal_upper_tail(F.abs(z)))
        .withColumn(
            "pvalue_two_sided", F.when(z < 0, 1.0).otherwise(2 * F.col("pvalue"))
        )
        .select(*by, *tag_cols, *TEST_COLUMNS)
    )
