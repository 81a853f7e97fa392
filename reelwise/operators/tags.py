"""Operators for multi-valued attributes ("tags") such as genres and casts, in array and long format."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.frames import stack
from reelwise.operators.joins import lookup_join, with_totals
from reelwise.sources.scratch import materialize

# At most 100 / percent tags can meet a given threshold, so this bounds the rows collected to the driver.
_MIN_PERCENT = Fraction(1, 100)


def stack_tag_lists(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into one row of `keep_columns`, `field` and `tags` per non-empty array."""
    stacked = stack({name: F.col(name) for name in columns}, "field", "tags")
    return df.select(*keep_columns, stacked).filter(F.size("tags") > 0)


def explode_tags(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row of `keep_columns`, `field`, `pos` and `tag` per array element, including duplicates."""
    exploded = F.posexplode("tags").alias("pos", "tag")
    return stack_tag_lists(df, keep_columns, columns).select(
        *keep_columns, "field", exploded
    )


def explode_distinct_tags(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row of `keep_columns`, `field` and `tag` per distinct element of each array."""
    exploded = F.explode(F.array_distinct("tags")).alias("tag")
    return stack_tag_lists(df, keep_columns, columns).select(
        *keep_columns, "field", exploded
    )


def explode_tags_with_first_flag(
    df: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode like `explode_tags`, adding `is_first` to flag each tag's first occurrence in its array.

    Sorting an array makes its duplicates adjacent, which avoids both a shuffle and a search.
    """

    def flag_first_occurrence(entry: Column, index: Column) -> Column:
        is_first = ~F.get("sorted", index - 1)["tags"].eqNullSafe(entry["tags"])
        return F.struct(
            entry["pos"].alias("pos"),
            entry["tags"].alias("tag"),
            is_first.alias("is_first"),
        )

    return (
        stack_tag_lists(df, keep_columns, columns)
        .withColumn("pos", F.sequence(F.lit(0), F.size("tags") - 1))
        .withColumn("sorted", F.sort_array(F.arrays_zip("tags", "pos")))
        .select(
            *keep_columns,
            "field",
            F.inline(F.transform("sorted", flag_first_occurrence)),
        )
    )


def collect_tags(
    exploded_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    value: Column | str = "tag",
) -> DataFrame:
    """Invert `explode_tags`: collect each field's values in `pos` order, or null if it has none.

    `keys` must uniquely identify a row of the original table, so no group is larger than that row.
    """
    entry = F.struct(
        "pos", (F.col(value) if isinstance(value, str) else value).alias("value")
    )

    def collect_field(name: str) -> Column:
        values = F.sort_array(F.collect_list(F.when(F.col("field") == name, entry)))[
            "value"
        ]
        return F.when(F.size(values) > 0, values).alias(name)

    return exploded_df.groupBy(*keys).agg(*map(collect_field, columns))


def get_distinct_tags(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct `tag` values of an array column."""
    return df.select(F.explode(column).alias("tag")).distinct()


def count_tags(df: DataFrame, column: str) -> DataFrame:
    """Count the occurrences of each `tag` in an array column as `n_entries`."""
    exploded_df = df.select(F.explode(column).alias("tag"))
    return exploded_df.groupBy("tag").agg(F.count("*").alias("n_entries"))


def compute_tag_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the occurrence count, row count and percentage of the field's total per `field` and `tag`."""
    counts = (
        explode_tags_with_first_flag(df, [], columns)
        .groupBy("field", "tag")
        .agg(F.count("*").alias("n_entries"), F.count_if("is_first").alias("n_rows"))
    )
    totals = (
        stack_tag_lists(df, [], columns)
        .groupBy("field")
        .agg(F.sum(F.size("tags")).alias("total"))
    )
    counts_with_totals = with_totals(counts, totals, ["field"])
    return counts_with_totals.withColumn(
        "percent", F.col("n_entries") * 100.0 / F.col("total")
    ).drop("total")


def get_tags_by_min_share(df: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return the tags with at least `min_percent` of all occurrences (at most 100 / `min_percent` rows).

    Counts are cross-multiplied, so a tag that lies exactly on the threshold is always kept.
    """
    percent = Fraction(str(min_percent))
    if percent < _MIN_PERCENT:
        raise ValueError(
            f"use a count, not a share, for thresholds below {_MIN_PERCENT} %"
        )
    share = percent / 100
    counts = count_tags(df, column)
    total = counts.agg(F.sum("n_entries")).scalar()
    is_common = F.col("n_entries") * share.denominator >= total * share.numerator
    return counts.filter(is_common).select("tag")


def prune_tags_by_share(df: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Remove tags below `min_percent` of all occurrences and drop rows left with none. Rows are not shuffled."""
    common_tags = [
        row.tag for row in get_tags_by_min_share(df, column, min_percent).collect()
    ]
    pruned_df = df.withColumn(
        column, F.filter(column, lambda tag: tag.isin(common_tags))
    )
    return pruned_df.filter(F.size(column) > 0)


def get_tags_by_min_count(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Return the tags with at least `min_count` occurrences, materialized to give joins size statistics."""
    return materialize(
        count_tags(df, column).filter(F.col("n_entries") >= min_count).select("tag")
    )


def prune_tags_by_count(
    df: DataFrame, keys: Sequence[str], column: str, min_count: int
) -> DataFrame:
    """Remove tags with fewer than `min_count` occurrences and drop rows left with none.

    Any number of tags can qualify, so they are joined instead of collected to the driver. The
    result contains the pruned array and the `keys`, which must uniquely identify a row.
    """
    filtered_df = lookup_join(
        explode_tags(df, keys, [column]),
        get_tags_by_min_count(df, column, min_count),
        "tag",
        "left_semi",
    )
    return collect_tags(filtered_df, keys, [column])


def label_tags(
    df: DataFrame, key: str, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace array elements with their `label` from `labels`, joined on `tag`. Unlabelled tags are unchanged."""
    labelled_df = lookup_join(explode_tags(df, [key], columns), labels, "tag")
    arrays_df = collect_tags(labelled_df, [key], columns, F.coalesce("label", "tag"))
    return df.drop(*columns).join(arrays_df, key, "left").select(*df.columns)
