"""Queries that count, prune and encode the catalog's tag arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs.catalog import write_cast_indicators
from reelwise.operators import encoding, sketches, tags
from reelwise.plans.analysis import COMMON_GENRE_PERCENT, CREDIT_COLUMNS, fill_defaults
from reelwise.plans.features import CODED_COLUMNS, casts, encode_categories
from reelwise.plans.reports import MIN_CREDITS
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, table_path

_ENTITY_TAG_COLUMNS = ("main_subject", "filming_location", *CREDIT_COLUMNS)
_TAG_COLUMNS = ("genre", *_ENTITY_TAG_COLUMNS)


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each movie's tag arrays into one row per element."""
    return tags.explode_tags_with_first_flag(
        read_table(spark, folder, "movies"), ["wikidata_id"], _TAG_COLUMNS
    )


def tag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and share of every genre, subject, location, director and actor."""
    frequencies = tags.compute_tag_frequencies(
        read_table(spark, folder, "movies"), _TAG_COLUMNS
    )
    return frequencies.withColumnRenamed("n_rows", "n_movies")


def prune_genres_by_share(spark: SparkSession, folder: str) -> DataFrame:
    """Remove infrequent genres and drop movies that have none left."""
    movies = read_table(spark, folder, "movies").selectExpr(
        "wikidata_id", "genre", "size(genre) AS listed"
    )
    pruned = tags.prune_tags_by_share(movies, "genre", COMMON_GENRE_PERCENT)
    return pruned.selectExpr(
        "wikidata_id", "genre", "listed - size(genre) AS n_removed"
    )


def prune_cast_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Remove infrequent actors and drop movies that have none left. `num_actors` is the original cast size."""
    movies = casts(read_table(spark, folder, "movies")).selectExpr(
        "*", "size(cast_member) AS num_actors"
    )
    pruned = tags.prune_tags_by_count(
        movies, ["wikidata_id", "num_actors"], "cast_member", MIN_CREDITS
    )
    return pruned.select(movies.columns)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode each movie's cast, directors, country and language as dense, ordered codes."""
    movies = fill_defaults(
        read_table(spark, folder, "movies").select("wikidata_id", *CODED_COLUMNS)
    )
    code_columns = ("cast_code", "director_code", "country_code", "language_code")
    return encode_categories(movies).toDF("wikidata_id", *code_columns)


def cast_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vocabulary that maps each actor to their `index` in `multi_hot_cast`."""
    return encoding.build_vocabulary(
        casts(read_table(spark, folder, "movies")), "cast_member"
    )


def multi_hot_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each movie's cast as the nonzero indices of a multi-hot vector over all actors."""
    return write_cast_indicators(
        spark, table_path(folder, "movies"), new_scratch_path(spark, "casts")
    )


def approx_distinct_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct actors and directors per genre."""
    columns_by_role = {"actors": "cast_member", "directors": "director"}
    counts = sketches.approx_distinct_per_tag(
        read_table(spark, folder, "movies"), "genre", columns_by_role
    )
    return counts.withColumnRenamed("n_rows", "n_movies")


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the people, subjects and locations that make up roughly 0.1% or more of their column's entries."""
    return sketches.approx_frequent_tags(
        read_table(spark, folder, "movies"), _ENTITY_TAG_COLUMNS, share=0.001
    )
