"""Predict ratings for unrated films using only catalog features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import date_parts
from reelwise.functions.lists import first_element, fill_null_tags
from reelwise.ml.boosting import BoostedTrees, BoostingSetting
from reelwise.ml.sparse_ridge import SparseRidge
from reelwise.ml.split import is_validation
from reelwise.ml.target_encoding import target_encode
from reelwise.operators.joins import lookup_join
from reelwise.plans.analysis import (
    CREDIT_COLUMNS,
    DEFAULTS,
    UNKNOWN_PERSON,
    fill_defaults,
)
from reelwise.sources.scratch import materialize

# Catalog fields are weak predictors of a rating, so the trees are heavily regularized.
_FORECAST_SETTING = BoostingSetting(max_depth=3, min_leaf=30, trees=50)

_TAG_COLUMNS = ("genre", *CREDIT_COLUMNS, "main_subject", "filming_location")
_OUTPUT_COLUMNS = ("wikidata_id", "role", "actual", "prediction")


def with_split_roles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each film's mean rating (`actual`), its split (`role`) and its training `label`.

    The role is 'unrated', 'validation' or 'train'. Only 'train' rows have a label.
    """
    mean_ratings = (
        ratings.dropna(subset=["audience_average"])
        .groupBy("rotten_tomatoes_id")
        .agg(F.avg("audience_average").alias("actual"))
    )
    role = F.when(F.isnull("actual"), "unrated").when(
        is_validation("wikidata_id"), "validation"
    )
    return (
        lookup_join(movies, mean_ratings, "rotten_tomatoes_id")
        .withColumn("role", role.otherwise("train"))
        .withColumn("label", F.expr("IF(role = 'train', actual, NULL)"))
    )


def predict_with_boosted_trees(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict every film's rating from its date, metadata completeness and target-encoded tags."""
    numeric_features = [
        *date_parts("publication_date").values(),
        *map(F.array_size, _TAG_COLUMNS),
        *map(F.isnotnull, ("metacritic_id", "series", "based_on")),
        F.col("made_profit"),
    ]
    categorical_features = {
        "first_genre": first_element("genre"),
        **{name: F.col(name) for name in DEFAULTS},
    }
    features_df = fill_defaults(
        movies.withColumn("facts", _to_double_array(numeric_features))
    ).select(
        "wikidata_id",
        "rotten_tomatoes_id",
        "facts",
        "genre",
        *CREDIT_COLUMNS,
        *(F.array(value).alias(name) for name, value in categorical_features.items()),
    )
    films = materialize(with_split_roles(features_df, ratings))
    encoded_df = target_encode(
        films, "wikidata_id", ["genre", *CREDIT_COLUMNS, *categorical_features], "label"
    )
    features = F.concat("facts", F.array(encoded_df.drop(*films.columns).columns))
    examples = materialize(
        encoded_df.select(*_OUTPUT_COLUMNS[:-1], "label", features.alias("features"))
    )
    model = BoostedTrees(_FORECAST_SETTING).fit(examples.filter("role = 'train'"))
    return model.transform(examples).select(*_OUTPUT_COLUMNS)


def predict_from_credits(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict every film's rating using ridge regression with one weight per genre, director and actor."""

    def prefix_tags(field: str) -> Column:
        return F.transform(
            fill_null_tags(field, UNKNOWN_PERSON),
            lambda tag: F.concat(F.lit(f"{field}:"), tag),
        )

    tags = F.concat(*map(prefix_tags, ("genre", *CREDIT_COLUMNS)))
    films = materialize(
        with_split_roles(
            movies.select("wikidata_id", "rotten_tomatoes_id", tags.alias("tags")),
            ratings,
        )
    )
    model = SparseRidge(key="wikidata_id").fit(films.filter("role = 'train'"))
    return model.transform(films).select(*_OUTPUT_COLUMNS)


def _to_double_array(values: list[Column]) -> Column:
    """Combine `values` into an array of doubles, replacing nulls with -1."""
    return F.array(*(F.coalesce(value.cast("double"), F.lit(-1.0)) for value in values))
