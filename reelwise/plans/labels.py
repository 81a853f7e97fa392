"""Readable names for the entity ids that films refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.lists import first_element
from reelwise.operators.joins import lookup_join
from reelwise.operators.tags import get_distinct_tags, explode_tags, label_tags
from reelwise.sources.scratch import materialize

# The catalog columns that hold ids of entities.
_ID_ARRAY_COLUMNS = ("main_subject", "filming_location", "director", "cast_member")
_ID_SCALAR_COLUMNS = ("series", "based_on", "country_of_origin", "original_language")


def build_label_map(entities: DataFrame) -> DataFrame:
    return entities.filter("label IS NOT NULL").select(
        F.col("id").alias("wikidata_id"), "label"
    )


def genre_map(entities: DataFrame) -> DataFrame:
    """The label of each genre that any entity uses, film or not."""
    # Once written, the genres are known to be few, and the labels need not be shuffled to meet them.
    used = materialize(get_distinct_tags(entities, "genre").toDF("wikidata_id"))
    return (
        build_label_map(entities)
        .join(used, "wikidata_id", "left_semi")
        .toDF("wikidata_id", "genre_label")
    )


def build_trimmed_label_map(movies: DataFrame, entities: DataFrame) -> DataFrame:
    """The labels that the catalog needs, each with the number of films that name its id."""
    named = F.array_distinct(
        F.flatten(F.array_compact(F.array(*_id_arrays().values())))
    )
    counts = (
        movies.select(F.explode(named).alias("wikidata_id"))
        .groupBy("wikidata_id")
        .count()
    )
    return build_label_map(entities).join(
        counts.withColumnRenamed("count", "n_movies"), "wikidata_id"
    )


def find_unresolved_references(movies: DataFrame, entities: DataFrame) -> DataFrame:
    """Per catalog column, the ids that have no entity or whose entity has no label."""
    lists = _id_arrays()
    return (
        explode_tags(movies.withColumns(lists), [], list(lists))
        .groupBy("field", F.col("tag").alias("ref_id"))
        .agg(F.count("*").alias("n_entries"))
        .join(
            entities.selectExpr("id", "label IS NULL AS nameless"),
            F.expr("ref_id = id"),
            "left",
        )
        .filter("id IS NULL OR nameless")
        .selectExpr(
            "field",
            "ref_id",
            "IF(id IS NULL, 'no_entity', 'no_label') AS reason",
            "n_entries",
        )
    )


def resolve_credit_names(movies: DataFrame, entities: DataFrame) -> DataFrame:
    """Each film's cast and directors by name, in billing order. Ids without a name stay ids."""
    credits = movies.selectExpr(
        "wikidata_id", "cast_member AS cast_names", "director AS director_names"
    )
    return label_tags(
        credits,
        "wikidata_id",
        credits.columns[1:],
        build_label_map(entities).toDF("tag", "label"),
    )


def resolve_primary_genre(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each film's first-listed genre, with its label if it has one."""
    first = movies.select("wikidata_id", first_element("genre").alias("genre_id"))
    labelled = lookup_join(
        first, genres.withColumnRenamed("wikidata_id", "genre_id"), "genre_id"
    )
    return labelled.select("wikidata_id", "genre_id", "genre_label")


def _id_arrays() -> dict[str, Column]:
    singles = {
        name: F.when(F.isnotnull(name), F.array(name)) for name in _ID_SCALAR_COLUMNS
    }
    return {name: F.col(name) for name in _ID_ARRAY_COLUMNS} | singles
