"""Join the catalog, ratings and details into the cleaned table used by all reports and features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import date_parts
from reelwise.functions.lists import (
    extract_int_tokens,
    fill_null_tags,
    array_to_columns,
    text_array,
    translate_tags,
)
from reelwise.operators.frames import nan_to_null
from reelwise.operators.joins import can_broadcast, left_join_all, skew_join
from reelwise.operators.tags import get_tags_by_min_share
from reelwise.session import run_concurrently
from reelwise.sources.schemas import DETAILS_SCHEMA, SCORE_COLUMNS
from reelwise.sources.scratch import materialize

# Defaults for a missing director or cast, country (United States) and language (English).
UNKNOWN_PERSON = "QNULL"
DEFAULTS = {"country_of_origin": "Q30", "original_language": "Q1860"}

CREDIT_COLUMNS = ("cast_member", "director")
COMMON_GENRE_PERCENT = 3.4

# The first three numbers in the awards text map to these columns by position, regardless of wording.
AWARD_COLUMNS = ("oscars", "awards", "nominations")
DERIVED_COLUMNS = (*AWARD_COLUMNS, "year", "month", "day", "dayofweek", "num_actors")

_RATED_CATALOG_COLUMNS = (
    "wikidata_id",
    "imdb_id",
    "enwiki_title",
    "genre",
    "main_subject",
    "filming_location",
    "director",
    "cast_member",
    "series",
    "publication_date",
    *DEFAULTS,
)


def enrich_catalog(
    movies: DataFrame, ratings: DataFrame, details: DataFrame
) -> DataFrame:
    """Left-join films to their ratings and details. Duplicate join keys multiply rows."""
    movie_columns = (
        "wikidata_id",
        "enwiki_title",
        "imdb_id",
        "rotten_tomatoes_id",
        "publication_date",
    )
    joined_df = left_join_all(
        movies.select(*movie_columns),
        (nan_to_null(ratings), "rotten_tomatoes_id"),
        (details, "imdb_id"),
    )
    return joined_df.select(*movie_columns, *SCORE_COLUMNS, *DETAILS_SCHEMA.names[1:])


def with_scores(films: DataFrame, ratings: DataFrame, *score_columns: str) -> DataFrame:
    """Join films to ratings with a value in any of `score_columns`. Duplicate join keys multiply rows."""
    valid_ratings = nan_to_null(
        ratings.select("rotten_tomatoes_id", *score_columns)
    ).dropna("all", subset=score_columns)
    return skew_join(films, valid_ratings, "rotten_tomatoes_id").drop(
        "rotten_tomatoes_id"
    )


def get_rated_films(
    movies: DataFrame,
    ratings: DataFrame,
    details: DataFrame,
    materialize_inputs: bool = False,
) -> DataFrame:
    """Return the joined rows that have an audience rating and a publication date, without filling defaults.

    Large joins scan their keys in advance. For inputs that are expensive to read, set
    `materialize_inputs` to materialize the required data before those joins.
    """
    dated_films, valid_ratings, awards = inputs = (
        movies.filter("publication_date IS NOT NULL").select(
            *_RATED_CATALOG_COLUMNS, "rotten_tomatoes_id"
        ),
        nan_to_null(
            ratings.dropna(subset=["audience_average"]).select(
                "rotten_tomatoes_id", *SCORE_COLUMNS
            )
        ),
        details.select("imdb_id", "omdb_awards"),
    )
    if materialize_inputs and not (
        can_broadcast(valid_ratings) and can_broadcast(awards)
    ):
        dated_films, valid_ratings, awards = run_concurrently(
            movies.sparkSession, (partial(materialize, df) for df in inputs)
        )
    # Join ratings last because they can fan out rows, which the keys of `dated_films` would not reflect.
    films = left_join_all(dated_films, (awards, "imdb_id"))
    rated_films = skew_join(
        films, valid_ratings, "rotten_tomatoes_id", keys_like=dated_films
    )
    return rated_films.select(*_RATED_CATALOG_COLUMNS, *SCORE_COLUMNS, "omdb_awards")


def fill_defaults(films: DataFrame) -> DataFrame:
    """Fill nulls with defaults in any credit, country and language columns that are present."""
    fill_exprs = {name: fill_null_tags(name, UNKNOWN_PERSON) for name in CREDIT_COLUMNS}
    fill_exprs |= {
        name: F.coalesce(name, F.lit(default)) for name, default in DEFAULTS.items()
    }
    return films.withColumns(
        {name: fill_exprs[name] for name in films.columns if name in fill_exprs}
    )


def with_common_genres(
    rated_films: DataFrame, genres: DataFrame, min_percent: float = COMMON_GENRE_PERCENT
) -> DataFrame:
    """Keep rows with a common genre and list those genres in `genre_label`, using the id if there is no label."""
    common_genres = get_tags_by_min_share(rated_films, "genre", min_percent).join(
        genres, F.expr("tag = wikidata_id"), "left"
    )
    labels = dict(
        common_genres.select("tag", F.coalesce("genre_label", "tag")).collect()
    )
    filtered_df = rated_films.filter(F.arrays_overlap("genre", text_array(labels)))
    return filtered_df.withColumn("genre_label", translate_tags("genre", labels))


def build_analysis_table(rated_films: DataFrame, genres: DataFrame) -> DataFrame:
    """Filter the output of `get_rated_films` to common genres, fill defaults and add derived columns.

    `rated_films` is scanned here to find the common genres and again for the result, so callers
    should materialize it.
    """
    derived_columns = {
        **array_to_columns(extract_int_tokens("omdb_awards"), AWARD_COLUMNS),
        **date_parts("publication_date"),
        "num_actors": F.size("cast_member"),
    }
    films = fill_defaults(with_common_genres(rated_films, genres)).withColumns(
        derived_columns
    )
    dimension_columns = (
        "wikidata_id",
        "enwiki_title",
        *CREDIT_COLUMNS,
        "genre",
        "genre_label",
        *DEFAULTS,
    )
    return films.select(
        *dimension_columns, "publication_date", *SCORE_COLUMNS, *DERIVED_COLUMNS
    )
