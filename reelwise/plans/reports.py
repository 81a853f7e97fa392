"""Reports on how ratings vary by genre, cast and crew, location, release date and profitability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import date_parts
from reelwise.functions.lists import first_element
from reelwise.operators import effects
from reelwise.operators.frames import nan_to_null, stack
from reelwise.operators.hierarchy import (
    filter_reachable_edges,
    roll_up,
    transitive_closure,
)
from reelwise.operators.regression import fit_linear_regression
from reelwise.plans.analysis import DEFAULTS, fill_defaults, with_scores
from reelwise.plans.catalog import is_title
from reelwise.sources.schemas import SCORE_COLUMNS
from reelwise.sources.scratch import materialize

RATING_COLUMN = "audience_average"
MIN_CREDITS = 30
MIN_TREND_FILMS = 30

CREW_FIELDS = (
    "screenwriter",
    "composer",
    "director_of_photography",
    "film_editor",
    "production_company",
    "distributor",
)

# The (x, y) columns of the scatter charts.
CHART_PAIRS = (
    ("audience_average", "audience_percent"),
    ("audience_average", "critic_percent"),
    ("audience_average", "critic_average"),
    ("year", "audience_average"),
)


def genre_effects(analysis: DataFrame) -> DataFrame:
    """Run a rank test comparing each common genre's ratings with the rest of the analysis table."""
    return effects.tag_effects(analysis, ["genre_label"], RATING_COLUMN).drop("field")


def compute_credit_effects(
    analysis: DataFrame,
    column: str,
    min_credits: int = MIN_CREDITS,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Run a rank test for each frequently credited person in `column`, among films crediting any of them.

    The placeholder for unknown credits is treated as a person unless it is listed in `exclude`.
    """
    people = (
        F.filter(column, lambda person: ~person.isin(*exclude))
        if exclude
        else F.col(column)
    )
    return effects.frequent_tag_effects(
        analysis.withColumn(column, people), column, RATING_COLUMN, min_credits
    )


def compute_origin_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare the mean rating of each country, language and series with that of all other films."""
    fields = (*DEFAULTS, "series")
    movie_ratings = with_scores(
        fill_defaults(_select_with_join_key(movies, *fields)), ratings, RATING_COLUMN
    )
    return effects.complement_means(movie_ratings, fields, RATING_COLUMN)


def compute_calendar_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute mean audience and critic ratings by year, month, day and weekday from per-date sums."""
    movie_ratings = with_scores(
        _select_with_join_key(movies, "publication_date"),
        ratings,
        RATING_COLUMN,
        "critic_average",
    )
    return (
        movie_ratings.dropna(subset=["publication_date", RATING_COLUMN])
        .groupBy("publication_date")
        .agg(
            F.count("*").alias("n"),
            F.sum(RATING_COLUMN).alias("audience"),
            F.count("critic_average").alias("n_critic"),
            F.sum("critic_average").alias("critic"),
        )
        .select("*", stack(date_parts("publication_date"), "unit", "unit_value"))
        .groupBy("unit", "unit_value")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(audience) / sum(n) AS audience_mean"),
            F.expr("sum(n_critic) AS n_critic"),
            F.expr("try_divide(sum(critic), sum(n_critic)) AS critic_mean"),
        )
    )


def run_profit_rank_test(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test on each score, comparing profitable and unprofitable films."""
    movie_ratings = with_scores(
        _select_with_join_key(movies, "made_profit").filter("made_profit IS NOT NULL"),
        ratings,
        *SCORE_COLUMNS,
    )
    return effects.mann_whitney_test(movie_ratings, "made_profit", SCORE_COLUMNS)


def run_missing_critic_score_test(ratings: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test on each audience score, comparing rows with both critic scores to the rest.

    The feature table drops rows missing a critic score, so a difference means the models train on a biased sample.
    """
    scores = nan_to_null(ratings).selectExpr(
        "*", "critic_average + critic_percent IS NOT NULL AS reviewed"
    )
    return effects.mann_whitney_test(
        scores,
        "reviewed",
        [name for name in SCORE_COLUMNS if name.startswith("audience")],
    )


def compute_subject_location_effects(
    movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Run a rank test on audience vote counts for each subject and filming location."""
    fields = ("main_subject", "filming_location")
    movie_ratings = with_scores(
        _select_with_join_key(movies, *fields), ratings, "audience_ratings"
    )
    return effects.tag_effects(movie_ratings, fields, "audience_ratings")


def compute_genre_trends(
    movies: DataFrame, ratings: DataFrame, min_films: int = MIN_TREND_FILMS
) -> DataFrame:
    """Fit a linear regression of rating on release year for each genre ID with at least `min_films` rated films."""
    genre_ratings = with_scores(
        _select_with_join_key(movies, "genre", "publication_date"),
        ratings,
        RATING_COLUMN,
    ).select(
        F.explode(F.array_distinct("genre")).alias("tag"),
        F.year("publication_date").alias("year"),
        RATING_COLUMN,
    )
    return fit_linear_regression(
        genre_ratings, "year", RATING_COLUMN, by=["tag"]
    ).filter(F.col("n") >= min_films)


def compute_crew_effects(entities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Run a rank test for each person or company in `CREW_FIELDS`, which exist only in the entity table."""
    return effects.tag_effects(
        _get_rated_titles(entities, ratings, *CREW_FIELDS), CREW_FIELDS, RATING_COLUMN
    )


def compute_subclass_closure(entities: DataFrame) -> DataFrame:
    return transitive_closure(_get_subclass_edges(entities))


def roll_up_genre_ratings(entities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the mean rating of each genre, including all its subgenres regardless of frequency."""
    rated_titles = _get_rated_titles(entities, ratings, "genre")
    used_genres = entities.filter(is_title()).select(F.explode("genre").alias("id"))
    closure = transitive_closure(
        filter_reachable_edges(_get_subclass_edges(entities), used_genres)
    )
    genre_rollup = materialize(roll_up(rated_titles, "genre", RATING_COLUMN, closure))
    # A left join cannot broadcast its left side, so first semi-join the labels down to the few needed.
    labels = entities.selectExpr("id AS family", "label").join(
        genre_rollup, "family", "left_semi"
    )
    labelled = genre_rollup.join(labels, "family", "left")
    return labelled.selectExpr(
        "family", "label", "n", "n_direct", "mean AS mean_rating"
    )


def _get_subclass_edges(entities: DataFrame) -> DataFrame:
    return entities.select("id", F.explode("subclass_of").alias("ancestor"))


def _select_with_join_key(movies: DataFrame, *columns: str) -> DataFrame:
    return movies.select("rotten_tomatoes_id", *columns)


def _get_rated_titles(
    entities: DataFrame, ratings: DataFrame, *columns: str
) -> DataFrame:
    join_key = first_element("rotten_tomatoes_id").alias("rotten_tomatoes_id")
    return with_scores(
        entities.filter(is_title()).select(join_key, *columns), ratings, RATING_COLUMN
    )
