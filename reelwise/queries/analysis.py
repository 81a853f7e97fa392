"""Queries that join the catalog, ratings and details and build the feature table and effect reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs import analysis as jobs
from reelwise.jobs.studies import charts_from_inputs
from reelwise.operators import profiling
from reelwise.plans import analysis, reports
from reelwise.queries.exports import export_analysis_inputs, export_input_folder
from reelwise.sources.files import write_csv
from reelwise.sources.scratch import materialize, new_scratch_path
from reelwise.sources.tables import read_table, read_tables

_JOINED_TABLES = ("movies", "ratings", "movie_details")


def left_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each film to its ratings and details."""
    return analysis.enrich_catalog(*read_tables(spark, folder, *_JOINED_TABLES))


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched or duplicate join keys that drop or fan out films in the ratings and details joins."""

    def audit_source(source: str, join_key: str) -> DataFrame:
        key_counts = profiling.audit_join_keys(
            *read_tables(spark, folder, "movies", source), join_key
        )
        renamed = key_counts.withColumnsRenamed(
            {"n_left": "n_movies", "n_right": "n_rows"}
        )
        return renamed.select(F.lit(source).alias("source"), "*")

    return audit_source("ratings", "rotten_tomatoes_id").union(
        audit_source("movie_details", "imdb_id")
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of missing values in each column of the joined, rated films."""
    rated_films = analysis.get_rated_films(*read_tables(spark, folder, *_JOINED_TABLES))
    return write_csv(
        profiling.null_profile(rated_films).drop("n"),
        new_scratch_path(spark, "null-profile"),
    )


def build_analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleaned table of rated films that have a common genre, adding award and date columns."""
    inputs = export_analysis_inputs(spark, folder)
    return jobs.write_analysis_table(
        spark, *inputs, new_scratch_path(spark, "analysis")
    )


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the analysis table as numeric features, dropping rows with a missing score."""
    inputs = export_analysis_inputs(spark, folder)
    return jobs.write_feature_table(spark, *inputs, new_scratch_path(spark, "features"))


def inputs_to_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute chart statistics: missing values before cleaning, and correlations and regression lines after."""
    return charts_from_inputs(
        spark, export_input_folder(spark, folder), new_scratch_path(spark, "charts")
    )


def effect_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the genre, actor and director effect reports."""
    inputs = export_analysis_inputs(spark, folder)
    return jobs.write_effect_reports(spark, *inputs, new_scratch_path(spark, "effects"))


def genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rating difference and its statistical significance for each common genre."""
    return _build_effect_report(spark, folder, "genre")


def actor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rating difference and its statistical significance for each frequently credited actor."""
    return _build_effect_report(spark, folder, "actor", "cast_member")


def director_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rating difference and its statistical significance for each frequently credited director."""
    return _build_effect_report(spark, folder, "director", "director")


def _build_effect_report(
    spark: SparkSession, folder: str, name: str, *credits: str
) -> DataFrame:
    """Build a single effect report using only the analysis table columns it needs."""
    rated_films = analysis.get_rated_films(*read_tables(spark, folder, *_JOINED_TABLES))
    projected = materialize(
        analysis.fill_defaults(
            rated_films.select("genre", reports.RATING_COLUMN, *credits)
        )
    )
    analysis_table = analysis.with_common_genres(
        projected, read_table(spark, folder, "genres")
    )
    return jobs.write_report(
        jobs.REPORTS[name](analysis_table), new_scratch_path(spark, f"{name}-effects")
    )
