"""Descriptive statistics and hypothesis test queries on the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.studies import write_chart_statistics
from reelwise.operators import effects, profiling, regression, sketches
from reelwise.plans import reports
from reelwise.plans.analysis import with_scores
from reelwise.plans.models import ID_COLUMNS
from reelwise.queries.exports import export
from reelwise.sources.files import write_csv
from reelwise.sources.schemas import SCORE_COLUMNS
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, read_tables


def complement_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean rating of each country, language and series with that of all other movies."""
    return reports.compute_origin_means(
        *read_tables(spark, folder, "movies", "ratings")
    )


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean audience and critic ratings by release year, month, day of month and weekday."""
    return reports.compute_calendar_means(
        *read_tables(spark, folder, "movies", "ratings")
    )


def profit_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether profitable and unprofitable movies differ on each of the five scores."""
    return reports.run_profit_rank_test(
        *read_tables(spark, folder, "movies", "ratings")
    )


def subject_location_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Test the vote counts of each subject and filming location against those of all other movies."""
    return reports.compute_subject_location_effects(
        *read_tables(spark, folder, "movies", "ratings")
    )


def crew_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Run a rank test on ratings for each writer, composer, cinematographer, editor and company."""
    return reports.compute_crew_effects(
        *read_tables(spark, folder, "entities", "ratings")
    )


def crew_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a false discovery rate correction to the p-values from `crew_effects`."""
    test_results = crew_effects(spark, folder).select(
        "field", "tag", "n_with", "difference", "pvalue_two_sided"
    )
    return effects.with_false_discovery_rate(test_results)


def critic_gap_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether audience scores differ between movies with and without critic scores."""
    return reports.run_missing_critic_score_test(read_table(spark, folder, "ratings"))


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend of rating against release year for each genre."""
    return reports.compute_genre_trends(
        *read_tables(spark, folder, "movies", "ratings")
    )


def genre_family_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up ratings through the genre hierarchy."""
    return reports.roll_up_genre_ratings(
        *read_tables(spark, folder, "entities", "ratings")
    )


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of ratings and vote counts per genre."""
    movies, ratings = read_tables(spark, folder, "movies", "ratings")
    measures = ("audience_average", "audience_ratings")
    movie_scores = with_scores(
        movies.select("rotten_tomatoes_id", "genre"), ratings, *measures
    )
    return sketches.approx_quantiles_per_tag(
        movie_scores, "genre", measures, percents=(10, 25, 50, 75, 90)
    )


def rating_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of each pair of scores over the rows where both are present."""
    return regression.correlation_matrix(
        read_table(spark, folder, "ratings"), SCORE_COLUMNS
    )


def rating_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of each score with ten equal-width bins."""
    return profiling.histograms(
        read_table(spark, folder, "ratings"), SCORE_COLUMNS, bins=10
    )


def normality_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test the rating and its square for normality, which a t-test would assume."""
    rating = F.col(reports.RATING_COLUMN)
    values = read_table(spark, folder, "ratings").select(
        rating.alias("rating"), (rating * rating).alias("rating_squared")
    )
    return profiling.normality_test(values, values.columns).withColumnRenamed(
        "measure", "variable"
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the feature table, excluding ID columns."""
    features = read_table(spark, folder, "movie_features").drop(*ID_COLUMNS)
    return regression.correlation_matrix(features, features.columns)


def fitted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Regress critic score `y` on audience score `x` and return each movie's fitted value and residual."""
    features = read_table(spark, folder, "movie_features")
    points = features.selectExpr(
        "row_id", "audience_average AS x", "critic_average AS y"
    )
    return regression.with_fitted_values(
        points, regression.fit_linear_regression(points, "x", "y")
    )


def scatter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per distinct point of the four scatter charts, making the data small enough to plot."""
    points = regression.stack_column_pairs(
        read_table(spark, folder, "movie_features"), reports.CHART_PAIRS
    )
    return points.groupBy(points.columns).agg(F.count("*").alias("n"))


def chart_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the regression lines for the four scatter charts."""
    features_path = export(spark, folder, "movie_features", write_csv)
    return write_chart_statistics(
        spark, features_path, new_scratch_path(spark, "charts")
    ).lines
