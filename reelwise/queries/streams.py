"""Queries that stream a table's files and return the stored output once all files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs.studies import save_rating_model
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, table_path
from reelwise.streaming import catalog, predictions, ratings, responses
from reelwise.streaming.arrivals import read_file_stream


def stream_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalog row for each dump line that contains a movie."""
    output_path = new_scratch_path(spark, "catalog-stream")
    catalog.start_catalog_stream(
        _stream(spark, folder, "dump_lines"), output_path
    ).awaitTermination()
    return catalog.read_catalog(spark, output_path)


def stream_cache_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the earliest cacheable response for each uncached title into the cache."""
    output_path = new_scratch_path(spark, "cache-stream")
    cache_path = table_path(folder, "api_cache")
    responses.start_cache_stream(
        _stream(spark, folder, "api_responses"), cache_path, output_path
    ).awaitTermination()
    return responses.read_cache(spark, output_path).select(
        "imdb_id", "status", "body", "response_id"
    )


def stream_quota_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count API responses per day by status."""
    output_path = new_scratch_path(spark, "quota-stream")
    responses.start_daily_quota_stream(
        _stream(spark, folder, "api_responses"), output_path
    ).awaitTermination()
    return responses.read_daily_quota_usage(spark, output_path)


def stream_genre_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating of movies with and without each genre."""
    output_path = new_scratch_path(spark, "genre-stream")
    movies = read_table(spark, folder, "movies")
    ratings.start_genre_means_stream(
        _stream(spark, folder, "ratings"), movies, output_path
    ).awaitTermination()
    return ratings.read_genre_means(spark, output_path)


def stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with a saved and reloaded gradient-boosted tree model."""
    output_path = new_scratch_path(spark, "prediction-stream")
    model_path = new_scratch_path(spark, "model")
    save_rating_model(spark, table_path(folder, "movie_features"), model_path)
    predictions.start_predictions_stream(
        _stream(spark, folder, "movie_features"), model_path, output_path
    ).awaitTermination()
    return predictions.read_predictions(spark, output_path)


def _stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_file_stream(
        spark, table_path(folder, table), read_table(spark, folder, table).schema
    )
