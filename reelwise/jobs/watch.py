"""File-based Structured Streaming jobs.

Each job processes any new files and exits, or keeps polling if the trigger interval `every` is set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelwise.sources.files import read_parquet, read_records
from reelwise.sources.schemas import CATALOG_SCHEMA, RATINGS_SCHEMA, RESPONSES_SCHEMA
from reelwise.streaming.arrivals import read_file_stream
from reelwise.streaming.catalog import start_catalog_stream
from reelwise.streaming.predictions import start_predictions_stream
from reelwise.streaming.ratings import start_genre_means_stream
from reelwise.streaming.responses import start_cache_stream, start_daily_quota_stream


def watch_dump(
    spark: SparkSession, source: str, output: str, every: str | None = None
) -> None:
    """Extract catalog rows from incoming text shards of a dump."""
    start_catalog_stream(
        read_file_stream(spark, source, "line string", "text"), output, every
    ).awaitTermination()


def watch_answers(
    spark: SparkSession,
    cache: str,
    responses: str,
    output: str,
    every: str | None = None,
) -> None:
    """Incrementally update a copy of the cache from incoming Parquet response files."""
    start_cache_stream(
        read_file_stream(spark, responses, RESPONSES_SCHEMA), cache, output, every
    ).awaitTermination()


def watch_quota(
    spark: SparkSession, responses: str, output: str, every: str | None = None
) -> None:
    """Count responses in incoming Parquet files by day and outcome."""
    start_daily_quota_stream(
        read_file_stream(spark, responses, RESPONSES_SCHEMA), output, every
    ).awaitTermination()


def watch_ratings(
    spark: SparkSession,
    catalog: str,
    ratings: str,
    output: str,
    every: str | None = None,
) -> None:
    """Update the mean ratings per genre from incoming JSON Lines rating files."""
    stream_df = read_file_stream(spark, ratings, RATINGS_SCHEMA, "json")
    catalog_df = read_records(spark, catalog, CATALOG_SCHEMA)
    start_genre_means_stream(stream_df, catalog_df, output, every).awaitTermination()


def watch_features(
    spark: SparkSession,
    model: str,
    features: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score incoming Parquet feature files with a saved model. Requires an existing file to infer the schema."""
    stream_df = read_file_stream(spark, features, read_parquet(spark, features).schema)
    start_predictions_stream(stream_df, model, output, every).awaitTermination()
