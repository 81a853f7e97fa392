"""Queries over the film API responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.enrichment import (
    enrich,
    open_answer_store,
    store_answers,
    write_details,
    write_fetch_queue,
)
from reelwise.plans import enrichment
from reelwise.queries.exports import export
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, read_tables, table_path


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each API response by status and deduplicate repeated deliveries."""
    classified = enrichment.classify_responses(
        read_table(spark, folder, "api_responses")
    )
    return classified.select("response_id", "imdb_id", "status", "error").distinct()


def cache_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each film's cache state: hit, known to be absent or not yet fetched."""
    return enrichment.cache_lookup(*read_tables(spark, folder, "movies", "api_cache"))


def fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uncached titles to fetch next, up to the request quota."""
    return enrichment.build_fetch_queue(
        *read_tables(spark, folder, "movies", "api_cache")
    )


def cache_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new API responses into the cache. Only the new entries have a `response_id`."""
    merged_cache = store_answers(
        spark, *_get_api_table_paths(folder), new_scratch_path(spark, "answers")
    )
    return merged_cache.select("imdb_id", "status", "body", "response_id")


def resume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cache after one run stops at the request quota and a second processes the remaining responses."""
    store_path = new_scratch_path(spark, "answers")
    store_answers(spark, *_get_api_table_paths(folder), store_path, stop_at_quota=True)
    return store_answers(spark, *_get_api_table_paths(folder), store_path).select(
        "imdb_id", "status", "body", "run"
    )


def build_details(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the genres, plot and awards of each film with a successful API response."""
    catalog_path = export(spark, folder, "movies")
    return write_details(
        spark,
        catalog_path,
        *_get_api_table_paths(folder),
        new_scratch_path(spark, "details"),
    )


def enrichment_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run enrichment for each month of responses against a shared cache and return each title's history."""
    catalog_path = export(spark, folder, "movies")
    output_path = new_scratch_path(spark, "enrichment")
    movies, responses = read_tables(spark, folder, "movies", "api_responses")
    store = open_answer_store(
        spark, f"{output_path}/cache", table_path(folder, "api_cache")
    )
    months = sorted(
        month
        for (month,) in responses.select(enrichment.fetch_month()).distinct().collect()
    )
    queues = []
    details = enrichment.extract_film_details(movies, store.read())
    for run, month in enumerate(months, 1):
        queue, details = enrich(
            spark,
            catalog_path,
            store.folder,
            table_path(folder, "api_responses"),
            output_path,
            month,
            run,
        )
        queues.append(queue)
    queues.append(
        write_fetch_queue(spark, catalog_path, store.folder, output_path, budget=0)
    )
    numbered_queues = (
        queue.withColumn("run", F.lit(run)) for run, queue in enumerate(queues, 1)
    )
    return enrichment.build_title_histories(
        movies, store.read(), reduce(DataFrame.union, numbered_queues), details
    )


def _get_api_table_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "api_cache"), table_path(folder, "api_responses")
