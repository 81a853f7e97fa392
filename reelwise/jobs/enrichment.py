"""Jobs that cache film API responses and extract film details from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.stages import fail_on_problems
from reelwise.jobs.stores import ANSWER_STORE
from reelwise.plans import enrichment
from reelwise.sources import files
from reelwise.sources.filesystem import is_subpath
from reelwise.sources.schemas import CACHE_SCHEMA, CATALOG_SCHEMA, RESPONSES_SCHEMA
from reelwise.sources.scratch import materialize
from reelwise.sources.versioned import VersionedTable


class EnrichmentRun(NamedTuple):
    queue: DataFrame
    details: DataFrame


def open_answer_store(
    spark: SparkSession, store: str, cache: str | None = None
) -> VersionedTable:
    """Open the response store at `store`. A new store is seeded from `cache`, if given, as run 0."""
    table = ANSWER_STORE.find(spark, store) or ANSWER_STORE.at(spark, store)
    if cache and not table.next_version:
        table.replace(ANSWER_STORE.read(spark, cache).withColumn("run", F.lit(0)))
    return table


def store_answers(
    spark: SparkSession,
    cache: str,
    responses: str,
    store: str,
    stop_at_quota: bool = False,
) -> DataFrame:
    """Append the first cacheable response for each title missing from `store` and return the full table.

    With `stop_at_quota`, only responses before the next rate-limited request are processed. That
    offset is committed together with the responses, and the next run resumes from it.
    """
    table = open_answer_store(spark, store, cache)
    responses_df = files.read_validated_parquet(spark, responses, RESPONSES_SCHEMA)
    end_offset = (
        _find_next_refusal(responses_df, after=table.last_note())
        if stop_at_quota
        else None
    )
    if end_offset:
        responses_df = responses_df.filter(
            enrichment.fetch_order() < _position_struct(end_offset)
        )
    uncached_df = enrichment.get_uncached_answers(
        table.read(), enrichment.classify_responses(responses_df)
    )
    table.append(
        uncached_df.withColumn("run", F.lit(table.next_version)), note=end_offset
    )
    return table.read()


def write_merged_cache(cache: str, classified_df: DataFrame, path: str) -> DataFrame:
    """Write `cache` plus the new responses as plain Parquet, for use as a later run's cache."""
    spark = classified_df.sparkSession
    if is_subpath(spark, cache, path) or ANSWER_STORE.find(spark, path):
        raise ValueError(
            f"the merged cache would replace the one in {path}: choose another output folder"
        )
    cache_df = ANSWER_STORE.read(spark, cache)
    merged_df = cache_df.union(
        enrichment.get_uncached_answers(cache_df, classified_df).select(
            CACHE_SCHEMA.names
        )
    )
    return files.write_parquet(merged_df, path, compression="snappy")


def write_details(
    spark: SparkSession,
    catalog: str,
    cache: str,
    responses: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Extract and return genres, plot and awards for the films in a JSON Lines catalog.

    New responses are appended to `cache` if it is a versioned store; otherwise a merged copy is written to
    `cache` in the output directory. Also writes `details` and `problems` (unknown errors and invalid title IDs).
    In `strict` mode, any problem fails the job before anything else is written.
    """
    catalog_df = files.read_records(spark, catalog, CATALOG_SCHEMA)
    cache_df = ANSWER_STORE.read(spark, cache)
    classified_df = materialize(
        enrichment.classify_responses(
            files.read_validated_parquet(spark, responses, RESPONSES_SCHEMA)
        )
    )
    problems_df = files.write_jsonl(
        enrichment.find_enrichment_problems(catalog_df, classified_df),
        f"{output}/problems",
    )
    if strict:
        fail_on_problems(problems_df, f"{output}/problems")
    if store := ANSWER_STORE.find(spark, cache):
        merged_df = _append_new_answers(store, cache_df, classified_df)
    else:
        merged_df = write_merged_cache(cache, classified_df, f"{output}/cache")
    return files.write_jsonl(
        enrichment.extract_film_details(catalog_df, merged_df), f"{output}/details"
    )


def write_fetch_queue(
    spark: SparkSession,
    catalog: str,
    cache: str,
    output: str,
    budget: int = enrichment.REQUEST_BUDGET,
) -> DataFrame:
    """Write the next titles to request to `fetch_queue` as CSV and return them. A `budget` of 0 means no limit."""
    catalog_df = files.read_records(spark, catalog, CATALOG_SCHEMA)
    cache_df = ANSWER_STORE.read(spark, cache)
    return _write_queue(
        enrichment.build_fetch_queue(catalog_df, cache_df, budget),
        f"{output}/fetch_queue",
    )


def enrich(
    spark: SparkSession,
    catalog: str,
    cache: str,
    responses: str,
    output: str,
    month: str | None = None,
    run: int = 0,
) -> EnrichmentRun:
    """Run one enrichment cycle: queue uncached titles, cache new responses and rebuild the details.

    If `cache` is plain Parquet, a versioned copy is created in the output directory and used by later
    runs. `month` (e.g. 2024-03) filters responses to that month. `run` is the run ID for the responses
    and the queue, and defaults to the store's next version. Writes `queues/RUN` and `details`.
    """
    store = ANSWER_STORE.find(spark, cache) or open_answer_store(
        spark, f"{output}/{ANSWER_STORE.name}", cache
    )
    catalog_df = files.read_records(spark, catalog, CATALOG_SCHEMA)
    cache_df = ANSWER_STORE.read(spark, store.folder)
    responses_df = files.read_validated_parquet(spark, responses, RESPONSES_SCHEMA)
    if month:
        responses_df = responses_df.filter(enrichment.fetch_month() == month)
    run = run or store.next_version
    queue_df = _write_queue(
        enrichment.build_fetch_queue(catalog_df, cache_df, budget=0),
        f"{output}/queues/{run:05d}",
    )
    merged_df = _append_new_answers(
        store, cache_df, enrichment.classify_responses(responses_df), run
    )
    details_df = materialize(enrichment.extract_film_details(catalog_df, merged_df))
    return EnrichmentRun(queue_df, files.write_jsonl(details_df, f"{output}/details"))


def _write_queue(queue_df: DataFrame, path: str) -> DataFrame:
    """Write the queue as CSV, materializing it before overwriting `path`. File names sort in queue order."""
    return files.write_csv(materialize(queue_df).orderBy("place"), path)


def _append_new_answers(
    store: VersionedTable, cache_df: DataFrame, classified_df: DataFrame, run: int = 0
) -> DataFrame:
    """Append uncached responses and return the store's contents. Skips the commit if there are none."""
    uncached_df = materialize(enrichment.get_uncached_answers(cache_df, classified_df))
    if not uncached_df.isEmpty():
        store.append(uncached_df.withColumn("run", F.lit(run or store.next_version)))
    return ANSWER_STORE.read(store.spark, store.folder)


def _find_next_refusal(responses_df: DataFrame, after: dict | None) -> dict | None:
    if after:
        responses_df = responses_df.filter(
            enrichment.fetch_order() > _position_struct(after)
        )
    rate_limited_df = enrichment.classify_responses(responses_df).filter(
        "status = 'rate_limited'"
    )
    earliest_df = rate_limited_df.agg(
        F.min(enrichment.fetch_order()).alias("call")
    ).dropna()
    rows = earliest_df.selectExpr(
        "string(call.fetched_at) AS fetched_at", "call.response_id"
    ).collect()
    return rows[0].asDict() if rows else None


def _position_struct(offset: dict) -> Column:
    return F.struct(
        F.lit(offset["fetched_at"]).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(offset["response_id"]).cast("long").alias("response_id"),
    )
