"""Enrich films from a rate-limited external API: response parsing, caching and the fetch queue.

The API calls are made elsewhere. They consume the output of `build_fetch_queue` and land their
responses as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.documents import as_text, parse_object, record_length
from reelwise.functions.lists import split_tags
from reelwise.operators.frames import repartition_if_small, with_column_evaluated_once
from reelwise.operators.joins import lookup_join, shuffled_lookup_join
from reelwise.operators.ranking import with_row_index
from reelwise.plans.catalog import TITLE_PREFIX

# API error messages that map to a dedicated status.
NOT_FOUND_ERROR = "Error getting data."
QUOTA_ERROR = "Request limit reached!"

STATUSES = ("ok", "not_found", "rate_limited", "error")
REQUEST_BUDGET = 1_000


def fetch_order() -> Column:
    return F.struct("fetched_at", "response_id")


def fetch_month() -> Column:
    """Return the year and month of `fetched_at`, e.g. 2024-03."""
    return F.substring(F.col("fetched_at").cast("string"), 1, 7)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `status`, one of `STATUSES`, and the `error` message of a rejected request."""
    parsed_df = with_column_evaluated_once(
        repartition_if_small(responses),
        "document",
        parse_object(F.col("body"), ["Response", "Error"]),
    )
    is_success = F.col("granted")
    error = F.col("error")
    status = (
        F.when(is_success, "ok")
        .when(error == NOT_FOUND_ERROR, "not_found")
        .when(error == QUOTA_ERROR, "rate_limited")
        .otherwise("error")
    )
    return (
        parsed_df.withColumn("granted", as_text(F.col("document.Response")) != "False")
        .withColumn("error", F.when(~is_success, as_text(F.col("document.Error"))))
        .select(*responses.columns, status.alias("status"), "error")
    )


def earliest_per_title(answers: DataFrame) -> DataFrame:
    """Return each title's earliest row by `fetch_order`. Legacy cache entries have no timestamp and sort first."""
    earliest_row = F.min_by(F.struct(*answers.columns), fetch_order())
    # Take `imdb_id` from the grouping key so that queries selecting only ids do not shuffle response bodies.
    fields = (
        name if name == "imdb_id" else f"first.{name}" for name in answers.columns
    )
    return answers.groupBy("imdb_id").agg(earliest_row.alias("first")).select(*fields)


def get_earliest_answers(classified_df: DataFrame) -> DataFrame:
    """Return each title's earliest 'ok' or 'not_found' response, ignoring rate limits and errors."""
    cacheable_df = classified_df.filter("status IN ('ok', 'not_found')").selectExpr(
        "imdb_id",
        "status",
        "IF(status = 'ok', body, NULL) AS body",
        "response_id",
        "fetched_at",
    )
    return earliest_per_title(cacheable_df)


def get_uncached_answers(cache: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return the `get_earliest_answers` rows for uncached titles. Cached responses are never refreshed."""
    return get_earliest_answers(classified_df).join(
        _select_without_broadcast(cache), "imdb_id", "left_anti"
    )


def cache_lookup(movies: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each film's cache `state`: 'hit' (with its body), 'absent' (cached as not found) or 'to_fetch'."""
    joined_df = lookup_join(movies.select("wikidata_id", "imdb_id"), cache, "imdb_id")
    return joined_df.selectExpr(
        "wikidata_id",
        "imdb_id",
        "CASE WHEN status IS NULL THEN 'to_fetch' WHEN status = 'ok' THEN 'hit' ELSE 'absent' END AS state",
        "IF(status = 'ok', body, NULL) AS body",
    )


def extract_film_details(movies: DataFrame, cache: DataFrame) -> DataFrame:
    """Return one row of genres, plot and awards per film that has a cached 'ok' response."""
    document = parse_object(F.col("body"), ["Genre", "Plot", "Awards"])
    details = with_column_evaluated_once(
        cache.filter("status = 'ok'"), "document", document
    ).select(
        "imdb_id",
        split_tags(F.expr("string(document.Genre)")).alias("omdb_genres"),
        F.expr("string(document.Plot) AS omdb_plot"),
        F.expr("string(document.Awards) AS omdb_awards"),
    )
    # Force a shuffle: Spark assumes parsed documents are very wide, so the extracted strings look small enough to broadcast.
    return shuffled_lookup_join(movies.select("imdb_id"), details, "imdb_id", "inner")


def find_enrichment_problems(movies: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Return responses that failed with an unknown error, and ids in either table that are not title ids."""
    unknown_errors = classified_df.filter("status = 'error'").selectExpr(
        "'unknown_error' AS reason", "imdb_id", "response_id", "error"
    )
    ids = movies.select("imdb_id").union(classified_df.select("imdb_id"))
    non_title_ids = ids.filter(~F.col("imdb_id").startswith(TITLE_PREFIX)).withColumn(
        "reason", F.lit("not_a_title")
    )
    return unknown_errors.unionByName(
        non_title_ids, allowMissingColumns=True
    ).distinct()


def build_fetch_queue(
    movies: DataFrame, cache: DataFrame, budget: int = REQUEST_BUDGET
) -> DataFrame:
    """Queue up to `budget` uncached titles, longest catalog record first, as those are likely to matter most.

    A budget of 0 means no limit.
    """
    uncached_df = (
        movies.filter(F.col("imdb_id").startswith(TITLE_PREFIX))
        .groupBy("imdb_id")
        .agg(F.max(record_length(movies.columns)).alias("record_length"))
        .join(_select_without_broadcast(cache), "imdb_id", "left_anti")
        .withColumn("shortness", -F.col("record_length"))
    )
    sort_keys = ["shortness", "imdb_id"]
    ranked_df = with_row_index(
        uncached_df.orderBy(*sort_keys).limit(budget) if budget else uncached_df,
        sort_keys,
        "place",
    )
    return ranked_df.selectExpr("imdb_id", "record_length", "place + 1 AS place")


def build_title_histories(
    movies: DataFrame, answers: DataFrame, queues: DataFrame, details: DataFrame
) -> DataFrame:
    """Return each title's stored `status` and `run`, its latest queue position (`place`) and its details."""
    latest_positions = queues.groupBy("imdb_id").agg(
        F.max_by("place", "run").alias("place")
    )
    return (
        movies.filter(F.col("imdb_id").startswith(TITLE_PREFIX))
        .select("imdb_id")
        .distinct()
        .join(_select_without_broadcast(answers, "status", "run"), "imdb_id", "left")
        .join(_select_without_broadcast(latest_positions, "place"), "imdb_id", "left")
        .join(
            _select_without_broadcast(
                details.distinct(), *details.drop("imdb_id").columns
            ),
            "imdb_id",
            "left",
        )
        .fillna({"status": "pending"})
    )


def _select_without_broadcast(df: DataFrame, *columns: str) -> DataFrame:
    """Select `imdb_id` and `columns` with a sort-merge join hint to prevent a broadcast.

    The table grows with the catalog and is far larger in memory than on disk.
    """
    return df.select("imdb_id", *columns).hint("merge")
