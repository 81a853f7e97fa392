"""Streaming jobs that update the answer cache and daily quota usage from film API responses."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from reelwise.jobs.enrichment import open_answer_store
from reelwise.plans.enrichment import (
    STATUSES,
    classify_responses,
    earliest_per_title,
    get_earliest_answers,
)
from reelwise.sources.schemas import LONG, make_struct_type
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming.arrivals import make_idempotent_batch_writer, start

BATCHES_PER_COMPACTION = 32

_DAILY_QUOTA_SCHEMA = make_struct_type(
    fetch_day=DateType(), **{f"n_{status}": LONG for status in STATUSES}
)


def start_cache_stream(
    responses_df: DataFrame,
    initial_cache_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    batches_per_rewrite: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Upsert each title's earliest answer, even if it arrives late, into a copy of the initial cache.

    Each batch appends its own earliest answers, so its cost does not grow with the cache, and
    `read_cache` deduplicates on read. The table is periodically compacted to drop superseded rows.
    """
    table = open_answer_store(
        responses_df.sparkSession, f"{output_dir}/cache", initial_cache_path
    )

    def upsert(batch_df: DataFrame, commit_metadata: dict) -> None:
        version = table.next_version
        answers_df = get_earliest_answers(classify_responses(batch_df)).withColumn(
            "run", F.lit(version)
        )
        if version % batches_per_rewrite:
            table.append(answers_df, commit_metadata)
        else:
            table.replace(
                earliest_per_title(answers_df.unionByName(table.read())),
                commit_metadata,
            )

    return start(
        responses_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(table, upsert)
        ),
        output_dir,
        trigger_interval,
    )


def read_cache(spark: SparkSession, output_dir: str) -> DataFrame:
    return earliest_per_title(open_answer_store(spark, f"{output_dir}/cache").read())


def start_daily_quota_stream(
    responses_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count distinct responses by UTC fetch date and status.

    Late data is never dropped, so there is no watermark and the state retains every response id.
    A large log needs Spark's RocksDB state store, which `build_session` configures.
    """
    table = _open_quota_table(responses_df.sparkSession, output_dir)
    calls_df = classify_responses(responses_df).select(
        "response_id", F.to_date("fetched_at").alias("fetch_day"), "status"
    )

    # Streaming deduplication shuffles all duplicates of a key to one task, so deduplicate map-side first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    counts_df = (
        calls_df.mapInArrow(deduplicate_batches, calls_df.schema.toNullable())
        .dropDuplicates(["response_id"])
        .groupBy("fetch_day")
        .agg(
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            )
        )
    )
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(writer, output_dir, trigger_interval)


def read_daily_quota_usage(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_quota_table(spark, output_dir).read()


def _open_quota_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/quota_days", _DAILY_QUOTA_SCHEMA)
