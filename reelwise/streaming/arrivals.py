"""File stream sources and shared helpers for starting streaming queries.

Every job takes a streaming DataFrame and an output directory, checkpoints to that directory, and
returns the running query. Each file is processed exactly once across restarts on the same directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelwise.sources import filesystem
from reelwise.sources.versioned import VersionedTable

FILES_PER_BATCH = 1_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new files from `path`, which may be a directory, a glob or a single file."""
    if filesystem.is_file(spark, path):
        # Spark's file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query with `trigger_interval` (e.g. '5 minutes'). If None, process the available files and stop."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{output_dir}/_progress"
    ).start()


def make_idempotent_batch_writer(
    table: VersionedTable, commit: Callable[[DataFrame, dict], None]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that skips a replayed micro-batch if it is already committed.

    `commit` must write to `table` exactly once, passing the metadata it receives as `note`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = {"batch": batch_id}
        if table.last_note() != commit_metadata:
            commit(batch_df, commit_metadata)

    return write_batch
