"""Jobs that reshard, ingest and upsert a knowledge-graph dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.jobs.stages import Stages, fail_on_problems
from reelwise.jobs.stores import ENTITY_STORE
from reelwise.operators.shards import partition_by_bytes
from reelwise.plans import dump
from reelwise.session import run_concurrently
from reelwise.sources import files, filesystem
from reelwise.sources.scratch import materialize

SHARD_BYTES = 2 * 1024**3
MIN_SHARDS = 8


def reshard_dump(
    spark: SparkSession,
    source: str,
    target: str,
    cap: int = SHARD_BYTES,
    min_shards: int = MIN_SHARDS,
) -> DataFrame:
    """Split a dump into gzip shards of at most `cap` uncompressed bytes for parallel reads.

    For small dumps, the cap is lowered to produce about `min_shards` shards. Rerunning resumes an
    interrupted job and is a no-op after completion. Fails if the target contains other data.
    Returns the lines read back from the target, each with its `shard` file name.
    """
    marker_path = f"{target}/_FINISHED_{Stages.reading(spark, [source], target).fingerprint}_{cap}_{min_shards}"
    if not filesystem.exists(spark, marker_path):
        lines_df = files.read_lines(spark, source)
        # Gzip is not splittable, so decompress it once into a table that tasks can read in parallel.
        if any(name.endswith(".gz") for name in lines_df.inputFiles()):
            lines_df = materialize(lines_df)
        files.write_lines(partition_by_bytes(lines_df, cap, min_shards), target)
        filesystem.write_bytes(spark, marker_path)
    return files.read_lines(spark, target).select(
        F.col("_metadata.file_name").alias("shard"), "line"
    )


def ingest_dump(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Parse the valid lines of a dump into entities and return them.

    Writes `entities` (Parquet), `entities_json` (JSON Lines) and `quarantine` (malformed lines and
    invalid values). In `strict` mode, any quarantined record fails the job before entities are written.
    """
    entities_df = dump.extract_entities(
        _parse_lines(files.read_lines(spark, source), f"{output}/quarantine", strict)
    )
    written_df, _ = run_concurrently(
        spark,
        [
            lambda: files.write_parquet(entities_df, f"{output}/entities"),
            lambda: files.write_jsonl(entities_df, f"{output}/entities_json"),
        ],
    )
    return written_df


def upsert_dump(
    spark: SparkSession, source: str, entities: str, store: str, strict: bool = False
) -> DataFrame:
    """Upsert the latest revisions from a dump into a versioned copy of the Parquet table `entities`.

    The first upsert seeds `store` from `entities`; later ones read the store itself. Returns
    the updated table, whose `outcome` column records the latest upsert's result for each row.
    """
    existing_table = ENTITY_STORE.find(spark, store)
    lines_df = files.read_lines(spark, source)
    current_df = ENTITY_STORE.read(spark, store if existing_table else entities)
    table = existing_table or ENTITY_STORE.at(spark, f"{store}/{ENTITY_STORE.name}")
    incoming_df = dump.get_latest_entities(
        _parse_lines(lines_df, f"{store}/quarantine", strict), lines_df
    )
    table.replace(dump.upsert_entities(current_df, incoming_df))
    return table.read()


def _parse_lines(lines_df: DataFrame, quarantine_path: str, strict: bool) -> DataFrame:
    parsed_df = dump.parse_once(lines_df)
    problems_df = files.write_jsonl(dump.extract_problems(parsed_df), quarantine_path)
    if strict:
        fail_on_problems(problems_df, quarantine_path)
    return parsed_df
