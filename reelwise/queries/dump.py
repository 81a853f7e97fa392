"""Queries over the raw lines of the knowledge-graph dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import catalog as catalog_jobs
from reelwise.jobs import dump as jobs
from reelwise.jobs.end_to_end import report_from_dump
from reelwise.plans import dump
from reelwise.queries.exports import export
from reelwise.sources.files import write_lines
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, table_path


def reshard_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dump to gzip shards and read all lines back."""
    return jobs.reshard_dump(
        spark, table_path(folder, "dump_lines"), new_scratch_path(spark, "shards")
    )


def audit_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each line as an entity, filler or invalid, and count the occurrences of each entity ID."""
    return dump.audit_lines(read_table(spark, folder, "dump_lines"))


def extract_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the decoded value of every statement across all properties."""
    return dump.extract_statements(read_table(spark, folder, "dump_lines"))


def dump_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and values that ingestion would reject, by reason and property."""
    problems = dump.extract_problems(
        dump.parse_dump(read_table(spark, folder, "dump_lines"))
    )
    return (
        problems.groupBy("reason", "property").count().withColumnRenamed("count", "n")
    )


def ingest_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the dump into the wide entity table, with one row per valid line."""
    return jobs.ingest_dump(
        spark, _export_dump_files(spark, folder), new_scratch_path(spark, "ingestion")
    )


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest revisions from the dump into the entity table and return the result."""
    dump_path = table_path(folder, "dump_lines")
    entities_path = table_path(folder, "entities")
    return jobs.upsert_dump(
        spark, dump_path, entities_path, new_scratch_path(spark, "entity-store")
    )


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Report which films are added, removed or changed by upserting the dump into the entity table."""
    dump_path = table_path(folder, "dump_lines")
    entities_path = table_path(folder, "entities")
    return catalog_jobs.refresh_catalog(
        spark, dump_path, entities_path, new_scratch_path(spark, "refresh")
    )


def dump_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the film catalog from the latest revisions in the dump."""
    return catalog_jobs.extract_catalog(
        spark, _export_dump_files(spark, folder), new_scratch_path(spark, "extraction")
    ).catalog


def dump_to_genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from the dump to the genre effect report."""
    return report_from_dump(
        spark,
        source=_export_dump_files(spark, folder),
        ratings=export(spark, folder, "ratings"),
        cache=table_path(folder, "api_cache"),
        responses=table_path(folder, "api_responses"),
        output=new_scratch_path(spark, "report-from-dump"),
    )


def _export_dump_files(spark: SparkSession, folder: str) -> str:
    return export(spark, folder, "dump_lines", write_lines)
