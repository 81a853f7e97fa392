"""Queries that build the catalog from the entity table, validate it and resolve its IDs to labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import catalog as jobs
from reelwise.operators.frames import repartition_if_small
from reelwise.operators.profiling import list_coverage
from reelwise.plans import catalog, labels, reports
from reelwise.sources.files import write_csv, write_jsonl
from reelwise.sources.schemas import PROPERTY_COLUMNS
from reelwise.sources.scratch import new_scratch_path
from reelwise.sources.tables import read_table, read_tables, table_path


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog from film entities that have all required fields."""
    return jobs.write_catalog(
        spark, table_path(folder, "entities"), new_scratch_path(spark, "catalog")
    )


def build_genre_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ID-to-label lookup table for all referenced genres."""
    return jobs.write_genre_map(
        spark, table_path(folder, "entities"), new_scratch_path(spark, "genres")
    )


def build_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ID-to-label lookup table for all labelled entities."""
    return jobs.write_label_map(
        spark, table_path(folder, "entities"), new_scratch_path(spark, "labels")
    )


def catalog_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entities removed by each catalog filter."""
    return catalog.catalog_funnel(read_table(spark, folder, "entities"))


def repair_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw publication timestamp with its parsed date and the repair applied."""
    return catalog.get_date_repairs(read_table(spark, folder, "entities"))


def profit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compare box office revenue with cost for each entity that has either value."""
    return catalog.compute_profit_flags(read_table(spark, folder, "entities"))


def property_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null rate and number of values for each property column in the entity table."""
    coverage = list_coverage(
        read_table(spark, folder, "entities"), list(PROPERTY_COLUMNS.values())
    )
    return coverage.withColumnRenamed("n_rows", "n_entities")


def subclass_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ancestors of each class and genre, with the shortest path length to each."""
    return reports.compute_subclass_closure(read_table(spark, folder, "entities"))


def catalog_jsonl_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog to gzipped JSON Lines and read it back as a downstream job would."""
    return write_jsonl(
        repartition_if_small(read_table(spark, folder, "movies")),
        new_scratch_path(spark, "catalog"),
    )


def catalog_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog to CSV and read it back."""
    return write_csv(
        repartition_if_small(read_table(spark, folder, "movies")),
        new_scratch_path(spark, "catalog"),
    )


def trimmed_label_map(spark: SparkSession, folder: str) -> DataFrame:
    """Build a label lookup table limited to the IDs referenced by the catalog."""
    movies_path = table_path(folder, "movies")
    entities_path = table_path(folder, "entities")
    return jobs.write_trimmed_label_map(
        spark, movies_path, entities_path, new_scratch_path(spark, "labels")
    )


def unresolved_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs referenced by the catalog that cannot be resolved to a label."""
    return labels.find_unresolved_references(
        *read_tables(spark, folder, "movies", "entities")
    )


def labelled_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each film's cast and director IDs to names."""
    return labels.resolve_credit_names(
        *read_tables(spark, folder, "movies", "entities")
    )


def primary_genre_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label of each film's first-listed genre."""
    return labels.resolve_primary_genre(*read_tables(spark, folder, "movies", "genres"))
