"""Jobs that build the film catalog and its lookup tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.jobs.dump import upsert_dump
from reelwise.jobs.stages import Stages, fail_on_problems
from reelwise.jobs.stores import ENTITY_STORE
from reelwise.operators.encoding import build_vocabulary, sparse_multi_hot
from reelwise.plans import dump, features, labels
from reelwise.plans.catalog import (
    BAD_DATES_SCHEMA,
    build_catalog,
    diff_catalogs,
    unrepairable_dates,
)
from reelwise.session import run_concurrently
from reelwise.sources import files
from reelwise.sources.schemas import CATALOG_SCHEMA, ENTITIES_SCHEMA, GENRES_SCHEMA
from reelwise.sources.scratch import materialize

LABEL_MAP_FILES = 10


class Extraction(NamedTuple):
    catalog: DataFrame
    genres: DataFrame


def write_catalog(
    spark: SparkSession, entities: str, output: str, strict: bool = False
) -> DataFrame:
    """Build and return the film catalog from the entity table or store.

    Writes `catalog` and `unrepairable_dates` as JSON Lines. In `strict` mode, an unrepairable date fails
    the job before the catalog is written. Neither output is overwritten until all entities have been read.
    """
    entities_df = ENTITY_STORE.read(spark, entities)
    report_path = f"{output}/unrepairable_dates"
    builders = (build_catalog, unrepairable_dates)
    catalog_df, bad_dates_df = run_concurrently(
        spark, (partial(materialize, build(entities_df)) for build in builders)
    )
    files.write_jsonl(bad_dates_df, report_path)
    if strict:
        fail_on_problems(bad_dates_df, report_path)
    return files.write_jsonl(catalog_df, f"{output}/catalog")


def write_genre_map(spark: SparkSession, entities: str, output: str) -> DataFrame:
    """Write the labels of all referenced genres to `genres` as one JSON Lines file and return them."""
    entities_df = ENTITY_STORE.read(spark, entities)
    return files.write_jsonl(
        materialize(labels.genre_map(entities_df)), f"{output}/genres", files=1
    )


def write_label_map(
    spark: SparkSession, entities: str, output: str, n_files: int = LABEL_MAP_FILES
) -> DataFrame:
    """Write all entity labels to `labels` as JSON Lines and return them.

    Set `n_files` to 0 to write one file per task, which avoids shuffling a very large table.
    """
    entities_df = ENTITY_STORE.read(spark, entities)
    return files.write_jsonl(
        labels.build_label_map(entities_df), f"{output}/labels", n_files
    )


def write_trimmed_label_map(
    spark: SparkSession, catalog: str, entities: str, output: str
) -> DataFrame:
    """Write labels for only the IDs in a catalog to `trimmed_labels` as JSON Lines and return them."""
    catalog_df = files.read_records(spark, catalog, CATALOG_SCHEMA)
    entities_df = ENTITY_STORE.read(spark, entities)
    return files.write_jsonl(
        labels.build_trimmed_label_map(catalog_df, entities_df),
        f"{output}/trimmed_labels",
    )


def write_cast_indicators(spark: SparkSession, catalog: str, output: str) -> DataFrame:
    """Encode each film's cast as a sparse multi-hot vector and return the encoded films.

    Writes the encodings to `cast_indicators` and the actor indices to `cast_vocabulary`, both as Parquet.
    """
    casts_df = features.casts(files.read_records(spark, catalog, CATALOG_SCHEMA))
    vocabulary_df = files.write_parquet(
        build_vocabulary(casts_df, "cast_member"), f"{output}/cast_vocabulary"
    )
    encoded_df = sparse_multi_hot(casts_df, "wikidata_id", "cast_member", vocabulary_df)
    return files.write_parquet(
        encoded_df, f"{output}/cast_indicators", compression="snappy"
    )


def refresh_catalog(
    spark: SparkSession, source: str, store: str, output: str, strict: bool = False
) -> DataFrame:
    """Upsert a newer dump into the entity store, rebuild the catalog and genre map, and return the diff.

    If `store` is plain Parquet, a versioned copy is created in the output directory and used by later runs.
    Writes `catalog`, `genres` and `changes`. Returns `changes`, which lists every film in the new or
    previous catalog with its `change` type.
    """
    store_path = store if ENTITY_STORE.find(spark, store) else output
    previous_df = materialize(
        build_catalog(
            ENTITY_STORE.read(
                spark, store_path if ENTITY_STORE.find(spark, store_path) else store
            )
        )
    )
    upsert_dump(spark, source, store, store_path, strict)
    catalog_df = write_catalog(spark, store_path, output, strict)
    write_genre_map(spark, store_path, output)
    return files.write_jsonl(
        diff_catalogs(previous_df, catalog_df), f"{output}/changes"
    )


def extract_catalog(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> Extraction:
    """Run the full extraction from a dump, skipping stages completed by a previous run.

    Writes `quarantine` and `entities` (the latest revision of each), then derives
    `unrepairable_dates`, `catalog` and `genres` from the entities.
    """
    stages = Stages.reading(spark, [source], output)
    lines_df = files.read_lines(spark, source)
    get_parsed = cache(partial(dump.parse_once, lines_df))

    def run_stage(
        name: str,
        schema: StructType,
        build: Callable[[], DataFrame],
        n_files: int | None = None,
    ) -> DataFrame:
        stage_path = stages.run(
            name, lambda path: files.write_jsonl(build(), path, n_files)
        )
        return files.read_jsonl(spark, stage_path, schema)

    quarantine_df = run_stage(
        "quarantine", dump.PROBLEMS_SCHEMA, lambda: dump.extract_problems(get_parsed())
    )
    if strict:
        fail_on_problems(quarantine_df, f"{output}/quarantine")
    entities_path = stages.run(
        "entities",
        lambda path: files.write_parquet(
            dump.get_latest_entities(get_parsed(), lines_df), path
        ),
    )
    entities_df = files.read_parquet(spark, entities_path, ENTITIES_SCHEMA)
    bad_dates_df = run_stage(
        "unrepairable_dates", BAD_DATES_SCHEMA, partial(unrepairable_dates, entities_df)
    )
    if strict:
        fail_on_problems(bad_dates_df, f"{output}/unrepairable_dates")
    catalog_df, genres_df = run_concurrently(
        spark,
        [
            lambda: run_stage(
                "catalog", CATALOG_SCHEMA, partial(build_catalog, entities_df)
            ),
            lambda: run_stage(
                "genres",
                GENRES_SCHEMA,
                partial(labels.genre_map, entities_df),
                n_files=1,
            ),
        ],
    )
    return Extraction(catalog_df, genres_df)
