"""End-to-end pipeline that builds the genre report from the raw dump, API responses and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs.analysis import write_report
from reelwise.jobs.catalog import extract_catalog
from reelwise.jobs.enrichment import write_merged_cache
from reelwise.jobs.stages import Stages
from reelwise.plans import analysis, enrichment, reports
from reelwise.session import run_concurrently
from reelwise.sources import files
from reelwise.sources.schemas import (
    CACHE_SCHEMA,
    DETAILS_SCHEMA,
    EFFECT_REPORT_SCHEMA,
    RATINGS_SCHEMA,
    RESPONSES_SCHEMA,
)
from reelwise.sources.scratch import materialize


def report_from_dump(
    spark: SparkSession,
    source: str,
    ratings: str,
    cache: str,
    responses: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline from a dump to the genre report, skipping completed stages.

    In addition to the `extract_catalog` outputs, writes the merged response `cache`, the film
    `details`, the `analysis` table (Parquet) and `genre_effects`, which is returned. New ratings
    or responses do not cause the dump to be reprocessed.
    """
    stages = Stages.reading(spark, [source, ratings, cache, responses], output)

    def merge_cache(path: str) -> None:
        classified_df = enrichment.classify_responses(
            files.read_parquet(spark, responses, RESPONSES_SCHEMA)
        )
        write_merged_cache(cache, classified_df, path)

    (catalog_df, genres_df), merged_cache_path = run_concurrently(
        spark,
        [
            lambda: extract_catalog(spark, source, output, strict),
            lambda: stages.run("cache", merge_cache),
        ],
    )

    def write_details(path: str) -> None:
        files.write_jsonl(
            enrichment.extract_film_details(
                catalog_df, files.read_parquet(spark, merged_cache_path, CACHE_SCHEMA)
            ),
            path,
        )

    details_df = files.read_jsonl(
        spark, stages.run("details", write_details), DETAILS_SCHEMA
    )

    def write_analysis(path: str) -> None:
        rated_df = analysis.get_rated_films(
            catalog_df, files.read_records(spark, ratings, RATINGS_SCHEMA), details_df
        )
        files.write_parquet(
            analysis.build_analysis_table(materialize(rated_df), genres_df), path
        )

    analysis_path = stages.run("analysis", write_analysis)

    def write_genre_effects(path: str) -> None:
        write_report(
            reports.genre_effects(files.read_parquet(spark, analysis_path)), path
        )

    return files.read_csv(
        spark, stages.run("genre_effects", write_genre_effects), EFFECT_REPORT_SCHEMA
    )
