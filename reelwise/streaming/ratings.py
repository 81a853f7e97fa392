"""Streaming aggregation of the mean rating of films with and without each genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.operators.effects import MEAN_COLUMNS, with_complement_means
from reelwise.operators.joins import lookup_join, with_totals
from reelwise.plans.reports import RATING_COLUMN
from reelwise.sources.schemas import (
    DOUBLE,
    EFFECT_REPORT_SCHEMA,
    TEXT,
    make_struct_type,
)
from reelwise.sources.scratch import materialize
from reelwise.sources.versioned import VersionedTable
from reelwise.streaming.arrivals import make_idempotent_batch_writer, start

# The report columns plus the running sums that each batch updates. The null-tag row holds the totals for all films.
_STATE_SCHEMA = make_struct_type(
    tag=TEXT,
    sum_with=DOUBLE,
    **{name: EFFECT_REPORT_SCHEMA[name].dataType for name in MEAN_COLUMNS},
)


def start_genre_means_stream(
    ratings_df: DataFrame,
    movies_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join streaming ratings to the static movies that have a publication date, and update the report.

    The only state is the report itself. Each batch is pre-aggregated by join key, so a heavily
    rated film does not skew the join. The catalog is read once, at startup; batches read only
    its join keys and genres, from Parquet.
    """
    table = _open_report_table(ratings_df.sparkSession, output_dir)
    film_genres_df = materialize(
        movies_df.filter("publication_date IS NOT NULL").select(
            "rotten_tomatoes_id", "genre"
        )
    )
    genres_with_total_tag = F.array_append(
        F.array_distinct("genre"), F.lit(None).cast("string")
    )

    def merge_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        batch_sums_df = (
            batch_df.dropna(subset=[RATING_COLUMN])
            .groupBy("rotten_tomatoes_id")
            .agg(F.count("*").alias("n_with"), F.sum(RATING_COLUMN).alias("sum_with"))
        )
        running_sums_df = (
            lookup_join(film_genres_df, batch_sums_df, "rotten_tomatoes_id", "inner")
            .select(F.explode(genres_with_total_tag).alias("tag"), "n_with", "sum_with")
            .union(table.read().select("tag", "n_with", "sum_with"))
            .groupBy("tag")
            .agg(F.sum("n_with").alias("n_with"), F.sum("sum_with").alias("sum_with"))
            .persist()
        )
        try:
            totals_df = running_sums_df.filter("tag IS NULL").selectExpr(
                "n_with AS n_all", "sum_with AS sum_all"
            )
            table.replace(
                with_complement_means(with_totals(running_sums_df, totals_df)),
                commit_metadata,
            )
        finally:
            running_sums_df.unpersist()

    return start(
        ratings_df.writeStream.foreachBatch(
            make_idempotent_batch_writer(table, merge_batch)
        ),
        output_dir,
        trigger_interval,
    )


def read_genre_means(spark: SparkSession, output_dir: str) -> DataFrame:
    return (
        _open_report_table(spark, output_dir)
        .read()
        .filter("tag IS NOT NULL")
        .select("tag", *MEAN_COLUMNS)
    )


def _open_report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/genre_means", _STATE_SCHEMA)
