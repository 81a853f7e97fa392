"""Streaming ingestion of dump shards into the film catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.plans.catalog import catalog_columns, is_catalog_film
from reelwise.plans.dump import PROBLEMS_SCHEMA, parse_dump
from reelwise.sources.files import read_parquet
from reelwise.sources.schemas import (
    CATALOG_SCHEMA,
    DUMP_LINES_SCHEMA,
    LONG,
    TEXT,
    make_struct_type,
)
from reelwise.streaming.arrivals import start

_OUTPUT_SCHEMA = make_struct_type(
    line_no=LONG, film=CATALOG_SCHEMA, problem=PROBLEMS_SCHEMA, kind=TEXT
)


def start_catalog_stream(
    lines_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a catalog row for each `line` that contains a film, and quarantine malformed data.

    Catalog and quarantine rows are partitions of one table, so each line is parsed once and its
    outputs are committed atomically. Lines from plain text shards have a null `line_no`.
    """
    is_film = (F.col("verdict") == "entity") & is_catalog_film()
    output_df = (
        parse_dump(lines_df.to(DUMP_LINES_SCHEMA))
        .select(
            "line_no",
            F.when(is_film, F.struct(catalog_columns())).alias("film"),
            "problems",
        )
        .withColumn(
            "problem",
            F.explode(F.array_append("problems", F.lit(None).cast(PROBLEMS_SCHEMA))),
        )
        .filter("film IS NOT NULL OR problem IS NOT NULL")
        .selectExpr(
            "line_no",
            "IF(problem IS NULL, film, NULL) AS film",
            "problem",
            "IF(problem IS NULL, 'catalog', 'quarantine') AS kind",
        )
    )
    writer = (
        output_df.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", f"{output_dir}/lines")
    )
    return start(writer, output_dir, trigger_interval)


def read_catalog(spark: SparkSession, output_dir: str) -> DataFrame:
    output_df = read_parquet(spark, f"{output_dir}/lines", _OUTPUT_SCHEMA)
    return output_df.filter("kind = 'catalog'").select("line_no", "film.*")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    output_df = read_parquet(spark, f"{output_dir}/lines", _OUTPUT_SCHEMA)
    return output_df.filter("kind = 'quarantine'").select("line_no", "problem.*")
