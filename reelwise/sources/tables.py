"""Readers for a warehouse directory, which holds one Parquet table, `NAME.parquet`, per input dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import schemas
from reelwise.sources.files import read_parquet


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(
        spark, table_path(folder, name), schemas.TABLE_SCHEMAS.get(name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
