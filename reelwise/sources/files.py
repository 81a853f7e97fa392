"""Readers and writers for text, JSON Lines, CSV and Parquet.

Readers accept a file, directory or glob pattern, compressed or not. Table writers overwrite existing
output. All writers return a DataFrame backed by the written files, so downstream steps read the
output instead of recomputing it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from reelwise.sources import filesystem, schemas

# Use standard CSV quoting and preserve whitespace and carriage returns.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a `line` column from text files, or from Parquet if the path ends in `.parquet`."""
    if _is_parquet(path):
        return read_parquet(spark, path, schemas.make_struct_type(line=schemas.TEXT))
    return spark.read.schema("line string").text(path)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the `line` column as gzipped text files. Fail if the directory already contains data."""
    if any(filesystem.glob_descending(lines.sparkSession, f"{path}/[!_.]*")):
        raise FileExistsError(f"other data already exists in {path}")
    lines.select("line").write.mode("append").text(path, compression="gzip")
    return read_lines(lines.sparkSession, path)


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines. A record that does not match the schema fails the job instead of producing nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_jsonl(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write gzipped JSON Lines, one file per partition unless `files` sets the file count."""
    _repartition_for_output(df, files).write.json(
        path, mode="overwrite", compression="gzip"
    )
    return read_jsonl(df.sparkSession, path, df.schema)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an intermediate table from JSON Lines, or from Parquet if the path ends in `.parquet`."""
    return (read_parquet if _is_parquet(path) else read_jsonl)(spark, path, schema)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files. Columns in `schema` that are missing from the files are read as null."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet after checking that the files exist, are not truncated and have the first column of `schema`."""
    actual_columns = spark.read.option("mergeSchema", True).parquet(path).columns
    if schema.names[0] not in actual_columns:
        raise ValueError(
            f"{path} is not the expected table: it has no column {schema.names[0]}"
        )
    return read_parquet(spark, path, schema)


def write_parquet(df: DataFrame, path: str, compression: str = "gzip") -> DataFrame:
    df.write.parquet(path, mode="overwrite", compression=compression)
    return read_parquet(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header, as written by `write_csv`. Infer the schema if none is given."""
    # By default, Spark reads a quoted empty string as null. Set nullValue to a sentinel that
    # no file contains, so that only unquoted empty fields are read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    csv_schema = schemas.make_struct_type(
        **{f.name: schemas.TEXT if _is_nested(f) else f.dataType for f in schema}
    )
    parsed_columns = {
        f.name: F.from_json(f.name, f.dataType) for f in schema if _is_nested(f)
    }
    return reader.csv(path, schema=csv_schema, enforceSchema=False).withColumns(
        parsed_columns
    )


def write_csv(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write CSV with a header, encoding nested columns as JSON, nulls as empty fields and empty strings as `""`."""
    serialized_df = df.withColumns(
        {f.name: F.to_json(f.name) for f in df.schema if _is_nested(f)}
    )
    _repartition_for_output(serialized_df, files).write.csv(
        path, mode="overwrite", lineSep="\n", **_CSV_OPTIONS
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table from a `.parquet` path, or from CSV with types looked up by column name.

    The table has no free text, so unlike `read_csv` this skips `multiLine` and large files stay splittable.
    """
    if _is_parquet(path):
        return read_parquet(spark, path)
    columns = spark.read.csv(path, header=True).columns
    schema = schemas.make_struct_type(
        **{name: schemas.FEATURE_TYPES.get(name, schemas.INT) for name in columns}
    )
    return spark.read.csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _repartition_for_output(df: DataFrame, files: int | None) -> DataFrame:
    return df.repartition(files) if files else df


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)
