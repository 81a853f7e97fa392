"""Streaming inference on feature rows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from reelwise.ml.boosting import TreeEnsemble
from reelwise.plans.models import build_rating_examples
from reelwise.sources.files import read_parquet
from reelwise.sources.schemas import DOUBLE, LONG, make_struct_type
from reelwise.streaming.arrivals import start

_PREDICTIONS_SCHEMA = make_struct_type(
    row_id=LONG, is_validation=BooleanType(), actual=DOUBLE, prediction=DOUBLE
)


def start_predictions_stream(
    features_df: DataFrame,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each feature row, using the boosted tree model saved at `model_path`."""
    scored_df = TreeEnsemble.load(features_df.sparkSession, model_path).transform(
        build_rating_examples(features_df)
    )
    output_df = scored_df.withColumnRenamed("label", "actual").select(
        _PREDICTIONS_SCHEMA.names
    )
    return start(
        output_df.writeStream.format("parquet").option(
            "path", f"{output_dir}/predictions"
        ),
        output_dir,
        trigger_interval,
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_parquet(spark, f"{output_dir}/predictions", _PREDICTIONS_SCHEMA)
