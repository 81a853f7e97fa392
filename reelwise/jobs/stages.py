"""Shared job utilities: resumable stages and the strict-mode data quality check."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources import filesystem


class DataQualityError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


def fail_on_problems(problems_df: DataFrame, report_path: str) -> None:
    if rows := problems_df.take(1):
        summary = {name: str(value)[:200] for name, value in rows[0].asDict().items()}
        raise DataQualityError(
            f"stopped at {summary}; all problems are listed in {report_path}"
        )


@dataclass(frozen=True)
class Stages:
    """Stage runner for a resumable job, with one output directory per stage.

    Each completed stage gets a marker file named with a fingerprint of the input files. A rerun
    skips completed stages unless the inputs have changed.
    """

    spark: SparkSession
    folder: str
    fingerprint: str

    @classmethod
    def reading(
        cls, spark: SparkSession, input_paths: list[str], folder: str
    ) -> Stages:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(input_paths)
        )
        fingerprint_expr = F.hex(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        )
        return cls(
            spark, folder, files_df.agg(fingerprint_expr).collect()[0][0] or "EMPTY"
        )

    def run(self, name: str, write: Callable[[str], object]) -> str:
        """Return the output path of stage `name`, calling `write` to overwrite it unless the stage is complete."""
        path = f"{self.folder}/{name}"
        marker_path = f"{path}/_FINISHED_{self.fingerprint}"
        if not filesystem.exists(self.spark, marker_path):
            write(path)
            filesystem.write_bytes(self.spark, marker_path)
        return path
