"""Combine the data for all charts into one long-format table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.frames import stack
from reelwise.operators.regression import LINEAR_FIT_COLUMNS


class ChartData(NamedTuple):
    null_profile: DataFrame
    correlations: DataFrame
    lines: DataFrame


def build_chart_figures(
    charts: ChartData, genre_labels: Mapping[str, str]
) -> DataFrame:
    """Return one row per chart statistic. Genre columns are reported as 'genre:<label>' using `genre_labels`."""

    def unpivot_statistics(chart: str, df: DataFrame, *statistics: str) -> DataFrame:
        values = stack({name: F.col(name) for name in statistics}, "statistic", "value")
        return df.select(F.lit(chart).alias("chart"), "col_x", "col_y", "n", values)

    null_profile = charts.null_profile.withColumns(
        dict.fromkeys(("col_x", "col_y"), F.col("columns"))
    )
    return (
        unpivot_statistics("missing", null_profile, "percent_nan")
        .union(unpivot_statistics("correlation", charts.correlations, "r"))
        .union(unpivot_statistics("line", charts.lines, *LINEAR_FIT_COLUMNS[1:]))
        .replace(
            {column: f"genre:{label}" for column, label in genre_labels.items()},
            subset=["col_x", "col_y"],
        )
        .select("chart", "col_x", "col_y", "statistic", "n", "value")
    )
