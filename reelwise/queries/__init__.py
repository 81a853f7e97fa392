"""Predefined queries over a warehouse folder. Each takes (spark, folder) and returns a DataFrame.

A query that wraps a job runs the full job and writes its files to a scratch folder. The
`*_sql` modules define equivalent queries in DuckDB SQL, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelwise.queries import (
    analysis,
    catalog,
    dump,
    enrichment,
    models,
    statistics,
    streams,
    tags,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            dump,
            catalog,
            enrichment,
            tags,
            analysis,
            statistics,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
