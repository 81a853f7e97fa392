"""Helpers for creating a Spark session, shipping code to executors and running concurrent actions."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reelwise.sources.filesystem import write_bytes
from reelwise.sources.scratch import new_scratch_path

T = TypeVar("T")

# These settings only affect performance: results are the same in any session.
PERFORMANCE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def build_session(
    app_name: str = "reelwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**PERFORMANCE_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in set(package_dir.rglob("*.py")) - set(
                    package_dir.rglob("*_sql.py")
                ):
                    zip_file.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{new_scratch_path(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            write_bytes(spark, path, archive.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
