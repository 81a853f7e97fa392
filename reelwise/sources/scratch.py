"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.filesystem import ManagedFolder, make_temporary_folder

_application_folders: dict[tuple[str, str], str] = {}
_folder_lock = Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is valid until the application ends."""
    root = get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _folder_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = make_temporary_folder(
                spark, root, "reelwise"
            )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage, keeps generated ids stable, and gives the optimizer
    the table's actual size, which it uses to choose between broadcast and shuffle joins.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Materialize `df` and read it in a new session with `settings` applied. The caller's session is unchanged."""
    session = df.sparkSession.newSession()
    for key, value in {
        **df.sparkSession.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session.read.schema(df.schema).parquet(*sorted(materialize(df).inputFiles()))


class IterationCheckpoint:
    """Checkpoint for iterative algorithms. Like `materialize`, but each write deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df`. It may be derived from the previous checkpoint, which cannot be read afterwards."""
        spark = df.sparkSession
        folder = ManagedFolder(spark, get_checkpoint_root(spark), "reelwise-loop")
        state_df = _write_and_reload(df, f"{folder.path}/state")
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return state_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
