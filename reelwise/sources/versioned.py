"""A Parquet table that can be updated safely without a transactional table format."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.sources import filesystem

_ADDS = "_COMMIT_ADDS"
_REPLACES = "_COMMIT_REPLACES"
_NOTE = "_note.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one Parquet directory per version. Each version is an append or an overwrite.

    A version is committed once its empty marker file exists, and is then immutable. An interrupted
    write therefore leaves the table unchanged, and a write may read the table it updates.
    Concurrent writers are not supported. Superseded versions are left to the owner's retention policy.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def next_version(self) -> int:
        """The version number of the next commit, or 0 if nothing has been committed."""
        return max(self._live_versions(), default=-1) + 1

    def read(self) -> DataFrame:
        paths = [self._path(version) for version in self._live_versions()]
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def last_note(self) -> Any:
        """Return the latest commit metadata (`note`) among the live versions, or None."""
        for version in self._live_versions():
            path = f"{self._path(version)}/{_NOTE}"
            if filesystem.exists(self.spark, path):
                return json.loads(filesystem.read_bytes(self.spark, path))
        return None

    def append(self, df: DataFrame, note: Any = None) -> None:
        self._commit(df, _ADDS, note)

    def replace(self, df: DataFrame, note: Any = None) -> None:
        self._commit(df, _REPLACES, note)

    def _commit(self, df: DataFrame, marker: str, note: Any) -> None:
        path = self._path(self.next_version)
        df.to(self.schema).write.parquet(path, mode="overwrite")
        if note is not None:
            filesystem.write_bytes(
                self.spark, f"{path}/{_NOTE}", json.dumps(note).encode()
            )
        filesystem.write_bytes(self.spark, f"{path}/{marker}")

    def _live_versions(self) -> list[int]:
        """Return the committed versions, newest first, back to and including the latest overwrite."""
        versions = []
        for path in filesystem.glob_descending(
            self.spark, f"{self.folder}/v*/_COMMIT_*"
        ):
            version_dir, marker = path.split("/")[-2:]
            versions.append(int(version_dir[1:]))
            if marker == _REPLACES:
                break
        return versions

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:08d}"
