"""Tables persisted across job runs: the entity store and the film API response store.

Jobs accept either table as plain Parquet or as a versioned store. A store path can be its own
directory or the output directory of the job that wrote it. Any other input raises an error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from reelwise.plans.enrichment import earliest_per_title
from reelwise.sources.files import read_validated_parquet
from reelwise.sources.schemas import (
    CACHE_SCHEMA,
    ENTITIES_SCHEMA,
    INT,
    RESPONSES_SCHEMA,
    TEXT,
)
from reelwise.sources.versioned import VersionedTable


@dataclass(frozen=True)
class StoreKind:
    """Store definition: its directory `name` in a job's output, `content` schema and `provenance` columns."""

    name: str
    content: StructType
    provenance: list[StructField]
    current: Callable[[DataFrame], DataFrame] = lambda df: df

    def at(self, spark: SparkSession, folder: str) -> VersionedTable:
        return VersionedTable(
            spark, folder, StructType([*self.content, *self.provenance])
        )

    def find(self, spark: SparkSession, path: str) -> VersionedTable | None:
        """Return the store at `path` or `path/<name>`, or None if neither has any commits."""
        candidates = (
            self.at(spark, folder) for folder in (path, f"{path}/{self.name}")
        )
        return next((table for table in candidates if table.next_version), None)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current contents of the store or Parquet table at `path`."""
        if table := self.find(spark, path):
            return self.current(table.read()).select(self.content.names)
        return read_validated_parquet(spark, path, self.content)


ENTITY_STORE = StoreKind("entities", ENTITIES_SCHEMA, [StructField("outcome", TEXT)])

# Deduplicate on read: a stream may store several responses per title before it drops the later ones.
ANSWER_STORE = StoreKind(
    "cache",
    CACHE_SCHEMA,
    [
        RESPONSES_SCHEMA["response_id"],
        RESPONSES_SCHEMA["fetched_at"],
        StructField("run", INT),
    ],
    earliest_per_title,
)
