"""Size limits tunable through the Spark configuration. They affect query plans but never results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a join key that would produce more rows than this is split across tasks.
JOIN_ROWS_PER_KEY = ConfigLimit("spark.reelwise.join.rowsPerKey", 250_000)

# Approximate maximum number of rows per cogroup side that a Python task compares at once.
GROUP_ROWS = ConfigLimit("spark.reelwise.cogroup.rows", 16_384)

# Minimum rows per shard for boosting to use more than two shards. Below this, task startup overhead dominates.
BOOSTING_SHARD_ROWS = ConfigLimit("spark.reelwise.boosting.shardRows", 50_000)
