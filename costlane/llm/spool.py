"""Intermediate tables in the shared checkpoint folder.

Iterative jobs write what they have so far and read it back. That cuts the
lineage, survives lost executors, and gives Spark the real size of the table
when it plans the next join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.sources.store import shared_root

# Ids that may be broadcast at once: 8 bytes each, about 100 MB as a hash table.
BROADCAST_IDS = 4_000_000


class Spool:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/costlane/llm/{job}-{uuid.uuid4().hex}"
        self._tables = 0

    def path(self, name: str) -> str:
        """A path in the folder that no earlier call returned."""
        self._tables += 1
        return f"{self.root}/{self._tables:03d}-{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def few(ids: DataFrame) -> DataFrame:
    """A spooled table of ids, to be broadcast if counted to be few, else as it is."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def drop_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` doesn't occur in the spooled table ``ids``."""
    return df.join(few(ids), key, "left_anti")
