"""Shared pieces of the streaming jobs: file streams of raw exports and
idempotent per-micro-batch writes.

Every micro-batch writes its rows as a new attempt under its batch id and
then commits that attempt with a one-line marker. Readers take, per batch,
the newest committed attempt, so a batch that is replayed after a restart
(Structured Streaming replays the last uncommitted batch from its checkpoint)
supersedes its earlier output instead of adding to it, and an attempt that
stopped midway is never read. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from costlane.schemas import RAW_SCHEMAS
from costlane.sources.store import Workspace


# What a stream remembers lies on disk, and a batch saves only what it changed. So memory and
# the time for a batch stay the same however much has arrived, and late rows still find theirs.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def landing_path(landing_dir: str, name: str) -> str:
    """Files and folders of raw table ``name``: ``<name>*.parquet`` in the landing
    folder. All files in such a folder belong to the table."""
    return f"{landing_dir.rstrip('/')}/{name}*.parquet"


def raw_stream(spark: SparkSession, landing_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files of raw table ``name`` as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path(landing_dir, name))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt, then commit it."""
    attempt = f"a{int(time.time() * 1000):015d}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch long, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{path}/_committed/{batch_id:015d}-{attempt}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of every committed batch (its newest committed attempt), with a
    ``batch`` column; None before the first commit."""
    data = read_or_none(spark, path)
    if data is None:
        return None
    try:
        markers = spark.read.schema("batch long, attempt string").json(f"{path}/_committed/*/part-*")
        markers.schema
    except AnalysisException:
        return None
    newest = markers.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (data.withColumn("batch", F.col("batch").cast("long"))
            .join(newest, ["batch", "attempt"], "left_semi").drop("attempt"))


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Rows of one committed batch (its newest committed attempt); no other is read."""
    markers = spark.read.schema("batch long, attempt string").json(f"{path}/_committed/{batch_id:015d}-*/part-*")
    attempt = markers.agg(F.max("attempt")).first()[0]
    return spark.read.parquet(f"{path}/batch={batch_id}/attempt={attempt}")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def stream_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Streaming state is kept per landing folder (not per file set, since
    files keep arriving)."""
    return Workspace(spark, f"{data_dir.rstrip('/')}#stream")
