"""Corridor summary maintained incrementally by the streaming fact job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlane.streaming.fact_stream import FactStream


def streaming_corridor_summary(spark: SparkSession, data_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming fact job over the files present and return the
    maintained corridor summary (corridors with at least five items)."""
    job = FactStream(spark, data_dir)
    job.run(max_files_per_trigger)
    return job.corridor_summary()
