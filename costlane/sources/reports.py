"""Small result files written next to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row summary as a single JSON object file in a new folder."""
    df.coalesce(1).write.mode("errorifexists").json(path)


def read_json_record(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
