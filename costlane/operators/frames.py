"""Small helpers for combining one-row aggregate results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (an aggregate) to every row of
    ``df``: an equi-join on a constant key against a broadcast side that holds
    exactly one row by construction."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates as one row."""
    return reduce(attach_row, frames)
