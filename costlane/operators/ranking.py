"""Global ordering without funnelling rows through one task.

A window with no PARTITION BY sends every row to a single task. Here the rows
are range-partitioned and sorted within partitions; each row's position comes
from ``monotonically_increasing_id`` (partition index in the high bits, row
index in the low 33 bits) plus a per-partition offset from a table with one
row per partition. Both consumers of the sorted rows share one exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from costlane.operators.frames import attach_row
from costlane.sources.store import shared_root

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Adds a 1-based position ``name`` following ``order`` over the whole
    frame. ``order`` should be a total order (include keys to break ties)."""
    shared_root(df.sparkSession)  # a reliable checkpoint folder must exist
    # No fixed partition count: AQE may merge small adjacent range partitions,
    # which keeps their order.
    sorted_df = (df.repartitionByRange(*order)
                 .sortWithinPartitions(*order)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = (sorted_df.groupBy(F.shiftright("_mid", 33).alias("_part"))
             .agg(F.count(F.lit(1)).alias("_n")))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = (sorted_df.withColumn("_part", F.shiftright("_mid", 33))
              .join(F.broadcast(offsets), "_part")
              .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0))
                                 + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")))
    return ranked.drop("_mid", "_part", "_offset")


def exact_quantile(df: DataFrame, value: str, q: float) -> DataFrame:
    """One row ``(quantile, n)``: the ``q`` quantile of non-NULL ``value``,
    linearly interpolated between order statistics at position q*(n-1)
    (0-based), as numpy's default. Only the two bracketing order statistics
    are selected after a distributed ranking; nothing is collected."""
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(F.col(value).alias("_v"))
    ranked = global_row_number(vals, [F.col("_v").asc()], "_r")
    n = vals.agg(F.count(F.lit(1)).alias("n"))
    pos = n.select("n", (F.lit(q) * (F.col("n") - 1)).alias("_pos"))
    picks = (attach_row(ranked, pos)
             .where((F.col("_r") - 1 == F.floor("_pos")) | (F.col("_r") - 1 == F.ceil("_pos")))
             .groupBy("n", "_pos")
             .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")))
    frac = F.col("_pos") - F.floor("_pos")
    result = picks.select((F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("quantile"),
                          F.col("n").cast("bigint").alias("n"))
    # No values: one row with a NULL quantile and n = 0.
    return (n.select(F.col("n").cast("bigint").alias("n"))
            .join(result.select("quantile", F.col("n").alias("_n2")),
                  F.col("n") == F.col("_n2"), "left")
            .select("quantile", "n"))


def hashed_sample(rows: DataFrame, n: int, k: int, seed: int) -> np.ndarray:
    """The ``features`` of about ``k`` of ``n`` rows, or of all if there are fewer: those
    with the smallest seeded hash of row_id. Most others are dropped before the sort, as
    each task would send its own ``k`` smallest."""
    place = F.xxhash64(F.lit(seed), "row_id")
    if n > 1.1 * k:
        rows = rows.where(place < int(1.1 * k / n * 2.0 ** 64) - 2 ** 63)
    found = rows.orderBy(place, "row_id").limit(k).select("features").toPandas()["features"]
    return np.vstack(found.to_numpy()) if len(found) else np.zeros((0, 0))
