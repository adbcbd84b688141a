"""How sure the ranking of costly corridors is.

A bootstrap ranks the corridors again in many resamples of the orders. Drawing as many
orders as there are, with replacement, gives each order a nearly Poisson-distributed number
of copies. That number is a hash of the order and the resample, so all resamples are made in
one pass over the items, an order's items stay together, and every run draws the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from costlane.operators.corridors import rank_corridors
from costlane.schemas import CORRIDOR_KEYS

RESAMPLES = 1000
TOP = 10
# Cost shares are added as whole multiples of this, so the order of additions doesn't matter.
_UNIT = 2.0 ** -20
_COPIES_UP_TO = 12
_ROWS_AT_ONCE = 2000


def poisson_copies(orders: np.ndarray, resamples: int) -> np.ndarray:
    """How often each order, given by a 64-bit hash, is drawn in each resample."""
    mixed = orders.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    uniform = (mixed >> np.uint64(11)) / 2.0 ** 53
    chances = np.exp(-1.0) / np.cumprod(np.maximum(1, np.arange(_COPIES_UP_TO)))
    return np.searchsorted(np.cumsum(chances), uniform.ravel(), side="right").reshape(uniform.shape)


def _resampled_sums(fact: DataFrame, resamples: int) -> DataFrame:
    """For each corridor the number and the summed cost share of its drawn items, as arrays
    with an entry for each resample. A task keeps one pair of arrays for each corridor that it
    meets; corridors are as many as categories times states at most."""
    schema = ", ".join(f"{key} string" for key in CORRIDOR_KEYS) + ", n array<long>, total array<long>"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                some = batch.iloc[at: at + _ROWS_AT_ONCE]
                copies = poisson_copies(some["draw"].to_numpy().view(np.uint64), resamples)
                units = np.round(some["share"].to_numpy() / _UNIT).astype(np.int64)
                for corridor, rows in some.groupby(list(CORRIDOR_KEYS)).indices.items():
                    own = np.stack([copies[rows].sum(axis=0), units[rows] @ copies[rows]])
                    sums[corridor] = sums[corridor] + own if corridor in sums else own
        for corridor, (n, total) in sums.items():
            yield pd.DataFrame([(*corridor, n, total)], columns=[*CORRIDOR_KEYS, "n", "total"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(n=[np.sum(parts["n"].tolist(), axis=0)], total=[np.sum(parts["total"].tolist(), axis=0)])

    items = fact.where(" and ".join(f"{name} is not null" for name in (*CORRIDOR_KEYS, "cost_pct_of_order"))).select(
        *CORRIDOR_KEYS, F.xxhash64("order_id").alias("draw"), F.col("cost_pct_of_order").alias("share"))
    return items.mapInPandas(add, schema).groupBy(*CORRIDOR_KEYS).applyInPandas(merge, schema)


def rank_confidence(fact: DataFrame, corridors: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Each corridor's rank with the 5th and 95th percentile of its ranks over all resamples,
    and the share of them that rank it among the first ten. A corridor sits out a resample
    that draws none of its items; without any cost share, it has a rank only."""
    sums = _resampled_sums(fact, resamples).join(corridors.select(*CORRIDOR_KEYS), list(CORRIDOR_KEYS), "left_semi")
    drawn = sums.select(*CORRIDOR_KEYS, F.posexplode(F.arrays_zip("n", "total")).alias("resample", "x")).where("x.n > 0")
    order = Window.partitionBy("resample").orderBy((F.col("x.total") / F.col("x.n")).desc(), *CORRIDOR_KEYS)
    rank = F.col("drawn_rank")
    spread = drawn.withColumn("drawn_rank", F.row_number().over(order)).groupBy(*CORRIDOR_KEYS).agg(
        F.percentile(rank, F.lit(0.05)).alias("low"), F.percentile(rank, F.lit(0.95)).alias("high"),
        F.avg((rank <= TOP).cast("int")).alias("top10_share"))
    return rank_corridors(corridors).join(spread, list(CORRIDOR_KEYS), "left").select(
        *CORRIDOR_KEYS, "rank", "avg_cost_pct", F.floor("low").cast("int").alias("rank_low"),
        F.ceil("high").cast("int").alias("rank_high"), "top10_share")
