"""How corridors' cost shares change over the months: periods of steady cost, and quantiles.

Both work on one summary for each corridor and month. Periods are cut from counts, means and
squared differences, quantiles are read from mergeable sketches, so items are read once and
a new month only adds its own summaries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from costlane.operators.corridors import MIN_ITEMS
from costlane.schemas import CORRIDOR_KEYS

SHARE = "cost_pct_of_order"
# Values that a sketch level holds. Ranks are then off by about 0.3 %, and up to so many
# values are kept exactly.
SKETCH_SIZE = 1024
_PERIODS = ("product_category_name string, customer_state string, period int, first_month string, last_month string, "
            "n_items long, avg_cost_pct double, change double")
_TIE = 1e-9


def _month() -> Column:
    return F.date_format("purchase_ts", "yyyy-MM").alias("month")


def _usable(fact: DataFrame) -> DataFrame:
    return fact.where(" and ".join(f"{name} is not null" for name in (*CORRIDOR_KEYS, "purchase_ts", SHARE)))


def steady_periods(n: np.ndarray, mean: np.ndarray, within: np.ndarray, least: int = MIN_ITEMS) -> list[int]:
    """Where each period starts when months are divided so that the squared differences from
    the periods' means, and a fixed price for each further period, are smallest in total.

    A month has ``n`` items with a ``mean`` and the sum ``within`` of their squared differences
    from it; each period has at least ``least`` items. The price is 2 v ln(items) with the
    items' variance v. Of equal totals, fewer periods win, then the earlier first change. The
    best division of what follows is found once for each month, from the last to the first."""
    items, months = n.sum(), len(n)
    mean = mean - (n * mean).sum() / items
    held, sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * mean, within + n * mean ** 2))
    price = 2 * squares[-1] / max(items - 1, 1) * math.log(items)
    best: list[tuple[float, list[int]] | None] = [None] * months + [(-price, [])]
    for start in range(months - 1, -1, -1):
        for end in range(start + 1, months + 1):
            count = held[end] - held[start]
            if count < least or best[end] is None:
                continue
            spread = max(0.0, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / count)
            total, starts = best[end][0] + spread + price, [start, *best[end][1]]
            known = best[start]
            if known is None or total < known[0] - _TIE or (
                    total <= known[0] + _TIE and (len(starts), starts) < (len(known[1]), known[1])):
                best[start] = (total, starts)
    return best[0][1] if best[0] else []


def _divide(corridor: pd.DataFrame) -> pd.DataFrame:
    corridor = corridor.sort_values("month")
    n, mean = corridor["n"].to_numpy("float64"), corridor["mean"].to_numpy("float64")
    starts = steady_periods(n, mean, corridor["within"].to_numpy("float64"))
    rows, before = [], None
    for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(n)])):
        average = float((n[start:end] * mean[start:end]).sum() / n[start:end].sum())
        rows.append((*corridor[list(CORRIDOR_KEYS)].iloc[0], i + 1, corridor["month"].iloc[start], corridor["month"].iloc[end - 1],
                     int(n[start:end].sum()), average, None if before is None else average - before))
        before = average
    return pd.DataFrame(rows, columns=[part.split()[0] for part in _PERIODS.split(", ")])


def cost_shifts(fact: DataFrame) -> DataFrame:
    """The periods of steady cost share of each corridor with enough items. Only monthly sums
    of a corridor come together, never its items."""
    by_month = _usable(fact).groupBy(*CORRIDOR_KEYS, _month()).agg(
        F.count("*").alias("n"), F.avg(SHARE).alias("mean"), (F.var_pop(SHARE) * F.count("*")).alias("within"))
    return by_month.groupBy(*CORRIDOR_KEYS).applyInPandas(_divide, _PERIODS)


def month_sketches(fact: DataFrame) -> DataFrame:
    """A quantile sketch of the cost shares of each corridor and month. The sketches of new
    months' items can be appended to those of earlier ones."""
    return _usable(fact).groupBy(*CORRIDOR_KEYS, _month()).agg(
        F.count("*").alias("n_items"), F.kll_sketch_agg_double(SHARE, SKETCH_SIZE).alias("sketch"))


def cost_percentiles(sketches: DataFrame) -> DataFrame:
    """Median and 90th percentile of each corridor's month, and of all its months up to then."""
    to_date = Window.partitionBy(*CORRIDOR_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.withColumn("n_to_date", F.sum("n_items").over(to_date)).withColumn(
        "merged", F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(to_date))
    quantile = lambda sketch, share: F.kll_sketch_get_quantile_double(sketch, F.lit(share))
    return merged.select(
        *CORRIDOR_KEYS, "month", "n_items", quantile("sketch", 0.5).alias("median"), quantile("sketch", 0.9).alias("p90"),
        "n_to_date", quantile("merged", 0.5).alias("median_to_date"), quantile("merged", 0.9).alias("p90_to_date"))
