"""When open orders will arrive, from how long delivered ones took.

Open orders have taken some time already and will take more, so leaving them out would make
deliveries look faster than they are. The survival estimate (Kaplan-Meier) counts each of
them as still on its way up to its age. It needs only the numbers of orders per state and
day, so nothing but those is grouped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from costlane.functions.timeparse import floor_days_between
from costlane.operators.cost import CANCELLED_STATUS
from costlane.operators.delivery import DELIVERED_STATUS
from costlane.operators.frames import attach_row

_CURVE = "state string, still_open array<double>, median_days_left array<long>"


def order_spans(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_state, is_open, span, promised): whole days from purchase to the
    delivery or, for open orders, to the latest purchase of all, and to the promised date.

    Cancelled orders, those without a purchase time, and those whose delivery is missing or
    lies before the purchase are left out. A delivery after the latest purchase counts as open."""
    now = orders.agg(F.max("purchase_ts").alias("now"))
    status_is = lambda status: F.coalesce(F.col("order_status") == status, F.lit(False))
    delivered = F.col("delivered_ts")
    usable = (F.col("purchase_ts").isNotNull() & ~status_is(CANCELLED_STATUS)
              & F.coalesce(delivered >= F.col("purchase_ts"), ~status_is(DELIVERED_STATUS)))
    is_open = delivered.isNull() | (delivered > F.col("now"))
    states = customers.select("customer_id", "customer_state").distinct()
    return attach_row(orders.where(usable), now).join(states, "customer_id", "left").select(
        "order_id", "customer_state", is_open.alias("is_open"),
        floor_days_between(F.when(is_open, F.col("now")).otherwise(delivered), F.col("purchase_ts")).alias("span"),
        floor_days_between(F.col("estimated_ts"), F.col("purchase_ts")).alias("promised"))


def _survival(counts: pd.DataFrame) -> pd.DataFrame:
    """The curve of one state from its numbers of delivered and open orders per day."""
    days = int(counts["span"].max()) + 1
    delivered = np.bincount(counts["span"], counts["delivered"], days)
    at_risk = np.cumsum(np.bincount(counts["span"], counts["delivered"] + counts["open"], days)[::-1])[::-1]
    still_open = np.cumprod(1 - delivered / np.maximum(at_risk, 1))
    # The curve never rises, so the first day with at most half of a share is found by search.
    half = np.searchsorted(-still_open, -still_open * (0.5 + 1e-9))
    left = [int(day - age) if day < days else None for age, day in enumerate(np.maximum(half, np.arange(days) + 1))]
    return pd.DataFrame({"state": [counts["customer_state"].iloc[0]], "still_open": [still_open], "median_days_left": [left]})


def survival_curves(spans: DataFrame) -> DataFrame:
    """For each state the share of orders that take longer than each number of days, and the
    median of the days left at each age (null if fewer than half of the orders have arrived by
    the end of the curve)."""
    counts = spans.groupBy("customer_state", "span").agg(
        F.count_if(~F.col("is_open")).alias("delivered"), F.count_if("is_open").alias("open"))
    return counts.groupBy("customer_state").applyInPandas(_survival, _CURVE)


def _share_after(days: Column) -> Column:
    """The share that takes longer than ``days``; after its end the curve stays as it is."""
    return F.get("still_open", F.least(days, F.size("still_open") - 1).cast("int"))


def forecast(spans: DataFrame) -> DataFrame:
    """(order_id, customer_state, age_days, late_chance, median_days_left) of each open order."""
    age, promised = F.col("span"), F.col("promised")
    late = F.when(promised <= age, F.lit(1.0)).when(promised.isNotNull(), _share_after(promised) / _share_after(age))
    return spans.where("is_open").join(survival_curves(spans), F.col("customer_state").eqNullSafe(F.col("state"))).select(
        "order_id", "customer_state", age.alias("age_days"), late.alias("late_chance"),
        F.get("median_days_left", age.cast("int")).alias("median_days_left"))
