"""Delivery flags, cost to serve and the item-level fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.functions.timeparse import floor_days_between
from costlane.operators.geo import located_items
from costlane.schemas import FACT_COLUMNS

# Reverse logistics (return shipping) is charged at this multiple of freight.
REVERSE_FACTOR = 1.5
CANCELLED_STATUS = "canceled"


def delivery_flags(df: DataFrame) -> DataFrame:
    """Whole-day delay (floored, so only a full 24 h late counts) and the
    never-NULL delayed / cancelled / problem flags."""
    delay = floor_days_between(F.col("delivered_ts"), F.col("estimated_ts"))
    delayed = F.coalesce((delay > 0), F.lit(False)).cast("int")
    cancelled = F.coalesce(F.col("order_status") == F.lit(CANCELLED_STATUS), F.lit(False)).cast("int")
    return (df.withColumn("delivery_delay_days", delay)
              .withColumn("is_delayed", delayed)
              .withColumn("is_cancelled", cancelled)
              .withColumn("is_problem_order", F.greatest("is_delayed", "is_cancelled")))


def service_cost(df: DataFrame, reverse_factor: float = REVERSE_FACTOR) -> DataFrame:
    """Reverse-logistics cost (cancelled items only), total cost to serve and
    its share of price; the share is NULL for a zero or NULL price."""
    reverse = F.col("is_cancelled") * F.col("freight_value") * F.lit(reverse_factor)
    return (df.withColumn("reverse_logistics_cost", reverse)
              .withColumn("cost_to_serve", F.col("freight_value") + F.col("reverse_logistics_cost"))
              .withColumn("cost_pct_of_order", F.try_divide(F.col("cost_to_serve"), F.col("price"))))


def processed_orders(master: DataFrame) -> DataFrame:
    """The fact table: located master items with distance, flags and cost."""
    return service_cost(delivery_flags(located_items(master))).select(*FACT_COLUMNS)
