"""Who causes late and costly deliveries, and what they do to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from costlane.functions.timeparse import floor_days_between, parse_export_time
from costlane.operators.cost import CANCELLED_STATUS
from costlane.operators.frames import attach_row
from costlane.operators.master import distinct_items

DELIVERED_STATUS = "delivered"
# Means reported per seller and per state: output name and fact column.
SELLER_MEANS = (("avg_cost_to_serve", "cost_to_serve"), ("avg_cost_pct", "cost_pct_of_order"),
                ("problem_rate", "is_problem_order"))


def seller_cost_to_serve(fact: DataFrame) -> DataFrame:
    """One row per seller with the means of its items and of all items shipped from
    its state. Sums and counts per seller are added up to those of the states, so
    the items are shuffled once and every item weighs the same in its state."""
    sellers = fact.groupBy("seller_id", "seller_state").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("cost_to_serve").alias("total_cost_to_serve"),
        *[F.sum(column).alias(f"sum_{name}") for name, column in SELLER_MEANS],
        *[F.count(column).alias(f"n_{name}") for name, column in SELLER_MEANS])
    states = sellers.groupBy(F.col("seller_state").alias("state")).agg(*[
        F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(f"state_{name}") for name, _ in SELLER_MEANS])
    return sellers.join(states, F.col("seller_state").eqNullSafe(F.col("state"))).select(
        "seller_id", "seller_state", "n_items", "total_cost_to_serve",
        *[F.try_divide(f"sum_{name}", f"n_{name}").alias(name) for name, _ in SELLER_MEANS],
        *[f"state_{name}" for name, _ in SELLER_MEANS])


def _days(earlier: str, later: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(earlier), F.col(later)) / F.lit(86400)


def lane_delay_causes(fact: DataFrame, shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Late items of each seller-state to customer-state lane, by whether the seller
    handed them over after its deadline, and the lane's mean handling and transit days."""
    handed = shop_orders.select("order_id", parse_export_time("order_delivered_carrier_date").alias("handed_ts")).distinct()
    due = order_items.select("order_id", "order_item_id", parse_export_time("shipping_limit_date").alias("due_ts")).distinct()
    items = (fact.select("order_id", "order_item_id", "seller_state", "customer_state", "is_delayed",
                         "purchase_ts", "delivered_ts")
             .join(due, ["order_id", "order_item_id"], "left").join(handed, "order_id", "left"))
    delayed = F.col("is_delayed") == 1
    in_time = F.col("handed_ts") <= F.col("due_ts")
    return items.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if(delayed).alias("n_delayed"),
        F.count_if(delayed & ~in_time).alias("n_seller_late"), F.count_if(delayed & in_time).alias("n_carrier_late"),
        F.count_if(delayed & in_time.isNull()).alias("n_unknown"),
        F.avg(_days("purchase_ts", "handed_ts")).alias("avg_handling_days"),
        F.avg(_days("handed_ts", "delivered_ts")).alias("avg_transit_days"))


def review_score_by_delay(orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Reviews of each whole-day delivery delay (NULL if a time is missing). Repeated
    reviews of an order count once; comments are never read."""
    reviews = order_reviews.select("order_id", "review_id", "review_score").distinct()
    delay = floor_days_between(F.col("delivered_ts"), F.col("estimated_ts"))
    return (reviews.join(orders.select("order_id", delay.alias("delivery_delay_days")), "order_id")
            .groupBy("delivery_delay_days")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"),
                 F.avg((F.col("review_score") == 1).cast("int")).alias("one_star_share")))


def overdue_open_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders past their promised date at the latest purchase, neither delivered nor
    cancelled, with their items' number and value."""
    now = orders.agg(F.max("purchase_ts").alias("now"))
    closed = F.coalesce(F.col("order_status").isin(DELIVERED_STATUS, CANCELLED_STATUS), F.lit(False))
    overdue = (attach_row(orders.where(F.col("delivered_ts").isNull() & ~closed), now)
               .where("estimated_ts < now")
               .select("order_id", "customer_id", "order_status", "estimated_ts",
                       floor_days_between(F.col("now"), F.col("estimated_ts")).alias("days_overdue")))
    # Few orders are overdue: other items are dropped before the de-duplication.
    wanted = order_items.join(overdue.select("order_id"), "order_id", "left_semi")
    values = distinct_items(wanted).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("order_value"))
    return overdue.join(values, "order_id", "left").fillna(0, ["n_items", "order_value"])
