"""Order-grain relations: cleaned orders and each order's primary payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.functions.timeparse import parse_export_time


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders that have purchase-time text, with three times parsed.

    Identical repeated rows count once. The rows are clustered by
    ``order_id`` before the de-duplication (a hash aggregate on the whole row,
    satisfied by that clustering), so the result stays partitioned by order
    for the joins that follow. The filter tests the raw text: unparsable
    purchase text is kept as NULL.
    """
    return (shop_orders
            .where(F.col("order_purchase_timestamp").isNotNull())
            .repartition("order_id")
            .distinct()
            .select("order_id", "customer_id", "order_status",
                    parse_export_time("order_purchase_timestamp").alias("purchase_ts"),
                    parse_export_time("order_delivered_customer_date").alias("delivered_ts"),
                    parse_export_time("order_estimated_delivery_date").alias("estimated_ts")))


def primary_payment(order_payments: DataFrame) -> DataFrame:
    """Each order's single largest payment row (not a sum), ties to the lowest
    ``payment_sequential``.

    Written as one hash aggregate taking the maximum of a
    (value, -sequence, ...) struct, so partial maxima are combined map-side and
    no per-order sort is needed; repeated rows cannot change a maximum.
    """
    best = F.max(F.struct(
        F.col("payment_value").alias("v"),
        (-F.col("payment_sequential")).alias("neg_seq"),
        F.col("payment_type").alias("t"),
        F.col("payment_installments").alias("i")))
    return (order_payments
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(best.alias("p"))
            .select("order_id",
                    F.col("p.t").alias("payment_type"),
                    F.col("p.i").alias("payment_installments"),
                    F.col("p.v").alias("payment_value")))
