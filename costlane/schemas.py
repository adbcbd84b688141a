"""Declared schemas of the raw marketplace exports.

Raw tables are read by column name and cast to these types; columns that an
export adds are ignored. Times stay text here and are parsed by the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Column lists of the derived relations, in output order.
MASTER_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "customer_id", "order_status", "purchase_ts", "delivered_ts", "estimated_ts",
    "product_category_name", "customer_zip_code_prefix", "customer_city",
    "customer_state", "seller_zip_code_prefix", "seller_city", "seller_state",
    "payment_type", "payment_installments", "customer_lat", "customer_lng",
    "seller_lat", "seller_lng")

FACT_COLUMNS: tuple[str, ...] = MASTER_COLUMNS + (
    "distance_km", "delivery_delay_days", "is_delayed", "is_cancelled",
    "is_problem_order", "reverse_logistics_cost", "cost_to_serve", "cost_pct_of_order")

CORRIDOR_KEYS: tuple[str, str] = ("product_category_name", "customer_state")
