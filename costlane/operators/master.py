"""The item-grain master table: orders, items and their dimensions joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.schemas import MASTER_COLUMNS
from costlane.operators.orders import clean_orders, primary_payment
from costlane.operators.geo import zip_centroids


def distinct_items(order_items: DataFrame) -> DataFrame:
    """Order lines with identical repeats removed (a hash aggregate on the
    whole row); clustering by ``order_id`` first lets the order join reuse
    this partitioning instead of shuffling the items again."""
    return order_items.repartition("order_id").distinct()


def master_table(shop_orders: DataFrame, order_items: DataFrame, order_payments: DataFrame,
                 customers: DataFrame, sellers: DataFrame, products: DataFrame,
                 geolocation: DataFrame, *, orders: DataFrame | None = None,
                 payments: DataFrame | None = None, centroids: DataFrame | None = None) -> DataFrame:
    """One row per distinct order line whose order is in ``clean_orders``.

    Order-side lookups (customer, customer centroid) are joined at order grain
    and seller-side ones (seller, seller centroid) at seller grain before
    meeting the items, so the wide item rows are shuffled as few times as
    possible.
    Dimension tables are left-joined; AQE turns a join into a broadcast only
    when the measured side is under the broadcast threshold and splits skewed
    partitions (a hot seller or zip prefix) otherwise. Keys of every joined
    side are unique, so the row count never exceeds the distinct item count.
    """
    orders = orders if orders is not None else clean_orders(shop_orders)
    payments = payments if payments is not None else primary_payment(order_payments)
    centroids = centroids if centroids is not None else zip_centroids(geolocation)

    cust_pt = centroids.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                               F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    sell_pt = centroids.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                               F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))

    order_side = (orders
                  .join(customers.select("customer_id", "customer_zip_code_prefix",
                                         "customer_city", "customer_state"),
                        "customer_id", "left")
                  .join(cust_pt, "customer_zip_code_prefix", "left"))

    items = distinct_items(order_items).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    item_side = (items
                 .join(order_side, "order_id", "inner")
                 .join(payments.select("order_id", "payment_type", "payment_installments"),
                       "order_id", "left"))
    # Sellers meet their centroid at seller grain, so the item rows are
    # shuffled once for the whole seller lookup.
    seller_side = (sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
                   .join(sell_pt, "seller_zip_code_prefix", "left"))
    enriched = (item_side
                .join(products.select("product_id", "product_category_name"), "product_id", "left")
                .join(seller_side, "seller_id", "left"))
    return enriched.select(*MASTER_COLUMNS)
