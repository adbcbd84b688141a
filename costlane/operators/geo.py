"""Zip-prefix centroids and seller-to-customer shipping distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.functions.geodesic import geodesic_km, valid_point

PAIR_COLUMNS = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Plain mean point per zip prefix; every recorded row counts, repeats and
    outliers included. Partial means are combined map-side, so a prefix that
    holds a large share of the rows does not load one task."""
    return (geolocation
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")))


def coordinate_pairs(master: DataFrame) -> DataFrame:
    """Distinct complete (seller point, customer point) pairs; direction matters."""
    return master.select(*PAIR_COLUMNS).dropna().distinct()


def locatable(df: DataFrame) -> F.Column:
    """Both ends have a usable point (coordinates present, latitude in range).

    Exactly the rows that get a distance; being a plain predicate on the
    input columns it pushes down, unlike a filter on the UDF's output."""
    return valid_point("seller_lat", "seller_lng") & valid_point("customer_lat", "customer_lng")


def with_shipping_distance(master: DataFrame) -> DataFrame:
    """Adds ``distance_km``: WGS-84 geodesic from the seller's to the
    customer's zip centroid; NULL when either point is unusable."""
    return master.withColumn("distance_km", geodesic_km("seller_lat", "seller_lng",
                                                        "customer_lat", "customer_lng"))


def located_items(master: DataFrame) -> DataFrame:
    """Master rows that get a distance, with the distance attached."""
    return with_shipping_distance(master.where(locatable(master)))


def unlocated_items(master: DataFrame) -> DataFrame:
    """Master rows with no distance, and which side lacks a usable point."""
    cust_ok = valid_point("customer_lat", "customer_lng")
    sell_ok = valid_point("seller_lat", "seller_lng")
    return (master.where(~(cust_ok & sell_ok))
            .select("order_id", "order_item_id",
                    F.when(~cust_ok & ~sell_ok, "both")
                     .when(~cust_ok, "customer").otherwise("seller").alias("missing_side")))
