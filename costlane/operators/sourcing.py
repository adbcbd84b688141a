"""How much nearer another seller of the same category is to each customer.

Sellers lie in cubes of 1 to 16,384 km, cut through the Earth, so neither the date line nor
the poles are edges. A seller in the customer's own cube bounds how far the nearest one can
be; only cubes within that reach are searched. All joins are between distinct zip-prefix
points of a category, so they don't grow with the number of items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from costlane.functions.geodesic import WGS84_A, WGS84_B, geodesic_km

CUSTOMER = ("product_category_name", "customer_lat", "customer_lng")
AXES = ("x", "y", "z")
TOP_LEVEL = 14
# Sellers at most a millimetre farther than the nearest are as near. Searches reach a
# centimetre further than they must, which covers rounding too.
TIE_KM = 1e-6
MARGIN_KM = 1e-5


def _placed(points: DataFrame, lat: str, lng: str) -> DataFrame:
    """Adds the point's kilometres along three axes, all positive."""
    phi, lam = F.radians(lat), F.radians(lng)
    flat = (WGS84_B / WGS84_A) ** 2
    radius = F.lit(WGS84_A / 1000) / F.sqrt(1 - (1 - flat) * F.sin(phi) ** 2)
    return points.withColumns({"x": 6400 + radius * F.cos(phi) * F.cos(lam),
                               "y": 6400 + radius * F.cos(phi) * F.sin(lam),
                               "z": 6400 + radius * flat * F.sin(phi)})


def _in_cubes(points: DataFrame) -> DataFrame:
    """One row for each point and size of cube, with the cube that holds the point."""
    return (points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
            .withColumns({f"cube_{axis}": F.floor(F.col(axis) / F.pow(F.lit(2.0), F.col("level"))) for axis in AXES}))


CUBE = ("product_category_name", "level", *[f"cube_{axis}" for axis in AXES])


def _straight_km(site: str = "site") -> Column:
    """Length of the straight line, through the Earth, from a point to a site."""
    return F.sqrt(sum(((F.col(axis) - F.col(f"{site}.{axis}")) ** 2 for axis in AXES), F.lit(0.0)))


def _longest_way(straight: Column) -> Column:
    """The most that the way over ground can be: an arc as bent as the Earth's most bent
    place, or half its girth for points nearly opposite."""
    bend = 2 * WGS84_B ** 2 / WGS84_A / 1000
    return F.when(straight < 12000, bend * F.asin(straight / bend)).otherwise(math.pi * 6400) + MARGIN_KM


def _within_reach(customers: DataFrame, sites: DataFrame) -> DataFrame:
    """Each customer point with all sites of its category whose straight distance is within
    its ``reach``. Cubes as large as the reach are searched, so few of them are."""
    found = _placed(customers, *CUSTOMER[1:]).withColumn(
        "level", F.least(F.lit(TOP_LEVEL), F.ceil(F.log2(F.greatest(F.col("reach"), F.lit(1.0))))).cast("int"))
    edge = F.pow(F.lit(2.0), F.col("level"))
    for axis in AXES:
        found = found.withColumn(f"cube_{axis}", F.explode(F.sequence(
            F.floor((F.col(axis) - F.col("reach")) / edge), F.floor((F.col(axis) + F.col("reach")) / edge))))
    return (found.join(sites, list(CUBE)).withColumn("straight", _straight_km())
            .where(F.col("straight") <= F.col("reach")))


def nearer_seller_options(fact: DataFrame) -> DataFrame:
    """The nearest seller of its category for each item, and the kilometres it would save.
    The item's own seller wins ties, then the smallest id. Items without a category are
    left out."""
    items = fact.where("product_category_name is not null")
    sellers = items.groupBy("product_category_name", "seller_lat", "seller_lng").agg(F.min("seller_id").alias("seller_id"))
    site = F.struct(*AXES, "seller_id", "seller_lat", "seller_lng").alias("site")
    sites = _in_cubes(_placed(sellers, "seller_lat", "seller_lng")).select(*CUBE, site)

    customers = _in_cubes(_placed(items.select(*CUSTOMER).distinct(), *CUSTOMER[1:]))
    some_site = sites.groupBy(*CUBE).agg(F.min("site").alias("site"))
    bounded = customers.join(some_site, list(CUBE)).groupBy(*CUSTOMER).agg(
        F.min(_longest_way(_straight_km())).alias("reach"))
    # The site nearest in a straight line leaves only those that can be nearer over ground.
    closest = _within_reach(bounded, sites).groupBy(*CUSTOMER).agg(_longest_way(F.min("straight")).alias("reach"))
    ways = _within_reach(closest, sites).select(*CUSTOMER, "site.seller_id", geodesic_km(
        F.col("site.seller_lat"), F.col("site.seller_lng"), F.col("customer_lat"), F.col("customer_lng")).alias("km"))
    nearest = (ways.withColumn("least_km", F.min("km").over(Window.partitionBy(*CUSTOMER)))
               .where(F.col("km") <= F.col("least_km") + TIE_KM)
               .groupBy(*CUSTOMER, "least_km").agg(F.min(F.struct("seller_id", "km")).alias("other")))
    own = F.col("distance_km") <= F.col("least_km") + TIE_KM
    return (items.select("order_id", "order_item_id", "distance_km", "seller_id", *CUSTOMER)
            .join(nearest, list(CUSTOMER))
            .select("order_id", "order_item_id", "distance_km",
                    F.when(own, F.col("seller_id")).otherwise(F.col("other.seller_id")).alias("nearest_seller_id"),
                    F.when(own, F.col("distance_km")).otherwise(F.col("other.km")).alias("nearest_km"))
            .withColumn("km_saved", F.col("distance_km") - F.col("nearest_km")))
