"""Jobs that build the item-level fact table and its intermediate relations.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one file
or folder per raw table, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from costlane.operators import cost, geo
from costlane.operators.frames import attach_row
from costlane.plans.context import Sources


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with purchase-time text, their three times parsed."""
    return Sources(spark, data_dir).clean_orders()


def primary_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's single largest payment row."""
    return Sources(spark, data_dir).primary_payment()


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean point of every zip prefix."""
    return Sources(spark, data_dir).zip_centroids()


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, items, dimensions, primary payment and centroids, one row per item."""
    return Sources(spark, data_dir).master()


def coordinate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete seller-to-customer coordinate pairs of the master table."""
    return geo.coordinate_pairs(Sources(spark, data_dir).master())


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geodesic seller-to-customer km for every master item (NULL if unlocatable)."""
    return geo.with_shipping_distance(Sources(spark, data_dir).master()).select(
        "order_id", "order_item_id", "distance_km")


def located_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master items with a distance, and how many were dropped for lacking one."""
    master = Sources(spark, data_dir).master()
    dropped = master.where(~geo.locatable(master)).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_dropped"))
    kept = geo.located_items(master).select("order_id", "order_item_id", "distance_km")
    return attach_row(kept, dropped).select(
        "order_id", "order_item_id", "distance_km", "n_dropped")


def unlocated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master items without a distance and the side that lacks a usable point."""
    return geo.unlocated_items(Sources(spark, data_dir).master())


def delivery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day delay and delayed / cancelled / problem flags per master item."""
    return cost.delivery_flags(Sources(spark, data_dir).master()).select(
        "order_id", "order_item_id", "delivery_delay_days", "is_delayed",
        "is_cancelled", "is_problem_order")


def service_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-logistics cost, cost to serve and cost share per master item."""
    return cost.service_cost(cost.delivery_flags(Sources(spark, data_dir).master())).select(
        "order_id", "order_item_id", "reverse_logistics_cost", "cost_to_serve",
        "cost_pct_of_order")


def build_processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the fact table; reports pair and drop counts.

    The stored table is replaced by a new published run, so a reader never
    sees a partial table and a rerun after a stop yields the same rows. The
    drop count is observed during the single pass that writes the table.
    """
    src = Sources(spark, data_dir)
    master = src.master()
    audit = Observation("fact_build")
    observed = master.observe(audit, F.count(F.lit(1)).alias("n_master"),
                              F.count(F.when(~geo.locatable(master), 1)).alias("n_dropped"))
    fact = src.build_fact(observed)
    n_pairs = geo.coordinate_pairs(fact).count()
    print(f"master items: {audit.get['n_master']}; dropped without a distance: "
          f"{audit.get['n_dropped']}; distinct located coordinate pairs: {n_pairs}")
    return fact
