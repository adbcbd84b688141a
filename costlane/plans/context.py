"""Access to one folder of raw exports and the tables derived from it.

Query functions take ``(spark, data_dir)``; they build a ``Sources`` for the
folder, which reads raw tables lazily (so Catalyst prunes columns and pushes
filters into each scan) and reads or builds the stored fact and corridor
tables under the shared checkpoint folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costlane.operators.corridors import corridor_summary, worst_corridors
from costlane.operators.cost import processed_orders
from costlane.operators.geo import zip_centroids
from costlane.operators.master import master_table
from costlane.operators.orders import clean_orders, primary_payment
from costlane.schemas import RAW_TABLES
from costlane.session import configure
from costlane.sources.raw import input_fingerprint, read_raw
from costlane.sources.store import Workspace


class Sources:
    """Raw tables of ``data_dir`` and the relations derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        configure(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def workspace(self) -> Workspace:
        """Stored tables for this exact set of input files: the folder name
        includes a digest of their paths, sizes and modification times."""
        version = input_fingerprint(self.spark, self.data_dir, RAW_TABLES, self.fmt)
        return Workspace(self.spark, f"{self.data_dir}#{version}")

    # Reusable relations -------------------------------------------------
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.raw("shop_orders"))

    def primary_payment(self) -> DataFrame:
        return primary_payment(self.raw("order_payments"))

    def zip_centroids(self) -> DataFrame:
        return zip_centroids(self.raw("geolocation"))

    def master(self) -> DataFrame:
        r = self.raw
        return master_table(r("shop_orders"), r("order_items"), r("order_payments"),
                            r("customers"), r("sellers"), r("products"), r("geolocation"))

    def register_views(self) -> list[str]:
        """Register the reusable relations as temporary views for SQL users:
        clean_orders, primary_payment, zip_centroids and master_table
        (replacing views of the same names)."""
        views = {"clean_orders": self.clean_orders(), "primary_payment": self.primary_payment(),
                 "zip_centroids": self.zip_centroids(), "master_table": self.master()}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    # Stored tables -----------------------------------------------------
    def build_fact(self, master: DataFrame | None = None) -> DataFrame:
        """Build and publish the fact table, replacing the stored one."""
        master = master if master is not None else self.master()
        self.workspace.publish(processed_orders(master), "processed_orders")
        return self.workspace.read("processed_orders")

    def fact(self) -> DataFrame:
        """The stored fact table, built first if this input has none."""
        return self.workspace.read_or_build("processed_orders",
                                            lambda: processed_orders(self.master()))

    def corridors(self) -> DataFrame:
        """The stored corridor summary (read back, so every consumer sees the
        same doubles)."""
        return self.workspace.read_or_build("corridor_summary",
                                            lambda: corridor_summary(self.fact()))

    def worst_corridors(self) -> DataFrame:
        """The stored corridors at or above the cost cutoff. Spark knows the size
        of a stored table, so it can match facts to a short one without a shuffle."""
        return self.workspace.read_or_build("worst_corridors", lambda: worst_corridors(self.corridors()))


def all_raw_tables() -> tuple[str, ...]:
    return RAW_TABLES
