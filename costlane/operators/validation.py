"""Checks of the raw exports, and a quarantine of the rows that fail them.

A row of a table is read once for all of its checks but the one for repeats, which brings
equal rows together. References are looked up among the distinct values of the other table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from costlane.functions.timeparse import parse_export_time
from costlane.schemas import RAW_SCHEMAS

# Referring table and column, and where its values should be found.
REFERENCES = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"))
TIMES = {
    "shop_orders": ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp")}
LIMITS = {"geolocation": (("geolocation_lat", 90), ("geolocation_lng", 180))}


def checks() -> list[tuple[str, str, str]]:
    """(table_name, column_name, rule) of every check."""
    return ([(table, "*", "repeated") for table in RAW_SCHEMAS]
            + [(table, column, "orphan") for table, column, *_ in REFERENCES]
            + [(table, column, "bad_time") for table, columns in TIMES.items() for column in columns]
            + [(table, column, "bad_point") for table, limits in LIMITS.items() for column, _ in limits])


def _failed(column: str, rule: str, fails: Column) -> Column:
    return F.when(fails, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def failing_rows(raw: Callable[[str], DataFrame], table: str) -> DataFrame:
    """(table_name, column_name, rule, row) for each row of ``table`` and each check that it
    fails, with the whole row as JSON. ``raw`` gives a table by its name. Of equal rows all
    but one are repeats."""
    rows = raw(table)
    columns = rows.columns
    held = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row")
    failed = [_failed(column, "bad_time", F.col(column).isNotNull() & parse_export_time(column).isNull())
              for column in TIMES.get(table, ())]
    failed += [_failed(column, "bad_point", ~F.col(column).between(-limit, limit)) for column, limit in LIMITS.get(table, ())]
    for referring, column, other, key in REFERENCES:
        if referring == table:
            known = raw(other).select(F.col(key).alias(f"known_{column}")).distinct()
            rows = rows.join(known, F.col(column) == F.col(f"known_{column}"), "left")
            failed.append(_failed(column, "orphan", F.col(column).isNotNull() & F.col(f"known_{column}").isNull()))
    repeats = (raw(table).groupBy(*columns).agg(F.count("*").alias("_times")).where("_times > 1")
               .select(F.explode(F.array_repeat(F.struct(F.lit("*").alias("column_name"), F.lit("repeated").alias("rule")),
                                                (F.col("_times") - 1).cast("int"))).alias("failed"), held))
    if failed:
        repeats = repeats.unionByName(rows.select(F.explode(F.array_compact(F.array(*failed))).alias("failed"), held))
    return repeats.select(F.lit(table).alias("table_name"), "failed.column_name", "failed.rule", "row")


def quarantine(raw: Callable[[str], DataFrame]) -> DataFrame:
    """The failing rows of all tables."""
    return reduce(DataFrame.unionByName, [failing_rows(raw, table) for table in RAW_SCHEMAS])


def check_counts(raw: Callable[[str], DataFrame], quarantined: DataFrame) -> DataFrame:
    """(table_name, column_name, rule, n_rows, n_bad) of every check, also of those that no
    row fails."""
    spark = quarantined.sparkSession
    sizes = reduce(DataFrame.unionByName, [
        raw(table).agg(F.count("*").alias("n_rows")).select(F.lit(table).alias("table_name"), "n_rows") for table in RAW_SCHEMAS])
    bad = quarantined.groupBy("table_name", "column_name", "rule").agg(F.count("*").alias("n_bad"))
    return (spark.createDataFrame(checks(), "table_name string, column_name string, rule string").join(sizes, "table_name")
            .join(bad, ["table_name", "column_name", "rule"], "left")
            .select("table_name", "column_name", "rule", "n_rows", F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad")))
