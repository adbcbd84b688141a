"""Checks of the raw tables on rows with known faults, made up for the test."""

import json

from costlane.plans import load
from costlane.plans.context import Sources
from tests.test_rules import ID, base_dims, item, order, write_raw


def test_every_check_counts_its_rows(spark, scratch_dir):
    tables = base_dims(3)
    tables["customers"].append(tables["customers"][0] | {"customer_id": "c8", "customer_zip_code_prefix": 7})
    tables["sellers"].append({"seller_id": "s2", "seller_zip_code_prefix": None})
    tables["geolocation"] += [{"geolocation_zip_code_prefix": 3000, "geolocation_lat": lat, "geolocation_lng": lng}
                              for lat, lng in ((90.0, -180.0), (90.1, 180.1), (float("nan"), None), (None, float("nan")))]
    tables["shop_orders"] = [order(1), order(1), order(1), order(2, ts="2018-02-30 10:00:00", delivered=None), order(9, estimated="")]
    tables["order_items"] = [item(1), item(2, seller="s9"), item(3, product=None), item(3, product="p9"), item(3, product="p9")]
    tables["order_payments"] = [{"order_id": ID + "7", "payment_sequential": 1}]
    tables["order_reviews"] = [{"review_id": "r", "order_id": ID + "1", "review_creation_date": "n/a"}]
    data_dir = write_raw(scratch_dir, tables)
    rows = load.validate_raw_tables(spark, data_dir).collect()
    sizes = {name: len(found) for name, found in tables.items()}
    assert len(rows) == 26 and all(row.n_rows == sizes[row.table_name] for row in rows)
    assert {tuple(row)[:3]: row.n_bad for row in rows if row.n_bad} == {
        ("shop_orders", "*", "repeated"): 2, ("order_items", "*", "repeated"): 1,
        ("shop_orders", "customer_id", "orphan"): 1, ("order_items", "order_id", "orphan"): 3,
        ("order_items", "seller_id", "orphan"): 1, ("order_items", "product_id", "orphan"): 2,
        ("order_payments", "order_id", "orphan"): 1, ("customers", "customer_zip_code_prefix", "orphan"): 1,
        ("shop_orders", "order_purchase_timestamp", "bad_time"): 1,
        ("shop_orders", "order_estimated_delivery_date", "bad_time"): 1,
        ("order_reviews", "review_creation_date", "bad_time"): 1,
        ("geolocation", "geolocation_lat", "bad_point"): 2, ("geolocation", "geolocation_lng", "bad_point"): 2}
    held = Sources(spark, data_dir).workspace.read("quarantine").where("column_name = 'seller_id'").collect()
    assert [json.loads(row.row)["seller_id"] for row in held] == ["s9"]
