"""Streaming jobs end equal to the batch jobs, whatever the arrival order,
repeats and restarts."""

import os
import shutil

import pyarrow.parquet as pq

from costlane.plans.corridors import CORRIDOR_SUMMARY_SQL
from costlane.plans.cost_to_serve import build_master_table
from costlane.plans.load import LOAD_RAW_TABLES_SQL
from costlane.streaming.common import read_batch, write_batch
from costlane.streaming.fact_stream import FactStream, STREAMING_PROCESSED_ORDERS_SQL
from costlane.streaming.ingest import streaming_raw_ingest
from tests.compare import assert_same_rows, duck

STREAMED = ("shop_orders", "order_items", "order_payments")
STATIC = ("customers", "sellers", "products", "geolocation", "order_reviews")


def split_files(src_dir, name, parts):
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    step = (n + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def land(dst, name, idx, table):
    pq.write_table(table, f"{dst}/{name}-{idx:03d}.parquet")


def test_fact_stream_survives_order_repeats_and_restart(spark, data_dirs, scratch_dir):
    src = data_dirs["sf0.001"]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in STATIC:
        shutil.copy(f"{src}/{name}.parquet", f"{landing}/{name}.parquet")
    chunks = {n: split_files(src, n, 3) for n in STREAMED}
    # Items and payments land before their orders: orders arrive last-chunk first.
    land(landing, "order_items", 0, chunks["order_items"][0])
    land(landing, "order_payments", 0, chunks["order_payments"][2])
    land(landing, "shop_orders", 0, chunks["shop_orders"][2])
    job = FactStream(spark, landing)
    job.run(max_files_per_trigger=1)
    # A new job object resumes from the checkpoint with more files, one a repeat.
    land(landing, "order_items", 1, chunks["order_items"][1])
    land(landing, "order_items", 2, chunks["order_items"][2])
    land(landing, "order_items", 3, chunks["order_items"][1])
    land(landing, "shop_orders", 1, chunks["shop_orders"][1])
    land(landing, "order_payments", 1, chunks["order_payments"][0])
    FactStream(spark, landing).run(max_files_per_trigger=1)
    land(landing, "shop_orders", 2, chunks["shop_orders"][0])
    land(landing, "order_payments", 2, chunks["order_payments"][1])
    resumed = FactStream(spark, landing)
    resumed.run(max_files_per_trigger=1)
    con = duck(src)
    con.register("master_table", build_master_table(spark, src).toArrow())
    fact = resumed.current_fact().select("order_id", "order_item_id", "distance_km", "is_problem_order",
                                         "cost_to_serve", "cost_pct_of_order", "payment_type",
                                         "payment_installments")
    assert_same_rows(fact, con, STREAMING_PROCESSED_ORDERS_SQL)
    assert_same_rows(resumed.corridor_summary(), con, CORRIDOR_SUMMARY_SQL, float_rtol=1e-9)
    # Running again with nothing new changes nothing.
    FactStream(spark, landing).run()
    assert_same_rows(FactStream(spark, landing).corridor_summary(), con, CORRIDOR_SUMMARY_SQL)


def test_ingest_loads_each_file_once(spark, data_dirs, scratch_dir):
    src = data_dirs["sf0.001"]
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in STREAMED + STATIC:
        for i, part in enumerate(split_files(src, name, 2)[:1]):
            land(landing, name, i, part)
    streaming_raw_ingest(spark, landing, max_files_per_trigger=1)
    for name in STREAMED + STATIC:
        land(landing, name, 1, split_files(src, name, 2)[1])
    counts = streaming_raw_ingest(spark, landing, max_files_per_trigger=1)
    assert_same_rows(counts, duck(src), LOAD_RAW_TABLES_SQL)
    again = streaming_raw_ingest(spark, landing)
    assert_same_rows(again, duck(src), LOAD_RAW_TABLES_SQL)


def test_a_batch_written_again_replaces_its_first_attempt(spark, scratch_dir):
    for batch, rows in [(0, 5), (1, 2), (1, 3), (2, 7)]:
        write_batch(spark.range(rows), f"{scratch_dir}/sums", batch)
    assert [read_batch(spark, f"{scratch_dir}/sums", batch).count() for batch in (0, 1, 2)] == [5, 3, 7]


def test_fact_stream_keeps_one_state_row_for_each_order(spark, data_dirs):
    job = FactStream(spark, data_dirs["sf0.001"])
    job.run()
    orders = {order for name in ("shop_orders", "order_items")
              for order in pq.read_table(f"{data_dirs['sf0.001']}/{name}.parquet")["order_id"].to_pylist() if order}
    assert spark.read.format("statestore").load(job.path("_checkpoint_items")).count() == len(orders)
