"""Raw exports load by column name with declared types; reports round-trip."""

import csv

import pyarrow.parquet as pq

from costlane.plans.load import load_raw_tables
from costlane.schemas import RAW_SCHEMAS, RAW_TABLES
from costlane.sources.raw import read_raw
from costlane.sources.reports import read_json_record, write_json_record


def test_csv_exports_load_unchanged(spark, data_dirs, scratch_dir):
    src = data_dirs["sf0.001"]
    expected = {}
    for name in RAW_TABLES:
        pdf = pq.read_table(f"{src}/{name}.parquet").to_pandas()
        if name == "order_reviews":
            # Made-up review text with a line break, quotes and padding.
            pdf.loc[0, "review_comment_message"] = 'Chegou "rapido",\nmas  amassado  '
        # Columns in another order than declared: they are matched by name.
        pdf = pdf[list(reversed(pdf.columns))]
        pdf.to_csv(f"{scratch_dir}/{name}.csv", index=False, quoting=csv.QUOTE_NONNUMERIC)
        expected[name] = len(pdf)
    counts = {r.table_name: r.n_rows for r in load_raw_tables(spark, scratch_dir, fmt="csv").collect()}
    assert counts == expected
    reviews = read_raw(spark, scratch_dir, "order_reviews", "csv")
    assert reviews.schema == RAW_SCHEMAS["order_reviews"]
    texts = [r.review_comment_message for r in reviews.collect()]
    assert 'Chegou "rapido",\nmas  amassado  ' in texts


def test_missing_export_is_skipped(spark, data_dirs, scratch_dir):
    src = data_dirs["sf0.001"]
    for name in ("shop_orders", "sellers"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{scratch_dir}/{name}.parquet")
    got = {r.table_name: r.n_rows for r in load_raw_tables(spark, scratch_dir).collect()}
    assert set(got) == {"shop_orders", "sellers"}


def test_json_record_round_trip(spark, scratch_dir):
    row = spark.createDataFrame([(23.947368421052634, 126.06813186813187, 10000)],
                                "dataset_months double, avg_monthly_orders double, n_sims long")
    write_json_record(row, f"{scratch_dir}/summary")
    back = read_json_record(spark, f"{scratch_dir}/summary", row.schema).collect()
    assert back == row.collect()


def test_views_answer_sql(spark, data_dirs):
    from costlane.plans.context import Sources
    src = Sources(spark, data_dirs["sf0.001"])
    names = src.register_views()
    assert names == ["clean_orders", "primary_payment", "zip_centroids", "master_table"]
    n = spark.sql("SELECT count(*) AS n FROM master_table m JOIN clean_orders o USING (order_id)").first().n
    assert n == src.master().count()


def test_command_line_names_jobs():
    from costlane.__main__ import resolve
    from costlane.plans import corridors
    from costlane.streaming import fact_stream
    assert resolve("corridors.top_corridors") is corridors.top_corridors
    assert resolve("fact_stream.streaming_processed_orders") is fact_stream.streaming_processed_orders
