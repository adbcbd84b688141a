"""Inputs that come as folders, odd text, tiny regressions and far-apart points. All
rows are made up for the tests."""

import numpy as np
import pytest

from costlane.functions.geodesic import vincenty_km
from costlane.functions.timeparse import parse_export_time
from costlane.operators import causal
from costlane.plans import cost_to_serve, load
from costlane.plans.corridors import REPORT_SCHEMA, write_corridor_report
from costlane.schemas import RAW_SCHEMAS, RAW_TABLES
from costlane.streaming import fact_stream, ingest


def test_streams_read_tables_stored_as_folders(spark, data_dirs, scratch_dir):
    folder = f"{scratch_dir}/in"
    for name in RAW_TABLES:
        spark.read.parquet(f"{data_dirs['sf0.001']}/{name}.parquet").repartition(2).write.parquet(
            f"{folder}/{name}.parquet")
    batch = cost_to_serve.build_processed_orders(spark, folder).count()
    assert batch > 0
    assert fact_stream.streaming_processed_orders(spark, folder).count() == batch
    counts = {row.table_name: row.n_rows for row in ingest.streaming_raw_ingest(spark, folder).collect()}
    assert counts == {name: spark.read.parquet(f"{folder}/{name}.parquet").count() for name in RAW_TABLES}


def test_missing_tables_give_an_empty_report(spark, scratch_dir):
    assert load.load_raw_tables(spark, scratch_dir).collect() == []
    assert ingest.streaming_raw_ingest(spark, scratch_dir).collect() == []


def test_counts_follow_a_replaced_review_table(spark, scratch_dir):
    schema = RAW_SCHEMAS["order_reviews"]
    blank = [tuple(None for _ in schema.fields)]
    for name in RAW_TABLES:
        spark.createDataFrame([], RAW_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    counts = lambda: {row.name: row.n_rows for row in load.catalog_row_counts(spark, scratch_dir).collect()}
    assert counts()["order_reviews"] == 0
    spark.createDataFrame(blank * 3, schema).write.mode("append").parquet(f"{scratch_dir}/order_reviews.parquet")
    assert counts()["order_reviews"] == 3


def test_corridor_report_keeps_text(spark, scratch_dir):
    names = ["toys ", " toys", "", 'say "hi", twice', "two\nlines", "a\\b"]
    rows = [(i + 1, name, "SP", 5, 1.5, 0.25, 0.0) for i, name in enumerate(names)] + [(9, None, None, 5, None, None, 0.0)]
    report = write_corridor_report(spark.createDataFrame(rows, REPORT_SCHEMA), f"{scratch_dir}/report")
    assert sorted(map(tuple, report.collect())) == rows


def test_time_text_must_end_after_the_time(spark):
    rows = spark.createDataFrame([("2018-01-02\n",), ("2018-01-02",)], "t string")
    assert [row[0] is None for row in rows.select(parse_export_time("t")).collect()] == [True, False]


def test_distance_of_opposite_points():
    km = vincenty_km([0, 0, 90], [0, 0, 0], [0, 0.5, -90], [180, 179.5, 0])
    assert km == pytest.approx([20003.931459, 19936.288579, 20003.931459], abs=1e-5)
    assert np.isnan(vincenty_km([91], [0], [0], [0])).all()


@pytest.mark.parametrize("n", [0, 4])
def test_fit_of_too_few_rows(spark, n):
    design = spark.createDataFrame([(i % 2, i // 2, (i % 2) * (i // 2), 1.0 + i) for i in range(n)],
                                   "treated int, post int, treated_post int, price double")
    fit = causal.did_fit_stats(design).first()
    assert fit.n_obs == n and fit.f_p_value is None
