"""Distributed ranking and exact quantiles against plain sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlane.operators.ranking import exact_quantile, global_row_number


def test_global_row_number_is_a_total_order(spark):
    rng = np.random.default_rng(11)
    vals = rng.integers(0, 50, 5000)  # many ties, broken by the id
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "id long, v long").repartition(13)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id").asc()], "r").toPandas()
    expected = sorted(range(len(vals)), key=lambda i: (-vals[i], i))
    got = ranked.sort_values("r")["id"].tolist()
    assert got == expected
    assert ranked["r"].min() == 1 and ranked["r"].max() == len(vals)


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_linear_interpolation(spark, q):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(0, 1, 997), 2)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    row = exact_quantile(df, "x", q).first()
    assert row.n == len(vals)
    assert row.quantile == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_exact_quantile_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    row = exact_quantile(df, "x", 0.9).first()
    assert row.n == 0 and row.quantile is None


def test_sample_has_the_smallest_hashes_and_sends_few_rows(spark):
    many = spark.range(40_000).selectExpr("cast(id as string) row_id", "array(cast(id as double)) features")
    from costlane.operators.ranking import hashed_sample
    want = [r.id for r in many.selectExpr("features[0] id", "xxhash64(3, row_id) h").orderBy("h").limit(5_000).collect()]
    assert hashed_sample(many, 40_000, 5_000, 3)[:, 0].tolist() == want
