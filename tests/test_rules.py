"""Hand-checked cases of the business rules, on small rows built here."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlane.functions.geodesic import vincenty_km
from costlane.functions.stats import t_two_sided_p
from costlane.operators import causal as K, corridors as C, features as FE, margin as M
from costlane.operators import policy as P, risk as R
from costlane.plans import cost_to_serve
from costlane.schemas import RAW_SCHEMAS

ID = "0" * 31  # ids are 32-character hex strings; tests append one digit


def write_raw(folder: str, tables: dict) -> str:
    """Write made-up raw tables as single Parquet files with declared types."""
    from costlane.sources.raw import raw_path
    for name, schema in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        types = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
        arrays = [pa.array(cols[f.name], type=types[f.dataType.simpleString()]) for f in schema.fields]
        pq.write_table(pa.Table.from_arrays(arrays, names=[f.name for f in schema.fields]),
                       raw_path(folder, name))
    return folder


def order(i, ts="2018-01-02 10:00:00", delivered="2018-01-20 10:00:00",
          estimated="2018-01-20 00:00:00", status="delivered", customer=None):
    return {"order_id": ID + str(i), "customer_id": customer or "c" + str(i), "order_status": status,
            "order_purchase_timestamp": ts, "order_delivered_customer_date": delivered,
            "order_estimated_delivery_date": estimated}


def item(i, n=1, product="p1", seller="s1", price=50.0, freight=10.0):
    return {"order_id": ID + str(i), "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2018-01-03 00:00:00", "price": price, "freight_value": freight}


def base_dims(n_customers=10):
    return {
        "customers": [{"customer_id": "c" + str(i), "customer_unique_id": "u" + str(i),
                       "customer_zip_code_prefix": 1000, "customer_city": "x", "customer_state": "SP"}
                      for i in range(n_customers)],
        "sellers": [{"seller_id": "s1", "seller_zip_code_prefix": 2000, "seller_city": "y",
                     "seller_state": "RJ"}],
        "products": [{"product_id": "p1", "product_category_name": "toys"}],
        "geolocation": [{"geolocation_zip_code_prefix": 1000, "geolocation_lat": 0.0, "geolocation_lng": 0.0,
                         "geolocation_city": "x", "geolocation_state": "SP"},
                        {"geolocation_zip_code_prefix": 2000, "geolocation_lat": 0.0, "geolocation_lng": 1.0,
                         "geolocation_city": "y", "geolocation_state": "RJ"}],
    }


def test_time_text_rules(spark, scratch_dir):
    texts = [None, "x", "2018-01-02", "2018-01-02T03:04:05.9", "2018-02-30 10:00:00",
             " 2018-01-02", "", "n/a", "2018-01-02 03:04:05"]
    tables = base_dims()
    tables["shop_orders"] = [order(i, ts=t) for i, t in enumerate(texts)]
    d = write_raw(scratch_dir, tables)
    got = {r.order_id[-1]: r.purchase_ts for r in cost_to_serve.clean_orders(spark, d).collect()}
    assert "0" not in got  # no purchase text: dropped
    assert got["1"] is None
    assert str(got["2"]) == "2018-01-02 00:00:00"
    assert str(got["3"]) == "2018-01-02 03:04:05"
    assert got["4"] is None and got["5"] is None and got["6"] is None and got["7"] is None
    assert str(got["8"]) == "2018-01-02 03:04:05"


def test_primary_payment_is_largest_single_row(spark, scratch_dir):
    pay = [("voucher", 1, 30.0), ("voucher", 2, 30.0), ("credit_card", 3, 50.0)]
    tie = [("boleto", 2, 40.0), ("voucher", 1, 40.0), ("voucher", 1, 40.0)]
    tables = {"order_payments": [
        {"order_id": ID + "1", "payment_sequential": s, "payment_type": t, "payment_installments": 1,
         "payment_value": v} for t, s, v in pay] + [
        {"order_id": ID + "2", "payment_sequential": s, "payment_type": t, "payment_installments": 2,
         "payment_value": v} for t, s, v in tie]}
    d = write_raw(scratch_dir, tables)
    got = {r.order_id[-1]: r.payment_type for r in cost_to_serve.primary_payment(spark, d).collect()}
    assert got == {"1": "credit_card", "2": "voucher"}


def test_master_grain_and_missing_dimensions(spark, scratch_dir):
    tables = base_dims()
    tables["shop_orders"] = [order(1, customer="c1")]
    tables["order_items"] = [item(1), item(1), item(1, n=2, product="nope"), item(9)]
    d = write_raw(scratch_dir, tables)
    rows = cost_to_serve.build_master_table(spark, d).collect()
    assert sorted((r.order_item_id, r.product_category_name) for r in rows) == [(1, "toys"), (2, None)]


def test_geodesic_known_distances():
    km = vincenty_km([0, 0, 0, 5, float("nan"), 91], [0, 0, 0, 5, 0, 0],
                     [0, 1, 90, 5, 0, 0], [1, 0, 0, 5, 0, 0])
    assert km[0] == pytest.approx(111.319491, abs=1e-6)
    assert km[1] == pytest.approx(110.574389, abs=1e-6)
    assert km[2] == pytest.approx(10001.965729, abs=1e-6)
    assert km[3] == 0.0
    assert math.isnan(km[4]) and math.isnan(km[5])
    there = vincenty_km([-23.5], [-46.6], [-3.1], [-60.0])[0]
    back = vincenty_km([-3.1], [-60.0], [-23.5], [-46.6])[0]
    assert there == pytest.approx(back, rel=1e-12)


def test_delivery_flags_and_cost(spark, scratch_dir):
    tables = base_dims()
    est = "2018-01-20 00:00:00"
    tables["shop_orders"] = [
        order(1, delivered="2018-01-19 18:00:00", estimated=est, customer="c1"),
        order(2, delivered="2018-01-20 18:00:00", estimated=est, customer="c2"),
        order(3, delivered="2018-01-21 00:00:00", estimated=est, customer="c3"),
        order(4, delivered=None, estimated=est, status="canceled", customer="c4"),
        order(5, status="cancelled", customer="c5"),
        order(6, status=None, customer="c6"),
        order(7, status="delivered", customer="c7"),
    ]
    tables["order_items"] = [item(i) for i in range(1, 7)] + [item(7, price=0.0)]
    d = write_raw(scratch_dir, tables)
    flags = {r.order_id[-1]: r for r in cost_to_serve.delivery_flags(spark, d).collect()}
    assert [flags[k].delivery_delay_days for k in "1234"] == [-1, 0, 1, None]
    assert [flags[k].is_delayed for k in "1234"] == [0, 0, 1, 0]
    assert [flags[k].is_cancelled for k in "456"] == [1, 0, 0]
    assert flags["3"].is_problem_order == 1 and flags["4"].is_problem_order == 1
    cost = {r.order_id[-1]: r for r in cost_to_serve.service_cost(spark, d).collect()}
    assert (cost["4"].reverse_logistics_cost, cost["4"].cost_to_serve, cost["4"].cost_pct_of_order) == (15.0, 25.0, 0.5)
    assert cost["7"].cost_pct_of_order is None


def _fact(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_corridor_support_and_state_mean(spark):
    cols = "product_category_name string, customer_state string, cost_to_serve double, cost_pct_of_order double, is_problem_order int"
    rows = ([("a", "SP", 1.0, 0.1, 0)] * 4 + [("b", "SP", 1.0, 0.2, 1)] * 5 + [(None, "SP", 1.0, 0.3, 0)] * 9)
    got = C.corridor_summary(_fact(spark, rows, cols)).collect()
    assert [(r.product_category_name, r.total_orders) for r in got] == [("b", 5)]
    corr = spark.createDataFrame([("x", "SP", 5, 1.0, 0.2, 0.0), ("y", "SP", 15, 1.0, 0.6, 0.0)],
                                 "product_category_name string, customer_state string, total_orders long, "
                                 "avg_cost_to_serve double, avg_cost_pct double, problem_rate double")
    s = C.state_summary(corr).first()
    assert s.avg_cost_pct == pytest.approx(0.4) and s.total_orders == 20


def test_worst_corridor_cutoff(spark):
    corr = spark.createDataFrame([(str(i), "SP", 5, 1.0, v, 0.0) for i, v in enumerate([1.0, 2.0, 4.0, 10.0])],
                                 "product_category_name string, customer_state string, total_orders long, "
                                 "avg_cost_to_serve double, avg_cost_pct double, problem_rate double")
    worst = C.worst_corridors(corr).collect()
    assert len(worst) == 1 and worst[0].cutoff == pytest.approx(8.2)
    ranked = C.rank_corridors(corr).orderBy("rank").collect()
    assert [r.avg_cost_pct for r in ranked] == [10.0, 4.0, 2.0, 1.0]


def test_dataset_span(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00",), ("2018-01-11 05:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("purchase_ts"))
    r = M.dataset_span(df).first()
    assert (r.days, r.months) == (10, 1.0)
    df2 = spark.createDataFrame([("2016-10-01 00:00:00",), ("2018-09-29 00:00:00",)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("purchase_ts"))
    r2 = M.dataset_span(df2).first()
    assert r2.days == 728 and r2.months == pytest.approx(23.947368, abs=1e-6)


def test_vocabulary_and_unseen_levels(spark):
    rows = [(1, "a", "t", "S", "R"), (2, "b", "t", "S", "R"), (3, "c", "t", "S", "R")]
    frame = spark.createDataFrame(rows, "order_item_id int, payment_type string, product_category_name string, "
                                        "customer_state string, seller_state string")
    vocab = FE.category_vocabulary(frame)
    got = {(r.column_name, r.value): (r.position, r.is_dropped) for r in vocab.collect()}
    assert got[("payment_type", "a")] == (0, True) and got[("payment_type", "c")] == (2, False)
    order = FE.feature_order(vocab)
    spec = FE.FeatureSpec.from_frames(order, vocab)
    assert spec.names[5:7] == ("payment_type_b", "payment_type_c")
    score = spark.createDataFrame([(1.0, 1.0, 1.0, 1, 1, v, "t", "S", "R") for v in ("a", "c", "z")],
                                  "distance_km double, price double, freight_value double, "
                                  "payment_installments int, order_month int, payment_type string, "
                                  "product_category_name string, customer_state string, seller_state string")
    arrays = [r.f[5:7] for r in score.select(spec.feature_array().alias("f")).collect()]
    assert arrays == [[0.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_model_frame_fills_and_drops(spark):
    rows = [("a", 1, 5.0, 1, None, None, "SP", "RJ"), ("b", 1, None, 1, "boleto", "toys", "SP", "RJ"),
            ("c", 1, 5.0, None, "boleto", "toys", "SP", "RJ"), ("d", 1, 5.0, 1, "boleto", "toys", None, "RJ")]
    fact = spark.createDataFrame(rows, "order_id string, order_item_id int, distance_km double, payment_installments int, "
                                       "payment_type string, product_category_name string, customer_state string, "
                                       "seller_state string").select(
        "*", F.lit(9.0).alias("price"), F.lit(0.0).alias("freight_value"), F.lit(0).alias("is_problem_order"),
        F.lit("2018-03-31 23:59:59").cast("timestamp_ntz").alias("purchase_ts"))
    got = FE.model_frame(fact).collect()
    assert [(r.order_id, r.payment_type, r.product_category_name, r.order_month) for r in got] == [
        ("a", "unknown", "unknown", 3)]


def test_encoded_rows_by_hand(spark):
    cols = ("order_id string, order_item_id int, distance_km double, price double, freight_value double, "
            "payment_installments int, order_month int, payment_type string, product_category_name string, "
            "customer_state string, seller_state string")
    known = spark.createDataFrame([("k", i, 1.0, 1.0, 1.0, 1, 1, p, "toys", s, "RJ")
                                   for i, (p, s) in enumerate([("a", "SP"), ("b", "AC"), ("c", "SP")])], cols)
    vocab = FE.category_vocabulary(known)
    spec = FE.FeatureSpec.from_frames(FE.feature_order(vocab), vocab)
    new = spark.createDataFrame([("x", 1, 7.0, 2.0, 0.0, 3, 12, "c", "toys", "SP", "ZZ"),
                                 ("y", 1, 7.0, 2.0, 0.0, 3, 12, "a", "new", "AC", "RJ")], cols)
    encoded = FE.encoded_long(new, spec)
    rows = {(r.order_id, r.feature_index, r.feature, r.value) for r in encoded.collect()}
    numbers = list(zip(range(5), FE.NUMERIC, (7.0, 2.0, 0.0, 3.0, 12.0)))
    assert rows == ({(i, *cell) for i in "xy" for cell in numbers}
                    | {("x", 6, "payment_type_c", 1.0), ("x", 7, "customer_state_SP", 1.0)})
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_class_counts_list_missing_labels(spark):
    df = spark.createDataFrame([(1,), (1,)], "is_problem_order int")
    got = {(r.stage, r.label): (r.n, r.share) for r in FE.class_counts(df, "test").collect()}
    assert got == {("test", 0): (0, 0.0), ("test", 1): (2, 1.0)}


def test_split_quotas_and_smote_count(spark):
    assert FE.test_quota(90, 10) == (18, 2)
    rows = [(ID + str(i % 10), i, float(i), float(i % 7), 1.0, 1, 1, "x", "t", "S", "R", 1 if i < 10 else 0)
            for i in range(100)]
    frame = spark.createDataFrame(rows, "order_id string, order_item_id int, distance_km double, price double, "
                                        "freight_value double, payment_installments int, order_month int, "
                                        "payment_type string, product_category_name string, "
                                        "customer_state string, seller_state string, is_problem_order int")
    split = FE.stratified_split(frame)
    counts = {(r.is_problem_order, r.split): r["count"] for r in split.groupBy("is_problem_order", "split").count().collect()}
    assert counts[(0, "test")] == 18 and counts[(1, "test")] == 2
    from costlane.operators.smote import smote
    train = split.where(F.col("split") == "train").select(
        F.concat_ws("#", "order_id", F.col("order_item_id").cast("string")).alias("row_id"),
        F.col("is_problem_order").alias("label"), F.array("distance_km", "price").alias("features"))
    balanced = smote(train)
    syn = balanced.where("is_synthetic")
    assert syn.count() == 64
    assert balanced.groupBy("label").count().collect()[0]["count"] == 72


def test_risk_tiers():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(0.07,), (0.15,), (0.151,)], "p double")
    assert [r.t for r in df.select(R.risk_tier(F.col("p")).alias("t")).collect()] == ["LOW", "MEDIUM", "HIGH"]


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "is_problem_order int, probability double")
    assert R.roc_auc(df) == pytest.approx(0.875)


def test_did_saturated_fit(spark):
    cells = {(0, 0): [10, 12], (0, 1): [14, 16], (1, 0): [20, 22], (1, 1): [30, 32]}
    rows = [(t, p, t * p, float(v)) for (t, p), vs in cells.items() for v in vs]
    design = spark.createDataFrame(rows, "treated int, post int, treated_post int, price double")
    coefs = {r.term: r for r in K.did_coefficients(design).collect()}
    assert [coefs[t].coef for t in ("Intercept", "treated", "post", "treated_post")] == pytest.approx([11, 10, 4, 6])
    assert [coefs[t].std_err for t in ("Intercept", "treated", "post", "treated_post")] == pytest.approx(
        [1, math.sqrt(2), math.sqrt(2), 2])
    assert coefs["treated_post"].p_value == pytest.approx(0.039942, abs=1e-6)
    assert t_two_sided_p(3.0, 4) == pytest.approx(0.039942, abs=1e-6)
    fit = K.did_fit_stats(design).first()
    assert fit.r_squared == pytest.approx(0.982684, abs=1e-6)


def test_histogram_bins(spark):
    trials = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 10.0)], "net_impact double")
    got = [r.n for r in M.margin_histogram(trials, bins=3).orderBy("bin").collect()]
    assert got == [2, 1, 1]
    same = spark.createDataFrame([(5.0,), (5.0,)], "net_impact double")
    bins = M.margin_histogram(same, bins=50).orderBy("bin").collect()
    assert bins[0].lo == 4.5 and bins[-1].hi == 5.5 and sum(b.n for b in bins) == 2


def test_policy_example(spark):
    rows = [(50.0, 0.0, 1), (70.0, 0.0, 0), (80.0, 0.0, 0), (100.0, 10.0, 0), (100.0, 40.0, 0)]
    fact = spark.createDataFrame([(p, f, q, "2018-01-01 00:00:00") for p, f, q in rows],
                                 "price double, freight_value double, is_problem_order int, t string").withColumn(
        "purchase_ts", F.col("t").cast("timestamp_ntz"))
    r = P.shipping_policy_impact(fact, [80.0], [5.0], [10.0]).first()
    assert r.n_affected == 2
    assert (r.freight_saved, r.reverse_saved, r.margin_lost, r.net_impact) == pytest.approx((47.5, 1.875, 0.6, 48.775))
    none = P.shipping_policy_impact(fact, [0.0], [5.0], [10.0]).first()
    assert none.verdict == "none" and none.net_impact == 0.0


def test_geodesic_is_symmetric_and_close_to_the_sphere():
    import numpy as np
    rng = np.random.default_rng(9)
    lat1, lat2 = rng.uniform(-80, 80, 500), rng.uniform(-80, 80, 500)
    lng1, lng2 = rng.uniform(-180, 180, 500), rng.uniform(-180, 180, 500)
    there = vincenty_km(lat1, lng1, lat2, lng2)
    back = vincenty_km(lat2, lng2, lat1, lng1)
    assert np.allclose(there, back, rtol=1e-12)
    p1, p2, dl = np.radians(lat1), np.radians(lat2), np.radians(lng2 - lng1)
    hav = 2 * 6371.0088 * np.arcsin(np.sqrt(np.sin((p2 - p1) / 2) ** 2
                                            + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2))
    far = np.abs(((lng2 - lng1) + 180) % 360 - 180) < 170  # away from antipodes
    assert np.all(np.abs(there[far] - hav[far]) <= 0.006 * hav[far] + 1e-9)


def test_attribution_with_a_fixed_scorer(spark):
    import numpy as np
    import pandas as pd
    rows = [(ID + "1", 1, 900.0, 30.0, 25.0, 2), (ID + "2", 1, 150.0, 80.0, 15.0, 1),
            (ID + "3", 1, 150.0, 120.0, 15.0, 6), (ID + "4", 1, 2000.0, 10.0, 40.0, 1)]
    frame = spark.createDataFrame(rows, "order_id string, order_item_id int, distance_km double, price double, "
                                        "freight_value double, payment_installments int")
    coef = {"distance_km": 0.001, "price": -0.01, "freight_value": 0.05, "payment_installments": -0.1}

    def logistic(df):
        z = sum(F.col(c).cast("double") * w for c, w in coef.items())
        return df.withColumn("probability", 1 / (1 + F.exp(-z)))

    got = R.risk_attribution(frame, logistic).orderBy("order_id", "rank").toPandas()
    refs = dict(R.ATTRIBUTION_BASELINES)
    pdf = pd.DataFrame(rows, columns=["order_id", "order_item_id"] + list(coef))

    def p(row):
        return 1 / (1 + np.exp(-sum(row[c] * w for c, w in coef.items())))

    for _, row in pdf.iterrows():
        changes = []
        for i, name in enumerate(coef):
            reset = row.copy()
            reset[name] = refs[name]
            changes.append((-abs(p(row) - p(reset)), i, name, p(row) - p(reset)))
        mine = got[got.order_id == row.order_id]
        want = sorted(changes)[:3]
        assert list(mine.feature) == [w[2] for w in want]
        assert np.allclose(mine.change, [w[3] for w in want], rtol=1e-12, atol=1e-15)
    at_refs = got[got.order_id == ID + "2"]  # already at every baseline value
    assert list(at_refs.change) == [0.0, 0.0, 0.0] and set(at_refs.direction) == {"decreased"}


def test_classification_report_by_hand(spark):
    rows = [(0, 0), (0, 1), (0, 0), (1, 1), (1, 0)]
    df = spark.createDataFrame(rows, "is_problem_order int, prediction int")
    got = {r["class"]: r for r in R.classification_report(df).collect()}
    assert (got["0"].precision, got["0"].recall, got["0"].support) == (pytest.approx(2 / 3), pytest.approx(2 / 3), 3)
    assert (got["1"].precision, got["1"].recall, got["1"].support) == (0.5, 0.5, 2)
    assert got["accuracy"].f1 == pytest.approx(0.6) and got["accuracy"].precision is None
    assert got["macro avg"].f1 == pytest.approx((2 / 3 + 0.5) / 2)
    assert got["weighted avg"].recall == pytest.approx(0.6)
    none = spark.createDataFrame([(0, 0), (1, 0)], "is_problem_order int, prediction int")
    assert {r["class"]: r.precision for r in R.classification_report(none).collect()}["1"] == 0.0
