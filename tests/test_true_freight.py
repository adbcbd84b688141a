"""The estimated cost of free shipping, on small made-up rows."""

import numpy as np
import pytest

from costlane.operators.true_freight import free_shipping_true_cost, freight_fit

FACT = ("product_category_name string, customer_state string, product_id string, distance_km double, price double, "
        "freight_value double, is_cancelled int")
PRODUCTS = "product_id string, product_weight_g int"


def test_free_items_cost_what_others_pay(spark):
    products = spark.createDataFrame([("light", 100), ("heavy", 900), ("unknown", None)], PRODUCTS)
    # Paid freight is 5 + 0.01 a km + 0.02 a gram.
    paid = [("toys", "SP", "light", 100.0, 50.0, 8.0, 0), ("toys", "SP", "heavy", 100.0, 50.0, 24.0, 0),
            ("toys", "SP", "light", 600.0, 50.0, 13.0, 0), ("toys", "SP", "heavy", 600.0, 0.0, 29.0, 1),
            ("books", "SP", "unknown", 1.0, 10.0, 26.0, 0)]
    free = [("toys", "SP", "light", 300.0, 50.0, 0.0, 1), ("toys", "SP", "unknown", 300.0, 40.0, 0.0, 0),
            (None, "SP", "light", 300.0, 40.0, 0.0, 0)]
    rows = free_shipping_true_cost(spark.createDataFrame(paid + free, FACT), products, min_items=2).collect()
    # The cancelled item is sent back too, at 1.5 times its freight of 10; without a weight
    # an item costs the mean of paid freights, 20.
    costs = [8, 24, 13, 29 * 2.5, 10 * 2.5, 20]
    shares = [8 / 50, 24 / 50, 13 / 50, 25 / 50, 20 / 40]
    assert [tuple(r) for r in rows] == [("toys", "SP", 2, pytest.approx(30.0), pytest.approx(np.mean(costs)),
                                         pytest.approx(np.mean(shares)))]


def test_without_a_unique_fit_the_mean_is_taken(spark):
    products = spark.createDataFrame([("a", 100), ("b", 200)], PRODUCTS)
    rows = [("toys", "SP", "a", 10.0, 50.0, 4.0, 0), ("toys", "SP", "b", 20.0, 50.0, 8.0, 0),
            ("toys", "SP", "a", 10.0, 50.0, 0.0, 0)]
    fact = spark.createDataFrame(rows, FACT)
    assert freight_fit(fact.join(products, "product_id")).first().base is None
    assert free_shipping_true_cost(fact, products, min_items=1).first().subsidy == 6.0


def test_fit_equals_least_squares(spark):
    draw = np.random.default_rng(3)
    km, gram = draw.uniform(1, 3000, 200), draw.integers(50, 30_000, 200)
    paid = np.maximum(0.5, 8 + 0.01 * km + 0.001 * gram + draw.normal(0, 5, 200))
    items = spark.createDataFrame([*zip(km.tolist(), gram.tolist(), paid.tolist())],
                                  "distance_km double, product_weight_g int, freight_value double")
    want = np.linalg.lstsq(np.column_stack([np.ones(200), km, gram]), paid, rcond=None)[0]
    assert tuple(freight_fit(items).first()) == pytest.approx(tuple(want))
