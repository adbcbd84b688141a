"""Delivery jobs on small made-up tables, with results worked out by hand."""

import random

import pytest

from costlane.functions.geodesic import vincenty_km
from costlane.operators import arrivals, delivery as D, warehouses
from costlane.plans import delivery
from tests.test_rules import ID, base_dims, item, order, write_raw


def test_seller_means_and_state_means(spark):
    rows = [("a", "SP", 10.0, 0.1, 0), ("a", "SP", 20.0, None, 1), ("b", "SP", 60.0, 0.5, 1), ("c", None, 5.0, 0.2, 0)]
    fact = spark.createDataFrame(rows, "seller_id string, seller_state string, cost_to_serve double, "
                                       "cost_pct_of_order double, is_problem_order int")
    got = {r.seller_id: tuple(r)[1:] for r in D.seller_cost_to_serve(fact).collect()}
    assert got["a"] == pytest.approx(("SP", 2, 30.0, 15.0, 0.1, 0.5, 30.0, 0.3, 2 / 3))
    assert got["b"] == pytest.approx(("SP", 1, 60.0, 60.0, 0.5, 1.0, 30.0, 0.3, 2 / 3))
    assert got["c"] == (None, 1, 5.0, 5.0, 0.2, 0.0, 5.0, 0.2, 0.0)


def test_lane_delay_causes(spark, scratch_dir):
    tables = base_dims()
    late = "2018-01-25 00:00:00"
    handed = ["2018-01-04 10:00:00", "2018-01-03 00:00:00", None, "2018-01-02 22:00:00"]
    tables["shop_orders"] = [order(i, delivered=late if i < 4 else "2018-01-10 10:00:00")
                             | {"order_delivered_carrier_date": at} for i, at in enumerate(handed, start=1)]
    tables["shop_orders"].append(tables["shop_orders"][0])
    tables["order_items"] = [item(i) for i in (1, 1, 2, 3, 4)]
    rows = delivery.lane_delay_causes(spark, write_raw(scratch_dir, tables)).collect()
    # Hand-overs are due on 3 January at midnight; purchases were on the 2nd at 10:00.
    assert [tuple(r)[:7] for r in rows] == [("RJ", "SP", 4, 3, 1, 1, 1)]
    assert rows[0].avg_handling_days == pytest.approx((48 + 14 + 12) / 24 / 3)


def test_review_score_by_delay(spark, scratch_dir):
    tables = base_dims()
    tables["shop_orders"] = [order(1, delivered="2018-01-23 05:00:00"), order(2, delivered="2018-01-19 23:00:00"),
                             order(3, delivered=None), order(4, ts=None)]

    def review(key, i, score):
        return {"review_id": key, "order_id": ID + str(i), "review_score": score}

    tables["order_reviews"] = [review("r1", 1, 1), review("r1", 1, 1), review("r2", 1, 1), review("r3", 1, 4),
                               review("r3", 2, 5), review("r4", 3, 2), review("r5", 4, 1), review("r6", 9, 1)]
    got = {r.delivery_delay_days: tuple(r)[1:]
           for r in delivery.review_score_by_delay(spark, write_raw(scratch_dir, tables)).collect()}
    assert got == {3: (3, 2.0, pytest.approx(2 / 3)), -1: (1, 5.0, 0.0), None: (1, 2.0, 0.0)}


def test_overdue_open_orders(spark, scratch_dir):
    tables = base_dims()
    due = "2018-01-20 00:00:00"
    tables["shop_orders"] = [
        order(1, delivered=None, estimated=due, status="shipped"), order(2, delivered=None, estimated=due, status=None),
        order(3, delivered=None, estimated=due, status="canceled"), order(4, delivered=None, estimated=due),
        order(5, delivered=None, estimated="2018-01-22 12:00:00", status="shipped"),
        order(6, ts="2018-01-22 12:00:00", status="delivered"), order(7, estimated=due, status="shipped")]
    tables["order_items"] = [item(1, price=5.0), item(1, price=5.0), item(1, n=2, price=7.0), item(1, n=3, price=None)]
    rows = delivery.overdue_open_orders(spark, write_raw(scratch_dir, tables)).collect()
    got = {r.order_id[-1]: (r.order_status, r.days_overdue, r.n_items, r.order_value) for r in rows}
    assert got == {"1": ("shipped", 2, 3, 12.0), "2": (None, 2, 0, 0.0)}


def test_warehouse_sites_equal_a_search_over_all_items(spark):
    rng = random.Random(4)
    states = {"AA": (-5.0, -40.0), "BB": (-6.0, -41.0), "CC": (-25.0, -50.0), "DD": (-24.0, -66.0)}
    points = [(state, lat + rng.random(), lng + rng.random()) for state, (lat, lng) in states.items() for _ in range(5)]
    items = [(*rng.choice(points), rng.choice((0.0, 20.0, rng.uniform(0, 4000)))) for _ in range(300)]
    fact = spark.createDataFrame(items, "customer_state string, customer_lat double, customer_lng double, distance_km double")
    sites = {}
    for state in states:
        own = [item for item in items if item[0] == state]
        sites[state] = tuple(sum(item[i] for item in own) / len(own) for i in (1, 2))
    way = {state: vincenty_km([lat] * 300, [lng] * 300, [i[1] for i in items], [i[2] for i in items]) for state, (lat, lng) in sites.items()}
    km, expected = [item[3] for item in items], []
    while sites:
        saved = {state: sum(max(0.0, a - b) for a, b in zip(km, way[state])) for state in sites}
        best = max(sorted(sites), key=saved.get)
        if saved[best] < 1:
            break
        closer = sum(a - b > 0.001 for a, b in zip(km, way[best]))
        km = [min(a, b) for a, b in zip(km, way[best])]
        expected.append((len(expected) + 1, best, *sites.pop(best), saved[best], closer, sum(km)))
    found = warehouses.candidate_sites(fact)
    rows = warehouses.open_sites(warehouses.savings_by_point(fact, found), found, sum(item[3] for item in items)).collect()
    assert [tuple(row) for row in rows] == [tuple(
        pytest.approx(value, rel=1e-9) if isinstance(value, float) else value for value in row) for row in expected]
    assert len(expected) == 4


def test_no_site_opens_without_items(spark):
    fact = spark.createDataFrame([], "customer_state string, customer_lat double, customer_lng double, distance_km double")
    assert warehouses.open_sites(warehouses.savings_by_point(fact, []), warehouses.candidate_sites(fact), 0.0).count() == 0


def test_forecast_equals_a_direct_calculation(spark):
    rng = random.Random(6)
    spans = [(f"{state}{i}", state, rng.random() < 0.3, rng.randrange(30), rng.choice((None, rng.randrange(-2, 50))))
             for state in ("SP", "RJ", None) for i in range(60)]
    spans.append(("only", "XX", True, 3, 5))

    def share_after(state, day):
        """By definition, one factor for each day."""
        own, share = [span for span in spans if span[1] == state], 1.0
        for k in range(day + 1):
            if at_risk := sum(span[3] >= k for span in own):
                share *= 1 - sum(span[3] == k and not span[2] for span in own) / at_risk
        return share

    expected = {}
    for order_id, state, is_open, age, promised in spans:
        if is_open:
            now = share_after(state, age)
            late = None if promised is None else 1.0 if promised <= age else share_after(state, promised) / now
            days = next((m for m in range(1, 60) if share_after(state, age + m) / now <= 0.5 + 1e-9), None)
            expected[order_id] = (state, age, late if late is None else pytest.approx(late), days)
    table = spark.createDataFrame(spans, "order_id string, customer_state string, is_open boolean, span long, promised long")
    assert {row.order_id: tuple(row)[1:] for row in arrivals.forecast(table).collect()} == expected


def test_which_orders_are_open(spark, scratch_dir):
    tables = base_dims()
    at = "2018-01-22 12:00:00"
    tables["shop_orders"] = [
        order(1, delivered=None, status="shipped"), order(2, delivered="2018-01-25 00:00:00"), order(3, delivered=None),
        order(4, delivered=None, status="canceled"), order(5, delivered="2018-01-01 00:00:00"), order(6, ts="x"),
        order(7), order(8, ts=at, delivered=None, status=None, customer="unknown"), order(1, delivered=None, status="shipped")]
    rows = delivery.forecast_open_orders(spark, write_raw(scratch_dir, tables)).collect()
    # One of the three orders from SP arrived after 17 days.
    assert sorted((r.order_id[-1], r.customer_state, r.age_days, r.late_chance, r.median_days_left) for r in rows) == [
        ("1", "SP", 20, 1.0, None), ("2", "SP", 20, 1.0, None), ("8", None, 0, 1.0, None)]
