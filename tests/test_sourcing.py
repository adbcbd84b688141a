"""Nearest sellers, compared with a search through all sellers."""

import random

import numpy as np
import pytest

from costlane.functions.geodesic import vincenty_km
from costlane.operators.sourcing import nearer_seller_options

FACT = ("order_id string, order_item_id int, product_category_name string, seller_id string, seller_lat double, "
        "seller_lng double, customer_lat double, customer_lng double, distance_km double")


def facts(spark, rows):
    km = vincenty_km(*np.array([r[4:8] for r in rows], float).T)
    return spark.createDataFrame([(*r, float(d)) for r, d in zip(rows, km)], FACT)


def test_equals_a_search_through_all_sellers(spark):
    draw = random.Random(5)

    def point():
        # Towns around São Paulo, both sides of the date line, a pole, and anywhere.
        return draw.choice([(-23.5 + draw.gauss(0, 0.3), -46.6 + draw.gauss(0, 0.3)),
                            (draw.uniform(-5, 5), draw.choice([-1, 1]) * draw.uniform(179, 180)),
                            (draw.uniform(88, 90), draw.uniform(-180, 180)),
                            (draw.uniform(-90, 90), draw.uniform(-180, 180))])

    sellers = {f"s{i:02}": point() for i in range(60)}
    sellers["s61"] = sellers["s07"]
    sellers["s00"] = (sellers["s07"][0] + 5e-9, sellers["s07"][1])  # half a millimetre away
    rows = []
    for i in range(600):
        seller = draw.choice(sorted(sellers))
        category = draw.choice(["toys", "Toys", "books", None])
        at = draw.choice([point(), sellers["s07"], tuple(-v for v in sellers[seller])])
        rows.append((str(i), 1, category, seller, *sellers[seller], *at))
    got = {r.order_id: r for r in nearer_seller_options(facts(spark, rows)).collect()}
    assert len(got) == sum(r[2] is not None for r in rows)
    for order_id, _, category, own, _, _, lat, lng in rows:
        if category is None:
            continue
        ids = sorted({r[3] for r in rows if r[2] == category})
        km = dict(zip(ids, vincenty_km(*np.array([(*sellers[s], lat, lng) for s in ids]).T)))
        near = [s for s in ids if km[s] <= min(km.values()) + 1e-6]
        want = own if own in near else near[0]
        row = got[order_id]
        assert row.nearest_seller_id == want
        assert row.nearest_km == pytest.approx(km[want], abs=1e-9)
        assert row.km_saved == row.distance_km - row.nearest_km >= 0
        assert want != own or row.km_saved == 0


def test_no_items(spark):
    assert nearer_seller_options(spark.createDataFrame([], FACT)).count() == 0
