"""Periods of steady cost against all possible divisions, quantiles against sorted values."""

import math
import random
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from costlane.operators import cost_history as H

FACT = "product_category_name string, customer_state string, purchase_ts timestamp_ntz, cost_pct_of_order double"


def fact_rows(rng, months):
    """A corridor whose cost jumps once, one of constant cost, one too small and unusable rows."""
    at = lambda m: datetime(2017 + m // 12, m % 12 + 1, rng.randrange(1, 28))
    rows = [("toys", "SP", at(m), rng.gauss(0.2 if m < 5 else 0.9, 0.2)) for m in range(months) for _ in range(rng.randrange(1, 9))]
    rows += [("toys", "RJ", at(m), 0.1) for m in range(months) for _ in range(6)]
    return rows + [("few", "SP", at(0), 0.1)] * 4 + [(None, "SP", at(0), 0.1), ("toys", "SP", None, 0.1), ("toys", "SP", at(0), None)]


def test_periods_equal_the_best_of_all_divisions(spark):
    rows = fact_rows(random.Random(2), 11)
    months = sorted({row[2].strftime("%Y-%m") for row in rows if row[2]})
    values = {m: [r[3] for r in rows if r[0] == "toys" and r[1] == "SP" and r[2] and r[3] is not None and r[2].strftime("%Y-%m") == m] for m in months}
    flat = sum(values.values(), [])
    price = 2 * np.var(flat, ddof=1) * math.log(len(flat))

    def total(cuts):
        parts = [sum((values[m] for m in months[a:b]), []) for a, b in zip((0, *cuts), (*cuts, len(months)))]
        if any(len(part) < 5 for part in parts):
            return math.inf
        return sum(np.var(part) * len(part) for part in parts) + price * len(cuts)

    cuts = min((c for k in range(len(months)) for c in combinations(range(1, len(months)), k)), key=total)
    found = H.cost_shifts(spark.createDataFrame(rows, FACT)).orderBy("customer_state", "period").collect()
    assert {(r.product_category_name, r.customer_state) for r in found} == {("toys", "SP"), ("toys", "RJ")}
    assert [tuple(r)[2:6] for r in found if r.customer_state == "RJ"] == [(1, months[0], months[-1], 66)]
    jumps = [r for r in found if r.customer_state == "SP"]
    assert [r.first_month for r in jumps] == [months[c] for c in (0, *cuts)] and len(jumps) > 1
    assert jumps[0].change is None and jumps[1].change == pytest.approx(jumps[1].avg_cost_pct - jumps[0].avg_cost_pct)


def test_percentiles_by_month_and_to_date(spark):
    rng = random.Random(3)
    rows = fact_rows(rng, 14) + [("big", "SP", datetime(2017, 1 + i % 3, 5), rng.random()) for i in range(9000)]
    fact = spark.createDataFrame(rows, FACT)
    early = "purchase_ts < timestamp_ntz'2017-03-01'"
    # The summaries of later months are added to those of earlier ones.
    sketches = H.month_sketches(fact.where(early)).unionByName(H.month_sketches(fact.where(f"not {early}")))
    usable = [row for row in rows if None not in row]
    found = H.cost_percentiles(sketches).collect()
    assert len(found) == len({(r[0], r[1], r[2].strftime("%Y-%m")) for r in usable})
    for r in found:
        own = [(row[2].strftime("%Y-%m"), row[3]) for row in usable if row[:2] == (r.product_category_name, r.customer_state)]
        month, to_date = [v for m, v in own if m == r.month], [v for m, v in own if m <= r.month]
        assert (r.n_items, r.n_to_date) == (len(month), len(to_date))
        for part, share, answer in ((month, .5, r.median), (month, .9, r.p90), (to_date, .5, r.median_to_date), (to_date, .9, r.p90_to_date)):
            assert sum(v < answer for v in part) <= (share + 0.01) * len(part) and sum(v <= answer for v in part) >= (share - 0.01) * len(part)
