"""Ranks over resamples against resamples drawn one by one. All costs are made up."""

import random

import numpy as np
import pytest

from costlane.operators.corridors import corridor_summary
from costlane.operators.rank_confidence import poisson_copies, rank_confidence

FACT = ("order_id string, product_category_name string, customer_state string, cost_pct_of_order double, "
        "cost_to_serve double, is_problem_order int")


def test_copies_are_poisson_and_independent():
    copies = poisson_copies(np.arange(3000, dtype=np.uint64), 200)
    assert copies.mean() == pytest.approx(1, abs=0.01) and copies.var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(copies[:, 0], copies[:, 1])[0, 1]) < 0.06 and abs(np.corrcoef(copies[0], copies[1])[0, 1]) < 0.25


def test_rank_ranges_match_a_plain_bootstrap(spark):
    rng = random.Random(1)
    rows = [(f"o{i}", f"c{c:02}", "SP", max(0.0, rng.gauss(0.3 + c / 40, 0.3)), 1.0, 0)
            for c in range(25) for i in range(c * 40, c * 40 + rng.choice((5, 12, 40)))]
    rows += [("x", "none", "SP", None, 1.0, 0)] * 6 + [("y", None, "SP", 9.0, 1.0, 0), ("z", "few", "SP", 9.0, 1.0, 0)]
    fact = spark.createDataFrame(rows, FACT)
    found = {r.product_category_name: r for r in rank_confidence(fact, corridor_summary(fact)).collect()}
    assert len(found) == 26 and (found["none"].rank, found["none"].rank_low, found["none"].top10_share) == (26, None, None)
    again = rank_confidence(fact.repartition(7), corridor_summary(fact)).collect()
    drawn = lambda rows: {(r.product_category_name, r.rank, r.rank_low, r.rank_high, r.top10_share) for r in rows}
    assert drawn(again) == drawn(found.values())
    draws = np.random.default_rng(1)
    shares = {name: np.array([r[3] for r in rows if r[1] == name]) for name in found if name != "none"}
    means = np.array([[draws.choice(own, len(own)).mean() for own in shares.values()] for _ in range(3000)])
    ranks = (-means).argsort(axis=1).argsort(axis=1) + 1
    for name, own in zip(shares, ranks.T):
        r = found[name]
        assert np.mean(own < r.rank_low) <= 0.09 and np.mean(own <= r.rank_low) >= 0.01
        assert np.mean(own < r.rank_high) <= 0.99 and np.mean(own <= r.rank_high) >= 0.91
        assert r.top10_share == pytest.approx(np.mean(own <= 10), abs=0.08)
