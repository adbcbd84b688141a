"""Calibrated scores and the overview of risk drivers on small made-up tables."""

import random

import pytest

from costlane.operators import calibration as CA


def pooled(rows):
    """Problem rates by score: neighbouring scores are joined until the rates rise."""
    blocks = []
    for score in sorted({score for score, _ in rows}):
        own = [label for s, label in rows if s == score]
        blocks.append([[score], own])
        while len(blocks) > 1 and sum(blocks[-2][1]) / len(blocks[-2][1]) >= sum(blocks[-1][1]) / len(blocks[-1][1]):
            scores, labels = blocks.pop()
            blocks[-1][0].extend(scores)
            blocks[-1][1].extend(labels)
    return {score: sum(labels) / len(labels) for scores, labels in blocks for score in scores}


def test_rates_rise_with_the_score_and_keep_the_mean(spark):
    rng = random.Random(7)
    scores = [round(rng.random(), 2) for _ in range(900)]
    rows = [(score, int(rng.random() < 0.3 * score ** 2)) for score in scores]
    test = spark.createDataFrame(rows, "probability double, is_problem_order int")
    model = CA.fit_calibration(test)
    found = CA.calibrate(test, model).collect()
    rates = pooled(rows)
    assert [r.expected_rate for r in found] == pytest.approx([rates[r.probability] for r in found])
    assert sum(r.expected_rate for r in found) == pytest.approx(sum(label for _, label in rows))
    assert all(r.risk_tier == ("HIGH" if r.expected_rate > 0.15 else "MEDIUM" if r.expected_rate > 0.07 else "LOW") for r in found)
    tiers = {r.risk_tier: r for r in CA.tier_rates(CA.calibrate(test, model)).collect()}
    assert set(tiers) == {"LOW", "MEDIUM", "HIGH"}
    assert all(r.expected_rate == pytest.approx(r.observed_rate) for r in tiers.values())
    outside = spark.createDataFrame([(i, i / 200) for i in range(-20, 221)], "i int, probability double")
    asked = [r.expected_rate for r in CA.calibrate(outside, model).orderBy("i").collect()]
    assert asked == sorted(asked) and 0 <= asked[0] <= asked[-1] <= 1


def test_driver_overview_by_hand(spark):
    rows = [("a", 1, 1, "price", 0.4), ("a", 1, 2, "distance_km", -0.2), ("b", 1, 1, "distance_km", 0.6), ("b", 1, 2, "price", 0.0)]
    found = CA.driver_overview(spark.createDataFrame(rows, "order_id string, order_item_id int, rank int, feature string, change double"))
    assert {r.feature: tuple(r)[1:] for r in found.collect()} == {
        "price": ("Product Price (BRL)", 2, 1, 1, pytest.approx(0.2), pytest.approx(0.2)),
        "distance_km": ("Distance (km)", 2, 1, 1, pytest.approx(0.2), pytest.approx(0.4))}
