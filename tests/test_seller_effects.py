"""Effects within sellers against a regression with one indicator for each level."""

import random
from datetime import datetime

import numpy as np
import pytest

from costlane.operators.seller_effects import seller_sums, within_seller_effects

DESIGN = "seller_id string, purchase_ts timestamp_ntz, price double, treated int, treated_post int"


def direct(rows):
    sellers, months = sorted({r[0] for r in rows}, key=str), sorted({(r[1].year, r[1].month) for r in rows})
    x = np.array([[r[3], r[4], *[r[0] == s for s in sellers], *[(r[1].year, r[1].month) == m for m in months]] for r in rows], float)
    y = np.array([r[2] for r in rows])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    residual = y - x @ coef
    terms = x[:, :2] - x[:, 2:] @ np.linalg.lstsq(x[:, 2:], x[:, :2], rcond=None)[0]
    inverse = np.linalg.inv(terms.T @ terms)
    scores = [terms[own].T @ residual[own] for own in ([r[0] == s for r in rows] for s in sellers)]
    g = len(sellers)
    return coef[:2], np.sqrt(np.diag(g / (g - 1) * inverse @ sum(np.outer(s, s) for s in scores) @ inverse))


def rows_of(rng):
    rows = []
    for i in range(400):
        month, seller, treated = rng.randrange(9), rng.choice(["a", "b", "c", "d", None]), rng.randrange(2)
        price = 40 + 30 * (seller == "b") + 5 * month - 7 * treated + rng.gauss(0, 9)
        rows.append((seller, datetime(2017, 9, 3) if month == 0 else datetime(2018, month, 3), price, treated, treated * (month > 3)))
    return rows


def test_effects_equal_a_regression_with_indicators(spark):
    rows = rows_of(random.Random(5))
    odd = [("a", None, 5.0, 1, 1), ("a", datetime(2018, 1, 1), None, 1, 0)]
    coef, error = direct(rows)
    shifted = [(s, t, p + 1e5 * (s == "c") + 3e4 * (t.month == 2), a, b) for s, t, p, a, b in rows]
    for data in (rows + odd, shifted):
        found = within_seller_effects(seller_sums(spark.createDataFrame(data, DESIGN))).collect()
        assert [r.term for r in found] == ["treated", "treated_post"]
        assert [r.coef for r in found] == pytest.approx(coef.tolist(), rel=1e-6)
        assert [r.std_err for r in found] == pytest.approx(error.tolist(), rel=1e-6)
        assert {(r.n_items, r.n_sellers) for r in found} == {(400, 5)} and all(0 <= r.p_value <= 1 for r in found)


def test_terms_that_are_not_determined_have_no_figures(spark):
    at = datetime(2018, 1, 3)
    cases = {
        (): [None, None],
        (("a", at, 1.0, 1, 1), ("b", at, 2.0, 0, 0)): [None, None],
        (("a", at, 1.0, 1, 1), ("a", at, 3.0, 0, 0), ("b", at, 5.0, 1, 1)): [None, None],
        (("a", at, 1.0, 1, 0), ("a", at, 3.0, 0, 0), ("b", at, 5.0, 0, 0)): [-2.0, None]}
    for rows, coefs in cases.items():
        found = within_seller_effects(seller_sums(spark.createDataFrame(list(rows), DESIGN))).collect()
        assert [r.coef for r in found] == [None if c is None else pytest.approx(c) for c in coefs]
        assert {r.n_items for r in found} == {len(rows)}
