"""Difference-in-differences against a direct least-squares solve."""

import math

import numpy as np
import pytest

from costlane.operators import causal as K
from costlane.plans.context import Sources


def test_did_matches_least_squares(spark, data_dirs):
    design = K.did_design(Sources(spark, data_dirs["sf0.01"]).fact())
    rows = design.where("price IS NOT NULL").select(
        "order_id", "order_item_id", "treated", "post", "treated_post", "price").collect()
    rows.sort(key=lambda r: (r.order_id, r.order_item_id))
    x = np.array([[1.0, r.treated, r.post, r.treated_post] for r in rows])
    y = np.array([r.price for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n = len(y)
    s2 = resid @ resid / (n - 4)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    coefs = {r.term: r for r in K.did_coefficients(design).collect()}
    got = [coefs[t] for t in K.TERMS]
    assert [g.coef for g in got] == pytest.approx(list(beta), rel=1e-9, abs=1e-9)
    assert [g.std_err for g in got] == pytest.approx(list(se), rel=1e-9)
    fit = K.did_fit_stats(design).first()
    tss = ((y - y.mean()) ** 2).sum()
    assert fit.r_squared == pytest.approx(1 - resid @ resid / tss, rel=1e-9)
    ll = -n / 2 * (math.log(2 * math.pi) + math.log(resid @ resid / n) + 1)
    assert fit.log_likelihood == pytest.approx(ll, rel=1e-12)
    diag = K.did_diagnostics(design, ["order_id", "order_item_id"]).first()
    assert diag.durbin_watson == pytest.approx((np.diff(resid) ** 2).sum() / (resid @ resid), rel=1e-9)
    m2 = (resid ** 2).mean()
    assert diag.skew == pytest.approx((resid ** 3).mean() / m2 ** 1.5, rel=1e-9)
    assert diag.kurtosis == pytest.approx((resid ** 4).mean() / m2 ** 2, rel=1e-9)
    eig = np.linalg.eigvalsh(x.T @ x)
    assert diag.condition_number == pytest.approx(math.sqrt(eig[-1] / eig[0]), rel=1e-9)
    assert 0 <= diag.omnibus_p_value <= 1 and 0 <= fit.f_p_value <= 1


def test_empty_cell_gives_null_terms(spark):
    rows = [(0, 0, 0, 1.0), (0, 0, 0, 2.0), (0, 1, 0, 3.0), (0, 1, 0, 5.0), (1, 0, 0, 4.0), (1, 0, 0, 6.0)]
    design = spark.createDataFrame(rows, "treated int, post int, treated_post int, price double")
    coefs = {r.term: r for r in K.did_coefficients(design).collect()}
    assert coefs["treated_post"].coef is None
    assert coefs["treated"].coef == pytest.approx(3.5)
