"""Margin trials against the exact distribution and a published result."""

import math

import numpy as np
import pytest

from costlane.operators import margin as M

PUBLISHED = ("worst", 126.068132, 0.096058, 35.038877, 69.286038)
SCHEMA = ("segment string, avg_monthly_orders double, current_problem_rate double, "
          "avg_reverse_cost double, avg_order_value double")


def exact_cdf(lam, p, rc, v, xs, sd=0.03, loss=0.05):
    """P(net <= x): sum over the Poisson count of the clamped-normal rate."""
    from math import erf, lgamma, log, sqrt
    ks = np.arange(0, int(lam + 12 * math.sqrt(lam) + 30))
    logp = -lam + ks * log(lam) - np.array([lgamma(k + 1) for k in ks])
    pk = np.exp(logp)
    out = []
    for x in xs:
        total = 0.0
        for k, w in zip(ks, pk):
            if w < 1e-15:
                continue
            if k == 0:
                total += w * (1.0 if x >= 0 else 0.0)
                continue
            # net = k r rc - k loss v  <=  x   <=>  r <= (x + k loss v) / (k rc)
            r = (x + k * loss * v) / (k * rc)
            if r < 0:
                prob = 0.0
            elif r >= 1:
                prob = 1.0
            else:
                prob = 0.5 * (1 + erf((r - p) / (sd * sqrt(2))))
            total += w * prob
        out.append(total)
    return np.array(out)


def test_published_percentiles(spark):
    base = spark.createDataFrame([PUBLISHED], SCHEMA)
    q = M.margin_quantiles(M.margin_trials(base, ["segment"]), ["segment"]).first()
    assert q.n_sims == 10000
    assert abs(q.percentile_5 - (-231)) <= 15
    assert abs(q.median_impact - (-12)) <= 8
    assert abs(q.percentile_95 - 206) <= 15


@pytest.mark.parametrize("row", [PUBLISHED, ("small", 0.4, 0.2, 10.0, 50.0), ("mid", 12.0, 0.05, 20.0, 80.0)])
def test_trials_follow_exact_distribution(spark, row):
    base = spark.createDataFrame([row], SCHEMA)
    nets = np.sort(np.array([r.net_impact for r in M.margin_trials(base, ["segment"]).collect()]))
    assert len(nets) == 10000
    xs = np.unique(nets)
    at = np.searchsorted(nets, xs, side="right") / len(nets)
    below = np.searchsorted(nets, xs, side="left") / len(nets)
    gap = max(np.max(np.abs(at - exact_cdf(*row[1:], xs))),
              np.max(np.abs(below - exact_cdf(*row[1:], xs - 1e-9))))
    assert gap <= 0.025


def test_trials_do_not_depend_on_partitioning(spark):
    base = spark.createDataFrame([PUBLISHED, ("other", 3.0, 0.1, 10.0, 20.0)], SCHEMA)
    a = M.margin_trials(base, ["segment"]).orderBy("segment", "trial").collect()
    b = M.margin_trials(base.repartition(5), ["segment"]).repartition(7).orderBy("segment", "trial").collect()
    assert a == b


def test_zero_volume_gives_zero_net(spark):
    base = spark.createDataFrame([("none", 0.0, 0.1, 10.0, 20.0)], SCHEMA)
    nets = {r.net_impact for r in M.margin_trials(base, ["segment"], n=100).collect()}
    assert nets == {0.0}


def test_counts_of_large_volumes_follow_the_poisson_distribution():
    rate = 10_000_000.0
    counts = M.poisson_quantiles(rate, (np.arange(10_000) + 0.5) / 10_000)
    assert abs(counts.mean() - rate) < 1 and abs(counts.std() / math.sqrt(rate) - 1) < 0.001
    # P(N = 0) = 1/e and P(N <= 1) = 2/e at rate 1.
    assert list(M.poisson_quantiles(1.0, np.array([0.3678, 0.3679, 0.7357, 0.7358]))) == [0, 1, 1, 2]
