"""Tail probabilities and normality statistics for a handful of scalars.

Regression summaries need Student-t and F tail probabilities and the
D'Agostino-Pearson omnibus statistic. These act on one aggregated row at a
time, so they are plain Python on scalars, exposed as Spark UDFs that run on
that single row.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F, types as T


def _beta_fraction(a: float, b: float, x: float, depth: int) -> float:
    """The continued fraction 1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta
    function (DLMF 8.17.22), from its ``depth``-th term back to the first."""
    value = 1.0
    for term in range(depth, 0, -1):
        m, odd = divmod(term, 2)
        top = -(a + m) * (a + b + m) if odd else m * (b - m)
        value = 1.0 + top * x / ((a + term - 1) * (a + term)) / value
    return 1.0 / value


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b), clamped to x in [0, 1]."""
    if not 0.0 < x < 1.0:
        return float(x >= 1.0)
    if x * (a + b + 2.0) > a + 1.0:  # the fraction converges fast below the mean
        return 1.0 - incomplete_beta(b, a, 1.0 - x)
    depth, last, value = 32, math.inf, _beta_fraction(a, b, x, 16)
    while abs(value - last) > 1e-15 * abs(value) and depth < 1 << 20:
        last, value = value, _beta_fraction(a, b, x, depth)
        depth *= 2
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * value / a


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t (bisection on the CDF; p in (0, 1))."""
    if df <= 0:
        return float("nan")
    target = 2.0 * min(p, 1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
        if hi > 1e12:
            break
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    q = (lo + hi) / 2.0
    return q if p >= 0.5 else -q


def f_upper_p(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def skew_z(skew: float, n: float) -> float:
    """Normal score of a sample skewness (D'Agostino 1970): a Johnson SU curve with the
    variance and kurtosis that skewness has in normal samples of size ``n``."""
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew * math.sqrt((spread - 1) / (2 * variance))) / math.sqrt(math.log(spread) / 2)


def kurtosis_z(kurt: float, n: float) -> float:
    """Normal score of a sample kurtosis, not excess (Anscombe and Glynn 1983): the cube
    root of a chi-square variable with the skewness that kurtosis has in normal samples."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skewness = (6 * (n ** 2 - 5 * n + 2) / ((n + 7) * (n + 9))
                * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    stretched = 1 + (kurt - mean) / math.sqrt(variance) * math.sqrt(2 / (freedom - 4))
    if stretched == 0:
        return math.nan
    error = 2 / (9 * freedom)
    return (1 - error - math.cbrt((1 - 2 / freedom) / stretched)) / math.sqrt(error)


def omnibus_k2(skew: float | None, kurt: float | None, n: float | None) -> float | None:
    """D'Agostino-Pearson K^2 = z_skew^2 + z_kurtosis^2 (needs n >= 8)."""
    if skew is None or kurt is None or n is None or n < 8 or math.isnan(skew) or math.isnan(kurt):
        return None
    return skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2


t_two_sided_p_udf = F.udf(lambda t, df: t_two_sided_p(t, df), T.DoubleType())
t_quantile_udf = F.udf(lambda p, df: None if df is None or df <= 0 else t_quantile(p, df), T.DoubleType())
f_upper_p_udf = F.udf(lambda f, d1, d2: f_upper_p(f, d1, d2), T.DoubleType())
omnibus_k2_udf = F.udf(lambda s, k, n: omnibus_k2(s, k, n), T.DoubleType())
