"""Difference-in-differences of item price on free shipping.

The regression of price on an intercept, treated, post and treated x post is
saturated: its fit is fixed by the count and mean of price in each of the
four (treated, post) cells. So the whole estimation is two aggregations over
the design table (cell moments, then residual moments against the broadcast
cell means); only one- to four-row results meet the scalar formulas.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T

from costlane.functions.stats import (f_upper_p_udf, omnibus_k2_udf, t_quantile_udf,
                                      t_two_sided_p_udf)
from costlane.operators.frames import attach_row

DEFAULT_CUTOFF = "2018-01-01 00:00:00"
TERMS = ("Intercept", "treated", "post", "treated_post")


def did_design(fact: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Adds treated (free shipping), post (purchased at or after ``cutoff``)
    and their product; a NULL test counts as 0."""
    treated = F.coalesce(F.col("freight_value") == 0, F.lit(False)).cast("int")
    post = F.coalesce(F.col("purchase_ts") >= F.lit(cutoff).cast("timestamp_ntz"),
                      F.lit(False)).cast("int")
    return (fact.withColumn("treated", treated).withColumn("post", post)
            .withColumn("treated_post", F.col("treated") * F.col("post")))


def treatment_sizes(design: DataFrame) -> DataFrame:
    """Treated and control group sizes over all design rows."""
    return design.agg(F.coalesce(F.sum("treated"), F.lit(0)).cast("bigint").alias("n_treated"),
                      F.count(F.lit(1)).cast("bigint").alias("_n")).select(
        "n_treated", (F.col("_n") - F.col("n_treated")).alias("n_control"))


def parallel_trends(design: DataFrame, outcome: str = "price") -> DataFrame:
    """Monthly mean outcome of control and treated rows."""
    return (design.where(F.col("purchase_ts").isNotNull())
            .groupBy(F.date_format("purchase_ts", "yyyy-MM").alias("purchase_month"))
            .agg(F.avg(F.when(F.col("treated") == 0, F.col(outcome))).alias("control_mean"),
                 F.avg(F.when(F.col("treated") == 1, F.col(outcome))).alias("treated_mean")))


def _cell(t: int, p: int):
    return (F.col("treated") == t) & (F.col("post") == p)


def cell_moments(design: DataFrame, outcome: str = "price") -> DataFrame:
    """One row from a single scan: per cell (first digit treated) the count,
    mean and central moments m2, m3, m4 of the outcome, over rows with a
    non-NULL outcome. Spark's variance / skewness / kurtosis aggregates merge
    central moments stably, so no second pass against the means is needed."""
    rows = design.where(F.col(outcome).isNotNull())
    aggs = []
    for t in (0, 1):
        for p in (0, 1):
            x = F.when(_cell(t, p), F.col(outcome))
            aggs += [F.count(x).cast("bigint").alias(f"n{t}{p}"), F.avg(x).alias(f"m{t}{p}"),
                     F.var_pop(x).alias(f"v{t}{p}"), F.skewness(x).alias(f"g{t}{p}"),
                     F.kurtosis(x).alias(f"k{t}{p}")]
    return rows.agg(*aggs)


def residual_moments(cells: DataFrame) -> DataFrame:
    """Adds n and the sums of e^2, e^3, e^4 of the residuals e = outcome minus
    its cell mean: within a cell the residuals are the deviations from the
    cell mean, so each sum is the count-weighted sum of the cells' central
    moments."""
    n, rss, s3, s4 = F.lit(0), F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for c in ("00", "01", "10", "11"):
        nc = F.col(f"n{c}")
        m2 = F.coalesce(F.col(f"v{c}"), F.lit(0.0))
        spread = m2 > 0
        m3 = F.when(spread, F.col(f"g{c}") * F.pow(m2, 1.5)).otherwise(F.lit(0.0))
        m4 = F.when(spread, (F.col(f"k{c}") + 3) * F.pow(m2, 2)).otherwise(F.lit(0.0))
        n, rss, s3, s4 = n + nc, rss + nc * m2, s3 + nc * m3, s4 + nc * m4
    return cells.select("*", n.cast("bigint").alias("n"), rss.alias("rss"), s3.alias("s3"), s4.alias("s4"))


def residuals(design: DataFrame, cells: DataFrame, outcome: str = "price") -> DataFrame:
    cell_mean = (F.when(_cell(0, 0), F.col("m00")).when(_cell(0, 1), F.col("m01"))
                 .when(_cell(1, 0), F.col("m10")).otherwise(F.col("m11")))
    return (attach_row(design.where(F.col(outcome).isNotNull()), cells.select("m00", "m01", "m10", "m11"))
            .withColumn("e", F.col(outcome) - cell_mean))


def _fit(design: DataFrame, outcome: str) -> DataFrame:
    fit = residual_moments(cell_moments(design, outcome))
    n = F.col("n").cast("double")
    s2 = F.try_divide(F.col("rss"), n - 4)
    total = F.lit(0.0)
    for c in ("00", "01", "10", "11"):
        total = total + F.col(f"n{c}") * F.coalesce(F.col(f"m{c}"), F.lit(0.0))
    overall = F.try_divide(total, n)
    return fit.withColumn("s2", F.when(n > 4, s2)).withColumn("mean_all", overall)


def _inv(c: str):
    return F.try_divide(F.lit(1.0), F.col(c).cast("double"))


def did_coefficients(design: DataFrame, outcome: str = "price") -> DataFrame:
    """One row per term: coef, std_err, t, two-sided p and 95% interval
    from Student's t with n - 4 degrees of freedom (classical errors)."""
    return _terms(_fit(design, outcome))


def _terms(fit: DataFrame) -> DataFrame:
    return _terms_with_cells(fit).drop("n00", "n01", "n10", "n11")


def _terms_with_cells(fit: DataFrame) -> DataFrame:
    coefs = {
        "Intercept": (F.col("m00"), _inv("n00")),
        "treated": (F.col("m10") - F.col("m00"), _inv("n00") + _inv("n10")),
        "post": (F.col("m01") - F.col("m00"), _inv("n00") + _inv("n01")),
        "treated_post": (F.col("m11") - F.col("m10") - F.col("m01") + F.col("m00"),
                         _inv("n00") + _inv("n01") + _inv("n10") + _inv("n11")),
    }
    terms = F.array(*[F.struct(F.lit(t).alias("term"), c.alias("coef"),
                               F.sqrt(F.col("s2") * v).alias("std_err"))
                      for t, (c, v) in coefs.items()])
    df_resid = (F.col("n") - 4).cast("double")
    out = fit.select(F.explode(terms).alias("x"), df_resid.alias("dfr"), "n00", "n01", "n10", "n11").select(
        "x.*", "dfr", "n00", "n01", "n10", "n11")
    out = out.withColumn("t_value", F.try_divide(F.col("coef"), F.col("std_err")))
    half = t_quantile_udf(F.lit(0.975), F.col("dfr")) * F.col("std_err")
    return out.select("term", "coef", "std_err", "t_value",
                      t_two_sided_p_udf(F.col("t_value"), F.col("dfr")).alias("p_value"),
                      (F.col("coef") - half).alias("ci_lower"), (F.col("coef") + half).alias("ci_upper"),
                      "n00", "n01", "n10", "n11")


def did_effect(design: DataFrame, outcome: str = "price") -> DataFrame:
    """The interaction term with its error, p-value and the four cell sizes
    (all from one scan of the design)."""
    fit = _fit(design, outcome)
    coefs = _terms_with_cells(fit).where(F.col("term") == "treated_post")
    return coefs.select(F.col("coef").alias("effect"), "std_err", "p_value", "n00", "n01", "n10", "n11")


def did_fit_stats(design: DataFrame, outcome: str = "price") -> DataFrame:
    """n, degrees of freedom, R^2, adjusted R^2, F and its p-value,
    log-likelihood, AIC and BIC of the saturated fit."""
    fit = _fit(design, outcome)
    n = F.col("n").cast("double")
    between = F.lit(0.0)
    for c in ("00", "01", "10", "11"):
        between = between + F.coalesce(F.col(f"n{c}") * F.pow(F.col(f"m{c}") - F.col("mean_all"), 2), F.lit(0.0))
    tss = F.col("rss") + between
    r2 = F.lit(1.0) - F.try_divide(F.col("rss"), tss)
    ll = -n / 2 * (F.lit(math.log(2 * math.pi)) + F.log(F.try_divide(F.col("rss"), n)) + 1)
    f_stat = F.try_divide((tss - F.col("rss")) / 3, F.col("s2"))
    return fit.select(
        F.col("n").alias("n_obs"), F.lit(3).alias("df_model"), (F.col("n") - 4).cast("bigint").alias("df_resid"),
        r2.alias("r_squared"),
        (F.lit(1.0) - F.try_divide((F.lit(1.0) - r2) * (n - 1), n - 4)).alias("adj_r_squared"),
        f_stat.alias("f_stat"),
        f_upper_p_udf(f_stat, F.lit(3.0), n - 4).alias("f_p_value"),
        ll.alias("log_likelihood"), (F.lit(-2.0) * ll + 8).alias("aic"),
        (F.lit(-2.0) * ll + F.lit(4.0) * F.log(n)).alias("bic"))


def _condition_number(n00, n01, n10, n11):
    if None in (n00, n01, n10, n11):
        return None
    n, t, p, tp = n00 + n01 + n10 + n11, n10 + n11, n01 + n11, n11
    xtx = np.array([[n, t, p, tp], [t, t, tp, tp], [p, tp, p, tp], [tp, tp, tp, tp]], dtype="float64")
    eig = np.linalg.eigvalsh(xtx)
    if eig[0] <= 0:
        return float("inf")
    return float(math.sqrt(eig[-1] / eig[0]))


_condition_number_udf = F.udf(lambda a, b, c, d: _condition_number(a, b, c, d), T.DoubleType())


def durbin_watson_numerator(resid: DataFrame, order: list[str], value: str = "e") -> DataFrame:
    """One row ``ssd``: sum of squared differences of consecutive residuals
    in ``order``. Rows are range-partitioned and sorted; each partition sums
    its own differences and reports its first and last residual, and the
    per-partition rows (one per partition) are stitched in key order."""
    ordered = (resid.select(*order, value).repartitionByRange(*order)
               .sortWithinPartitions(*order))
    key_fields = ", ".join(f"first_{c} {resid.schema[c].dataType.simpleString()}" for c in order)
    schema = f"{key_fields}, first_e double, last_e double, ssd double, n bigint"

    def summarise(batches):
        import numpy as np
        import pandas as pd
        first_keys, first_e, last_e, ssd, n = None, None, None, 0.0, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            e = pdf[value].to_numpy(dtype="float64")
            if first_keys is None:
                first_keys = [pdf[c].iloc[0] for c in order]
                first_e = float(e[0])
            else:
                ssd += float((e[0] - last_e) ** 2)
            ssd += float(np.sum(np.diff(e) ** 2))
            last_e = float(e[-1])
            n += len(e)
        if n:
            row = {f"first_{c}": [k] for c, k in zip(order, first_keys)}
            row.update(first_e=[first_e], last_e=[last_e], ssd=[ssd], n=[n])
            yield pd.DataFrame(row)

    parts = ordered.mapInPandas(summarise, schema)
    from pyspark.sql import Window
    w = Window.orderBy(*[f"first_{c}" for c in order])
    edges = parts.withColumn("prev_last", F.lag("last_e").over(w))
    return edges.agg((F.sum("ssd") + F.coalesce(F.sum(F.pow(F.col("first_e") - F.col("prev_last"), 2)),
                                                 F.lit(0.0))).alias("ssd"))


def did_diagnostics(design: DataFrame, order: list[str], outcome: str = "price") -> DataFrame:
    """Skew, kurtosis (not excess), Jarque-Bera, omnibus K^2 with their
    p-values, Durbin-Watson in ``order`` and the condition number of X'X.

    The one-row fit (four cells) is taken to the driver and fed back as
    literals, so the residual pass for Durbin-Watson is the only other scan."""
    fit_row = _fit(design, outcome).first()
    spark = design.sparkSession
    fit = spark.createDataFrame([fit_row.asDict()], _fit(design, outcome).schema)
    dw = durbin_watson_numerator(residuals(design, fit, outcome), order)
    row = attach_row(fit, dw)
    n = F.col("n").cast("double")
    m2, m3, m4 = (F.try_divide(F.col(total), n) for total in ("rss", "s3", "s4"))
    skew = F.try_divide(m3, F.pow(m2, 1.5))
    kurt = F.try_divide(m4, F.pow(m2, 2))
    out = row.select("*", skew.alias("skew"), kurt.alias("kurtosis"))
    jb = n / 6 * (F.pow("skew", 2) + F.pow(F.col("kurtosis") - 3, 2) / 4)
    omni = omnibus_k2_udf(F.col("skew"), F.col("kurtosis"), n)
    return out.select(
        "skew", "kurtosis", jb.alias("jarque_bera"), F.exp(-jb / 2).alias("jb_p_value"),
        omni.alias("omnibus"), F.exp(-omni / 2).alias("omnibus_p_value"),
        F.try_divide(F.col("ssd"), F.col("rss")).alias("durbin_watson"),
        _condition_number_udf("n00", "n01", "n10", "n11").alias("condition_number"))
