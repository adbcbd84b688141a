"""From the risk model's scores to problem rates, and what drives the scores.

The model learns from as many problem orders as others, so its scores are far above the real
rates. An isotonic regression on items that it hasn't seen pools neighbouring scores until
their problem rates rise with the score.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, functions as F

from costlane.operators.features import LABEL
from costlane.operators.risk import ATTRIBUTION_BASELINES, risk_tier

FEATURE_LABELS = {"distance_km": "Distance (km)", "price": "Product Price (BRL)", "freight_value": "Freight Value (BRL)",
                  "payment_installments": "Payment Installments"}


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Problem rates by score, learned from ``scored`` held-out items. Equal scores count as
    one, weighted by their number."""
    by_score = scored.groupBy("probability").agg(F.avg(LABEL).alias("rate"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="probability", labelCol="rate", weightCol="weight",
                              predictionCol="expected_rate").fit(by_score)


def calibrate(scored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """``scored`` with ``expected_rate``, and with ``risk_tier`` set by that instead of the score."""
    found = calibration.transform(scored)
    rate = F.least(F.lit(1.0), F.greatest(F.lit(0.0), "expected_rate"))
    return found.withColumn("expected_rate", rate).withColumn("risk_tier", risk_tier(F.col("expected_rate")))


def tier_rates(calibrated: DataFrame) -> DataFrame:
    """Expected beside observed problem rates of each tier."""
    return calibrated.groupBy("risk_tier").agg(
        F.count("*").alias("n_items"), F.avg("expected_rate").alias("expected_rate"), F.avg(LABEL).alias("observed_rate"))


def driver_overview(attribution: DataFrame) -> DataFrame:
    """How often and how far each input moves the predicted risk, over the attribution of all
    inputs of all items."""
    change = F.col("change")
    found = attribution.groupBy("feature").agg(
        F.count("*").alias("n_items"), F.count_if(F.col("rank") == 1).alias("n_top"), F.count_if(change > 0).alias("n_increased"),
        F.avg(change).alias("avg_change"), F.avg(F.abs(change)).alias("avg_abs_change"))
    labels = F.create_map(*[F.lit(text) for name, _ in ATTRIBUTION_BASELINES for text in (name, FEATURE_LABELS[name])])
    return found.select("feature", labels[F.col("feature")].alias("label"), "n_items", "n_top", "n_increased", "avg_change",
                        "avg_abs_change")
