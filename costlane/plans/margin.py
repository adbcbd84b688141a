"""Margin-at-risk jobs: what restricting free shipping in the costliest
corridors could do to monthly margin, as a distribution of simulated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.operators import corridors as C, margin as M
from costlane.operators.frames import attach_row
from costlane.plans.context import Sources
from costlane.plans.corridors import (CORRIDOR_SUMMARY_SQL, WORST_CORRIDOR_ITEMS_SQL,
                                      corridor_summary_report)
from costlane.plans.fact_sql import PROCESSED_ORDERS_SQL
from costlane.sources.reports import write_json_record

SEGMENT = ["segment"]


def dataset_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days and 30.4-day months from the first to the last purchase."""
    return M.dataset_span(Sources(spark, data_dir).fact())


def _worst_items(src: Sources, corridors: DataFrame | None = None) -> DataFrame:
    worst = src.worst_corridors() if corridors is None else C.worst_corridors(corridors)
    return C.worst_corridor_items(src.fact(), worst)


def margin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulation inputs for the pooled worst corridors."""
    src = Sources(spark, data_dir)
    return M.margin_baseline(_worst_items(src), M.dataset_span(src.fact()))


def corridor_margin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulation inputs for every corridor separately."""
    src = Sources(spark, data_dir)
    fact = src.fact()
    return M.corridor_margin_baseline(fact, M.dataset_span(fact))


def _pooled_trials(baseline: DataFrame) -> DataFrame:
    return M.margin_trials(baseline.withColumn("segment", F.lit("worst")), SEGMENT)


def margin_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 simulated months of net margin impact for the pooled worst corridors."""
    return _pooled_trials(margin_baseline(spark, data_dir))


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """5th, 50th and 95th percentiles of the simulated net impact per segment."""
    return M.margin_quantiles(margin_at_risk(spark, data_dir), SEGMENT)


def margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of the simulated net impact."""
    trials = margin_at_risk(spark, data_dir)
    return M.margin_histogram(trials.where(F.col("segment") == "worst"))


def corridor_margin_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-at-risk percentiles for every corridor from its own trials."""
    keys = ["product_category_name", "customer_state"]
    trials = M.margin_trials(corridor_margin_baseline(spark, data_dir), keys)
    return M.margin_quantiles(trials, keys)


def worst_corridor_margin_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored corridor report, simulate the worst tenth of corridors,
    write the summary record as JSON and the 50-bin histogram, and return
    the summary row."""
    src = Sources(spark, data_dir)
    report = src.workspace.read("corridor_report")
    if report is None:
        corridor_summary_report(spark, data_dir)
        report = src.workspace.read("corridor_report")
    baseline = M.margin_baseline(_worst_items(src, report.drop("rank")),
                                 M.dataset_span(src.fact())).persist()
    # The trials feed both the summary and the histogram; they are a pure
    # function of the baseline, so a lost cached block is recomputed exactly.
    trials = _pooled_trials(baseline).persist()
    quantiles = M.margin_quantiles(trials, SEGMENT)
    summary = attach_row(baseline, quantiles).select(
        "dataset_months", "avg_monthly_orders", "current_problem_rate", "avg_reverse_cost",
        "avg_order_value", "median_impact", "percentile_5", "percentile_95", "n_sims")
    ws = src.workspace
    ws.publish(summary, "margin_summary")
    stored = ws.read("margin_summary")
    run, path = ws.new_run("margin_summary_json")
    write_json_record(stored, path)
    ws.mark_published("margin_summary_json", run, "json")
    ws.publish(M.margin_histogram(trials), "margin_histogram")
    trials.unpersist()
    baseline.unpersist()
    return stored


# Statements of the exact results in DuckDB SQL, for tests. -------------
_SPAN = f"""
SELECT floor(date_diff('second', min(purchase_ts), max(purchase_ts)) / 86400)::BIGINT AS days
FROM ({PROCESSED_ORDERS_SQL}) f WHERE purchase_ts IS NOT NULL
"""

DATASET_SPAN_SQL = f"SELECT days, greatest(1.0, days / 30.4) AS months FROM ({_SPAN}) s"

MARGIN_BASELINE_SQL = f"""
WITH s AS ({DATASET_SPAN_SQL}), w AS ({WORST_CORRIDOR_ITEMS_SQL})
SELECT count(*)::BIGINT AS n_items, (SELECT months FROM s) AS dataset_months,
       count(*) / (SELECT months FROM s) AS avg_monthly_orders,
       avg(is_problem_order) AS current_problem_rate, 1.5 * avg(freight_value) AS avg_reverse_cost,
       avg(price) AS avg_order_value
FROM w
"""

CORRIDOR_MARGIN_BASELINE_SQL = f"""
WITH s AS ({DATASET_SPAN_SQL}), c AS ({CORRIDOR_SUMMARY_SQL})
SELECT f.product_category_name, f.customer_state, count(*)::BIGINT AS n_items,
       count(*) / (SELECT months FROM s) AS avg_monthly_orders,
       avg(is_problem_order) AS current_problem_rate, 1.5 * avg(freight_value) AS avg_reverse_cost,
       avg(price) AS avg_order_value
FROM ({PROCESSED_ORDERS_SQL}) f
JOIN c ON f.product_category_name = c.product_category_name AND f.customer_state = c.customer_state
GROUP BY f.product_category_name, f.customer_state
"""
