"""Difference-in-differences jobs: did free shipping change item prices?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from costlane.operators import causal as K, seller_effects
from costlane.plans.context import Sources
from costlane.plans.fact_sql import PROCESSED_ORDERS_SQL

ORDER = ["order_id", "order_item_id"]


def _design(spark: SparkSession, data_dir: str, cutoff: str = K.DEFAULT_CUTOFF) -> DataFrame:
    return K.did_design(Sources(spark, data_dir).fact(), cutoff)


def did_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated, post and interaction indicators per fact item."""
    return _design(spark, data_dir).select("order_id", "order_item_id", "price", "purchase_ts",
                                           "treated", "post", "treated_post")


def treatment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the free-shipping treated group and the paying control group."""
    return K.treatment_sizes(_design(spark, data_dir))


def parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean item price of treated and control items."""
    return K.parallel_trends(_design(spark, data_dir))


def did_free_shipping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression table; also reports group sizes and writes the fit
    statistics, residual diagnostics and monthly trends next to it."""
    src = Sources(spark, data_dir)
    design = K.did_design(src.fact())
    sizes = K.treatment_sizes(design).first()
    print(f"treated items: {sizes.n_treated}; control items: {sizes.n_control}")
    ws = src.workspace
    outputs = {"did_fit_stats": lambda: K.did_fit_stats(design),
               "did_diagnostics": lambda: K.did_diagnostics(design, ORDER),
               "parallel_trends": lambda: K.parallel_trends(design),
               "did_coefficients": lambda: K.did_coefficients(design)}
    # The four results are independent jobs over the same stored fact.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda kv: ws.publish(kv[1](), kv[0]), outputs.items()))
    return ws.read("did_coefficients")


def did_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction estimate with error, p-value and cell sizes."""
    return K.did_effect(_design(spark, data_dir))


def did_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness-of-fit statistics of the regression."""
    return K.did_fit_stats(_design(spark, data_dir))


def did_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual shape, normality tests, Durbin-Watson and condition number."""
    return K.did_diagnostics(_design(spark, data_dir), ORDER)


def free_shipping_within_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What free shipping does to prices when only items of the same seller are compared."""
    src = Sources(spark, data_dir)
    return seller_effects.within_seller_effects(src.workspace.read_or_build(
        "seller_sums", lambda: seller_effects.seller_sums(K.did_design(src.fact()))))


# Statements of the exact results in DuckDB SQL, for tests. -------------
DID_DESIGN_SQL = f"""
SELECT order_id, order_item_id, price, purchase_ts, treated, post, treated * post AS treated_post
FROM (SELECT *, CASE WHEN freight_value = 0 THEN 1 ELSE 0 END AS treated,
             CASE WHEN purchase_ts >= TIMESTAMP '2018-01-01 00:00:00' THEN 1 ELSE 0 END AS post
      FROM ({PROCESSED_ORDERS_SQL}) f) d
"""

TREATMENT_SIZES_SQL = f"""
SELECT sum(treated)::BIGINT AS n_treated, (count(*) - sum(treated))::BIGINT AS n_control
FROM ({DID_DESIGN_SQL}) d
"""

PARALLEL_TRENDS_SQL = f"""
SELECT strftime(purchase_ts, '%Y-%m') AS purchase_month,
       avg(price) FILTER (WHERE treated = 0) AS control_mean,
       avg(price) FILTER (WHERE treated = 1) AS treated_mean
FROM ({DID_DESIGN_SQL}) d WHERE purchase_ts IS NOT NULL GROUP BY 1
"""
