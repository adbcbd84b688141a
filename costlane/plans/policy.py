"""Policy jobs: free-shipping minimum prices and their effect on margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlane.operators import policy as P, true_freight
from costlane.plans.context import Sources
from costlane.plans.fact_sql import PROCESSED_ORDERS_SQL


def subsidised_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that ship free yet cost less than 80."""
    return P.subsidised_items(Sources(spark, data_dir).fact()).select(
        "order_id", "order_item_id", "price", "is_problem_order")


def paid_freight_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean freight of items that pay for shipping."""
    return P.paid_freight_mean(Sources(spark, data_dir).fact())


def free_shipping_true_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What free shipping really costs in each corridor."""
    src = Sources(spark, data_dir)
    return true_freight.free_shipping_true_cost(src.fact(), src.raw("products"))


def shipping_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario of the grid, from one scan of the stored fact table."""
    return P.shipping_policy_impact(Sources(spark, data_dir).fact())


def policy_default_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default policy: no free shipping below 80, 5% of buyers lost, 10% margin."""
    return P.shipping_policy_impact(Sources(spark, data_dir).fact(), [P.DEFAULT_THRESHOLD],
                                    [P.DEFAULT_DROP_RATE], [P.DEFAULT_PROFIT_MARGIN])


def policy_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop rate and margin, the best threshold and how many thresholds help."""
    return P.policy_break_even(shipping_policy_impact(spark, data_dir))


# Statements of the same results in DuckDB SQL, for tests. ---------------
SUBSIDISED_ITEMS_SQL = f"""
SELECT order_id, order_item_id, price, is_problem_order FROM ({PROCESSED_ORDERS_SQL}) f
WHERE freight_value = 0 AND price < 80
"""

PAID_FREIGHT_MEAN_SQL = f"""
SELECT count(*) FILTER (WHERE freight_value > 0)::BIGINT AS n_paid,
       coalesce(avg(freight_value) FILTER (WHERE freight_value > 0), 20.0) AS mean_paid_freight
FROM ({PROCESSED_ORDERS_SQL}) f
"""

_SCENARIOS = f"""
WITH f AS ({PROCESSED_ORDERS_SQL}),
fr AS (SELECT coalesce(avg(freight_value) FILTER (WHERE freight_value > 0), 20.0) AS freight,
              greatest(1.0, floor(date_diff('second', min(purchase_ts), max(purchase_ts)) / 86400) / 30.4)
                AS months FROM f),
g AS (SELECT t.i * 10.0 AS threshold, d.i * 0.5 AS drop_rate, m.i * 1.0 AS profit_margin
      FROM range(0, 31) t(i), range(0, 41) d(i), range(1, 31) m(i)),
a AS (SELECT g.threshold, count(f.price)::BIGINT AS n_affected, avg(f.price) AS p,
             avg(f.is_problem_order) AS q
      FROM (SELECT DISTINCT threshold FROM g) g
      LEFT JOIN f ON f.freight_value = 0 AND f.price < g.threshold
      GROUP BY g.threshold),
s AS (SELECT g.*, a.n_affected, a.p, a.q, fr.freight, fr.months,
             g.drop_rate / 100.0 AS d, g.profit_margin / 100.0 AS m
      FROM g JOIN a ON g.threshold = a.threshold, fr),
v AS (SELECT threshold, drop_rate, profit_margin, n_affected,
             CASE WHEN n_affected = 0 THEN 0.0 ELSE n_affected * (1.0 - d) * freight END AS freight_saved,
             CASE WHEN n_affected = 0 THEN 0.0 ELSE n_affected * d * q * 1.5 * freight END AS reverse_saved,
             CASE WHEN n_affected = 0 THEN 0.0 ELSE n_affected * d * p * m END AS margin_lost,
             months
      FROM s)
SELECT threshold, drop_rate, profit_margin, n_affected, freight_saved, reverse_saved, margin_lost,
       freight_saved + reverse_saved - margin_lost AS net_impact,
       (freight_saved + reverse_saved - margin_lost) / months AS net_monthly,
       CASE WHEN n_affected = 0 THEN 'none'
            WHEN (freight_saved + reverse_saved - margin_lost) / months > 0 THEN 'positive'
            ELSE 'negative' END AS verdict
FROM v
"""

SHIPPING_POLICY_IMPACT_SQL = _SCENARIOS

POLICY_DEFAULT_IMPACT_SQL = f"""
SELECT * FROM ({_SCENARIOS}) s WHERE threshold = 80 AND drop_rate = 5 AND profit_margin = 10
"""

POLICY_BREAK_EVEN_SQL = f"""
WITH s AS ({_SCENARIOS}),
b AS (SELECT drop_rate, profit_margin, threshold, net_monthly,
             row_number() OVER (PARTITION BY drop_rate, profit_margin
                                ORDER BY net_monthly DESC, threshold) AS rn
      FROM s WHERE n_affected > 0)
SELECT s.drop_rate, s.profit_margin, count(*) FILTER (WHERE verdict = 'positive')::BIGINT AS n_positive,
       max(b.threshold) AS best_threshold, max(b.net_monthly) AS best_net_monthly
FROM s LEFT JOIN b ON s.drop_rate = b.drop_rate AND s.profit_margin = b.profit_margin AND b.rn = 1
GROUP BY s.drop_rate, s.profit_margin
"""
