"""Free-shipping minimum-price policies: what each scenario saves and loses.

A scenario is (threshold, drop_rate, profit_margin): free shipping stops for
items priced below the threshold, ``drop_rate`` percent of those buyers leave,
and each lost sale costs ``profit_margin`` percent of its price. The whole
grid is evaluated from a single scan of the fact table: each subsidised item
is bucketed by how many thresholds its price reaches, buckets are summed
map-side, and every threshold's affected set is a running total over at most
one bucket per threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


REVERSE_FACTOR = 1.5
DAYS_PER_MONTH = 30.4
FALLBACK_FREIGHT = 20.0
DEFAULT_THRESHOLD = 80.0
DEFAULT_DROP_RATE = 5.0
DEFAULT_PROFIT_MARGIN = 10.0

# The scenario grid: thresholds 0..300 by 10, drop rates 0..20 % by 0.5,
# profit margins 1..30 % by 1.
THRESHOLDS = tuple(10.0 * i for i in range(31))
DROP_RATES = tuple(0.5 * i for i in range(41))
PROFIT_MARGINS = tuple(float(i) for i in range(1, 31))


def subsidised_items(fact: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Items that ship free yet cost strictly less than ``threshold``."""
    return fact.where((F.col("freight_value") == 0) & (F.col("price") < F.lit(threshold)))


def paid_freight_mean(fact: DataFrame, fallback: float = FALLBACK_FREIGHT) -> DataFrame:
    """Count and mean freight of items that pay for shipping (fallback when none)."""
    paid = F.col("freight_value") > 0
    return fact.agg(F.count(F.when(paid, 1)).cast("bigint").alias("n_paid"),
                    F.coalesce(F.avg(F.when(paid, F.col("freight_value"))), F.lit(fallback))
                    .alias("mean_paid_freight"))


def shipping_policy_impact(fact: DataFrame, thresholds=THRESHOLDS, drop_rates=DROP_RATES,
                           profit_margins=PROFIT_MARGINS, fallback_freight: float = FALLBACK_FREIGHT
                           ) -> DataFrame:
    """One row per scenario: affected items, freight and reverse cost saved,
    margin lost, net impact in total and per month, and a verdict."""
    spark = fact.sparkSession
    thr = sorted(float(t) for t in thresholds)
    thr_arr = F.array(*[F.lit(t) for t in thr])
    subsidised = (F.col("freight_value") == 0) & F.col("price").isNotNull()
    # Number of thresholds at or below the price: the item is affected by
    # every threshold from that position on.
    reach = F.size(F.filter(thr_arr, lambda t: t <= F.col("price")))
    paid = F.col("freight_value") > 0
    buckets = (fact.select(F.when(subsidised, reach).alias("b"), "price", "is_problem_order",
                           "freight_value", "purchase_ts")
               .groupBy("b")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sp"),
                    F.sum("is_problem_order").alias("sq"),
                    F.count(F.when(paid, 1)).alias("n_paid"),
                    F.sum(F.when(paid, F.col("freight_value"))).alias("s_paid"),
                    F.min("purchase_ts").alias("t0"), F.max("purchase_ts").alias("t1")))
    thr_df = spark.createDataFrame([(i, t) for i, t in enumerate(thr)], "j int, threshold double")
    # One branch over the bucket rows (at most one per threshold, plus the
    # unaffected ones), so the fact table is scanned once: whole-table totals
    # are windows over every bucket row, and threshold j's affected set is a
    # running total over the buckets b <= j.
    every = Window.partitionBy()
    running = Window.orderBy(F.col("j").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    joined = thr_df.join(buckets, F.col("b") == F.col("j"), "full_outer")
    freight = F.coalesce(F.sum("s_paid").over(every) / F.sum("n_paid").over(every), F.lit(fallback_freight))
    days = F.floor(F.timestamp_diff("SECOND", F.min("t0").over(every), F.max("t1").over(every)) / F.lit(86400))
    per_thr = joined.select(
        "j", "threshold",
        F.coalesce(F.sum(F.when(F.col("b").isNotNull(), F.col("n"))).over(running), F.lit(0))
        .cast("bigint").alias("n_affected"),
        F.sum(F.when(F.col("b").isNotNull(), F.col("sp"))).over(running).alias("sp"),
        F.sum(F.when(F.col("b").isNotNull(), F.col("sq"))).over(running).alias("sq"),
        freight.alias("freight"),
        F.greatest(F.lit(1.0), days / F.lit(DAYS_PER_MONTH)).alias("months"))
    stats = per_thr.where(F.col("threshold").isNotNull()).select(
        "threshold", "n_affected", "freight", "months",
        F.try_divide(F.col("sp"), F.col("n_affected")).alias("P"),
        F.try_divide(F.col("sq"), F.col("n_affected")).alias("q"))
    scenarios = (stats
                 .select("*", F.explode(F.array(*[F.lit(float(d)) for d in drop_rates])).alias("drop_rate"))
                 .select("*", F.explode(F.array(*[F.lit(float(m)) for m in profit_margins]))
                         .alias("profit_margin")))
    n = F.col("n_affected").cast("double")
    d = F.col("drop_rate") / F.lit(100.0)
    m = F.col("profit_margin") / F.lit(100.0)
    margin_lost = n * d * F.col("P") * m
    freight_saved = n * (F.lit(1.0) - d) * F.col("freight")
    reverse_saved = n * d * F.col("q") * F.lit(REVERSE_FACTOR) * F.col("freight")
    none = F.col("n_affected") == 0

    def money(c):
        return F.when(none, F.lit(0.0)).otherwise(c)

    out = scenarios.select(
        "threshold", "drop_rate", "profit_margin", "n_affected",
        money(freight_saved).alias("freight_saved"), money(reverse_saved).alias("reverse_saved"),
        money(margin_lost).alias("margin_lost"), "months")
    out = out.withColumn("net_impact", F.col("freight_saved") + F.col("reverse_saved") - F.col("margin_lost"))
    out = out.withColumn("net_monthly", F.col("net_impact") / F.col("months"))
    verdict = (F.when(none, "none").when(F.col("net_monthly") > 0, "positive").otherwise("negative"))
    return out.select("threshold", "drop_rate", "profit_margin", "n_affected", "freight_saved",
                      "reverse_saved", "margin_lost", "net_impact", "net_monthly",
                      verdict.alias("verdict"))


def policy_break_even(impact: DataFrame) -> DataFrame:
    """Per (drop_rate, profit_margin): how many thresholds help, and the one
    with the largest monthly net among those affecting any item (ties to the
    lowest threshold)."""
    best = F.max(F.when(F.col("n_affected") > 0,
                        F.struct(F.col("net_monthly").alias("v"), (-F.col("threshold")).alias("neg_t"))))
    return (impact.groupBy("drop_rate", "profit_margin")
            .agg(F.count(F.when(F.col("verdict") == "positive", 1)).cast("bigint").alias("n_positive"),
                 best.alias("_b"))
            .select("drop_rate", "profit_margin", "n_positive",
                    (-F.col("_b.neg_t")).alias("best_threshold"), F.col("_b.v").alias("best_net_monthly")))
