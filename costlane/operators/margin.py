"""Monthly margin at risk: simulation inputs, trials and their summaries.

The simulation is a table job: one row per (segment, trial), every draw a
hash of (seed, segment, trial, purpose), so results do not depend on how the
rows are partitioned. The Poisson volume is drawn by inverting the exact distribution
function, a block of trials at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from costlane.functions.draws import standard_normal, uniform
from costlane.operators.frames import attach_row, side_by_side

DAYS_PER_MONTH = 30.4
REVERSE_FACTOR = 1.5
N_TRIALS = 10_000
RATE_SD = 0.03
REVENUE_LOSS = 0.05
SEED = 42
QUANTILES = (0.05, 0.5, 0.95)
TRIAL_BLOCK = 1000


def dataset_span(fact: DataFrame) -> DataFrame:
    """One row: whole days from first to last purchase, and months of 30.4
    days (at least 1), over the whole fact table."""
    span = fact.where(F.col("purchase_ts").isNotNull()).agg(
        F.min("purchase_ts").alias("lo"), F.max("purchase_ts").alias("hi"))
    days = F.floor(F.timestamp_diff("SECOND", F.col("lo"), F.col("hi")) / F.lit(86400)).cast("bigint")
    return span.select(days.alias("days")).select(
        "days", F.greatest(F.lit(1.0), F.col("days") / F.lit(DAYS_PER_MONTH)).alias("months"))


def _baseline_aggs():
    return [F.count(F.lit(1)).cast("bigint").alias("n_items"),
            F.avg("is_problem_order").alias("current_problem_rate"),
            (F.lit(REVERSE_FACTOR) * F.avg("freight_value")).alias("avg_reverse_cost"),
            F.avg("price").alias("avg_order_value")]


def margin_baseline(items: DataFrame, span: DataFrame) -> DataFrame:
    """Pooled simulation inputs over ``items``: monthly volume (items over the
    whole fact's months), problem rate, 1.5 x mean freight, mean price."""
    agg = items.agg(*_baseline_aggs())
    return side_by_side(agg, span.select(F.col("months").alias("dataset_months"))).select(
        "n_items", "dataset_months",
        (F.col("n_items") / F.col("dataset_months")).alias("avg_monthly_orders"),
        "current_problem_rate", "avg_reverse_cost", "avg_order_value")


def corridor_margin_baseline(fact: DataFrame, span: DataFrame, keys=("product_category_name", "customer_state"),
                             min_items: int = 5) -> DataFrame:
    """Simulation inputs per corridor (same corridors as the summary)."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    agg = fact.where(cond).groupBy(*keys).agg(*_baseline_aggs()).where(F.col("n_items") >= min_items)
    months = span.select(F.col("months").alias("_months"))
    return attach_row(agg, months).select(
        *keys, "n_items", (F.col("n_items") / F.col("_months")).alias("avg_monthly_orders"),
        "current_problem_rate", "avg_reverse_cost", "avg_order_value")


def poisson_quantiles(rate: float, uniforms: np.ndarray) -> np.ndarray:
    """The Poisson(``rate``) count at each of ``uniforms``, by one binary search in
    the distribution function. It is built for counts within 10 sqrt(rate) + 10 of
    the rate; the mass outside is below double precision."""
    width = 10 * math.sqrt(rate) + 10
    low, high = max(0, math.floor(rate - width)), math.ceil(rate + width)
    # Each count's probability is rate / count times that of the count before.
    log_mass = np.concatenate(([0.0], np.cumsum(np.log(rate / np.arange(low + 1, high + 1)))))
    cdf = np.cumsum(np.exp(log_mass - log_mass.max()))
    return np.minimum(low + np.searchsorted(cdf / cdf[-1], uniforms), high)


@F.pandas_udf(T.LongType())
def _poisson_counts(rates: pd.Series, uniforms: pd.Series) -> pd.Series:
    counts = np.zeros(len(rates), np.int64)
    for rate, rows in rates.groupby(rates).indices.items():
        if rate > 0:
            counts[rows] = poisson_quantiles(rate, uniforms.to_numpy()[rows])
    return pd.Series(counts)


def margin_trials(baselines: DataFrame, segment: list[str], n: int = N_TRIALS, sd: float = RATE_SD,
                  loss: float = REVENUE_LOSS, seed: int = SEED) -> DataFrame:
    """``n`` simulated months per segment: N ~ Poisson(avg_monthly_orders),
    r = Normal(current_problem_rate, sd) clamped to [0, 1],
    net_impact = N r avg_reverse_cost - N loss avg_order_value.

    A block of trials looks up all its counts in one distribution function, so
    the cost hardly depends on a segment's volume. Without volume, N is 0."""
    base = baselines.select(*segment, F.col("avg_monthly_orders").alias("lam"),
                            F.col("current_problem_rate").alias("p"),
                            F.col("avg_reverse_cost").alias("rc"),
                            F.col("avg_order_value").alias("v"))
    seg_key = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in segment])
    # Trials are generated in blocks spread over all tasks, so a few segments
    # with many trials do not run in the single task holding the segments.
    n_blocks = max(1, math.ceil(n / TRIAL_BLOCK))
    parts = int(baselines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = (base.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_blk"))
              .repartition(parts))
    first = F.col("_blk") * F.lit(TRIAL_BLOCK)
    last = F.least(first + F.lit(TRIAL_BLOCK), F.lit(n)) - 1
    trials = (blocks.select("*", F.explode(F.sequence(first, last)).alias("trial"))
              .withColumn("trial", F.col("trial").cast("bigint"))
              .withColumn("u", uniform(seed, "volume", seg_key, F.col("trial")))
              .withColumn("z", standard_normal(seed, "rate", seg_key, F.col("trial"))))
    count = _poisson_counts("lam", "u").cast("double")
    rate = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("p") + F.lit(sd) * F.col("z")))
    net = count * rate * F.col("rc") - count * F.lit(loss) * F.col("v")
    return trials.select(*segment, "trial", net.alias("net_impact"))


def margin_quantiles(trials: DataFrame, segment: list[str]) -> DataFrame:
    """Interpolated 5th, 50th and 95th percentiles and trial count per segment
    (exact: each segment holds a fixed number of trials)."""
    q = F.percentile("net_impact", F.array(*[F.lit(x) for x in QUANTILES]))
    return (trials.groupBy(*segment)
            .agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("n_sims"))
            .select(*segment, F.col("_q")[0].alias("percentile_5"),
                    F.col("_q")[1].alias("median_impact"), F.col("_q")[2].alias("percentile_95"),
                    "n_sims"))


def margin_histogram(trials: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width counts between the smallest and largest net; the last bin
    includes the maximum, empty bins are kept, equal bounds widen by 0.5."""
    bounds = trials.agg(F.min("net_impact").alias("mn"), F.max("net_impact").alias("mx")).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo_all"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi_all"))
    step = (F.col("hi_all") - F.col("lo_all")) / F.lit(bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi_all")).otherwise(i.cast("double") * step + F.col("lo_all"))

    x = F.col("net_impact")
    b0 = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor(
        (x - F.col("lo_all")) * (F.lit(bins) / (F.col("hi_all") - F.col("lo_all")))).cast("int")))
    b1 = F.when(x < edge(b0), b0 - 1).otherwise(b0)
    b2 = F.when((x >= edge(b1 + 1)) & (b1 != bins - 1), b1 + 1).otherwise(b1)
    counts = (attach_row(trials, bounds).select((b2 + 1).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("n")))
    grid = bounds.select("lo_all", "hi_all", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
