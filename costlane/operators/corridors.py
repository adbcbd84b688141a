"""Corridor (product category x customer state) analysis of cost to serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from costlane.operators.frames import attach_row, side_by_side
from costlane.operators.ranking import exact_quantile, global_row_number
from costlane.schemas import CORRIDOR_KEYS

MIN_ITEMS = 5
WORST_QUANTILE = 0.9
CORRIDOR_COLUMNS = ("product_category_name", "customer_state", "total_orders",
                    "avg_cost_to_serve", "avg_cost_pct", "problem_rate")


def corridor_summary(fact: DataFrame, keys=CORRIDOR_KEYS, min_items: int = MIN_ITEMS) -> DataFrame:
    """Items, mean cost, mean item cost share and problem rate per corridor
    with at least ``min_items`` items. NULL keys are excluded; the share is a
    mean of item ratios, not a ratio of sums."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (fact.where(cond)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.avg("cost_to_serve").alias("avg_cost_to_serve"),
                 F.avg("cost_pct_of_order").alias("avg_cost_pct"),
                 F.avg("is_problem_order").alias("problem_rate"))
            .where(F.col("total_orders") >= min_items))


def rank_corridors(corridors: DataFrame) -> DataFrame:
    """Adds ``rank``: highest mean cost share first, NULL shares last, ties by
    category then state; ranks are distinct 1..n."""
    order = [F.col("avg_cost_pct").desc_nulls_last(),
             F.col("product_category_name").asc(), F.col("customer_state").asc()]
    ranked = global_row_number(corridors, order, "rank")
    return ranked.select(F.col("rank").cast("int"), *CORRIDOR_COLUMNS)


def top_corridors(corridors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest corridors with their rank (a per-partition top-k
    merged once, never a full sort)."""
    order = [F.col("avg_cost_pct").desc_nulls_last(),
             F.col("product_category_name").asc(), F.col("customer_state").asc()]
    top = corridors.orderBy(*order).limit(k)
    # Numbering the k rows left after the limit is a window over k rows.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *CORRIDOR_COLUMNS)


def _two_decimals(x):
    return None if x is None else f"{x:.2f}"


# Correctly rounded text of the exact binary value (ties to even), as the
# report is read by people comparing it with other tools; it runs on the few
# rows of a top-k report only.
_two_decimals_udf = F.udf(_two_decimals, T.StringType())


def corridor_report(top: DataFrame) -> DataFrame:
    """Display text: 'BRL 12.34' costs and '185.76%' shares, two decimals."""
    def pct(c):
        return F.concat(_two_decimals_udf(F.col(c) * 100), F.lit("%"))
    return top.select(
        "rank", F.col("product_category_name").alias("category"), "customer_state",
        F.col("total_orders").alias("orders"),
        F.concat(F.lit("BRL "), _two_decimals_udf(F.col("avg_cost_to_serve"))).alias("avg_cost"),
        pct("avg_cost_pct").alias("cost_pct"),
        pct("problem_rate").alias("problem_rate"))


def state_summary(corridors: DataFrame) -> DataFrame:
    """Per customer state: unweighted mean of its corridors' shares and the
    sum of their items."""
    return (corridors.groupBy("customer_state")
            .agg(F.avg("avg_cost_pct").alias("avg_cost_pct"),
                 F.sum("total_orders").cast("bigint").alias("total_orders")))


def state_ranking(states: DataFrame) -> DataFrame:
    """States by descending mean share, NULLs last, ties by state."""
    order = [F.col("avg_cost_pct").desc_nulls_last(), F.col("customer_state").asc()]
    return global_row_number(states, order, "rank").select(
        F.col("rank").cast("int"), "customer_state", "avg_cost_pct", "total_orders")


def worst_corridors(corridors: DataFrame, q: float = WORST_QUANTILE) -> DataFrame:
    """Corridors whose share is at or above the interpolated ``q`` quantile of
    shares; ties at the cutoff are kept. ``corridors`` should be a stored
    table so the cutoff and the comparison see the same doubles."""
    cutoff = exact_quantile(corridors, "avg_cost_pct", q).select(F.col("quantile").alias("cutoff"))
    return (attach_row(corridors, cutoff).where(F.col("avg_cost_pct") >= F.col("cutoff"))
            .select(*CORRIDOR_COLUMNS, "cutoff"))


def worst_corridor_items(fact: DataFrame, worst: DataFrame) -> DataFrame:
    """Fact items in a worst corridor (semi-join: each item at most once)."""
    return fact.join(worst.select(*CORRIDOR_KEYS), list(CORRIDOR_KEYS), "left_semi")


def corridor_counts(corridors: DataFrame, worst: DataFrame) -> DataFrame:
    """One row: number of corridors, of worst corridors, and the cutoff."""
    cutoff = exact_quantile(corridors, "avg_cost_pct", WORST_QUANTILE)
    n_c = corridors.agg(F.count(F.lit(1)).cast("bigint").alias("n_corridors"))
    n_w = worst.agg(F.count(F.lit(1)).cast("bigint").alias("n_worst"))
    return side_by_side(n_c, n_w, cutoff.select(F.col("quantile").alias("cutoff")))
