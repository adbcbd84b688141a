"""Jobs on late deliveries: their origins, causes and effect on reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.operators import arrivals, delivery, review_terms, sourcing, warehouses
from costlane.plans.context import Sources


def seller_cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost to serve and problem rate of every seller, beside those of its state."""
    return delivery.seller_cost_to_serve(Sources(spark, data_dir).fact())


def lane_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late items per lane, split into late hand-overs and slow carriage."""
    src = Sources(spark, data_dir)
    return delivery.lane_delay_causes(src.fact(), src.raw("shop_orders"), src.raw("order_items"))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score and share of one-star reviews per day of delay."""
    src = Sources(spark, data_dir)
    return delivery.review_score_by_delay(src.clean_orders(), src.raw("order_reviews"))


def overdue_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders past their promised date, for follow-up."""
    src = Sources(spark, data_dir)
    return delivery.overdue_open_orders(src.clean_orders(), src.raw("order_items"))


def warehouse_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites for regional warehouses, in the order in which they save most kilometres."""
    src = Sources(spark, data_dir)
    fact = src.fact()
    sites = warehouses.candidate_sites(fact)
    points = src.workspace.read_or_build("warehouse_savings", lambda: warehouses.savings_by_point(fact, sites))
    return warehouses.open_sites(points, sites, fact.agg(F.sum("distance_km")).first()[0] or 0.0)


def forecast_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """When open orders will arrive, and how likely each is to miss its promised date."""
    src = Sources(spark, data_dir)
    return arrivals.forecast(arrivals.order_spans(src.clean_orders(), src.raw("customers")))


def nearer_seller_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest seller of the same category for every item, and the distance it would save."""
    return sourcing.nearer_seller_options(Sources(spark, data_dir).fact())


def problem_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs that set reviews of delayed or cancelled orders apart."""
    src = Sources(spark, data_dir)
    return review_terms.term_scores(src.workspace.read_or_build(
        "review_term_counts", lambda: review_terms.term_counts(src.clean_orders(), src.raw("order_reviews"))))
