"""What items that ship free really cost to carry, judged by what others pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from costlane.operators.corridors import MIN_ITEMS
from costlane.operators.cost import service_cost
from costlane.operators.frames import attach_row
from costlane.operators.policy import paid_freight_mean
from costlane.schemas import CORRIDOR_KEYS

# Distance and weight that move together this closely can't be told apart.
LEAST_SPREAD = 1e-12


def freight_fit(items: DataFrame) -> DataFrame:
    """One row (base, per_km, per_gram): the least-squares fit of freight on distance and
    weight over items that pay for shipping, in one pass. NULLs if the fit isn't unique."""
    km, gram, paid = "distance_km", "product_weight_g", "freight_value"
    moments = items.where((F.col(paid) > 0) & F.col(gram).isNotNull()).agg(
        F.avg(km).alias("km"), F.avg(gram).alias("gram"), F.avg(paid).alias("paid"),
        F.var_pop(km).alias("km_km"), F.var_pop(gram).alias("gram_gram"), F.covar_pop(km, gram).alias("km_gram"),
        F.covar_pop(km, paid).alias("km_paid"), F.covar_pop(gram, paid).alias("gram_paid"))
    spread = F.expr("km_km * gram_gram - km_gram * km_gram")
    return (moments.withColumn("spread", F.when(spread > LEAST_SPREAD * F.expr("km_km * gram_gram"), spread))
            .withColumn("per_km", F.expr("(km_paid * gram_gram - gram_paid * km_gram) / spread"))
            .withColumn("per_gram", F.expr("(gram_paid * km_km - km_paid * km_gram) / spread"))
            .select(F.expr("paid - per_km * km - per_gram * gram").alias("base"), "per_km", "per_gram"))


def free_shipping_true_cost(fact: DataFrame, products: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Each corridor's free items, their estimated freight, and its cost to serve with that
    freight in place of nothing. An item without a weight, or any if there is no unique fit,
    is taken to cost the mean of paid freights."""
    items = fact.select(*CORRIDOR_KEYS, "product_id", "distance_km", "price", "freight_value", "is_cancelled").join(
        products.select("product_id", F.col("product_weight_g").cast("double")), "product_id", "left")
    known = items.where(F.col("product_category_name").isNotNull() & F.col("customer_state").isNotNull())
    known = attach_row(attach_row(known, freight_fit(items)), paid_freight_mean(fact))
    fitted = F.expr("base + per_km * distance_km + per_gram * product_weight_g")
    estimate = F.when(fitted.isNull(), F.col("mean_paid_freight")).otherwise(F.greatest(F.lit(0.0), fitted))
    free = F.col("freight_value") == 0
    costs = service_cost(known.withColumn("is_free", free).withColumn(
        "freight_value", F.when(free, estimate).otherwise(F.col("freight_value"))))
    return (costs.groupBy(*CORRIDOR_KEYS)
            .agg(F.count(F.lit(1)).alias("n_items"), F.count_if("is_free").alias("n_free"),
                 F.coalesce(F.sum(F.when(F.col("is_free"), F.col("freight_value"))), F.lit(0.0)).alias("subsidy"),
                 F.avg("cost_to_serve").alias("avg_true_cost"), F.avg("cost_pct_of_order").alias("avg_true_cost_pct"))
            .where(F.col("n_items") >= min_items).drop("n_items"))
