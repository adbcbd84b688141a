"""What free shipping does to prices, compared within the same seller.

The regression has a level for each seller and each month besides its two terms. Seller
levels are taken out by subtracting each seller's means, and all that the fit and its
clustered errors need are sums of products per seller. Those follow from a few sums for
each of its months, so no item gets a column for a level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from costlane.functions.stats import t_two_sided_p

TERMS = ("treated", "treated_post")
_VALUES = (*TERMS, "price")
_PAIRS = [(i, j) for i in range(len(_VALUES)) for j in range(i, len(_VALUES))]
_RESULT = "term string, coef double, std_err double, t_value double, p_value double, n_items long, n_sellers long"


def seller_sums(design: DataFrame) -> DataFrame:
    """(seller_id, n, first, last, months) for each seller. ``months`` has a list of sums for
    each month with items: its number, the items, the terms, the price as a difference from
    the seller's mean, and the products of these three."""
    month = (12 * F.year("purchase_ts") + F.month("purchase_ts")).alias("month")
    items = design.where("price is not null and purchase_ts is not null").select(
        "seller_id", month, *[F.col(name).cast("double") for name in _VALUES])
    means = items.groupBy(F.col("seller_id").alias("of")).agg(F.avg("price").alias("mean"))
    items = items.join(means, F.col("seller_id").eqNullSafe(F.col("of"))).withColumn("price", F.col("price") - F.col("mean"))
    sums = [F.sum(name) for name in _VALUES] + [F.sum(F.col(_VALUES[i]) * F.col(_VALUES[j])) for i, j in _PAIRS]
    by_month = items.groupBy("seller_id", "month").agg(
        F.count("*").alias("n"), F.array(F.first("month").cast("double"), F.count("*").cast("double"), *sums).alias("sums"))
    return by_month.groupBy("seller_id").agg(
        F.sum("n").alias("n"), F.min("month").alias("first"), F.max("month").alias("last"), F.collect_list("sums").alias("months"))


def _products(months: np.ndarray, first: int, size: int) -> np.ndarray:
    """Sums of products of a seller's terms, price and month indicators, less their means."""
    k = len(_VALUES)
    at = k + months[:, 0].astype(int) - first
    sums, total = np.zeros(size), np.zeros((size, size))
    sums[:k], sums[at] = months[:, 2: 2 + k].sum(axis=0), months[:, 1]
    for (i, j), value in zip(_PAIRS, months[:, 2 + k:].sum(axis=0)):
        total[i, j] = total[j, i] = value
    total[:k, at], total[at, :k], total[at, at] = months[:, 2: 2 + k].T, months[:, 2: 2 + k], months[:, 1]
    return total - np.outer(sums, sums) / months[:, 1].sum()


def _sum_over_sellers(sellers: DataFrame, first: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """The sellers' products added up or, with ``weights`` for the terms and the residual, the
    products of their scores. Each task sends one matrix."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            for months in batch["months"]:
                own = _products(np.stack(months), first, size)
                if weights is not None:
                    score = weights[:-1] @ own @ weights[-1]
                    own = np.outer(score, score)
                total = total + own
        values = np.ravel(total)
        yield pd.DataFrame({"place": np.arange(len(values)), "value": values})

    added = sellers.select("months").mapInPandas(add, "place int, value double").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()
    return added.reshape(math.isqrt(len(added)), -1)


def _determined(own: np.ndarray, total: np.ndarray) -> list[int]:
    """The terms that vary in a way that neither the levels nor the other term explain."""
    least = 1e-9 * np.maximum(np.diag(total), 1.0)
    varies = [j for j in range(len(own)) if own[j, j] > least[j]]
    if len(varies) == 2 and own[0, 0] - own[0, 1] ** 2 / own[1, 1] <= least[0]:
        return []
    return varies


def within_seller_effects(sellers: DataFrame) -> DataFrame:
    """(term, coef, std_err, t_value, p_value, n_items, n_sellers) of the two terms, from a
    stored ``seller_sums``. Errors are clustered by seller. A term that the data don't
    determine has only its counts, and with one seller there are no errors."""
    spark = sellers.sparkSession
    counts = sellers.agg(F.sum("n").alias("items"), F.count("*").alias("sellers"), F.min("first").alias("first"),
                         F.max("last").alias("last")).first()
    n_items, n_sellers = counts["items"] or 0, counts["sellers"]
    results: dict[str, tuple] = {term: (None,) * 4 for term in TERMS}
    if n_items:
        k, size = len(_VALUES), len(_VALUES) + counts["last"] - counts["first"] + 1
        total = _sum_over_sellers(sellers, counts["first"], size)
        # The terms and the price with the months' part taken out, as weights of the columns.
        weights = np.hstack([np.eye(k), -total[:k, k:] @ np.linalg.pinv(total[k:, k:], rcond=1e-12, hermitian=True)])
        left = weights @ total @ weights.T
        terms = _determined(left[:2, :2], total[:2, :2])
        if terms:
            inverse = np.linalg.inv(left[np.ix_(terms, terms)])
            coefs = inverse @ left[terms, 2]
            residual = weights[2] - coefs @ weights[terms]
            errors = [None] * len(terms)
            if n_sellers > 1:
                scores = _sum_over_sellers(sellers, counts["first"], size, np.vstack([weights[terms], residual]))
                errors = np.sqrt(np.diag(inverse @ scores @ inverse) * n_sellers / (n_sellers - 1)).tolist()
            for j, coef, error in zip(terms, coefs.tolist(), errors):
                t = coef / error if error else None
                results[TERMS[j]] = (coef, error, t, t_two_sided_p(t, n_sellers - 1))
    return spark.createDataFrame([(term, *results[term], n_items, n_sellers) for term in TERMS], _RESULT)
