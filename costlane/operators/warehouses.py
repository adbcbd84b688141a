"""Where regional warehouses would shorten deliveries most.

An item's way once some sites are open is the shortest of the way from its seller and
those from the sites. For one customer point, what a site saves over all of its items
depends only on the site's distance, and of two sites the nearer one saves more. So one
pass over the items adds up, for each point and site, what the site alone would save.
Sites are then chosen from that table, which has a row for each customer point.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, functions as F

from costlane.functions.geodesic import vincenty_km

POINT = ("customer_lat", "customer_lng")
# An item is closer to a site only if that saves more than a metre, and a site has to save a
# kilometre in total.
CLOSER_KM = 0.001
MIN_SAVED_KM = 1.0
_RESULT = ("rank int, customer_state string, site_lat double, site_lng double, km_saved double, "
           "n_items long, total_km double")


def candidate_sites(fact: DataFrame) -> list[Row]:
    """(customer_state, site_lat, site_lng): the mean customer point of each state, by name."""
    return (fact.where("customer_state is not null").groupBy("customer_state")
            .agg(F.avg("customer_lat").alias("site_lat"), F.avg("customer_lng").alias("site_lng"))
            .orderBy("customer_state").collect())


def savings_by_point(fact: DataFrame, sites: list[Row]) -> DataFrame:
    """One row for each customer point, with an entry for each site in three arrays: the
    kilometres to the site, those it would save if only it was open, and the items it would
    bring closer."""

    @F.pandas_udf("array<double>")
    def to_sites(lat: pd.Series, lng: pd.Series) -> pd.Series:
        n = len(sites)
        km = vincenty_km(np.tile([s.site_lat for s in sites], len(lat)), np.tile([s.site_lng for s in sites], len(lat)),
                         np.repeat(lat.to_numpy("float64"), n), np.repeat(lng.to_numpy("float64"), n))
        return pd.Series(list(km.reshape(-1, n)))

    points = fact.select(*POINT).distinct().withColumn("site_km", to_sites(*POINT))
    items = fact.select(*POINT, "distance_km").join(points, list(POINT))
    shorter = [F.col("distance_km") - F.get("site_km", F.lit(i)) for i in range(len(sites))]
    return items.groupBy(*POINT).agg(
        F.first("site_km").alias("site_km"), F.array(*[F.sum(F.greatest(F.lit(0.0), km)) for km in shorter]).alias("saved"),
        F.array(*[F.count_if(km > CLOSER_KM) for km in shorter]).alias("closer"))


def open_sites(points: DataFrame, sites: list[Row], total_km: float) -> DataFrame:
    """Open one site after the other, always the one that saves most given those open, of
    equal ones the first by name, until none saves a kilometre. ``points`` is a stored
    ``savings_by_point``, ``total_km`` the summed distance of all items."""
    opened: list[int] = []
    rows = []
    while len(opened) < len(sites):
        # The nearest open site is the one that saves most at a point.
        at_open = lambda values: F.transform(F.array(*map(F.lit, opened)), lambda i: F.get(values, i))
        before, nearest = (F.lit(0.0), F.lit(np.inf)) if not opened else (
            F.array_max(at_open("saved")), F.array_min(at_open("site_km")))
        by_site = points.select(before.alias("before"), nearest.alias("nearest"), F.posexplode(
            F.arrays_zip("site_km", "saved", "closer")).alias("site", "at")).groupBy("site").agg(
            F.sum(F.greatest(F.lit(0.0), F.col("at.saved") - F.col("before"))).alias("km"),
            F.sum(F.when(F.col("nearest") - F.col("at.site_km") > CLOSER_KM, F.col("at.closer")).otherwise(0)).alias("n"))
        best = by_site.where(~F.col("site").isin(opened)).orderBy(F.desc("km"), "site").first()
        if best is None or best["km"] < MIN_SAVED_KM:
            break
        opened.append(best["site"])
        total_km -= best["km"]
        rows.append((len(opened), *sites[best["site"]], best["km"], best["n"], total_km))
    return points.sparkSession.createDataFrame(rows, _RESULT)
