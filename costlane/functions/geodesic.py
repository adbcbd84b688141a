"""Ellipsoidal (WGS-84) geodesic distance as a vectorised Arrow UDF.

Vincenty's inverse formula (1975) iterated to convergence on numpy arrays of a
whole Arrow batch. Spark has no distance function, and unrolling the iteration
as Column expressions makes plans explode when a later filter is pushed
through it, so the distance is a pandas UDF: one call per batch, no per-row
Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

MAX_ITERATIONS = 200
TOLERANCE = 1e-12


def _through_halfway(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Distance in km of nearly opposite points. Every path between them crosses the
    circle 90 degrees around the first, so the shortest is the least sum of the ways
    to and from a point of that circle. Both ways are short enough to converge."""
    phi = np.radians(lat1)[:, None]

    def length(bearing: np.ndarray) -> np.ndarray:
        lat = np.degrees(np.arcsin(np.clip(np.cos(phi) * np.cos(bearing), -1, 1)))
        lng = lng1[:, None] + np.degrees(np.arctan2(np.sin(bearing), -np.sin(phi) * np.cos(bearing)))
        start, end = (np.broadcast_to(v[:, None], bearing.shape) for v in (lat1, lat2))
        return (vincenty_km(start, np.broadcast_to(lng1[:, None], bearing.shape), lat, lng)
                + vincenty_km(lat, lng, end, np.broadcast_to(lng2[:, None], bearing.shape)))

    middle, reach = np.zeros((len(lat1), 1)), np.pi
    while reach > 1e-7:
        bearings = middle + np.linspace(-reach, reach, 41)
        lengths = length(bearings)
        middle = np.take_along_axis(bearings, lengths.argmin(axis=1)[:, None], axis=1)
        reach /= 10
    return lengths.min(axis=1)


def vincenty_km(lat1, lng1, lat2, lng2) -> np.ndarray:
    """Distance in km between arrays of points in degrees.

    NaN where an input is NaN or a latitude lies outside [-90, 90]; 0 for
    identical points. Nearly opposite points, for which the iteration doesn't
    converge, are measured by way of a third point.
    """
    lat1, lng1, lat2, lng2 = (np.asarray(v, dtype="float64") for v in (lat1, lng1, lat2, lng2))
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    valid = (np.isfinite(lat1) & np.isfinite(lng1) & np.isfinite(lat2) & np.isfinite(lng2)
             & (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90))
    out = np.full(lat1.shape, np.nan)
    if not valid.any():
        return out
    p1, l1, p2, l2 = lat1[valid], lng1[valid], lat2[valid], lng2[valid]
    big_l = np.radians(l2 - l1)
    big_l = (big_l + np.pi) % (2 * np.pi) - np.pi
    u1 = np.arctan((1 - f) * np.tan(np.radians(p1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(p2)))
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)

    lam = big_l.copy()
    active = np.ones(lam.shape, dtype=bool)
    sin_sigma = np.zeros_like(lam)
    cos_sigma = np.ones_like(lam)
    sigma = np.zeros_like(lam)
    cos2_alpha = np.ones_like(lam)
    cos_2sm = np.zeros_like(lam)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(MAX_ITERATIONS):
            idx = np.nonzero(active)[0]
            if idx.size == 0:
                break
            lm = lam[idx]
            sin_l, cos_l = np.sin(lm), np.cos(lm)
            ss = np.sqrt((cos_u2[idx] * sin_l) ** 2
                         + (cos_u1[idx] * sin_u2[idx] - sin_u1[idx] * cos_u2[idx] * cos_l) ** 2)
            cs = sin_u1[idx] * sin_u2[idx] + cos_u1[idx] * cos_u2[idx] * cos_l
            sg = np.arctan2(ss, cs)
            sin_alpha = np.where(ss == 0, 0.0, cos_u1[idx] * cos_u2[idx] * sin_l / ss)
            c2a = 1 - sin_alpha ** 2
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sin_u1[idx] * sin_u2[idx] / c2a)
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new_lam = big_l[idx] + (1 - c) * f * sin_alpha * (
                sg + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm ** 2)))
            sin_sigma[idx], cos_sigma[idx], sigma[idx] = ss, cs, sg
            cos2_alpha[idx], cos_2sm[idx] = c2a, c2sm
            done = (np.abs(new_lam - lm) <= TOLERANCE) | (ss == 0)
            lam[idx] = new_lam
            active[idx[done]] = False
        u_sq = cos2_alpha * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm ** 2)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
        metres = b * big_a * (sigma - delta_sigma)
    metres = np.where(sin_sigma == 0, 0.0, metres)
    km = metres / 1000.0
    apart = sin_u1 * sin_u2 + cos_u1 * cos_u2 * np.cos(big_l)
    opposite = apart < np.cos(np.radians(179))
    if opposite.any():
        km[opposite] = _through_halfway(*(v[opposite] for v in (p1, l1, p2, l2)))
    out[valid] = km
    return out


@F.pandas_udf(T.DoubleType())
def _geodesic_km_udf(lat1: pd.Series, lng1: pd.Series, lat2: pd.Series, lng2: pd.Series) -> pd.Series:
    km = vincenty_km(lat1.to_numpy(dtype="float64", na_value=np.nan),
                     lng1.to_numpy(dtype="float64", na_value=np.nan),
                     lat2.to_numpy(dtype="float64", na_value=np.nan),
                     lng2.to_numpy(dtype="float64", na_value=np.nan))
    return pd.Series(km)


def geodesic_km(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Column of WGS-84 geodesic km from (lat1, lng1) to (lat2, lng2); NULL when
    a coordinate is NULL or a latitude is outside [-90, 90]."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lng1, lat2, lng2)]
    ok = (cols[0].isNotNull() & cols[1].isNotNull() & cols[2].isNotNull() & cols[3].isNotNull()
          & (F.abs(cols[0]) <= 90) & (F.abs(cols[2]) <= 90))
    return F.when(ok, _geodesic_km_udf(*cols))


def valid_point(lat: Column | str, lng: Column | str) -> Column:
    """True when a point has both coordinates and a latitude within [-90, 90]."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= 90) & ~F.isnan(lat) & ~F.isnan(lng)
