"""Hash-seeded random draws as Column expressions.

``rand(seed)`` depends on how rows are partitioned, so repeated runs on a
different cluster layout would draw differently. Here every draw is a pure
function of (seed, row key, purpose) through ``xxhash64``: the same seed gives
the same values whatever the partitioning, and the work stays in generated
JVM code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform on (0, 1) from the top 53 bits of a 64-bit hash."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    top = F.shiftrightunsigned(h, 11).cast("double")
    return (top + F.lit(0.5)) / F.lit(TWO_POW_53)


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Standard normal by Box-Muller from two independent uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
