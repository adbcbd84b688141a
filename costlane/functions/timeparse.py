"""Parsing of exported time text into zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted shapes: a bare date, or date and time separated by a space or 'T',
# optionally with a fraction of a second. Nothing is trimmed.
EXPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def parse_export_time(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``: midnight for a bare date, fractions truncated
    to whole seconds, NULL for anything else (blank, junk, impossible dates)."""
    c = F.col(col) if isinstance(col, str) else col
    whole_seconds = F.translate(F.substring(c, 1, 19), "T", " ")
    return F.when(c.rlike(EXPORT_TIME_PATTERN), whole_seconds.try_cast("timestamp_ntz"))


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored: -6 h is -1, 18 h is 0."""
    seconds = F.timestamp_diff("SECOND", earlier, later)
    return F.floor(seconds / F.lit(86400)).cast("bigint")
