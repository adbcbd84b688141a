"""Filter page captures by dated URL lists.

Lists change: a host is listed one day and cleared the next. Each dated entry is valid
until the next entry for the same pattern, and every capture is judged by the entries
that were valid when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def list_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, verdict, category, valid_from, valid_to) from dated entries (pattern,
    verdict, category, listed_at).

    An entry is valid from listed_at until the next entry for its pattern; valid_to is
    null for the last. Of entries for one pattern at one time, ``block`` wins, then the
    last category by name. Patterns are compared without case, scheme, a leading
    ``www.`` and a closing slash. Entries with a null pattern or time are ignored."""
    cleaned = entries.select(_bare(F.col("pattern")).alias("pattern"), "verdict", "category", "listed_at")
    latest = (cleaned.where("pattern <> '' and listed_at is not null").groupBy("pattern", "listed_at")
              .agg(F.max(F.struct((F.col("verdict") == "block").alias("strict"), "verdict", "category")).alias("entry")))
    following = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return latest.select("pattern", "entry.verdict", "entry.category", F.col("listed_at").alias("valid_from"),
                         following.alias("valid_to"))


def _bare(url: Column) -> Column:
    """A URL without scheme, user, port, ``www.``, query, fragment and closing slash,
    with its host in lower case."""
    rest = F.regexp_replace(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?i:www\.)?", "")
    rest = F.regexp_replace(rest, r"[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/]*", 0)), r"\.?(:\d*)?$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/.*)?$", 1), r"/+$", ""))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and the domains above it, and its host
    with each leading part of its path."""
    parts = F.split(_bare(url), "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, blocked, pattern, category) for each capture (page_id,
    url, fetched_at; other columns are ignored).

    Of the entries valid at fetched_at that cover the URL, the one with the longest
    pattern decides; pattern and category are null if there is none. A capture without
    URL or time isn't blocked. Repeated captures come back once."""
    rows = captures.select("page_id", "url", "fetched_at").distinct()
    keyed = rows.select("*", F.explode_outer(url_patterns(F.col("url"))).alias("key"))
    valid = list_intervals(entries)
    # Intervals of a pattern don't overlap, so a capture meets at most one for each key.
    met = keyed.join(valid, (F.col("key") == F.col("pattern")) & (F.col("fetched_at") >= F.col("valid_from"))
                     & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))), "left")
    decided = met.groupBy("page_id", "url", "fetched_at").agg(F.max(F.when(F.col("pattern").isNotNull(), F.struct(
        F.length("pattern").alias("length"), "pattern", "verdict", "category"))).alias("entry"))
    return decided.select("page_id", "url", "fetched_at",
                          F.coalesce(F.col("entry.verdict") == "block", F.lit(False)).alias("blocked"),
                          "entry.pattern", "entry.category")
