"""Time-text parsing against a plain-Python statement of the rule."""

import datetime as dt
import re

from hypothesis import given, settings, strategies as st

from costlane.functions.timeparse import parse_export_time

SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$")


def expected(text):
    if text is None or not SHAPE.match(text) or not text.isascii():
        return None
    try:
        if len(text) == 10:
            return dt.datetime.strptime(text, "%Y-%m-%d")
        return dt.datetime.strptime(text[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
date = st.tuples(st.integers(1, 2999).map(lambda v: f"{v:04d}"), two, two).map("-".join)
clock = st.tuples(two, two, two).map(":".join)
texts = st.one_of(
    date,
    st.tuples(date, st.sampled_from([" ", "T", "  ", "t"]), clock,
              st.sampled_from(["", ".5", ".123456", ".", "Z"])).map("".join),
    st.sampled_from(["", " ", "n/a", "not a date", "2018-01-02 ", " 2018-01-02"]),
    st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=40, max_size=80))
def test_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ts for r in df.select(parse_export_time("t").alias("ts")).collect()]
    assert got == [expected(v) for v in values]
