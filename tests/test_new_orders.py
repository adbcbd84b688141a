"""Scores of new orders come from what was known before their month."""

from datetime import datetime

from costlane.operators import features as FE
from costlane.plans import risk
from costlane.plans.context import Sources


def test_known_outcomes_and_new_rows(spark):
    at = datetime
    rows = [("delivered", at(2018, 3, 1), at(2018, 3, 31, 23), 0), ("delivered later", at(2018, 3, 1), at(2018, 4, 1), 0),
            ("on its way", at(2018, 3, 1), None, 0), ("cancelled", at(2018, 3, 31, 23), None, 1),
            ("first new", at(2018, 4, 1), None, 1), ("last new", at(2018, 4, 9), at(2018, 4, 11), 0)]
    frame = spark.createDataFrame(rows, "name string, purchase_ts timestamp, delivered_ts timestamp, is_cancelled int")
    known, new = FE.known_and_new(frame)
    assert {r.name for r in known.collect()} == {"delivered", "cancelled"}
    assert {r.name for r in new.collect()} == {"first new", "last new"}
    assert known.columns == new.columns == frame.columns


def test_scores_repeat_with_other_partitions(spark, data_dirs):
    first = {tuple(r) for r in risk.score_new_orders(spark, data_dirs["sf0.001"], trees=3).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {tuple(r) for r in risk.score_new_orders(spark, data_dirs["sf0.001"], trees=3).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == again
    frame = FE.model_frame(Sources(spark, data_dirs["sf0.001"]).fact(), ("purchase_ts",))
    bought = [(r.purchase_ts.year, r.purchase_ts.month) for r in frame.collect()]
    assert len(first) == bought.count(max(bought))
