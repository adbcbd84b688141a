"""Model inputs of the delivery-risk model: frame, vocabulary, encoding, split.

Categorical inputs are one-hot encoded with the alphabetically first level
of each column dropped; a value outside the stored vocabulary encodes as all
zeros. Vocabularies and the feature order are model metadata: small, sorted
lists that are collected once to name the vector positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from costlane.operators.frames import attach_row
from costlane.operators.ranking import global_row_number

NUMERIC = ("distance_km", "price", "freight_value", "payment_installments", "order_month")
CATEGORICAL = ("payment_type", "product_category_name", "customer_state", "seller_state")
LABEL = "is_problem_order"
KEYS = ("order_id", "order_item_id")
UNKNOWN = "unknown"
TEST_SHARE = 0.2
SEED = 42


def model_frame(fact: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The nine inputs and the label per fact item; payment type and category
    NULLs become 'unknown', then any row with a NULL input is dropped. ``also`` names
    further fact columns to keep."""
    df = fact.select(
        *KEYS, "distance_km", "price", "freight_value", "payment_installments",
        F.month("purchase_ts").alias("order_month"),
        F.coalesce(F.col("payment_type"), F.lit(UNKNOWN)).alias("payment_type"),
        F.coalesce(F.col("product_category_name"), F.lit(UNKNOWN)).alias("product_category_name"),
        "customer_state", "seller_state", LABEL, *also)
    return df.dropna(subset=list(NUMERIC + CATEGORICAL + (LABEL,)))


def category_vocabulary(frame: DataFrame) -> DataFrame:
    """(column_name, value, position, is_dropped): sorted distinct levels of
    each categorical input (binary string order); position 0 is dropped."""
    longf = frame.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORICAL]))
        .alias("x")).select("x.*").distinct()
    pos = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return (longf.withColumn("position", pos.cast("int"))
            .withColumn("is_dropped", F.col("position") == 0))


def feature_order(vocab: DataFrame) -> DataFrame:
    """(position, feature, kind): five numeric inputs, then one indicator per
    non-first level, columns in input order and levels in vocabulary order."""
    spark = vocab.sparkSession
    numeric = spark.createDataFrame([(i, n, "numeric", None, None, -1, i) for i, n in enumerate(NUMERIC)],
                                    "position int, feature string, kind string, column_name string, "
                                    "value string, col_idx int, sort_pos int")
    col_idx = F.array_position(F.array(*[F.lit(c) for c in CATEGORICAL]), F.col("column_name")).cast("int")
    ind = (vocab.where(~F.col("is_dropped"))
           .select(F.lit(None).cast("int").alias("position"),
                   F.concat_ws("_", "column_name", "value").alias("feature"),
                   F.lit("indicator").alias("kind"), "column_name", "value",
                   col_idx.alias("col_idx"), F.col("position").alias("sort_pos")))
    allf = numeric.unionByName(ind)
    ranked = global_row_number(allf, [F.col("col_idx").asc(), F.col("sort_pos").asc()], "_r")
    return ranked.select((F.col("_r") - 1).cast("int").alias("position"), "feature", "kind",
                         "column_name", "value")


@dataclass(frozen=True)
class FeatureSpec:
    """The stored feature order: names, and for indicators (column, value)."""
    names: tuple[str, ...]
    indicators: tuple[tuple[str, str], ...]
    vocabulary: dict

    @classmethod
    def from_frames(cls, order: DataFrame, vocab: DataFrame) -> "FeatureSpec":
        rows = order.orderBy("position").collect()
        names = tuple(r.feature for r in rows)
        indicators = tuple((r.column_name, r.value) for r in rows if r.kind == "indicator")
        voc: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
        for r in vocab.orderBy("column_name", "position").collect():
            voc[r.column_name].append(r.value)
        return cls(names, indicators, voc)

    def feature_array(self) -> Column:
        """array<double> in the stored order; unseen levels are all zeros."""
        parts = [F.col(c).cast("double") for c in NUMERIC]
        parts += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for c, v in self.indicators]
        return F.array(*parts)


def encoded_long(frame: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Long form: five numeric rows per item plus one row (value 1.0) per
    indicator that is on; dropped and unseen levels add nothing. Levels are looked
    up in the stored vocabulary, so no item is shuffled."""
    places: dict[str, list[Column]] = {}
    for index, (column, value) in enumerate(spec.indicators, start=len(NUMERIC)):
        places.setdefault(column, []).extend([F.lit(value), F.lit(index)])
    cells = [F.struct(F.lit(i).alias("feature_index"), F.col(n).cast("double").alias("value"))
             for i, n in enumerate(NUMERIC)]
    cells += [F.struct(F.try_element_at(F.create_map(*levels), F.col(column)).alias("feature_index"),
                       F.lit(1.0).alias("value")) for column, levels in places.items()]
    names = F.array(*map(F.lit, spec.names))
    return (frame.select(*KEYS, F.explode(F.array(*cells)).alias("x")).where("x.feature_index is not null")
            .select(*KEYS, "x.feature_index", F.get(names, F.col("x.feature_index")).alias("feature"), "x.value"))


def known_and_new(frame: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows bought before the latest month of purchases whose outcome was known when it
    began (delivered or cancelled), and the rows bought in it. ``frame`` has purchase_ts,
    delivered_ts and is_cancelled."""
    start = frame.agg(F.date_trunc("month", F.max("purchase_ts")).alias("start"))
    dated = attach_row(frame, start)
    known = dated.where((F.col("purchase_ts") < F.col("start"))
                        & ((F.col("delivered_ts") < F.col("start")) | (F.col("is_cancelled") == 1)))
    return known.drop("start"), dated.where(F.col("purchase_ts") >= F.col("start")).drop("start")


def test_quota(c0: int, c1: int, share: float = TEST_SHARE) -> tuple[int, int]:
    """Per-class test counts: floor(c * n_test / n), the row still missing
    (if any) to the class with the larger fractional part."""
    n = c0 + c1
    if n == 0:
        return 0, 0
    n_test = math.ceil(share * n)
    q0, q1 = c0 * n_test / n, c1 * n_test / n
    t0, t1 = math.floor(q0), math.floor(q1)
    if t0 + t1 < n_test:
        if q0 - t0 >= q1 - t1:
            t0 += 1
        else:
            t1 += 1
    return t0, t1


def stratified_split(frame: DataFrame, share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Adds ``split`` ('train' / 'test'): within each class, the rows with the
    smallest seeded hash of their key go to test, in exact per-class quotas.
    The ranking is distributed (range partitions), never one task per class."""
    counts = {r[LABEL]: r["n"] for r in frame.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    c0, c1 = int(counts.get(0, 0)), int(counts.get(1, 0))
    t0, t1 = test_quota(c0, c1, share)
    h = F.xxhash64(F.lit(seed), F.lit("split"), *[F.col(k) for k in KEYS])
    ranked = global_row_number(frame.withColumn("_h", h),
                               [F.col(LABEL).asc(), F.col("_h").asc(),
                                F.col("order_id").asc(), F.col("order_item_id").asc()], "_r")
    within = F.when(F.col(LABEL) == 0, F.col("_r")).otherwise(F.col("_r") - F.lit(c0))
    quota = F.when(F.col(LABEL) == 0, F.lit(t0)).otherwise(F.lit(t1))
    return ranked.withColumn("split", F.when(within <= quota, "test").otherwise("train")).drop("_h", "_r")


def class_counts(df: DataFrame, stage: str, label: str = LABEL) -> DataFrame:
    """(stage, label, n, share) for labels 0 and 1; a missing label has n 0."""
    spark = df.sparkSession
    labels = spark.createDataFrame([(0,), (1,)], "label int")
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    out = labels.join(counts, "label", "left").select(
        F.lit(stage).alias("stage"), "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    total = F.sum("n").over(Window.partitionBy("stage"))
    return out.withColumn("share", F.try_divide(F.col("n").cast("double"), total))
