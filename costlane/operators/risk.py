"""Delivery-risk model: boosted trees on balanced training items, scoring,
hold-out metrics, feature gain and per-item attribution."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, Window, functions as F

from costlane.operators.boosting import BoostedTrees, boost
from costlane.operators.features import FeatureSpec, KEYS, LABEL

TREES = 200
DEPTH = 5
STEP = 0.1
SEED = 42
HIGH_RISK = 0.15
MEDIUM_RISK = 0.07
# Baseline inputs an item's risk is compared against, one input at a time.
ATTRIBUTION_BASELINES = (("distance_km", 150.0), ("price", 80.0), ("freight_value", 15.0),
                         ("payment_installments", 1.0))


def train_gbt(balanced: DataFrame, trees: int = TREES, depth: int = DEPTH, step: float = STEP,
              seed: int = SEED) -> BoostedTrees:
    """Gradient-boosted trees with logistic loss on (row_id, features array, label)."""
    return boost(balanced, trees, depth, step, seed)


def score(frame: DataFrame, model: BoostedTrees, spec: FeatureSpec) -> DataFrame:
    """Adds probability (class 1), prediction (> 0.5) and the risk tier."""
    return (frame.withColumn("probability", model.probability(spec.feature_array()))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .withColumn("risk_tier", risk_tier(F.col("probability"))))


def risk_tier(p) -> F.Column:
    """HIGH above 0.15, MEDIUM above 0.07, else LOW (raw, uncalibrated score)."""
    return F.when(p > HIGH_RISK, "HIGH").when(p > MEDIUM_RISK, "MEDIUM").otherwise("LOW")


def roc_auc(scored: DataFrame, label: str = LABEL, score_col: str = "probability") -> float | None:
    """Exact area under the ROC curve (tied scores count one half): Spark's
    distributed sort over scores, with no binning."""
    counts = scored.agg(F.sum(F.col(label)).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if counts.n == 0 or counts.p in (0, counts.n):
        return None
    data = scored.select(F.col(score_col).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def classification_report(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Per-class precision / recall / F1 / support, accuracy, macro and
    weighted averages; an undefined ratio is 0."""
    c = scored.agg(*[F.count(F.when((F.col(label) == y) & (F.col("prediction") == p), 1)).alias(f"c{y}{p}")
                     for y in (0, 1) for p in (0, 1)])

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    p0, r0 = ratio(F.col("c00"), F.col("c00") + F.col("c10")), ratio(F.col("c00"), F.col("c00") + F.col("c01"))
    p1, r1 = ratio(F.col("c11"), F.col("c11") + F.col("c01")), ratio(F.col("c11"), F.col("c10") + F.col("c11"))
    s0, s1 = F.col("c00") + F.col("c01"), F.col("c10") + F.col("c11")
    n = s0 + s1
    m = c.select(p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
                 s0.alias("s0"), s1.alias("s1"), n.alias("n"),
                 ratio(F.col("c00") + F.col("c11"), n).alias("acc"))
    m = m.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(name, precision, recall, f1_, support):
        return F.struct(F.lit(name).alias("class"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")))
    return m.select(F.explode(rows).alias("x")).select(
        "x.class", "x.precision", "x.recall", "x.f1", F.col("x.support").cast("bigint").alias("support"))


def feature_gain(model_path: str, spark, spec: FeatureSpec, k: int = 10) -> DataFrame:
    """Mean loss reduction per split for each feature, from the stored
    model's node table, over every split of every tree."""
    splits = spark.read.parquet(model_path).where(F.col("gain").isNotNull())
    names = spark.createDataFrame(list(enumerate(spec.names)), "feature_index int, feature string")
    gains = splits.groupBy("feature_index").agg(F.avg("gain").alias("gain")).join(names, "feature_index")
    top = gains.orderBy(F.col("gain").desc(), F.col("feature_index").asc()).limit(k)
    w = Window.orderBy(F.col("gain").desc(), F.col("feature_index").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "gain")


def risk_attribution(frame: DataFrame, scorer, baselines=ATTRIBUTION_BASELINES, top: int = 3) -> DataFrame:
    """For each item and input, change = p(item) - p(item with that input set
    to its baseline value); the ``top`` largest |change| per item, ties in the
order listed. ``scorer`` maps a frame of model rows to the same rows with
    a ``probability`` column (for example ``model_scorer(model, spec)``). Each
    variant's score becomes a column of its row, so no row is shuffled."""
    rows, scores = scorer(frame).select(*frame.columns, F.col("probability").alias("_p")), ["_p"]
    for i, (name, ref) in enumerate(baselines):
        changed = rows.withColumn("_kept", F.col(name)).withColumn(
            name, F.lit(ref).cast(frame.schema[name].dataType))
        rows = scorer(changed).select(
            *[F.col("_kept").alias(name) if c == name else F.col(c) for c in frame.columns],
            *scores, F.col("probability").alias(f"_p{i}"))
        scores.append(f"_p{i}")
    changes = F.sort_array(F.array(*[
        F.struct((-F.abs(F.col("_p") - F.col(f"_p{i}"))).alias("least_first"), F.lit(i).alias("ord"),
                 F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"),
                 F.lit(float(ref)).alias("baseline"), (F.col("_p") - F.col(f"_p{i}")).alias("change"))
        for i, (name, ref) in enumerate(baselines)]))
    return (rows.select(*KEYS, F.posexplode(F.slice(changes, 1, top)).alias("place", "a"))
            .select(*KEYS, (F.col("place") + 1).alias("rank"), "a.feature", "a.value", "a.baseline", "a.change",
                    F.when(F.col("a.change") > 0, "increased").otherwise("decreased").alias("direction")))


def model_scorer(model: BoostedTrees, spec: FeatureSpec):
    """A scorer for ``risk_attribution`` backed by the stored model."""
    return lambda df: score(df, model, spec)
