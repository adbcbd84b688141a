"""Delivery-risk jobs: model inputs, training with SMOTE, the stored model
bundle, scoring, hold-out metrics and explanations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.operators import calibration as CA, features as FE, risk as R, smote as SM
from costlane.operators.boosting import BoostedTrees
from costlane.plans.context import Sources

MODEL_NAME = "risk_model"
NEW_ORDER_MODEL_NAME = "new_order_model"
SPLIT_SEED = 42


def _frame(src: Sources) -> DataFrame:
    return FE.model_frame(src.fact())


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine model inputs and the problem label per fact item."""
    return _frame(Sources(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted levels of each categorical input; the first gets no indicator."""
    return FE.category_vocabulary(_frame(Sources(spark, data_dir))).select(
        "column_name", "value", "position", "is_dropped")


def model_feature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five numeric inputs, then one indicator per non-first level."""
    vocab = FE.category_vocabulary(_frame(Sources(spark, data_dir)))
    return FE.feature_order(vocab).select("position", "feature", "kind")


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row as numbered features in long form (zeros omitted)."""
    frame = _frame(Sources(spark, data_dir))
    spec, _, _ = _spec(frame)
    return FE.encoded_long(frame, spec)


def _split(src: Sources) -> DataFrame:
    """The stored split, made first if this input has none."""
    return src.workspace.read_or_build(
        "stratified_split", lambda: FE.stratified_split(_frame(src), FE.TEST_SHARE, SPLIT_SEED))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of model rows keeping each class's share."""
    return _split(Sources(spark, data_dir)).select("order_id", "order_item_id", FE.LABEL, "split")


def _training_rows(split: DataFrame, spec: FE.FeatureSpec) -> DataFrame:
    return _encoded_rows(split.where(F.col("split") == "train"), spec)


def _encoded_rows(frame: DataFrame, spec: FE.FeatureSpec) -> DataFrame:
    return frame.select(
        F.concat_ws("#", "order_id", F.col("order_item_id").cast("string")).alias("row_id"),
        F.col(FE.LABEL).cast("int").alias("label"), spec.feature_array().alias("features"))


def _spec(frame: DataFrame) -> tuple[FE.FeatureSpec, DataFrame, DataFrame]:
    vocab = FE.category_vocabulary(frame)
    order = FE.feature_order(vocab)
    return FE.FeatureSpec.from_frames(order, vocab), vocab, order


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus interpolated minority rows until classes are equal."""
    src = Sources(spark, data_dir)
    split = _split(src)
    spec, _, _ = _spec(_frame(src))
    return SM.smote(_training_rows(split, spec))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and shares: all model rows, both split sides, balanced training."""
    src = Sources(spark, data_dir)
    frame = _frame(src)
    split = _split(src)
    spec, _, _ = _spec(frame)
    balanced = SM.smote(_training_rows(split, spec))
    parts = [FE.class_counts(frame, "all"),
             FE.class_counts(split.where(F.col("split") == "train"), "train"),
             FE.class_counts(split.where(F.col("split") == "test"), "test"),
             FE.class_counts(balanced, "train_balanced", "label")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ModelBundle:
    """A stored model with its calibration, feature order, vocabularies and test metrics."""
    path: str
    model: BoostedTrees
    calibration: IsotonicRegressionModel
    spec: FE.FeatureSpec
    metrics: dict


def train_bundle(src: Sources, trees: int = R.TREES) -> ModelBundle:
    """Fit on the SMOTE-balanced training side, evaluate on the test side,
    store model and metadata as one published run, and return it."""
    spark = src.spark
    spec, vocab, order = _spec(_frame(src))
    split = _split(src)
    train = _training_rows(split, spec)
    balanced = SM.smote(train).persist()
    model = R.train_gbt(balanced, trees=trees)
    test = split.where(F.col("split") == "test")
    scored = R.score(test, model, spec).select(FE.LABEL, "probability").persist()
    auc = R.roc_auc(scored)
    calibration = CA.fit_calibration(scored)
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum(FE.LABEL).alias("pos")).collect()
    by_side = {r.split: (r.n, r.pos) for r in counts}
    metrics = {
        "n_model_rows": int(sum(v[0] for v in by_side.values())),
        "n_train": int(by_side.get("train", (0, 0))[0]),
        "n_test": int(by_side.get("test", (0, 0))[0]),
        "n_test_positive": int(by_side.get("test", (0, 0))[1] or 0),
        "n_train_balanced": int(balanced.count()),
        "n_features": len(spec.names),
        "roc_auc": auc,
    }
    ws = src.workspace
    run, path = ws.new_run(MODEL_NAME)
    model.save(spark, f"{path}/model")
    calibration.save(f"{path}/calibration")
    CA.tier_rates(CA.calibrate(scored, calibration)).write.parquet(f"{path}/tier_rates")
    order.write.parquet(f"{path}/feature_order")
    vocab.write.parquet(f"{path}/vocabulary")
    FE.class_counts(split.where(F.col("split") == "train"), "train").unionByName(
        FE.class_counts(balanced, "train_balanced", "label")).write.parquet(f"{path}/class_balance")
    spark.createDataFrame([metrics], METRICS_SCHEMA).write.parquet(f"{path}/metrics")
    ws.mark_published(MODEL_NAME, run, "bundle")
    for df in (scored, balanced):
        df.unpersist()
    return ModelBundle(path, model, calibration, spec, metrics)


METRICS_SCHEMA = ("n_model_rows bigint, n_train bigint, n_test bigint, n_test_positive bigint, "
                  "n_train_balanced bigint, n_features int, roc_auc double")


def load_bundle(src: Sources) -> ModelBundle | None:
    """The newest stored model bundle of this input, or None."""
    found = src.workspace.latest(MODEL_NAME)
    if found is None:
        return None
    path, _ = found
    spark = src.spark
    model = BoostedTrees.load(spark, f"{path}/model")
    order = spark.read.parquet(f"{path}/feature_order")
    vocab = spark.read.parquet(f"{path}/vocabulary")
    metrics = spark.read.parquet(f"{path}/metrics").first().asDict()
    calibration = IsotonicRegressionModel.load(f"{path}/calibration")
    return ModelBundle(path, model, calibration, FE.FeatureSpec.from_frames(order, vocab), metrics)


def bundle(src: Sources) -> ModelBundle:
    return load_bundle(src) or train_bundle(src)


def train_delivery_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and store the model; one row of sizes and test AUC.
    Also prints class balance, the classification report and top gains."""
    src = Sources(spark, data_dir)
    b = train_bundle(src)
    m = b.metrics
    print(f"model stored at {b.path}; test ROC-AUC {m['roc_auc']}")
    print(f"model rows {m['n_model_rows']}: train {m['n_train']}, test {m['n_test']} "
          f"({m['n_test_positive']} positive); balanced training rows {m['n_train_balanced']}")
    for row in spark.read.parquet(f"{b.path}/class_balance").orderBy("stage", "label").collect():
        print(f"{row.stage:>14}  class {row.label}  rows {row.n}  share {row.share}")
    scored = _test_scores(src, b)
    for row in R.classification_report(scored).collect():
        print(f"{row['class']:>12}  precision {row.precision}  recall {row.recall}  "
              f"f1 {row.f1}  support {row.support}")
    for row in R.feature_gain(f"{b.path}/model", spark, b.spec).collect():
        print(f"gain #{row['rank']}: {row.feature} {row.gain}")
    reloaded = load_bundle(src)
    again = R.score(_split(src).where(F.col("split") == "test"), reloaded.model, reloaded.spec)
    changed = (scored.select("order_id", "order_item_id", "probability")
               .join(again.select("order_id", "order_item_id", F.col("probability").alias("p2")),
                     ["order_id", "order_item_id"], "full_outer")
               .where(~F.col("probability").eqNullSafe(F.col("p2"))).count())
    print(f"reloaded model: {changed} test scores differ")
    return spark.createDataFrame([m], METRICS_SCHEMA)


def _test_scores(src: Sources, b: ModelBundle) -> DataFrame:
    test = _split(src).where(F.col("split") == "test")
    return R.score(test, b.model, b.spec)


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of the stored model on the unbalanced test side."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    scored = _test_scores(src, b).persist()
    auc = R.roc_auc(scored)
    counts = scored.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                        F.coalesce(F.sum(FE.LABEL), F.lit(0)).cast("bigint").alias("n_test_positive"))
    return counts.select(F.lit(auc).cast("double").alias("roc_auc"), "n_test", "n_test_positive")


def risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test side."""
    src = Sources(spark, data_dir)
    return R.classification_report(_test_scores(src, bundle(src)))


def risk_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features with the largest mean gain per split."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    return R.feature_gain(f"{b.path}/model", spark, b.spec)


def score_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, prediction and risk tier of every model row."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    return R.score(_frame(src), b.model, b.spec).select(
        "order_id", "order_item_id", "probability", "prediction", "risk_tier")


def risk_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three inputs whose reset to a reference value moves each item's
    risk the most."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    return R.risk_attribution(_frame(src), R.model_scorer(b.model, b.spec))


def calibrate_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The problem rate to expect at each item's score, and the tier by that rate. Also
    prints expected and observed rates per tier on the test side."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    for row in spark.read.parquet(f"{b.path}/tier_rates").orderBy("expected_rate").collect():
        print(f"{row.risk_tier:>6}  test items {row.n_items}  expected {row.expected_rate}  observed {row.observed_rate}")
    return CA.calibrate(R.score(_frame(src), b.model, b.spec), b.calibration).select(
        "order_id", "order_item_id", "probability", "expected_rate", "risk_tier")


def risk_driver_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs drive the predicted risk over all scored items, with readable labels."""
    src = Sources(spark, data_dir)
    b = bundle(src)
    return CA.driver_overview(R.risk_attribution(
        _frame(src), R.model_scorer(b.model, b.spec), top=len(R.ATTRIBUTION_BASELINES)))


def score_new_orders(spark: SparkSession, data_dir: str, trees: int = R.TREES) -> DataFrame:
    """Risk of the items bought in the latest month, by a model that has seen only what was
    known when the month began. Stores the model with its feature order and vocabulary, and
    prints its ROC-AUC over these items."""
    src = Sources(spark, data_dir)
    known, new = FE.known_and_new(FE.model_frame(src.fact(), ("purchase_ts", "delivered_ts", "is_cancelled")))
    spec, vocab, order = _spec(known)
    balanced = SM.smote(_encoded_rows(known, spec)).persist()
    model = R.train_gbt(balanced, trees=trees)
    balanced.unpersist()
    scored = R.score(new, model, spec)
    auc = R.roc_auc(scored)
    run, path = src.workspace.new_run(NEW_ORDER_MODEL_NAME)
    model.save(spark, f"{path}/model")
    order.write.parquet(f"{path}/feature_order")
    vocab.write.parquet(f"{path}/vocabulary")
    spark.createDataFrame([(auc,)], "roc_auc double").write.parquet(f"{path}/metrics")
    src.workspace.mark_published(NEW_ORDER_MODEL_NAME, run, "bundle")
    print(f"model stored at {path}; ROC-AUC over new items {auc}")
    return scored.select("order_id", "order_item_id", "probability", "risk_tier")
