"""Risk model: trains above chance, and a reloaded bundle scores identically."""

from pyspark.sql import functions as F

from costlane.plans import risk
from costlane.plans.context import Sources
from costlane.sources.store import Workspace


def test_train_store_reload_and_score(spark, data_dirs, scratch_dir):
    src = Sources(spark, data_dirs["sf0.01"])
    # Keep this small model away from the stored tables other jobs read.
    src.workspace = Workspace(spark, src.data_dir, root=scratch_dir)
    bundle = risk.train_bundle(src, trees=20)
    m = bundle.metrics
    assert m["n_train"] + m["n_test"] == m["n_model_rows"]
    assert m["roc_auc"] is not None and m["roc_auc"] > 0.5
    assert len(bundle.spec.names) == m["n_features"]
    balance = {(r.stage, r.label): r.n for r in spark.read.parquet(f"{bundle.path}/class_balance").collect()}
    assert balance["train", 0] + balance["train", 1] == m["n_train"] and balance["train", 1] < balance["train", 0]
    assert balance["train_balanced", 0] == balance["train_balanced", 1] == balance["train", 0]
    loaded = risk.load_bundle(src)
    frame = risk._frame(src)
    from costlane.operators import risk as R
    a = R.score(frame, bundle.model, bundle.spec).select("order_id", "order_item_id", "probability")
    b = R.score(frame.repartition(5), loaded.model, loaded.spec).select(
        "order_id", "order_item_id", F.col("probability").alias("p2"))
    joined = a.join(b, ["order_id", "order_item_id"])
    assert joined.count() == frame.count()
    assert joined.where(F.col("probability") != F.col("p2")).count() == 0
    gains = R.feature_gain(f"{loaded.path}/model", spark, loaded.spec).collect()
    assert [g["rank"] for g in gains] == list(range(1, len(gains) + 1)) and len(gains) <= 10
    attr = R.risk_attribution(frame, R.model_scorer(loaded.model, loaded.spec))
    assert attr.groupBy("order_id", "order_item_id").count().where("count != 3").count() == 0
    at_refs = frame.limit(1).withColumn("distance_km", F.lit(150.0)).withColumn("price", F.lit(80.0)) \
        .withColumn("freight_value", F.lit(15.0)).withColumn("payment_installments", F.lit(1))
    assert {r.change for r in R.risk_attribution(at_refs, R.model_scorer(loaded.model, loaded.spec)).collect()} == {0.0}
