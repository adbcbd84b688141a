"""Boosted trees on small made-up rows that are mostly zeros."""

import random

import numpy as np
import pyarrow as pa
import pytest

from costlane.operators import boosting
from costlane.operators.boosting import UNIT, BoostedTrees, _Bins, _Rows, boost


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(11)
    found = []
    for i in range(600):
        x = [float(rng.randrange(8)), float(rng.random() < 0.2), float(rng.random() < 0.1), 0.0]
        found.append((f"r{i}", int(rng.random() < 0.1 + 0.1 * (x[0] > 4) + 0.6 * x[1]), x))
    return spark.createDataFrame(found, "row_id string, label int, features array<double>")


def test_first_split_saves_most_loss(rows):
    model = boost(rows, trees=1, depth=1, step=0.1, seed=1)
    got = rows.collect()
    x, slope = np.array([r.features for r in got]), 0.5 - np.array([r.label for r in got])

    def saved(own):
        return slope[own].sum() ** 2 / (own.sum() / 4 + 1) / 2

    every = {(f, t): saved(x[:, f] <= t) + saved(x[:, f] > t) - saved(x[:, f] == x[:, f])
             for f in range(4) for t in np.arange(8) + 0.5 if 4 <= (x[:, f] > t).sum() <= len(x) - 4}
    best = max(every, key=every.get)
    assert (model.feature[0, 1], model.threshold[0, 1]) == best
    assert model.gain[0, 1] == pytest.approx(every[best], rel=1e-4)
    right = x[:, best[0]] > best[1]
    assert model.value[0, 3] == pytest.approx(-0.1 * slope[right].sum() / (right.sum() / 4 + 1), rel=1e-4)


def test_trees_depend_on_the_rows_alone(spark, rows, scratch_dir):
    model = boost(rows, trees=25, depth=3, step=0.3, seed=1)
    other = boost(rows.repartition(7, "row_id"), trees=25, depth=3, step=0.3, seed=1)
    model.save(spark, f"{scratch_dir}/model")
    loaded = BoostedTrees.load(spark, f"{scratch_dir}/model")
    for again in (other, loaded):
        for name in ("feature", "threshold", "gain", "value"):
            assert np.array_equal(getattr(model, name)[:, 1:], getattr(again, name)[:, 1:], equal_nan=True)
    scored = rows.select("label", "features", loaded.probability(rows.features).alias("p")).collect()
    assert [r.p for r in scored] == model.predict(np.array([r.features for r in scored])).tolist()
    assert np.mean([r.p for r in scored if r.label]) > np.mean([r.p for r in scored if not r.label]) + 0.2


def test_scores_are_stored_once_for_several_trees(rows, monkeypatch):
    stored = []
    after = boosting._after
    monkeypatch.setattr(boosting, "_after", lambda parts, *trees: stored.append(1) or after(parts, *trees))
    model = boost(rows, trees=12, depth=2, step=0.3, seed=1)
    assert len(stored) == 2
    monkeypatch.setattr(boosting, "TREES_TOGETHER", 1)
    assert np.array_equal(model.value, boost(rows, trees=12, depth=2, step=0.3, seed=1).value)
    assert len(stored) == 14


def test_workers_do_not_search_modules_for_garbage(spark, rows):
    boost(rows, trees=1, depth=1, step=0.1, seed=1)

    def kept(_):
        import gc
        return [gc.get_freeze_count()]
    assert max(spark.sparkContext.parallelize(range(64), 64).mapPartitions(kept).collect()) > 0


def test_a_level_adds_up_only_one_child_of_each_node():
    # Made-up rows: feature 0 counts up, feature 1 marks every third row.
    features = np.stack([np.arange(1.0, 61), (np.arange(60) % 3 == 0) * 1.0], axis=1)
    label = np.arange(60) % 4 == 0
    bins = _Bins([np.array([20.5, 40.5]), np.array([0.5])])
    batch = pa.RecordBatch.from_pydict({"features": features.tolist(), "label": label.astype(np.int32)})
    encoded = [[column[0].as_py() for column in part.columns] for part in bins.encode(iter([batch]))]
    rows, = _Rows.of_task(iter(encoded))
    # The root parts feature 0 at 20.5, its left child stays whole and its right one parts feature 1.
    levels = [bins.splits(np.array([0])), bins.splits(np.array([bins.n, 3]))]
    node = np.where(features[:, 0] <= 20.5, 0, 2 + features[:, 1]).astype(int)
    assert rows.nodes(levels).tolist() == node.tolist()
    for side in ([0, 0], [0, 1], [1, 0]):
        slope, weight = rows.sums(levels, np.array(side)) / UNIT
        for parent in (0, 1):
            own = node == 2 * parent + side[parent]
            assert slope[parent, -1] == (0.5 - label[own]).sum() and weight[parent, -1] == own.sum() / 4
            assert weight[parent, 2] == (own & (features[:, 0] > 40.5)).sum() / 4
            assert weight[parent, 4] == (own & (features[:, 1] == 1)).sum() / 4
