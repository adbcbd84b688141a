"""Exact nearest neighbours across cells, and SMOTE rows between their parents."""

import numpy as np
from pyspark.sql import functions as F

from costlane.operators.smote import nearest_neighbours, smote


def brute_knn(ids, x, k):
    out = {}
    for i, rid in enumerate(ids):
        d = np.sqrt(((x - x[i]) ** 2).sum(1))
        d[i] = np.inf
        order = np.lexsort((np.array(ids), d))[:k]
        out[rid] = [(ids[j], d[j]) for j in order]
    return out


def test_knn_is_exact_across_cells(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (150, 4)), rng.normal(5, 0.1, (60, 4)), np.zeros((40, 4)), [[1e6, 0, 0, 0]]])
    ids = [f"r{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in zip(ids, x)],
                               "row_id string, features array<double>")
    got = {}
    for r in nearest_neighbours(df, k=5, cell_rows=16).collect():
        got.setdefault(r.row_id, []).append((r.nbr_rank, r.neighbour_id, r.dist))
    want = brute_knn(ids, x, 5)
    for rid, nbrs in want.items():
        mine = sorted(got[rid])
        assert len(mine) == 5
        assert [i for _, i, _ in mine] == [i for i, _ in nbrs]
        assert np.allclose([d for _, _, d in mine], [d for _, d in nbrs], rtol=1e-12, atol=1e-12)


def test_smote_rows_lie_between_parents(spark):
    rng = np.random.default_rng(5)
    rows = [(f"n{i}", 0, [float(v) for v in rng.normal(0, 1, 3)]) for i in range(80)]
    rows += [(f"p{i}", 1, [float(v) for v in rng.normal(2, 1, 3)]) for i in range(12)]
    train = spark.createDataFrame(rows, "row_id string, label int, features array<double>")
    out = smote(train, cell_rows=4)
    assert out.where("label = 1").count() == 80 and out.where("label = 0").count() == 80
    feats = {r[0]: np.array(r[2]) for r in rows}
    for r in out.where("is_synthetic").collect():
        assert 0 <= r.gap < 1
        p, n = feats[r.parent_id], feats[r.neighbour_id]
        assert np.allclose(np.array(r.features), p + r.gap * (n - p))
        assert r.parent_id.startswith("p") and r.neighbour_id.startswith("p") and r.parent_id != r.neighbour_id


def test_features_are_worked_out_once_for_each_use(spark):
    """Encoding a row is dear: minority rows are encoded for the output and for the search."""
    rng = np.random.default_rng(7)
    n_calls = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def encoded(x):
        n_calls.add(1)
        return [x, 2 * x]

    rows = [(f"r{i}", int(i < 40), float(x)) for i, x in enumerate(rng.normal(0, 1, 100))]
    train = spark.createDataFrame(rows, "row_id string, label int, x double")
    out = smote(train.select("row_id", "label", encoded("x").alias("features")), cell_rows=8)
    assert len(out.collect()) == 120
    assert n_calls.value <= 100 + 40
