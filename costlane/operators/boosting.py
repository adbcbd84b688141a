"""Gradient-boosted trees with logistic loss, for rows that are mostly zeros.

Every value is replaced by the number of its bin, and zeros are left out. So a row with
hundreds of indicators costs no more than the few that are set; what the zeros add to a
split is what the others leave of the whole. The rows stay cached, and one job for each
level of a tree adds up sums by node and bin.

The sums are of whole numbers, so the trees depend on nothing but the rows.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from costlane.operators.ranking import hashed_sample
from costlane.sources.store import shared_root

BINS = 32
ROWS_PER_TASK = 20_000
# Rows that stay together, few enough for tasks to get equal shares.
BATCH_ROWS = 2_000
# Numbers of so many batches' rows fit in 16 bits.
BATCHES_TOGETHER = 32
# Rows that the bins' limits are taken from; the trees learn from every row.
SAMPLE_ROWS = 1 << 15
# Weight against large leaves, and the least weight of a leaf's rows.
SHRINKAGE = 1.0
LEAST_WEIGHT = 1.0
# Gradients are counted in these parts of one.
UNIT = 1 << 18
# Trees between checkpoints of the scores so far.
CHECKPOINT_TREES = 20
# Trees whose values each job adds by itself before the scores are stored, as storing them takes
# longer. A divisor of CHECKPOINT_TREES.
TREES_TOGETHER = 5

NODES = "tree int, node int, feature_index int, threshold double, gain double, value double"


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. Node 1 is the root and node n has the children 2n, for values
    up to the threshold, and 2n + 1. A node that needs no split sends all rows to 2n."""
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        nodes = spark.read.parquet(path).toPandas()
        shape = nodes["tree"].max() + 1, nodes["node"].max() + 1
        columns = []
        for name, empty in (("feature_index", 0), ("threshold", np.inf), ("gain", np.nan), ("value", 0.0)):
            columns.append(np.full(shape, empty))
            columns[-1][nodes["tree"], nodes["node"]] = nodes[name].fillna(empty)
        return cls(columns[0].astype(np.int64), *columns[1:])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = []
        for tree, node in np.argwhere(np.ones(self.value.shape)).tolist():
            gain = float(self.gain[tree, node])
            split = (None,) * 3 if np.isnan(gain) else (int(self.feature[tree, node]), float(self.threshold[tree, node]), gain)
            rows.append((tree, node, *split, float(self.value[tree, node])))
        spark.createDataFrame(rows, NODES).coalesce(1).write.parquet(path)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 of each row."""
        columns = np.ascontiguousarray(rows.T).ravel()
        at, total = np.arange(len(rows)), np.zeros(len(rows))
        depth = self.value.shape[1].bit_length() - 2
        for feature, threshold, value in zip(self.feature * len(rows), self.threshold, self.value):
            node = np.ones(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + (columns[feature[node] + at] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))

    def probability(self, features: Column) -> Column:
        """``predict`` for a column of arrays."""
        @F.pandas_udf("double")
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.vstack(rows.to_numpy())) if len(rows) else [], dtype="float64")
        return scored(features)


def _limits(values: np.ndarray) -> np.ndarray:
    """Up to ``BINS`` - 1 thresholds halfway between values that part the rows evenly."""
    marks = np.unique(np.quantile(values, np.linspace(0, 1, BINS), method="nearest"))
    # An indicator too rare for the sample can still be told from 0.
    return (marks[1:] + marks[:-1]) / 2 if len(marks) > 1 else marks + 0.5


class _Bins:
    """Codes of all bins: those of a feature follow one another. The last code, ``n``, is in
    every row, so that its sums are those of the whole node."""

    def __init__(self, limits: list[np.ndarray]):
        self.limits = limits
        sizes = np.array([len(x) + 1 for x in limits])
        # Where the codes of each feature begin, and last those of the whole node.
        self.edges = np.cumsum([0, *sizes, 1])
        self.first, self.n = self.edges[:-2], int(self.edges[-2])
        self.zero = self.first + [np.searchsorted(x, 0.0) for x in limits]
        self.feature = np.append(np.repeat(np.arange(len(limits)), sizes), len(limits))
        self.threshold = np.concatenate([np.append(x, np.inf) for x in limits])

    def splits(self, last: np.ndarray) -> _Splits:
        """Of nodes that send codes of a feature up to ``last`` to the left."""
        feature = self.feature[last]
        zero_right = np.append(self.zero, self.n)[feature] > last
        return _Splits(np.where(zero_right, self.edges[feature], last + 1),
                       np.where(zero_right, last + 1, self.edges[feature + 1]), zero_right)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows with (features, label), one row for each ``BATCH_ROWS``: the codes, how many
        each row has, and the labels."""
        for batch in (batch.slice(start, BATCH_ROWS) for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS)):
            n = batch.num_rows
            columns = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(n, -1).T
            feature, row = np.nonzero(columns)
            value = columns[feature, row]
            ends = np.searchsorted(feature, np.arange(len(self.limits) + 1))
            codes = [start + np.searchsorted(limits, value[a:b])
                     for start, limits, a, b in zip(self.first, self.limits, ends, ends[1:])]
            codes, row = np.concatenate([*codes, np.full(n, self.n)]), np.concatenate([row, np.arange(n)])
            found = codes[np.argsort(row, kind="stable")], np.bincount(row, minlength=n), batch.column("label").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.int32).tobytes()]) for x in found], ["codes", "sizes", "labels"])


@dataclass(frozen=True)
class _Splits:
    """What parts the nodes of a level: rows with one of the codes from ``start`` to before
    ``stop`` go to the other side than those with a zero."""
    start: np.ndarray
    stop: np.ndarray
    zero_right: np.ndarray


@dataclass(frozen=True)
class _Rows:
    """Some rows of a task: the rows that have each code, one code after another, where those
    of a code begin, and labels and scores so far."""
    rows: np.ndarray
    first: np.ndarray
    label: np.ndarray
    total: np.ndarray

    @classmethod
    def of_task(cls, batches: Iterator[Row]) -> Iterator[_Rows]:
        """Many batches at once, as each is handed over by itself in every job."""
        while some := list(islice(batches, BATCHES_TOGETHER)):
            codes, sizes, label = (np.frombuffer(b"".join(x), np.int32) for x in zip(*some))
            rows = np.repeat(np.arange(len(label), dtype=np.uint16), sizes)
            yield cls(rows[np.argsort(codes, kind="stable")], np.append(0, np.cumsum(np.bincount(codes))),
                      label.astype(np.int8), np.zeros(len(label)))

    def nodes(self, levels: list[_Splits]) -> np.ndarray:
        """The node of each row below the splits of ``levels``, from 0 on."""
        node = np.zeros(len(self.label), np.int32)
        for splits in levels:
            right = splits.zero_right[node]
            for at, (start, stop) in enumerate(zip(self.first[splits.start], self.first[splits.stop])):
                rows = self.rows[start:stop]
                right[rows[node[rows] == at]] = not splits.zero_right[at]
            node = 2 * node + right
        return node

    def sums(self, levels: list[_Splits], side: np.ndarray) -> np.ndarray:
        """First and second derivatives by parent and code, of rows in the child on the
        parent's ``side`` (0: left)."""
        node = self.nodes(levels)
        parent, codes = node // 2, len(self.first) - 1
        p = 1 / (1 + np.exp(-self.total))
        counted = node % 2 == side[parent]
        slopes = [np.rint(slope * UNIT) * counted for slope in (p - self.label, p * (1 - p))]
        rows = self.rows.astype(np.int64)
        if len(side) == 1:
            found = np.flatnonzero(np.diff(self.first))
            sums = np.zeros((2, 1, codes))
            sums[:, 0, found] = [np.add.reduceat(slope[rows], self.first[found]) for slope in slopes]
            return sums
        entries = np.flatnonzero(counted[rows])
        rows = rows[entries]
        places = (parent * codes)[rows] + np.repeat(np.arange(codes), np.diff(self.first))[entries]
        return np.stack([np.bincount(places, slope[rows], len(side) * codes).reshape(-1, codes) for slope in slopes])

    def after(self, trees: list[tuple[list[_Splits], np.ndarray]]) -> _Rows:
        """The rows with the values of the trees' leaves added to their scores."""
        total = self.total
        for levels, value in trees:
            total = total + value[self.nodes(levels)]
        return replace(self, total=total)


def _best_splits(sums: np.ndarray, bins: _Bins) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node the last code of its left side (``bins.n``: no split), the loss that this
    saves, and the sums of both sides. ``sums`` has derivatives by node and code."""
    whole, by_code = sums[:, :, -1:], sums[:, :, :-1].copy()
    by_code[:, :, bins.zero] += whole - np.add.reduceat(by_code, bins.first, axis=2)
    left = np.cumsum(by_code, axis=2) - whole * bins.feature[:-1]

    def saved(side: np.ndarray) -> np.ndarray:
        return (side[0] / UNIT) ** 2 / (side[1] / UNIT + SHRINKAGE) / 2

    gain = saved(left) + saved(whole - left) - saved(whole)
    gain[np.minimum(left[1], whole[1] - left[1]) < LEAST_WEIGHT * UNIT] = 0
    last = np.argmax(gain, axis=1)
    at = np.arange(len(last))
    gain, split = gain[at, last], gain[at, last] > 1e-9
    left = np.where(split, left[:, at, last], whole[:, :, 0])
    return np.where(split, last, bins.n), np.where(split, gain, np.nan), np.stack([left, whole[:, :, 0] - left], axis=2)


def boost(rows: DataFrame, trees: int, depth: int, step: float, seed: int) -> BoostedTrees:
    """Learn from ``rows`` with row_id, label (0 or 1) and features (array<double>)."""
    n = rows.count()
    if not n:
        raise ValueError("there are no rows to learn from")
    shared_root(rows.sparkSession)  # a reliable checkpoint folder must exist
    bins = _Bins([_limits(column) for column in hashed_sample(rows, n, SAMPLE_ROWS, seed).T])
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_TASK))
    batches = rows.select("features", "label").mapInArrow(bins.encode, "codes binary, sizes binary, labels binary")
    parts = batches.repartition(tasks).rdd.mapPartitions(_Rows.of_task).persist()
    # Each task is sent all steps since the last checkpoint, and those up to here are many.
    parts.checkpoint()
    before = []
    waiting: list[tuple[list[_Splits], np.ndarray]] = []
    shape = trees, 2 << depth
    model = BoostedTrees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, np.nan), np.zeros(shape))
    for tree in range(trees):
        levels: list[_Splits] = []
        side = np.zeros(1, np.int64)
        for level in range(depth):
            sums = _total(parts, waiting, levels, side)
            if level:
                # Only the lighter child of each node was added up; the other has what is left.
                children, right = np.stack([sums, above - sums], axis=2), side == 1
                children[:, right] = children[:, right, ::-1]
                sums = children.reshape(2, 1 << level, -1)
            above = sums
            last, gain, sides = _best_splits(sums, bins)
            here = slice(1 << level, 2 << level)
            split = last < bins.n
            model.feature[tree, here] = np.where(split, bins.feature[last], 0)
            model.threshold[tree, here] = np.append(bins.threshold, np.inf)[last]
            model.gain[tree, here] = gain
            levels.append(bins.splits(last))
            side = np.argmin(sides[1], axis=1)
            while before:
                before.pop().unpersist()
        slope, weight = sides.reshape(2, -1) / UNIT
        value = -step * slope / (weight + SHRINKAGE)
        model.value[tree, 1 << depth:] = value
        waiting.append((levels, value))
        if len(waiting) == TREES_TOGETHER:
            before.append(parts)
            parts, waiting = _after(parts, waiting).persist(), []
            if tree % CHECKPOINT_TREES == CHECKPOINT_TREES - 1:
                parts.checkpoint()
    for rdd in (*before, parts):
        rdd.unpersist()
    return model


def _total(parts: RDD, waiting: list[tuple[list[_Splits], np.ndarray]], levels: list[_Splits],
           side: np.ndarray) -> np.ndarray:
    def of_task(batches: Iterator[_Rows]) -> Iterator[np.ndarray]:
        # A Python worker looks for garbage after each task. Modules never are any, and looking
        # through them takes longer than a small task.
        if not gc.get_freeze_count():
            gc.freeze()
        sums = [batch.after(waiting).sums(levels, side) for batch in batches]
        return iter([reduce(np.add, sums)] if sums else [])
    return parts.mapPartitions(of_task).reduce(np.add)


def _after(parts: RDD, trees: list[tuple[list[_Splits], np.ndarray]]) -> RDD:
    return parts.map(lambda batch: batch.after(trees))
