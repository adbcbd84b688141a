"""SMOTE: balance classes with interpolated minority rows.

Each synthetic row takes a random minority training row (the parent), one of
its k nearest other minority rows by Euclidean distance (the neighbour) and a
uniform gap in [0, 1): features = parent + gap * (neighbour - parent).

Exact k-nearest neighbours without comparing all pairs: a tree of median cuts,
fitted on a bounded sample, divides the rows into cells of a few thousand rows.
A row is first compared with its own cell. The distance r of its k-th neighbour
there bounds the search: the row then visits only those other cells whose
bounding box lies within r. Rows move, not their candidates, so a task holds one
cell of candidates however far an isolated row has to look.

Of many equal rows only the first k + 1 by id can be anyone's neighbours. So only these
are searched, and the others take them as theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from costlane.functions.draws import uniform
from costlane.operators.ranking import global_row_number, hashed_sample
from costlane.sources.store import shared_root

K_NEIGHBOURS = 5
SEED = 42
CELL_ROWS = 2048
# Rows that the cuts are fitted on, and the fewest of them on each side of a cut.
SAMPLE_ROWS = 1 << 16
LEAST_SIDE = 16
# Rows are wide and slow to compare, so a task gets at most about so many.
ROWS_PER_TASK = 8192
# Rows that are sent to other cells at once, few enough for each to visit every cell.
VISITORS = 16

SMOTE_SCHEMA = T.StructType([
    T.StructField("row_id", T.StringType()), T.StructField("is_synthetic", T.BooleanType()),
    T.StructField("label", T.IntegerType()), T.StructField("parent_id", T.StringType()),
    T.StructField("neighbour_id", T.StringType()), T.StructField("gap", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

_FOUND = "row_id string, neighbour_id string, dist double"


def _tasks(spark: SparkSession, n: int) -> int:
    """Tasks for ``n`` rows. Spark goes by bytes, and so gives thousands of rows to a single one."""
    return max(-(-n // ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def _cuts(sample: np.ndarray, leaf_rows: float) -> list[tuple[int, float, int, int]]:
    """A tree of (dimension, threshold, low child, high child), root first. Children
    below 0 are cells: -1 is cell 0. Each cut halves the dimension that varies most."""
    tree: list[tuple[int, float, int, int]] = []
    cells = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal cells
        if len(rows) > leaf_rows:
            for dim in np.argsort(-rows.std(axis=0), kind="stable"):
                values = np.sort(rows[:, dim])
                middle = values[len(values) // 2]
                for threshold in (middle, values[np.searchsorted(values, middle) - 1]):
                    low = rows[:, dim] <= threshold
                    if min(low.sum(), (~low).sum()) >= LEAST_SIDE:
                        at = len(tree)
                        tree.append((int(dim), float(threshold), 0, 0))
                        tree[at] = (int(dim), float(threshold), grow(rows[low]), grow(rows[~low]))
                        return at
        cells += 1
        return -cells

    grow(sample)
    return tree


def _cell_of(tree: list[tuple[int, float, int, int]], rows: np.ndarray) -> np.ndarray:
    """The cell of each row."""
    if not tree:
        return np.zeros(len(rows), np.int64)
    dims, thresholds, low, high = (np.array(column) for column in zip(*tree))
    node = np.zeros(len(rows), np.int64)
    while (inside := np.flatnonzero(node >= 0)).size:
        here = node[inside]
        node[inside] = np.where(rows[inside, dims[here]] <= thresholds[here], low[here], high[here])
    return -node - 1


def _search(k: int):
    """The k nearest candidates of each query of a cell, no farther than its reach."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        queries, others = group[group["reach"].notna()], group[group["reach"].isna()].sort_values("row_id")
        rows: list[tuple[str, str, float]] = []
        if len(queries) and len(others):
            points, ids = np.vstack(others["features"].to_numpy()), others["row_id"].to_numpy()
            norms = (points ** 2).sum(axis=1)
            for row_id, features, reach in zip(queries["row_id"], queries["features"], queries["reach"]):
                own = ids != row_id
                # Quick distances choose whom to measure exactly; their rounding error is allowed for.
                size = float(features @ features)
                quick = np.where(own, norms + size - 2 * (points @ features), np.inf)
                if len(quick) > k:
                    near = np.partition(quick, k - 1)[k - 1] + 1e-12 * (size + norms.max())
                    own &= quick <= near
                near_by = np.flatnonzero(own)
                dist = np.sqrt(((points[near_by] - features) ** 2).sum(axis=1))
                for j in np.argsort(dist, kind="stable")[:k]:
                    if dist[j] <= reach:
                        rows.append((row_id, ids[near_by[j]], float(dist[j])))
        return pd.DataFrame(rows, columns=["row_id", "neighbour_id", "dist"])
    return run


def _visit(visits: DataFrame, cells: DataFrame, k: int, cell_rows: int, tasks: int) -> DataFrame:
    """Compare each visiting row (cell, part, row_id, features, reach) with the rows of
    the cell. A cell with many visitors is searched by several tasks."""
    crowd = visits.groupBy("cell", "part").agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * cell_rows)).alias("turns"))
    queries = visits.join(crowd, ["cell", "part"]).select(
        "cell", "part", F.pmod(F.xxhash64("row_id"), "turns").alias("turn"), "row_id", "features", "reach")
    others = cells.join(crowd, ["cell", "part"]).select(
        "cell", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("turns") - 1)).alias("turn"), "row_id", "features",
        F.lit(None).cast("double").alias("reach"))
    return (queries.unionByName(others).repartition(tasks, "cell", "part", "turn")
            .groupBy("cell", "part", "turn").applyInPandas(_search(k), _FOUND))


def nearest_neighbours(points: DataFrame, k: int = K_NEIGHBOURS, seed: int = SEED,
                       cell_rows: int = CELL_ROWS) -> DataFrame:
    """(row_id, nbr_rank, neighbour_id, dist): each row's k nearest other rows
    (all others when there are k or fewer), ties by row id; exact."""
    points = points.select("row_id", "features")
    tasks = _tasks(points.sparkSession, points.count())
    shared_root(points.sparkSession)  # a reliable checkpoint folder must exist
    # Spark drops later copies before it shuffles, so equal rows don't meet in one task.
    copy = F.row_number().over(Window.partitionBy("features").orderBy("row_id"))
    first = points.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy").repartition(tasks, "row_id").checkpoint()
    crowds = (first.groupBy("features").agg(F.array_sort(F.collect_list("row_id")).alias("ids"))
              .where(F.size("ids") > k))
    later = points.join(crowds, "features").where(F.col("row_id") > F.element_at("ids", -1)).select(
        "row_id", F.posexplode(F.slice("ids", 1, k)).alias("place", "neighbour_id"))
    return _nearest_of_few_equals(first, k, seed, cell_rows).unionByName(
        later.select("row_id", (F.col("place") + 1).alias("nbr_rank"), "neighbour_id", F.lit(0.0).alias("dist")))


def _nearest_of_few_equals(points: DataFrame, k: int, seed: int, cell_rows: int) -> DataFrame:
    """``nearest_neighbours`` of rows of which few are equal."""
    spark = points.sparkSession
    n = points.count()
    tasks = _tasks(spark, n)
    if n < 2:
        return spark.createDataFrame([], "row_id string, nbr_rank int, neighbour_id string, dist double")
    sample = hashed_sample(points, n, SAMPLE_ROWS, seed)
    tree = _cuts(sample, cell_rows * len(sample) / n)
    dims = sorted({cut[0] for cut in tree})

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=_cell_of(tree, np.vstack(batch["features"].to_numpy())))

    placed = points.mapInPandas(assign, "row_id string, features array<double>, cell long").checkpoint()
    # A row for each cell: at most SAMPLE_ROWS / LEAST_SIDE.
    boxes = placed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(cell_rows)).alias("parts"),
        F.array(*[F.min(F.col("features")[d]) for d in dims]).cast("array<double>").alias("low"),
        F.array(*[F.max(F.col("features")[d]) for d in dims]).cast("array<double>").alias("high")).collect()
    names = np.array([box.cell for box in boxes])
    parts = np.array([box.parts for box in boxes])
    low, high = (np.array([box[side] for box in boxes], float).reshape(len(boxes), len(dims)) for side in ("low", "high"))
    # Cells that the cuts could not divide, such as many equal rows, are split by hash.
    sizes = F.broadcast(spark.createDataFrame([(int(c), int(p)) for c, p in zip(names, parts)], "cell long, parts long"))
    cells = placed.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("row_id"), "parts").alias("part"), "row_id", "features")
    first = _visit(cells.withColumn("reach", F.lit(float("inf"))), cells, k, cell_rows, tasks).checkpoint()
    reach = first.repartition(tasks, "row_id").groupBy("row_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("reach"))
    bounded = cells.repartition(tasks, "row_id").join(reach, "row_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))

    # Each part of a cell is visited by itself.
    part = np.concatenate([np.arange(n) for n in parts])
    names, low, high = (np.repeat(x, parts, axis=0) for x in (names, low, high))

    def travel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), VISITORS):
                some = batch.iloc[start:start + VISITORS]
                at = np.vstack(some["features"].to_numpy())[:, None, dims]
                gap = np.maximum(np.maximum(low - at, at - high), 0)
                near = np.sqrt((gap ** 2).sum(axis=2)) <= some["reach"].to_numpy()[:, None] * (1 + 1e-9)
                near &= (names != some["cell"].to_numpy()[:, None]) | (part != some["part"].to_numpy()[:, None])
                row, to = np.nonzero(near)
                yield some[["row_id", "features", "reach"]].iloc[row].assign(cell=names[to], part=part[to])

    visits = bounded.mapInPandas(
        travel, "cell long, part long, row_id string, features array<double>, reach double").checkpoint()
    found = first.unionByName(_visit(visits, cells, k, cell_rows, tasks))
    nearest = F.slice(F.array_sort(F.collect_list(F.struct("dist", "neighbour_id"))), 1, k)
    return (found.groupBy("row_id").agg(nearest.alias("nearest"))
            .select("row_id", F.posexplode("nearest").alias("place", "near"))
            .select("row_id", (F.col("place") + 1).alias("nbr_rank"), "near.neighbour_id", "near.dist"))


def smote(train: DataFrame, k: int = K_NEIGHBOURS, seed: int = SEED,
          cell_rows: int = CELL_ROWS) -> DataFrame:
    """Training rows unchanged plus (majority - minority) synthetic minority
    rows. ``train`` has row_id, label and features (array<double>)."""
    counts = {r.label: r.n for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = train.select("row_id", F.lit(False).alias("is_synthetic"), F.col("label").cast("int"),
                             F.lit(None).cast("string").alias("parent_id"),
                             F.lit(None).cast("string").alias("neighbour_id"),
                             F.lit(None).cast("double").alias("gap"), "features")
    if len(counts) < 2:
        return originals
    (min_label, n_min), (_, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    n_new = n_maj - n_min
    if n_new == 0 or n_min < 2:
        return originals
    k_eff = min(k, n_min - 1)
    shared_root(train.sparkSession)  # a reliable checkpoint folder must exist
    minority = (train.where(F.col("label") == min_label).select("row_id", "features")
                .repartition(_tasks(train.sparkSession, n_min), "row_id").checkpoint())
    knn = nearest_neighbours(minority, k, seed, cell_rows)
    indexed = global_row_number(minority.select("row_id", F.xxhash64(F.lit(seed), F.lit("parent"), "row_id").alias("_h")),
                                [F.col("_h").asc(), F.col("row_id").asc()], "_i")
    spark = train.sparkSession
    draws = spark.range(n_new).select(
        F.col("id").alias("j"),
        (F.floor(uniform(seed, "smote-parent", F.col("id")) * n_min) + 1).cast("bigint").alias("_i"),
        (F.floor(uniform(seed, "smote-neighbour", F.col("id")) * k_eff) + 1).cast("int").alias("nbr_rank"),
        uniform(seed, "smote-gap", F.col("id")).alias("gap"))
    draws = draws.withColumn("gap", F.least(F.col("gap"), F.lit(1.0 - 2 ** -53)))
    parents = indexed.join(minority, "row_id").select("_i", F.col("row_id").alias("parent_id"), F.col("features").alias("pf"))
    neighbours = minority.select(F.col("row_id").alias("neighbour_id"), F.col("features").alias("nf"))
    syn = (draws.join(parents, "_i")
           .join(knn.select(F.col("row_id").alias("parent_id"), "nbr_rank", "neighbour_id"),
                 ["parent_id", "nbr_rank"])
           .join(neighbours, "neighbour_id")
           .select(F.concat(F.lit("synthetic-"), F.col("j").cast("string")).alias("row_id"),
                   F.lit(True).alias("is_synthetic"), F.lit(int(min_label)).alias("label"),
                   "parent_id", "neighbour_id", "gap",
                   F.zip_with("pf", "nf", lambda a, b: a + F.col("gap") * (b - a)).alias("features")))
    return originals.unionByName(syn)
