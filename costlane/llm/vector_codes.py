"""Compress vectors to a few bytes each with product codes.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook. Codebooks are learned by k-means. Each round uses the
codes of the one before: the parts with the same code form a ball around their entry.
An entry can be nearer to a part than its own only if it lies within twice the part's
distance. So the ball's radius tells which entries are its neighbours, parts near the
centre (the stable core) stay without any comparison, and the others are compared with
the neighbours that the ring they lie in can reach. The result is exact.

Components are whole numbers, so results don't depend on the order of additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.llm.spool import Spool

# Whole components reach so far at most; larger ones are cut to it.
MAX_COMPONENT = 1 << 24
# A task works on so many components at once.
_BLOCK_COMPONENTS = 1 << 22
# Rings of a ball are joined until they reach so many neighbours.
_RING_REACH = (16, 64)
_STATE = "vec_id long, label long, vector array<int>, codes array<int>"
_CODED = "vec_id long, label long, codes array<int>, error long"


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    """The rows of many batches in larger blocks."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows * width >= _BLOCK_COMPONENTS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, max(1, matrix.shape[1]), dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(matrix.astype(np.int32).ravel()))


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers.
    Small numbers are multiplied as floats, which is faster and as exact."""
    reach = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * reach * reach * parts.shape[1] < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The number of each part's nearest entry, the lower one of equally near."""
    found = [squared_distances(parts[at: at + 8192], entries).argmin(axis=1) for at in range(0, len(parts), 8192)]
    return np.concatenate([*found, np.zeros(0, np.int64)])


def own_distances(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The squared distance of each part from its entry."""
    return ((parts.astype(np.int64) - entries[codes]) ** 2).sum(axis=1)


def move_parts(parts: np.ndarray, entries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """What ``nearest_entries`` returns, found from earlier ``codes`` with fewer comparisons."""
    own = own_distances(parts, entries, codes)
    gaps = squared_distances(entries, entries)
    nearby = np.argsort(gaps, axis=1, kind="stable")
    moved = codes.copy()
    by_code = np.argsort(codes, kind="stable")
    starts = np.searchsorted(codes[by_code], np.arange(len(entries) + 1))
    for entry in range(len(entries)):
        ball = by_code[starts[entry]: starts[entry + 1]]
        if len(ball) == 0:
            continue
        # How many entries, with its own, lie within twice each part's distance. The most
        # of them are the neighbours of the ball.
        reach = np.searchsorted(gaps[entry][nearby[entry]], 4 * own[ball], side="right")
        inner = 1  # the stable core reaches no other entry
        for outer in (*_RING_REACH, len(entries)):
            ring = ball[(reach > inner) & (reach <= outer)]
            if len(ring):
                near = np.sort(nearby[entry][:min(outer, int(reach.max()))])
                moved[ring] = near[nearest_entries(parts[ring], entries[near])]
            inner = outer
    return moved


def _assign(vectors: np.ndarray, codebooks: np.ndarray, codes: np.ndarray | None) -> np.ndarray:
    """Codes of whole vectors, one column for each part."""
    parts = np.split(vectors, len(codebooks), axis=1)
    return np.stack([nearest_entries(part, entries) if codes is None else move_parts(part, entries, codes[:, i])
                     for i, (part, entries) in enumerate(zip(parts, codebooks))], axis=1)


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> tuple[DataFrame, int]:
    """(vec_id, label, vector) with each component as floor(scale * component), and the
    number of components, filled up with zeros to a multiple of ``parts``.

    Vectors that are null, hold null or a non-finite component, or are not as long as most
    are left out."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    common = (rows.where("size(vector) > 0").groupBy(F.size("vector").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).first())
    length = common["width"] if common else 0
    width = -(-length // parts) * parts

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, width):
            values = _matrix(table["vector"], length)
            good = np.isfinite(values).all(axis=1)
            whole = np.zeros((int(good.sum()), width), np.int32)
            whole[:, :length] = np.clip(np.floor(values[good] * scale), -MAX_COMPONENT, MAX_COMPONENT)
            kept = table.select(["vec_id", "label"]).filter(pa.array(good))
            yield from kept.append_column("vector", _lists(whole)).to_batches()

    return rows.where(F.size("vector") == length).mapInArrow(
        convert, "vec_id long, label long, vector array<int>"), width


def _entry_means(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of its parts; unused entries stay. Each task
    sends one sum for each component of an entry."""
    parts, entries, size = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for table in _blocks(batches, parts * size):
            vectors, codes = _matrix(table["vector"], parts * size), _matrix(table["codes"], parts)
            for i, part in enumerate(np.split(vectors.astype(np.int64), parts, axis=1)):
                order = np.argsort(codes[:, i], kind="stable")
                used, starts = np.unique(codes[order, i], return_index=True)
                counted = np.column_stack([part, np.ones(len(part), np.int64)])
                sums[i, used] += np.add.reduceat(counted[order], starts, axis=0)
        places = np.flatnonzero(sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    added = coded.select("vector", "codes").mapInArrow(add, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toPandas()
    sums = np.zeros(parts * entries * (size + 1), np.int64)
    sums[added["place"].to_numpy(np.int64)] = added["total"].to_numpy(np.int64)
    sums = sums.reshape(parts, entries, size + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) of each usable vector, and the codebooks as an array of
    parts x entries x components.

    ``vectors`` has vec_id, embedding and label; other columns are ignored, and
    ``whole_vectors`` says which rows are usable. ``codes`` holds the number of the nearest
    entry for each part, ``error`` the squared distance from the vector that they stand for.
    Codebooks start as the vectors with the smallest vec_id and have fewer entries if there
    are fewer vectors. Repeated rows count as often as they occur, and rows without a vec_id
    start no codebook. Without any usable vector both results are empty."""
    whole, width = whole_vectors(vectors, parts, scale)
    first = [row.vector for row in whole.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).collect()]
    first = first or [row.vector for row in whole.orderBy("vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if not first:
        return vectors.sparkSession.createDataFrame([], _CODED), codebooks

    def assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, last: bool) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches, width):
            found = _matrix(table["vector"], width)
            earlier = _matrix(table["codes"], parts).astype(np.int64) if "codes" in table.column_names else None
            codes = _assign(found, codebooks, earlier)
            out = table.select(["vec_id", "label"])
            if last:
                errors = sum(own_distances(part, book, codes[:, i])
                             for i, (part, book) in enumerate(zip(np.split(found, parts, axis=1), codebooks)))
                out = out.append_column("codes", _lists(codes)).append_column("error", pa.array(errors))
            else:
                out = out.append_column("vector", table["vector"]).append_column("codes", _lists(codes))
            yield from out.to_batches()

    spool = Spool(vectors.sparkSession, "vector-codes")
    coded = whole
    for _ in range(rounds):
        coded = spool.table(coded.mapInArrow(lambda rows, books=codebooks: assign(rows, books, False), _STATE), "codes")
        codebooks = _entry_means(coded, codebooks)
    return coded.mapInArrow(lambda rows, books=codebooks: assign(rows, books, True), _CODED), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable vector, the error of all vectors with its label, and a
    digest of the codebooks."""
    found, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    spool = Spool(spark, "vector-code-table")
    coded = spool.table(found, "codes")
    totals = spool.table(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "labels")
    digits = [F.lpad(F.lower(F.hex(F.get("codes", i))), 2, "0") for i in range(len(codebooks))]
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.concat(*digits).alias("code"), "error", "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
