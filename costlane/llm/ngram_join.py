"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. The join follows rare-first prefix filtering:

1. n-grams are ordered by how many documents hold them, rarest first. Counts
   are kept in a fixed number of hash buckets over all documents, so the order
   is a small array however large the corpus is.
2. Of two sets that are similar enough, the first few n-grams in that order
   (the prefix) share at least one. Only prefixes are joined.
3. Pairs are dropped when their lengths differ too much, when the shared n-gram
   comes too late in both (positional filter), or when parity signatures prove
   too many differences (suffix filter).
4. Each remaining pair is checked once on the whole sets.

Groups of near copies would yield all their pairs. So each document is first
checked against one hub. The hub of a prefix bucket is the document in which the
shared n-gram comes earliest: it has the fewest rare n-grams of its own, so it lies
in the middle of its group and links to nearly all that link to anything there.
Pairs are then only formed between documents that are not yet connected, which
finds every connection without listing every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costlane.llm.components import components
from costlane.llm.spool import Spool, drop_ids, few
from costlane.llm.words import hash_words, mix, shingles

_BUCKET_BITS = 20
_REST_BITS = np.uint64(64 - _BUCKET_BITS)
_CHUNKS = 64
_SIGNATURE_LONGS = 8


def _sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    for words in hash_words(texts):
        yield np.unique(shingles(words, width))


def ngram_order(docs: DataFrame, width: int) -> np.ndarray:
    """The rank, rarest first, of each hash bucket of n-grams by the number of
    documents that hold them. Partial counts are added up in two steps so that
    no task gathers a row from every input partition."""
    chunk = (1 << _BUCKET_BITS) // _CHUNKS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for grams in _sets(batch["text"], width):
                np.add.at(counts, (grams >> _REST_BITS).astype(np.int64), 1)
        parts = counts.reshape(_CHUNKS, chunk)
        yield pd.DataFrame({"chunk": range(_CHUNKS), "counts": [part.tobytes() for part in parts]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(raw, np.int64) for raw in group["counts"])
        return pd.DataFrame({"chunk": group["chunk"].iloc[:1], "counts": [total.tobytes()]})

    partial = docs.select("text").mapInPandas(count, "chunk int, counts binary")
    fan = F.pmod(F.spark_partition_id(), F.lit(64))
    grouped = (partial.withColumn("fan", fan).groupBy("chunk", "fan")
               .applyInPandas(add, "chunk int, counts binary")
               .groupBy("chunk").applyInPandas(add, "chunk int, counts binary"))
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    for row in grouped.collect():  # always 64 rows
        counts[row.chunk * chunk: (row.chunk + 1) * chunk] = np.frombuffer(row.counts, np.int64)
    rank = np.empty(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return rank


def _in_order(grams: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """n-gram hashes, renamed one to one so that rarer ones are smaller, sorted."""
    low = (np.uint64(1) << _REST_BITS) - np.uint64(1)
    return np.sort((rank[(grams >> _REST_BITS).astype(np.int64)] << _REST_BITS) | (grams & low))


def _signature(grams: np.ndarray) -> np.ndarray:
    """Parity of the number of n-grams in each of 512 classes. Two sets differ in
    at least as many n-grams as their signatures differ in bits."""
    bits = np.bincount((grams & np.uint64(511)).astype(np.int64), minlength=512) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def set_table(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature): size and 128-bit digest of
    each document's n-gram set. The digest of an empty set is its own."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, grams in zip(batch["doc_id"], _sets(batch["text"], width)):
                one, two = (int(x.sum(dtype=np.uint64)) for x in (mix(grams), mix(~grams)))
                rows.append((doc, len(grams), np.int64(np.uint64(one)) if len(grams) else doc,
                             np.int64(np.uint64(two)) if len(grams) else -1, _signature(grams)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>")


def _prefixes(docs: DataFrame, width: int, percent: int, rank) -> DataFrame:
    """(gram, doc_id, n, place): the prefix of each distinct set. Copies within a
    task are skipped; the others meet as pairs of similarity 1."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            ids, sizes, grams = [], [], []
            for doc, found in zip(batch["doc_id"], _sets(batch["text"], width)):
                digest = int(mix(found).sum(dtype=np.uint64)) << 64 | int(mix(~found).sum(dtype=np.uint64))
                if len(found) == 0 or digest in seen:
                    continue
                seen.add(digest)
                ids.append(doc)
                sizes.append(len(found))
                grams.append(_in_order(found, rank.value)[: len(found) + 1 - -(-percent * len(found) // 100)])
            lengths = [len(prefix) for prefix in grams]
            yield pd.DataFrame({
                "gram": np.concatenate([*grams, np.zeros(0, np.uint64)]).view(np.int64),
                "doc_id": np.repeat(np.array(ids, np.int64), lengths),
                "n": np.repeat(np.array(sizes, np.int32), lengths),
                "place": np.concatenate([*map(np.arange, lengths), np.zeros(0, np.int64)]).astype(np.int32)})

    return docs.select("doc_id", "text").mapInPandas(explode, "gram long, doc_id long, n int, place int")


def _least_shared(n: Column, m: Column, percent: int) -> Column:
    """How many n-grams two sets of ``n`` and ``m`` must share to link."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent))


def _may_link(percent: int) -> Column:
    """Length and positional filter on the columns of rows x and y that share an
    n-gram. They hold for the first n-gram that a linked pair shares: all that it
    has in common lies from there on, in both sets."""
    n, m = F.col("x.n"), F.col("y.n")
    least = _least_shared(n, m, percent)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (n - F.col("x.place") >= least) & (m - F.col("y.place") >= least))


def _alike_signatures(s: Column, t: Column, n: Column, m: Column, percent: int) -> Column:
    """Suffix filter: signatures that don't prove too many differences."""
    differing = sum((F.bit_count(s[i].bitwiseXOR(t[i])) for i in range(_SIGNATURE_LONGS)), F.lit(0))
    return differing <= n + m - 2 * _least_shared(n, m, percent)


def _verify(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int,
            spool: Spool) -> DataFrame:
    """The pairs (a, b) that link: a suffix filter on signatures, then the exact
    overlap of the whole sets."""
    x = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("signature").alias("s"))
    y = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("signature").alias("t"))
    near = spool.table(pairs.join(x, "a").join(y, "b")
                       .where(_alike_signatures(*map(F.col, "stnm"), percent))
                       .select("a", "b"), "near")
    seconds = spool.table(near.select("b").distinct(), "near-seconds")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[grams.view(np.int64) for grams in _sets(batch["text"], width)])

    # Pairs and ids go to the texts, so only the sets of one side of each pair move.
    firsts = (docs.join(few(near), F.col("doc_id") == F.col("a")).select("a", "b", "text")
              .mapInPandas(whole, "a long, b long, text array<long>"))
    seconds = (docs.join(few(seconds), F.col("doc_id") == F.col("b")).select("b", "text")
               .mapInPandas(whole, "b long, text array<long>").withColumnRenamed("text", "other"))
    shared = F.size(F.array_intersect("text", "other"))
    return spool.table(
        firsts.join(seconds, "b").where(100 * shared >= percent * (F.size("text") + F.size("other") - shared))
        .select("a", "b").distinct(), "links")


def _hub_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """For each document the hub that it shares most prefix n-grams with."""
    x, y = (F.struct("n", "place").alias("x"), F.struct("hub.n", "hub.place").alias("y"))
    return (buckets.where("doc_id <> hub.doc_id")
            .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b"), x, y).where(_may_link(percent))
            .groupBy("a", "b").count()
            .groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))


def _open_pairs(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, spool: Spool) -> DataFrame:
    """Pairs of a shared prefix n-gram that are not connected yet. In a bucket,
    each document outside its largest component meets those of other components.
    All filters are part of the join, so it puts out few pairs that don't link."""
    placed = (buckets.join(few(groups.withColumnRenamed("node", "doc_id")), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("gram", "component").count()
             .groupBy("gram").agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1").drop("parts"))
    placed = spool.table(placed.drop("hub").join(mixed, "gram").join(sets.select("doc_id", "signature"), "doc_id"),
                         "open")
    alike = _alike_signatures(*map(F.col, ("x.signature", "y.signature", "x.n", "y.n")), percent)
    return (placed.where("component <> main").alias("x").join(
        placed.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
        & _may_link(percent) & alike)
        .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
        .distinct())


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document (doc_id, n_shingles, component_id).

    ``docs`` has doc_id and text; other columns are ignored. Words are compared
    with A-Z in lower case. A document links to another when the Jaccard
    similarity of their sets of ``width``-word n-grams is at least ``percent``
    per cent; a text with fewer words counts as one n-gram. component_id is the
    smallest doc_id that a document reaches over links. A null or blank text has
    an empty set and links with nothing. Rows with a null doc_id are dropped,
    and of rows that repeat a doc_id all come back, in one component."""
    spark = docs.sparkSession
    spool = Spool(spark, "ngram-join")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sets = spool.table(set_table(docs, width), "sets")
    rank = spark.sparkContext.broadcast(ngram_order(docs, width))
    prefixes = spool.table(_prefixes(docs, width, percent, rank), "prefixes")
    shared = (prefixes.groupBy("gram")
              .agg(F.min(F.struct("place", "doc_id", "n")).alias("hub"),
                   F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").drop("first", "last"))
    buckets = spool.table(prefixes.join(shared, "gram"), "buckets")
    one_each = sets.dropDuplicates(["doc_id"])
    to_hubs = _verify(_hub_pairs(buckets, percent), docs, one_each, width, percent, spool)
    open_pairs = _open_pairs(buckets, components(to_hubs, spool), one_each, percent, spool)
    links = to_hubs.unionByName(_verify(open_pairs, docs, one_each, width, percent, spool))
    groups = components(links, spool)
    alike = (sets.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.min("component").alias("component")))
    alike = spool.table(alike.withColumn("component", F.coalesce("component", "first")), "classes")
    least = alike.groupBy("component").agg(F.min("first").alias("component_id"))
    return (sets.join(alike.join(least, "component").select("set_a", "set_b", "component_id"), ["set_a", "set_b"])
            .select("doc_id", "n_shingles", "component_id"))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group only the document with the
    smallest doc_id stays, with all its columns. Of rows that repeat a doc_id one
    stays; rows without a doc_id all stay."""
    groups = similar_groups(docs, width, percent)
    spool = Spool(docs.sparkSession, "near-copies")
    dropped = spool.table(groups.where("component_id <> doc_id").select("doc_id").distinct(), "dropped")
    kept = drop_ids(docs, dropped, "doc_id")
    repeated = spool.table(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return drop_ids(kept, repeated, "doc_id").unionByName(
        kept.join(few(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose three-word n-gram sets are at least 90 per cent alike."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
