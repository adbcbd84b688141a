"""Mix sources to target weights.

The words of each source form one long stream that is cut into blocks of a fixed
length. Each output shard draws how many of its slots each source fills; a slot's
running number within its source is mapped to a block by a pseudorandom
permutation of long runs of neighbouring blocks, so a source is used up before any
of it repeats, and where only a part of it is taken, most documents stay whole. Slots
and blocks then meet in a join on the block number, and no source, however large,
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costlane.llm.spool import Spool
from costlane.llm.words import WORD, mix

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 32
# Blocks that stay together, as many as fill a long training sequence: 8,192 words.
RUN_BLOCKS = 256
SLOTS_PER_SHARD = 1 << 16


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                   most: float = MAX_REPEATS) -> dict[str | None, float]:
    """How much of each source the mix takes.

    Sources by code point, null last, weigh ``weights``, repeating, and share the
    total of all sizes. None takes more than ``most`` times its size; what is over
    goes to the others by weight until none is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), list(names)
    while open_names:
        share = left / sum(weight[name] for name in open_names)
        full = [name for name in open_names if share * weight[name] > most * sizes[name]]
        if not full:
            return target | {name: share * weight[name] for name in open_names}
        for name in full:
            target[name] = float(most * sizes[name])
            left -= target[name]
        open_names = [name for name in open_names if name not in full]
    return target


def permuted(places: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1, at each of ``places``: a Feistel
    network over the next even number of bits, repeated while it leaves the range."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    values, size = places.astype(np.uint64), size.astype(np.uint64)
    todo = np.arange(len(values))
    while len(todo):
        left, right = values[todo] >> half[todo], values[todo] & low[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + turn) << 40)) & low[todo])
        values[todo] = left << half[todo] | right
        todo = todo[values[todo] >= size[todo]]
    return values.astype(np.int64)


def run_order(places: np.ndarray, blocks: np.ndarray, seed: int) -> np.ndarray:
    """The block at each of ``places`` of a source of ``blocks`` blocks. Runs of
    RUN_BLOCKS blocks follow each other in pseudorandom order, with the blocks of each
    in their own; what is left at the end of the source is a shorter run among them."""
    runs, short = np.divmod(blocks, RUN_BLOCKS)
    begin = (mix(blocks.astype(np.uint64) + np.uint64(seed << 40)) % (runs + 1).astype(np.uint64)).astype(np.int64) * RUN_BLOCKS
    found = runs * RUN_BLOCKS + places - begin
    full = (places < begin) | (places >= begin + short)
    run, inside = np.divmod((places - np.where(places < begin, 0, short))[full], RUN_BLOCKS)
    found[full] = permuted(run, runs[full], seed) * RUN_BLOCKS + inside
    return found


def draw_part(totals: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each source are among ``slots`` drawn from ``totals`` without putting
    back. Each is first taken or left by itself; then as many as are over or missing,
    about the root of the total, are drawn from those taken or left. So any total will do."""
    part = rng.binomial(totals, slots / max(1, int(totals.sum())))
    over = int(part.sum()) - slots
    pool = np.cumsum(part if over > 0 else totals - part)
    moved = rng.choice(int(pool[-1]), abs(over), replace=False, shuffle=False) if over else np.zeros(0, np.int64)
    return part - np.sign(over) * np.bincount(np.searchsorted(pool, moved, side="right"), minlength=len(totals))


def shard_draws(totals: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of ``shard`` each source fills, and how many of its slots lie
    in earlier shards. The counts are multinomial, given that over all shards each
    source fills exactly its total. Shards are halved again and again and every half
    draws its share with its own seed, so any shard finds its counts by itself."""
    first, last, earlier = 0, shards, np.zeros_like(totals)
    while last - first > 1:
        middle = (first + last) // 2
        slots = int(totals.sum()) * (middle - first) // (last - first)
        part = draw_part(totals, slots, np.random.default_rng((seed, first, last)))
        if shard < middle:
            last, totals = middle, part
        else:
            first, totals, earlier = middle, totals - part, earlier + part
    return totals, earlier


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each row the words that its source has before it in this partition."""
    ends: dict[str | None, int] = {}
    for batch in batches:
        codes, names = pd.factorize(batch["source"], use_na_sentinel=False)
        names = [None if pd.isna(name) else name for name in names]
        earlier = np.array([ends.get(name, 0) for name in names], np.int64)
        sizes = batch["size"].groupby(codes)
        yield batch.assign(inside=earlier[codes] + sizes.cumsum() - batch["size"])
        for code, total in sizes.sum().items():
            ends[names[code]] = ends.get(names[code], 0) + int(total)


def document_sizes(docs: DataFrame, spool: Spool) -> DataFrame:
    """(row, doc_id, source, size, start): words of each document and the place of
    its first word in its source's stream. ``docs`` has a key ``row`` for each row. The stream follows the partitions of
    ``docs``, so only one total for each source and partition is shuffled."""
    id_type = docs.schema["doc_id"].dataType
    # Ids travel as text: pandas would turn integers with a null among them into floats.
    sizes = spool.table(docs.select(
        F.col("doc_id").cast("string"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        "row", F.spark_partition_id().alias("part"))
        .mapInPandas(_place, "doc_id string, source string, size long, row long, part int, inside long")
        .withColumn("doc_id", F.col("doc_id").cast(id_type)), "sizes")
    before = (sizes.groupBy("source", "part").agg(F.sum("size").alias("total")).withColumn(
        "before", F.sum("total").over(Window.partitionBy("source").orderBy("part")) - F.col("total"))
        .select(F.col("source").alias("of"), F.col("part").alias("in"), "before"))
    return spool.table(
        sizes.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .select("row", "doc_id", "source", "size", (F.col("before") + F.col("inside")).alias("start")), "placed")


def mix_plan(sizes: DataFrame, spool: Spool, weights: Sequence[float] = WEIGHTS,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of the documents in ``sizes`` and a table of its sources.

    The mix has one row for each stretch of a document that fills (part of) a slot:
    shard, slot, turn, row, doc_id, first_word, n_words. ``turn`` counts how often
    the source was used up before. The sources' table has source, source_size and
    target."""
    spark = sizes.sparkSession
    found = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()  # a row for each source
    totals = {row["source"]: row["size"] for row in found}
    targets = source_targets(totals, weights)
    names = list(targets)
    blocks = np.array([-(-totals[name] // BLOCK_WORDS) for name in names], np.int64)
    whole = [int(targets[name] // totals[name]) if totals[name] else 0 for name in names]
    rest = [round((targets[name] - turns * totals[name]) / BLOCK_WORDS) for name, turns in zip(names, whole)]
    draws = np.array(whole, np.int64) * blocks + np.minimum(np.array(rest, np.int64), blocks)
    shards = max(1, -(-int(draws.sum()) // SLOTS_PER_SHARD))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (shard for batch in batches for shard in batch["id"]):
            counts, earlier = shard_draws(draws, shard, shards, seed)
            number = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(number)) - np.repeat(np.cumsum(counts) - counts - earlier, counts)
            turn, place = np.divmod(place, blocks[number])
            yield pd.DataFrame({
                "shard": shard, "slot": permuted(np.arange(len(number)), np.full(len(number), len(number)), seed),
                "number": number, "turn": turn, "block": run_order(place, blocks[number], seed + 1)})

    # Spark can't guess how many rows come of a shard, so it gets to see the table.
    slots = spool.table(spark.range(shards).mapInPandas(
        fill, "shard long, slot long, number int, turn int, block long"), "slots")
    sources = spark.createDataFrame(
        [(i, name, int(totals[name]), float(targets[name])) for i, name in enumerate(names)],
        "number int, source string, source_size long, target double")
    numbered = sizes.join(F.broadcast(sources.select("number", F.col("source").alias("of"))),
                          F.col("source").eqNullSafe(F.col("of")))
    last = F.col("start") + F.col("size")
    pieces = (numbered.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))))
        .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
        .select("number", "block", "row", "doc_id", (F.col("from") - F.col("start")).alias("first_word"),
                (F.least(last, (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")).alias("n_words")))
    return slots.join(pieces, ["number", "block"]).drop("number", "block"), sources.drop("number")


def mix_amounts(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for each row of ``docs`` (doc_id,
    source, text; other columns are ignored): its words, those of its source, how
    many of those the mix should take, and how many it takes of this row, repeats
    counted.

    A null text has no words. Null sources form one source. Rows that repeat a
    doc_id count as documents of their own."""
    spool = Spool(docs.sparkSession, "mix")
    sizes = document_sizes(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), spool)
    plan, sources = mix_plan(sizes, spool, weights)
    taken = plan.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(taken, "row", "left")
            .join(F.broadcast(sources.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a document comes back once
    for each time that its source is gone through, with the text of the blocks taken
    that time. A text taken as a whole is unchanged; from others the stretches taken
    are joined by line breaks. n_chars, if there, is counted anew. Rows that repeat a
    doc_id, or have none, count as documents of their own."""
    spool = Spool(docs.sparkSession, "mix")
    # Stored, so that each row has the same key whenever it is read.
    keyed = spool.table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed")
    sizes = document_sizes(keyed.select("row", "doc.doc_id", "doc.source", "doc.text"), spool)
    plan, _ = mix_plan(sizes, spool, weights)
    parts = spool.table(plan.groupBy("row", "turn").agg(
        F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("parts"),
        F.sum("n_words").alias("taken"))
        .join(sizes.select("row", "size"), "row")
        .select("row", F.when(F.col("taken") < F.col("size"), F.col("parts")).alias("parts")), "parts")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
        import re
        word = re.compile(WORD)

        def one(text: str, taken) -> str:
            if taken is None:
                return text
            spans = [match.span() for match in word.finditer(text)]
            runs: list[list[int]] = []
            for part in taken:
                first, last = part["first_word"], part["first_word"] + part["n_words"]
                if runs and runs[-1][1] == first:
                    runs[-1][1] = last
                else:
                    runs.append([first, last])
            return "\n".join(text[spans[first][0]: spans[last - 1][1]] for first, last in runs)

        return pd.Series([one(text, taken) for text, taken in zip(texts, parts)], dtype=object)

    mixed = keyed.join(parts, "row").withColumn("text", cut("doc.text", "parts"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return mixed.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    return mix_amounts(spark.read.parquet(f"{data_dir}/documents.parquet"))
