"""Put documents into shards of equal size that keep linked documents together.

Documents with equal texts are linked. Balanced label propagation moves them, in
rounds of Spark joins, to the shard where most of their group already lies, as far as
each shard has room. Documents without links then fill the shards up, so that row
counts differ by one at most. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from costlane.llm.spool import Spool

ROUNDS = 8
# Rows that one task orders at most; a larger group moves in parts of this size.
ROWS_PER_PART = 50_000
_CELL = ["text_crc32", "text_hash", "size", "part", "origin"]
_GROUP = _CELL[:3]


def _rank(rows: DataFrame, within: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``rank`` from 0 in each group of ``within``: by bucket, then by
    ``order``. Buckets are ranked side by side and shifted by what lies before them."""
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*within, "bucket").agg(F.count(F.lit(1)).alias("held"))
    before = counts.withColumn("before", F.sum("held").over(
        Window.partitionBy(*within).orderBy("bucket")) - F.col("held")).drop("held")
    inside = F.row_number().over(Window.partitionBy(*within, "bucket").orderBy(*order))
    return (rows.withColumn("inside", inside).join(before, [*within, "bucket"])
            .withColumn("rank", F.col("before") + F.col("inside") - 1).drop("before", "inside", "bucket"))


def _propagate(cells: DataFrame, capacity: int, shards: int, spool: Spool) -> DataFrame:
    """Move cells (documents of one group, part and first shard, ``n`` of them) until
    none gains from a move or the rounds are over."""
    for turn in range(ROUNDS):
        tie = F.pmod(F.xxhash64(*_GROUP, "shard"), F.lit(1 << 20))
        tally = (cells.groupBy(*_GROUP, "shard").agg(F.sum("n").alias("here"))
                 .withColumn("pull", F.col("here") * (1 << 20) + tie))
        load = {row["shard"]: row["n"] for row in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        roomy = [shard for shard in range(shards) if turn == 0 or load.get(shard, 0) < capacity]
        best = (tally.where(F.col("shard").isin(roomy)).groupBy(*_GROUP)
                .agg(F.max("pull").alias("best_pull"), F.max_by("shard", "pull").alias("best")))
        wishes = spool.table(
            cells.join(tally.drop("here"), [*_GROUP, "shard"]).join(best, _GROUP, "left")
            .withColumn("wish", F.when(F.col("best_pull") > F.col("pull"), F.col("best")))
            .drop("pull", "best_pull", "best"), "wishes")
        moving = wishes.where("wish is not null").groupBy("wish").agg(F.sum("n").alias("n")).collect()
        if not moving:
            return cells
        staying = {row["shard"]: row["n"] for row in
                   wishes.where("wish is null").groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        # The share of the documents on their way to a shard that it has room for.
        share = F.lit(0.0)
        for row in moving:
            room = max(0, capacity - staying.get(row["wish"], 0)) / row["n"]
            share = F.when(F.col("wish") == row["wish"], F.lit(min(1.0, room))).otherwise(share)
        draw = F.pmod(F.xxhash64(*_GROUP, "part", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        cells = spool.table(wishes.withColumn("shard", F.when(
            F.col("wish").isNotNull() & (draw < share), F.col("wish")).otherwise(F.col("shard"))).drop("wish"), "cells")
    return cells


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row of
    ``docs`` (doc_id, text; other columns are ignored).

    ``law`` is ``rows``: the shards' row counts differ by one at most. ``slot`` numbers
    a shard's rows from 0 without gaps; ``grown_shard`` is null under this law. size is
    the text's UTF-8 bytes plus 1. A null text counts as empty. Rows that repeat are
    placed like other equal texts."""
    spark = docs.sparkSession
    spool = Spool(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = spool.table(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("row")), "rows")
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    groups = rows.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("alike")).where("alike > 1")
    parts = F.ceil(F.col("alike") / min(ROWS_PER_PART, max(1, total // (8 * shards))))
    linked = rows.join(groups, _GROUP, "left").select(
        *rows.columns, F.when(F.col("alike") > 1, F.pmod(F.xxhash64("row"), parts)).alias("part"),
        F.pmod(F.xxhash64("row", F.lit(1)), F.lit(shards)).cast("int").alias("origin"))
    linked = spool.table(linked, "linked")
    cells = (linked.where("part is not null").groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("shard", F.col("origin")))
    cells = _propagate(spool.table(cells, "cells"), total // shards, shards, spool)

    buckets = F.lit(-(-total // ROWS_PER_PART) or 1)
    limit = F.element_at(F.array(*map(F.lit, capacity)), F.col("shard") + 1)
    together = F.pmod(F.xxhash64(*_GROUP, "part"), buckets)
    placed = spool.table(
        _rank(linked.where("part is not null").join(cells.drop("n"), _CELL), ["shard"], together,
              [*_GROUP, "part", "row"]).withColumn("fits", F.col("rank") < limit), "placed")
    held = {row["shard"]: row["n"] for row in
            placed.where("fits").groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("rank").alias("slot")]
    # What had no links or found no room fills the gaps: a stretch of ranks for each shard.
    rest = placed.where(~F.col("fits")).drop("shard", "rank", "fits").unionByName(linked.where("part is null"))
    rest = _rank(rest.withColumn("all", F.lit(0)), ["all"], F.pmod(F.xxhash64(
        F.when(F.col("part").isNull(), F.col("row")).otherwise(F.xxhash64(*_GROUP, "part"))), buckets), [*_GROUP, "row"])
    shard, slot, begin = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for number in range(shards):
        end = begin + capacity[number] - held.get(number, 0)
        mine = (F.col("rank") >= begin) & (F.col("rank") < end)
        shard = F.when(mine, F.lit(number)).otherwise(shard)
        slot = F.when(mine, F.col("rank") - begin + held.get(number, 0)).otherwise(slot)
        begin = end
    filled = rest.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"))
    return placed.where("fits").select(*columns).unionByName(filled).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
