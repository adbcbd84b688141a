"""A store of token ids with random access to every token.

Ids are kept as directly addressable codes. Level 0 holds the low 8 bits of every
id; a bitmap marks the ids that have more bits, and those continue, in order, on
level 1, and so on. A directory of ones before every 512th bit tells where a
marked id continues, so any id is read with a few array accesses, and nothing
around it is decoded.

The store is a Parquet table of segments, written by Spark, so any file system
that Spark writes to can hold it. Documents lie in ascending doc_id order and
never cross a segment. A second small table gives the tokens of each part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costlane.llm.spool import Spool
from costlane.llm.tokens import encoder, tokenizer_path

_CHUNK_BITS = 8
_DIRECTORY_STEP = 512
SEGMENT_TOKENS = 1 << 18
_LEVEL = "struct<chunks: binary, more: binary, ones: binary>"
_SEGMENT = (f"part int, segment int, first_token long, n_tokens long, doc_ids binary, doc_ends binary, "
            f"levels array<{_LEVEL}>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> np.uint32(_CHUNK_BITS) > 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), _DIRECTORY_STEP)) if len(more) else []
        levels.append({"chunks": rest.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ones": np.concatenate(([0], np.cumsum(blocks))).astype(np.uint32).tobytes()})
        rest = rest[more] >> np.uint32(_CHUNK_BITS)
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a run."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)
        chunks[more] |= ids << np.uint32(_CHUNK_BITS)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place`` of a run, read without decoding any other."""
    token = shift = 0
    for level in levels:
        token |= level["chunks"][place] << shift
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // _DIRECTORY_STEP
        before = int.from_bytes(level["more"][block * _DIRECTORY_STEP // 8: (place >> 3) + 1], "little")
        before &= (1 << (place - block * _DIRECTORY_STEP)) - 1
        place = int.from_bytes(level["ones"][4 * block: 4 * block + 4], "little") + before.bit_count()
        shift += _CHUNK_BITS
    return token


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole texts of ``docs`` (doc_id, text; other columns are ignored)
    and write them, each followed by ``end_id``, to a new store at ``path``.

    A null text has only the end id. Rows that repeat a doc_id are written one
    after another, and rows with a null doc_id are left out."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made, written = TaskContext.get().partitionId(), 0, 0
        docs_held: list[int] = []
        ids_held: list[np.ndarray] = []
        held = 0

        def segment() -> pd.DataFrame:
            ids = np.concatenate(ids_held)
            return pd.DataFrame([{
                "part": part, "segment": made, "first_token": written, "n_tokens": len(ids),
                "doc_ids": np.array(docs_held, np.int64).tobytes(),
                "doc_ends": np.cumsum([len(x) for x in ids_held], dtype=np.int64).tobytes(),
                "levels": encode_levels(ids)}])

        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.iloc[at: at + 1000]
                for doc, ids in zip(some["doc_id"], encoder(tokenizer).encode(some["text"].tolist())):
                    docs_held.append(doc)
                    ids_held.append(np.append(ids, np.uint32(end_id)))
                    held += len(ids) + 1
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        made, written, held = made + 1, written + held, 0
                        docs_held, ids_held = [], []
        if docs_held:
            yield segment()

    ordered = (docs.select("doc_id", "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInPandas(encode, _SEGMENT).write.option("compression", "none").parquet(f"{path}/segments")
    spark = docs.sparkSession
    parts = (spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .withColumn("start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")))
    parts.write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the place of their first token in the whole store."""
    parts = spark.read.parquet(f"{path}/parts").select("part", F.col("start").alias("part_start"))
    return (spark.read.parquet(f"{path}/segments").join(F.broadcast(parts), "part")
            .withColumn("start", F.col("part_start") + F.col("first_token")))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, read from a store."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_levels(row.levels).astype("<u4")
                ends = np.frombuffer(row.doc_ends, np.int64)
                begins = np.concatenate(([0], ends[:-1]))
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, np.int64), "start": row.start + begins,
                    "n_tokens": ends - begins,
                    "ids_crc32": [zlib.crc32(ids[first:last]) for first, last in zip(begins, ends)]})

    return _segments(spark, path).select("start", "doc_ids", "doc_ends", "levels").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """(place, token_id) for each ``place`` in the whole store; places outside of it
    are left out. Only the segments that hold one are read."""
    segments = _segments(spark, path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"place": batch["place"], "token_id": [
                token_at(levels, place - start)
                for levels, place, start in zip(batch["levels"], batch["place"], batch["start"])]})

    stretch = lambda place: F.floor(place / SEGMENT_TOKENS)
    last = F.col("start") + F.col("n_tokens") - 1
    held = (segments.withColumn("stretch", F.explode(F.sequence(stretch(F.col("start")), stretch(last))))
            .join(places.select("place", stretch(F.col("place")).alias("stretch")), "stretch")
            .where(F.col("place").between(F.col("start"), last)))
    return held.select("place", "start", "levels").mapInPandas(read, "place long, token_id long")


def tokenize_to_store(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new store in the shared folder and list what it holds."""
    spark = docs.sparkSession
    path = Spool(spark, "token-store").path("store")
    write_tokens(docs, path, tokenizer or tokenizer_path("word_bpe_49k.json"), end_id)
    return stored_documents(spark, path)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from
    the store that they were written to."""
    return tokenize_to_store(spark.read.parquet(f"{data_dir}/documents.parquet"))
