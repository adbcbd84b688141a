"""Count the tokens of each document in flat token files.

A flat file holds nothing but token ids, document after document, each closed by an
end-of-document id. Files are read in blocks side by side, and each block is searched
for that id at once. A document may begin in one block and end in a later one, so the
last end before each block is carried over with a running maximum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costlane.llm.spool import Spool

BLOCK_BYTES = 8 << 20


def read_range(path: str, offset: int, size: int) -> bytes:
    """Bytes of a file in any store that Arrow can open."""
    from pyarrow.fs import FileSystem
    store, name = FileSystem.from_uri(path.replace("file:/", "file:///", 1) if not path.startswith("file://") else path)
    with store.open_input_file(name) as file:
        return file.read_at(size, offset)


def token_counts(spark: SparkSession, path: str, end_id: int, token_bytes: int = 4,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens, ended) for each document in the flat files of a
    folder. Ids are little-endian and ``token_bytes`` long.

    ``document`` counts from 0 in each file, ``start`` is the place of its first token,
    and n_tokens leaves out the end id. Tokens after the last end id are a document with
    ``ended`` false. Empty files have no documents; bytes after the last whole token are
    ignored."""
    block_tokens = block_bytes // token_bytes
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block")).repartition("file", "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                first = row.block * block_tokens
                size = min(block_tokens, row.tokens - first)
                ids = np.frombuffer(read_range(row.file, first * token_bytes, size * token_bytes), f"<u{token_bytes}")
                ends = first + np.flatnonzero(ids == end_id)
                if first + size == row.tokens and (len(ends) == 0 or ends[-1] != row.tokens - 1):
                    ends = np.append(ends, row.tokens)  # the open document at the end of the file
                yield pd.DataFrame({"file": [row.file], "block": [row.block], "tokens": [row.tokens], "ends": [ends]})

    found = Spool(spark, "token-scan").table(
        blocks.mapInPandas(search, "file string, block long, tokens long, ends array<long>"), "ends")
    place = found.join(_carried(found), ["file", "block"]).select("*", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return place.select("file", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"),
                        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("tokens")).alias("ended"))


def _carried(found: DataFrame) -> DataFrame:
    """For each block the last end before it and the number of documents ended by then."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    held = found.select("file", "block", F.size("ends").alias("n"), F.when(
        F.size("ends") > 0, F.element_at("ends", -1)).alias("last"))
    return held.select("file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
