"""Find benchmark items inside documents.

Windows as long as an item slide over each document. A window's SimHash is looked
up in a multi-index of the items' SimHashes, which returns every item within a
Hamming radius; then the exact similarity of the word shingles, weighted by how
often each occurs, decides. A radius of 15 bits misses about one in fifty windows at the
limit of similarity, and no exact copy. So each window has two SimHashes, made from
independent word hashes, and is compared if either is near. A window that shares no shingle with any item can't
reach a similarity above 0, so only windows around a shared shingle are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from costlane.llm.spool import Spool, drop_ids
from costlane.llm.words import hash_words, mix, shingles

# Items that one scan of the documents looks for; more take more scans. The indexes of so many
# take about 120 MB.
ITEMS_PER_SCAN = 5_000
_PARTS, _PART_BITS = 4, 16
# How the words are hashed for each SimHash.
_CODES = (lambda words: words, mix)
_COLUMNS = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _words(texts: pd.Series) -> Iterator[np.ndarray]:
    """Word hashes without regard to case and ASCII punctuation."""
    return hash_words([None if pd.isna(text) else text.lower() for text in texts], marks=False)


def simhashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """64-bit SimHash of the window of ``length`` words at each start."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    total = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    return np.packbits(total[starts + length] - total[starts] > 0, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """All of a set of 64-bit fingerprints within ``radius`` bits of another.

    Each fingerprint is cut into 4 parts. Two that differ in at most ``radius``
    bits differ in at most a quarter of that in some part, so each part is stored
    under every value that close to its own."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        flips = np.flatnonzero(np.bitwise_count(np.arange(1 << _PART_BITS)) <= radius // _PARTS)
        self.parts = []
        for part in range(_PARTS):
            keys = (self._part(prints, part)[:, None] ^ flips).ravel().astype(np.uint16)
            order = np.argsort(keys, kind="stable")
            ends = np.concatenate(([0], np.cumsum(np.bincount(keys, minlength=1 << _PART_BITS))))
            self.parts.append((ends, (order // len(flips)).astype(np.int32)))

    @staticmethod
    def _part(prints: np.ndarray, part: int) -> np.ndarray:
        return (prints >> np.uint64(part * _PART_BITS)).astype(np.int64) & ((1 << _PART_BITS) - 1)

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and in the index of the pairs within the radius."""
        pairs = [np.zeros(0, np.int64)]
        for part, (ends, stored) in enumerate(self.parts):
            keys = self._part(prints, part)
            counts = ends[keys + 1] - ends[keys]
            own = np.repeat(np.arange(len(prints)), counts)
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(own * len(self.prints) + stored[np.repeat(ends[keys], counts) + within])
        own, other = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.prints)))
        near = np.bitwise_count(prints[own] ^ self.prints[other]) <= self.radius
        return own[near], other[near]


def weighted_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles, each counted as often as it occurs."""
    values, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    a = np.bincount(place[: len(one)], minlength=len(values))
    b = np.bincount(place[len(one):], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class _Items:
    """The index of one scan's benchmark items."""

    def __init__(self, items: pd.DataFrame, width: int, radius: int):
        words = list(_words(items["text"]))
        filled = [i for i, found in enumerate(words) if len(found)]
        self.ids = items["item_id"].to_numpy()[filled]
        self.width = width
        self.lengths = np.array([len(words[i]) for i in filled], np.int64)
        self.shingles = [shingles(words[i], width) for i in filled]
        self.indexes = []
        for code in _CODES:
            prints = [simhashes(code(words[i]), np.zeros(1, np.int64), len(words[i])) for i in filled]
            self.indexes.append(HammingIndex(np.concatenate([*prints, np.zeros(0, np.uint64)]), radius))
        held = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(filled)), [len(own) for own in self.shingles])
        order = np.argsort(held, kind="stable")
        self.held, self.owners = held[order], owners[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(held >> np.uint64(44)).astype(np.int64)] = True

    def _starts(self, found: np.ndarray, n_words: int) -> dict[int, np.ndarray]:
        """For each item length, the starts of the windows around a shared shingle."""
        places = np.flatnonzero(self.maybe[(found >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.held, found[places])
        last = np.searchsorted(self.held, found[places], side="right")
        windows: dict[int, set[int]] = {}
        for place, begin, end in zip(places[last > first], first[last > first], last[last > first]):
            for length in np.unique(self.lengths[self.owners[begin:end]]):
                size = min(int(length), n_words)
                windows.setdefault(int(length), set()).update(
                    range(max(0, place + min(self.width, n_words) - size), min(place, n_words - size) + 1))
        return {length: np.array(sorted(starts)) for length, starts in windows.items()}

    def matches(self, words: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(item_id, first word, words, similarity) of the best window of each item found."""
        found = shingles(words, self.width)
        best: dict[int, tuple[float, int, int]] = {}
        for length, starts in self._starts(found, len(words)).items():
            size, base = min(length, len(words)), int(starts[0])
            near = [index.search(simhashes(code(words[base: starts[-1] + size]), starts - base, size))
                    for code, index in zip(_CODES, self.indexes)]
            windows, items = np.unique(np.concatenate(near, axis=1), axis=1)
            of_length = self.lengths[items] == length
            for window, item in zip(windows[of_length].tolist(), items[of_length].tolist()):
                start = int(starts[window])
                alike = weighted_similarity(
                    found[start: start + max(1, size - self.width + 1)], self.shingles[item])
                if alike >= least:
                    best[item] = max(best.get(item, (0.0, 0, 0)), (alike, -start, size))
        for item, (alike, start, size) in best.items():
            yield int(self.ids[item]), -start, size, alike


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8,
                       radius: int = 15) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the passage of each
    document that is most like each benchmark item, if its similarity is at least
    ``least``. Only windows whose SimHash is within ``radius`` bits of the item's are compared.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Case and ASCII punctuation don't count. Null and blank texts match
    nothing. An item of fewer than ``width`` words matches only a text with the
    same words and no more. A text shorter than an item is compared as a whole.
    Rows with a null id are dropped; a repeated row matches like any other, and
    the result names each pair once."""
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    scans = -(-benchmark.count() // ITEMS_PER_SCAN)
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = spark.createDataFrame([], _COLUMNS)
    for scan in range(scans):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan)
        items = spark.sparkContext.broadcast(cloudpickle.dumps(_Items(part.toPandas(), width, radius)))

        def search(batches: Iterator[pd.DataFrame], items=items) -> Iterator[pd.DataFrame]:
            index = cloudpickle.loads(items.value)
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, *match) for doc, words in zip(batch["doc_id"], _words(batch["text"])) if len(words)
                     for match in index.matches(words, least)],
                    columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = found.unionByName(texts.mapInPandas(search, _COLUMNS))
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", "first_word", "n_words")).alias("best")).select(
        "doc_id", "item_id", "best.first_word", "best.n_words", "best.similarity")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the documents that hold a benchmark item."""
    found = Spool(docs.sparkSession, "decontaminate").table(
        benchmark_passages(docs, benchmark).select("doc_id").distinct(), "found")
    return drop_ids(docs, found, "doc_id")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
