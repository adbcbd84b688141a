"""Tell the language of a text with one filter for all languages.

The filter is a bit-sliced Bloom filter of letter n-grams: each slot holds a bit for
every language, so one lookup returns all languages that have an n-gram. A text goes
to the language that has most of its n-grams, after taking off the share that the
filter reports by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costlane.llm.process_cache import cached
from costlane.llm.words import mix

UNKNOWN = "und"
# Documents of each language, about, that the filter is learned from.
SAMPLE_PER_LANGUAGE = 4000
# An n-gram belongs to a language if at least one in so many of its n-grams is this
# one, so a language has at most as many.
RAREST = 50_000
_WIDTHS = (3, 4)
_PROBES = 2
_GROUP_CHARS = 1 << 19


def _letters() -> np.ndarray:
    """For every code point the lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def letter_ngrams(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Hashes of the 3- and 4-grams of each text: letters of one word, with one
    neighbouring gap at either end at most."""
    table = cached("letters", _letters)
    group: list[np.ndarray] = []
    held = 0
    for text in texts:
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        group.append(codes)
        held += len(codes)
        if held >= _GROUP_CHARS:
            yield from _group_ngrams(group, table)
            group, held = [], 0
    yield from _group_ngrams(group, table)


def _group_ngrams(group: list[np.ndarray], table: np.ndarray) -> Iterator[np.ndarray]:
    if not group:
        return
    gap = np.zeros(1, np.uint32)
    codes = table[np.concatenate([part for text in group for part in (gap, text, gap)])]
    owner = np.repeat(np.arange(len(group)), [len(text) + 2 for text in group])
    # One gap of several in a row stays, and always the one at the start of a text.
    kept = (codes != 0) | (np.concatenate(([1], codes[:-1])) != 0) | (np.diff(owner, prepend=-1) != 0)
    codes, owner = codes[kept].astype(np.uint64), owner[kept]
    hashes, owners = [], []
    for width in _WIDTHS:
        n = max(0, len(codes) - width + 1)
        value = np.full(n, width, np.uint64)
        inside = np.ones(n, bool)
        for offset in range(width):
            part = codes[offset: offset + n]
            value = value * np.uint64(0x1FFFFF) + part
            if 0 < offset < width - 1:
                inside &= part != 0
        inside &= owner[:n] == owner[width - 1: width - 1 + n]
        hashes.append(mix(value[inside]))
        owners.append(owner[:n][inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    joined = np.concatenate(hashes)[order]
    cuts = np.searchsorted(np.concatenate(owners)[order], np.arange(len(group) + 1))
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield joined[first:last]


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter: ``slots`` has a row of 64-bit masks for each slot."""

    languages: list[str]
    slots: np.ndarray
    mistaken: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        size = 1 << max(10, int(16 * max([1, *map(len, grams.values())])).bit_length())
        slots = np.zeros((size, -(-len(languages) // 64) or 1), np.uint64)
        filled = []
        for i, name in enumerate(languages):
            places = np.unique(np.concatenate(cls._places(grams[name], size)))
            slots[places, i // 64] |= np.uint64(1) << np.uint64(i % 64)
            filled.append(len(places) / size)
        return cls(languages, slots, np.array(filled) ** _PROBES)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        return [(grams >> np.uint64(32 * probe)).astype(np.int64) & (size - 1) for probe in range(_PROBES)]

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """The languages that have each n-gram, as bits."""
        one, two = self._places(grams, len(self.slots))
        return self.slots[one] & self.slots[two]

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """The share of the n-grams that each language has, without false positives."""
        bits = np.unpackbits(self.masks(grams).view(np.uint8), axis=1, bitorder="little")
        found = bits[:, : len(self.languages)].mean(axis=0)
        return np.clip((found - self.mistaken) / (1 - self.mistaken), 0, 1)

    def tell(self, grams: np.ndarray) -> tuple[str, float]:
        """The language and, as the score, its part of all languages' shares."""
        if len(grams) == 0 or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(grams)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best] / shares.sum()) if shares.sum() else 0.0


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn from ``docs`` (doc_id, text, lang). Rows with a null in one of them are
    ignored. Of each language about SAMPLE_PER_LANGUAGE documents, chosen by a hash
    of doc_id, are read."""
    labelled = docs.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    sample = labelled.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.col("size")) < SAMPLE_PER_LANGUAGE)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                grams, counts = np.unique(np.concatenate([*letter_ngrams(rows["text"])]), return_counts=True)
                yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": counts})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") * RAREST >= F.col("total"))
    found = common.select("lang", "gram").toPandas()  # at most RAREST rows for each language
    return LanguageFilter.of({name: rows["gram"].to_numpy(np.int64).view(np.uint64)
                              for name, rows in found.groupby("lang")})


def tell_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text; other columns
    are ignored). A text that is null or has no letters is ``und`` with score 0; a
    tie goes to the first language by name."""
    known = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(languages))

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned = cloudpickle.loads(known.value)
        for batch in batches:
            told = [learned.tell(grams) for grams in letter_ngrams(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [name for name, _ in told],
                                "score": [score for _, score in told]})

    # As text, since pandas would turn long ids beside a null into floats.
    told = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        tell, "id string, lang_pred string, score double")
    return told.select(F.col("id").cast("long").alias("doc_id"), "lang_pred", "score")


def held_out(doc_id: Column) -> Column:
    """The third of the documents that nothing is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    languages = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return tell_languages(docs, languages).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
