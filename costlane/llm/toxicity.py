"""Find toxic documents and the sentences that make them so.

Only whole documents are labelled. A toxic document needs one toxic sentence, so each
sentence gets a probability of its own and a document is toxic unless all of its sentences
are harmless (noisy-or). The sentences' model is trained through that rule from the labels
of the documents, and then points at single sentences.

A sentence is judged by telling words: those that occur in clearly more toxic documents
than harmless ones would explain. A sentence without any counts as harmless. What remains,
labels that no sentence explains, is learned as one small probability for all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costlane.llm.spool import Spool, few
from costlane.llm.words import hash_words

SENTENCE = re.compile(r"[^.!?…。！？\n]+[.!?…。！？]*")
# About so many labelled documents of each class are learned from.
SAMPLE_PER_LABEL = 20_000
MAX_TELLING_WORDS = 5_000
# A telling word occurs in so many toxic documents at least, and both so many times and so
# many standard deviations more often in them than by chance. Toxic documents may be longer
# than others, which makes every word a little more frequent in them.
MIN_TOXIC_DOCUMENTS = 4
MIN_LIFT = 2.0
MIN_DEVIATIONS = 5.0
_STEPS = 400


def _expit(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Telling words as sorted hashes with their weights, the weight of a sentence that has
    any, and the chance that a document is labelled toxic for no sentence of it."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def telling(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Which telling words each text has, as places in ``words``."""
        if len(self.words) == 0:
            yield from (np.zeros(0, np.int64) for _ in texts)
            return
        for found in hash_words(texts, marks=False):
            places = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            yield np.unique(places[self.words[places] == found])

    def sentences(self, text: str) -> list[tuple[int, int, np.ndarray]]:
        """Start, end and telling words of each sentence that has any."""
        spans = [found.span() for found in SENTENCE.finditer(text)]
        return [(*span, places) for span, places in zip(spans, self.telling([text[a:b] for a, b in spans])) if len(places)]

    def chance(self, places: np.ndarray) -> float:
        """The probability that a sentence with these telling words is toxic."""
        return float(_expit(self.bias + self.weights[places].sum()))

    def scores(self, texts: Sequence[str | None]) -> list[float]:
        """The probability that each text is toxic."""
        return [1 - (1 - self.leak) * math.prod(1 - self.chance(own) for *_, own in self.sentences(text)) if len(found)
                else self.leak for text, found in zip(texts, self.telling(texts))]


def _telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of the words that toxic documents have clearly more often, sorted."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(found) for found in hash_words(batch["text"].tolist(), marks=False)]
            words, place = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_inverse=True)
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(found) for found in own])
            yield pd.DataFrame({"word": words.view(np.int64), "n": np.bincount(place, minlength=len(words)),
                                "n_toxic": np.bincount(place, toxic, len(words)).astype(np.int64)})

    share = F.lit(sample.agg(F.avg("toxic")).first()[0] or 0.0)
    counts = sample.select("text", "toxic").mapInPandas(count, "word long, n long, n_toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    excess = (F.col("n_toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n") + F.lit(1e-9))
    lifted = F.col("n_toxic") >= MIN_LIFT * share * F.col("n")
    top = (counts.where((F.col("n_toxic") >= MIN_TOXIC_DOCUMENTS) & lifted & (excess >= MIN_DEVIATIONS))
           .orderBy(excess.desc(), "word").limit(MAX_TELLING_WORDS).select("word").toPandas())
    return np.sort(top["word"].to_numpy(np.int64).view(np.uint64))


def _fit(model: ToxicityModel, sentences: pd.DataFrame, harmless: int, unexplained: int) -> None:
    """Set the weights by gradient ascent on the likelihood of the documents' labels. Each row
    of ``sentences`` has doc, toxic and places; of the documents without any sentence there,
    ``harmless`` are labelled 0 and ``unexplained`` 1."""
    owner = np.unique(sentences["doc"], return_inverse=True)[1]
    n_docs = int(owner.max(initial=-1)) + 1
    toxic = np.zeros(n_docs, bool)
    toxic[owner] = sentences["toxic"].to_numpy() == 1
    sizes = sentences["places"].map(len).to_numpy(np.int64)
    places = np.concatenate([*sentences["places"], np.zeros(0, np.int64)]).astype(np.int64)
    rows = np.repeat(np.arange(len(sentences)), sizes)
    n_words = len(model.words)
    values = np.concatenate([np.full(n_words, 2.0), [-1.0, math.log((unexplained + 1) / (harmless + 1))]])
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, _STEPS + 1):
        chance = _expit(values[n_words] + np.bincount(rows, values[places], len(sentences)))
        leak = _expit(values[-1])
        clean = (1 - leak) * np.exp(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), n_docs))
        # How much each document's likelihood gains from more evidence of toxicity.
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)
        by_sentence = pull[owner] * chance
        slope = np.concatenate([
            np.bincount(places, by_sentence[rows], n_words) - 0.1 * values[:n_words], [by_sentence.sum()],
            [leak * pull.sum() + unexplained * (1 - leak) - harmless * leak]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    model.weights, model.bias, model.leak = values[:n_words], float(values[n_words]), float(_expit(values[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """A model learned from the labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 or 0; other rows don't count);
    other columns are ignored. About ``sample_per_label`` documents of each label, chosen by a
    hash of their id, are learned from: all if there are no more. Without a toxic document,
    every score is near 0."""
    spark = docs.sparkSession
    spool = Spool(spark, "toxicity")
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    shares = {row.toxic: min(1.0, sample_per_label / row.n) for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = F.when(F.col("toxic") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))
    ids = spool.table(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chosen * (1 << 30)), "labels")
    sample = spool.table(docs.select("doc_id", "text").join(few(ids), "doc_id"), "sample")
    model = ToxicityModel(_telling_words(sample), np.zeros(0), 0.0, 0.0)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([
                (doc, label, places.tolist()) for doc, label, text in zip(batch["doc_id"], batch["toxic"], batch["text"])
                for *_, places in model.sentences(text or "")], columns=["doc", "toxic", "places"])

    told = sample.mapInPandas(read, "doc long, toxic int, places array<int>").toPandas()
    rest = {0: 0, 1: 0} | {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count_distinct("doc_id").alias("n")).collect()}
    for label, docs_told in told.groupby("toxic")["doc"].nunique().items():
        rest[label] -= docs_told
    _fit(model, told, rest[0], rest[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text and any other columns) with ``score``, the probability that the text is
    toxic. Null and empty texts have the score of a text without telling words."""
    score = F.pandas_udf(lambda texts: pd.Series(model.scores(texts.tolist()), dtype="float64"), "double")
    return docs.withColumn("score", score("text"))


def toxic_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """(doc_id, start, sentence, score) of each sentence whose own probability is at least
    ``least``. ``start`` counts the characters before it in the text."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, start, text[start:end], model.chance(places))
                     for doc, text, own in zip(batch["doc_id"], batch["text"], model.telling(batch["text"].tolist())) if len(own)
                     for start, end, places in model.sentences(text)]
            yield pd.DataFrame([row for row in found if row[3] >= least], columns=["doc_id", "start", "sentence", "score"])

    ids = F.col("doc_id").cast("string").alias("doc_id")  # pandas would turn long ids beside a null into floats
    return docs.select(ids, "text").mapInPandas(find, "doc_id string, start long, sentence string, score double").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for one in ``folds`` documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model learned from the labels outside the held-out part."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
