"""Group the spelling variants of the words in a corpus.

Two words that differ by one character are found with rotations. A word is closed with
a mark and turned so that each of its characters comes last once: ``b$a`` + ``x`` stands
for ``axb``. Words that differ only in the turned character share all that comes before
it, and a word that lacks the character has this as a whole rotation of its own. So, with
the rotations brought together by what comes before the last character, every group holds
words that are neighbours, and no two words have to be compared. A group holds one word
for each possible character and one without it, however large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from costlane.llm.spool import Spool

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_END = "$"
# A task counts so many different words before it passes them on.
_HELD_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.lower() if text.isascii() else text.translate(LOWER)


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the words with at least ``min_length`` characters and ``min_count``
    occurrences in all texts. A word is a longest run of letters up to U+00FF, with A-Z in
    lower case. Only the text of ``docs`` is read; a null text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(run for run in RUN.findall(lower_ascii(text.as_py() or "")) if len(run) >= min_length)
                if len(counts) >= _HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each word of ``words`` (word, n; no word twice) with each that
    differs from it by exactly one inserted, deleted or replaced character. Words without
    such a neighbour, null and empty words have no row."""
    closed, length = F.concat("word", F.lit(_END)), F.char_length("word")
    turned = lambda at: F.concat(F.substring(closed, at + 1, length + 1), F.substring(closed, F.lit(1), at - 1))
    last = lambda at: F.substring("word", at, F.lit(1))
    # Taking out any of several equal characters in a row gives one word, so only the first counts.
    turns = F.transform(F.sequence(F.lit(1), length), lambda at: F.struct(
        turned(at).alias("before"), last(at).alias("last"), ((at == 1) | (last(at) != last(at - 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(1), length + 1), lambda at: F.struct(
        F.concat(F.substring(closed, at, length + 1), F.substring(closed, F.lit(1), at - 1)).alias("before"),
        F.lit("").alias("last"), F.lit(False).alias("first")))
    groups = (words.where(length > 0).select("word", "n", F.explode(F.concat(turns, whole)).alias("turn"))
              .groupBy("turn.before").agg(F.collect_list(F.struct("word", "n", "turn.last", "turn.first")).alias("members"))
              .where(F.size("members") > 1))

    def linked(one: Column, two: Column) -> Column:
        both = (one["last"] != "") & (two["last"] != "") & (one["last"] != two["last"])
        return both | (one["first"] & (two["last"] == "")) | (two["first"] & (one["last"] == ""))

    pairs = groups.select(F.explode("members").alias("one"), "members").select(
        "one", F.explode(F.filter("members", lambda two: linked(F.col("one"), two))).alias("two"))
    return pairs.select("one.word", F.col("two.word").alias("near"), F.col("two.n").alias("near_n"))


def _with_roots(forms: DataFrame, spool: Spool) -> DataFrame:
    """``forms`` (word, form) with the last word that following the forms leads to. Each round
    doubles the steps taken. A form occurs more often than its word, so there are no circles."""
    reached = spool.table(forms.withColumn("root", F.col("form")), "roots")
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = spool.table(reached.join(on, "root", "left").select(
            "word", "form", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        reached = longer.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word that ``count_words`` finds.

    ``form`` is the most frequent word that differs by one character, of equally frequent
    ones the first in code-point order, if it occurs at least ``times`` as often; else null.
    ``root`` is where the forms lead to, from one to the next, or the word itself; words
    with one root are variants of it. ``n_near`` counts the words that differ by one
    character. ``docs`` needs a column text; others are ignored, and repeated rows count."""
    spool = Spool(docs.sparkSession, "spelling")
    words = spool.table(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = spool.table(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near")
    judged = words.join(near, "word", "left").withColumn("is_variant", -F.col("best.less") >= times * F.col("n"))
    judged = spool.table(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_variant"), F.col("best.near")).alias("form"),
        F.when(F.col("is_variant"), -F.col("best.less")).alias("form_n")), "judged")
    roots = _with_roots(judged.where("form is not null").select("word", "form"), spool).select("word", "root")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
