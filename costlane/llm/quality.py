"""Line-first cleaning of documents, in Spark expressions only.

Each line of a text is judged on its own: by its punctuation, as navigation, and
as boilerplate. Lines that fail are removed, and a document that loses too much
of its text is rejected. Rules of the document as a whole come first: too few
words, or too many words in repeated three-word windows. On request, characters are
counted for the first where a script puts no spaces between words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = r"[#*$%&|<>]"
# A mark that ends a sentence or announces the next line, also before closing quotes or
# brackets. Marks of scripts that write no space after them count anywhere.
_SENTENCE_END = r"""[.!?:;…؟؛۔।॥։።፧៖។៕၊။།༎෴]["'”’»)\]]*(\s|$)|[。！？．：；｡]"""
# A line that ends so goes on in the next one.
_GOES_ON = r"[,،、，\-‐–—]\s*$"
_LOWER_START = r"""^\s*["'“‘«(\[]?\p{Ll}"""
# Thai and Lao have no marks at the end of sentences. They, Burmese, Khmer, Japanese and
# Chinese have no spaces between words.
_NO_END_MARKS = r"[\u0E00-\u0EFF]"
_NO_SPACES = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
_SEPARATORS = r"[|»•·›]"
# Marks that no sentence needs, and runs of those that one would do.
_CROWDING = r"""[^\p{L}\p{M}\p{N}\p{Cf}\s.!?…,:;'"“”‘’„«»()\-–—。！？．，、：；「」『』।॥؟،؛۔։።၊။។]+|[.!?…,]{4,}|[\-–—]{4,}"""
_NOTICES = (
    "all rights reserved", "copyright ©", "licensed under", "licenced under", "released under the", "cookie policy",
    "accept cookies", "privacy policy", "terms of use", "terms of service", "enable javascript", "lorem ipsum",
    "subscribe to our newsletter")
# The notices with what belongs to them: the owner, the name of the licence, what is asked of the reader.
_WHOLE_NOTICE = "|".join((
    r"((copyright|©|\(c\)).{0,60})?all rights reserved", r"copyright ©.{0,40}",
    r"((this|the) [\p{L} ]{1,30} (is|are) )?(licen[sc]ed|released) under [^.!?;,]{0,40}"
    r"(licen[sc]e|\bcc|gpl|creative commons|public domain)([ ,]*[a-z-]*[ ,]*[0-9][0-9.]*)?",
    r"(\b(by (using|continuing|clicking|signing)|read|see|view|accept) [^.!?]{0,60})?"
    r"(cookie policy|privacy policy|terms of use|terms of service)",
    r"((please|you (must|need to)) )?enable javascript( (to|in) [^.!?]{0,40})?", *_NOTICES))
# A line of fewer characters may be a heading or an entry of a menu.
SHORT_LINE = 50
CHARS_PER_WORD = 4
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: what lies between spaces and control white space."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that the text has at least twice.
    Windows are compared by hash."""
    def hashes(all_words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(all_words) - 3), lambda i: F.xxhash64(
            F.get(all_words, i), F.get(all_words, i + 1), F.get(all_words, i + 2)))

    return _let(found, lambda all_words: F.when(F.size(all_words) < 4, F.lit(0)).otherwise(
        _let(hashes(all_words), lambda windows: _let(_repeated(windows), lambda again: F.when(
            F.size(again) == 0, F.lit(0)).otherwise(_let(_starts(windows, again), _covered))))))


def _repeated(windows: Column) -> Column:
    """The hashes that occur at least twice: those that equal the one before when sorted."""
    return _let(F.sort_array(windows), lambda ordered: F.array_distinct(
        F.filter(ordered, lambda window, i: (i > 0) & (window == F.get(ordered, i - 1)))))


def _starts(windows: Column, again: Column) -> Column:
    """Where, in order, the windows with a hash in ``again`` start. A long list is
    not searched for each window; sorting brings equal windows together."""
    def by_search() -> Column:
        marked = F.transform(windows, lambda window, i: F.when(F.array_contains(again, window), i))
        return F.filter(marked, lambda start: start.isNotNull())

    def by_sorting(ordered: Column) -> Column:
        same = lambda window, i: F.coalesce(window["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(ordered, lambda window, i: same(window, i - 1) | same(window, i + 1)),
            lambda window: window["start"]))

    placed = F.transform(windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start")))
    return F.when(F.size(again) <= 20, by_search()).otherwise(_let(F.sort_array(placed), by_sorting))


def _covered(starts: Column) -> Column:
    """How many words the three-word windows at ``starts`` cover together."""
    reach = F.transform(starts, lambda start, i: F.least(
        F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
    return F.aggregate(reach, F.lit(0), lambda total, part: total + part)


def _is_notice(line: Column) -> Column:
    """True if legal or site notices make up most of a line."""
    return _let(F.lower(line), lambda small: reduce(or_, [small.contains(notice) for notice in _NOTICES]) & (
        2 * F.char_length(F.regexp_replace(small, _WHOLE_NOTICE, "")) < F.char_length(small)))


def _is_loose(line: Column, before: Column, after: Column) -> Column:
    """True for a short line without the end of a sentence that isn't part of a text
    broken into lines, given the lines around it."""
    goes_on = line.rlike(_GOES_ON) | (after.rlike(_LOWER_START) & (F.regexp_count(line, F.lit(" ")) >= 2))
    ends_text = line.rlike(_NO_END_MARKS) & (F.char_length(before) >= SHORT_LINE)
    return (F.char_length(line) < SHORT_LINE) & ~line.rlike(_SENTENCE_END) & ~goes_on & ~ends_text


def _line_fails(line: Column, before: Column, after: Column) -> Column:
    """True for a loose short line, a line crowded with marks, a list of links, and a
    legal or site notice."""
    length = F.char_length(line)
    marks = length - F.char_length(F.regexp_replace(line, _CROWDING, ""))
    separators = F.regexp_count(line, F.lit(_SEPARATORS))
    return (_is_loose(line, before, after) | (100 * marks > 15 * length)
            | ((separators >= 2) & (4 * separators > F.regexp_count(line, F.lit(" ")))) | _is_notice(line))


def clean_lines(docs: DataFrame, count_unspaced: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, any more columns) with a struct column ``quality``.

    It holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_chars, kept, and clean_text: the text without its failed
    lines. Blank lines stay. A null text counts as one without words; clean_text
    is then null. Every row comes back once, whatever repeats."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n")
    has_word = lambda line: F.btrim(line, F.lit(_SPACES)) != ""
    filled = F.filter(lines, has_word)
    near = lambda found, i: F.coalesce(F.get(found, i), F.lit(""))
    passed = _let(lines, lambda found: F.filter(found, lambda line, i: ~has_word(line) | ~_line_fails(
        line, near(found, i - 1), near(found, i + 1))))
    measures = F.struct(
        _let(words(text), lambda found: F.struct(
            F.size(found).cast("long").alias("n"), F.char_length(F.array_join(found, "")).cast("long").alias("chars"),
            repeated_words(found).cast("long").alias("repeated"))).alias("words"),
        F.char_length(text).cast("long").alias("chars"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("symbols"),
        F.regexp_count(text, F.lit(_NO_SPACES)).alias("unspaced"),
        _let(filled, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup_lines"),
        F.when(F.col("text").isNotNull(), F.array_join(passed, "\n")).alias("clean_text"))
    return docs.withColumn("quality", _let(measures, lambda m: _verdict(m, count_unspaced)))


def _verdict(m: Column, count_unspaced: bool) -> Column:
    n_words, repeated = m["words"]["n"], m["words"]["repeated"]
    too_short = n_words < MIN_WORDS
    if count_unspaced:
        too_short &= m["unspaced"] < MIN_WORDS * CHARS_PER_WORD
    base_failed = too_short | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    lost = m["chars"] - F.char_length(F.coalesce(m["clean_text"], F.lit("")))
    return F.struct(
        n_words.alias("n_words"), m["words"]["chars"].alias("word_chars"), m["symbols"].alias("n_symbols"),
        m["dup_lines"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), base_failed.alias("base_failed"),
        lost.alias("lost_chars"), (~base_failed & (100 * lost <= MAX_LOST_PERCENT * m["chars"])).alias("kept"),
        m["clean_text"].alias("clean_text"))


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failed lines removed and n_chars, if
    there is such a column, counted anew. Columns stay as they are in ``docs``."""
    # Exploding the verdict, where a filter would do, keeps it from being computed twice.
    judged = clean_lines(docs, count_unspaced=True).withColumn("quality", F.explode(
        F.filter(F.array("quality"), lambda quality: quality["kept"])))
    new = {"text": F.col("quality.clean_text"), "n_chars": F.char_length("quality.clean_text").cast("long")}
    return judged.select(*[new[name].alias(name) if name in new else F.col(f"`{name}`") for name in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first cleaning for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.lost_chars")
