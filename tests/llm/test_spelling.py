"""Spelling variants against a comparison of all words with each other. All texts are made up."""

import random
import re
from collections import Counter

from costlane.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, before int"


def one_apart(a: str, b: str) -> bool:
    """By definition: one replaced character, or one taken out of the longer word."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, min_length, min_count):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    counts = Counter(word for text in lower for word in re.findall("[a-zÀ-ÿ]+", text))
    counts = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: sorted((other for other in counts if one_apart(word, other)), key=lambda o: (-counts[o], o))
            for word in counts}
    forms = {word: found[0] if found and counts[found[0]] >= 5 * counts[word] else None for word, found in near.items()}

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, forms[word] or "", root(word), n, len(near[word]), counts.get(forms[word], 0))
                  for word, n in counts.items())


def rows(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice((4, 5, 5, 6)))) for _ in range(80)]
    texts = [" ".join(rng.choices(words, [2.0 ** -(i % 12) for i in range(80)], k=400)) for _ in range(20)]
    texts += [None, "", "...", "Aabbé,AABBé;aabbÉ", "x" * 3000, texts[0]]
    docs = spark.createDataFrame([(i, text, "x", 1, 1) for i, text in enumerate(texts)], SCHEMA)
    want = expected(texts, 4, 2)
    assert any(row[2] != row[1] != "" for row in want)  # some forms lead on to another
    assert rows(spelling_variants(docs, min_length=4, min_count=2)) == want


def test_repeated_characters_link_two_words_once(spark):
    words = spark.createDataFrame([("aab", 1), ("ab", 1), ("aaab", 1), ("b", 1), (None, 1), ("", 1)], "word string, n long")
    assert sorted((r.word, r.near) for r in near_words(words).collect()) == [
        ("aaab", "aab"), ("aab", "aaab"), ("aab", "ab"), ("ab", "aab"), ("ab", "b"), ("b", "ab")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None, "x", 1, 1)], SCHEMA)).count() == 0
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
