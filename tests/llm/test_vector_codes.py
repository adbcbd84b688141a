"""Vector codes against a direct calculation in plain integers. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from costlane.llm.vector_codes import codebook_digest, compress_vectors, move_parts, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, codes int, vector string"


def direct(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing each part with every entry."""
    size = len(vectors[0][1]) // parts
    whole = [[math.floor(1024 * float(np.float32(x))) for x in vector] for _, vector in sorted(vectors)]
    cut = [[vector[i * size:(i + 1) * size] for i in range(parts)] for vector in whole]
    books = [[list(vector[i]) for vector in cut[:entries]] for i in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            found = [near(vector[i], book)[1] for vector in cut]
            for k in set(found):
                own = [vector[i] for vector, code in zip(cut, found) if code == k]
                book[k] = [sum(column) // len(own) for column in zip(*own)]
    final = [[near(vector[i], book) for i, book in enumerate(books)] for vector in cut]
    return [([k for _, k in one], sum(d for d, _ in one)) for one in final], books


@pytest.mark.parametrize("spread", [0.02, 0.4])
def test_codes_equal_a_direct_calculation(spark, spread):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(20)]
    vectors = [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)]) for i in range(700)]
    vectors += [(700 + i, vectors[i][1]) for i in range(40)]
    rows = [(i, vector, i % 3, 1, "x") for i, vector in vectors]
    rng.shuffle(rows)
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=30, rounds=3)
    expected, expected_books = direct(vectors, 2, 30, 3)
    assert books.tolist() == expected_books
    assert [(row.codes, row.error) for row in coded.orderBy("vec_id").collect()] == expected


def test_moves_equal_a_full_search_also_with_equal_entries():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-40, 40, (5000, 3)), rng.integers(-40, 40, (100, 3))
    entries[50:60] = entries[:10]
    for earlier in (rng.integers(0, 100, 5000), nearest_entries(parts, entries + rng.integers(-2, 3, (100, 3)))):
        assert (move_parts(parts, entries, earlier) == nearest_entries(parts, entries)).all()


def test_unusable_vectors_are_left_out(spark):
    good = [0.5, -0.0001, 1.0]
    rows = [(1, None, 1, 1, "x"), (2, [], 1, 1, "x"), (3, [1.0, None, 1.0], 1, 1, "x"),
            (4, [1.0, float("nan"), 1.0], 1, 1, "x"), (5, [float("inf"), 1.0, 1.0], 1, 1, "x"), (6, [1.0] * 4, 1, 1, "x"),
            (7, good, None, 1, "x"), (7, good, None, 1, "x"), (None, good, 2, 1, "x"), (8, [1e30, 0.0, 0.0], 2, 1, "x")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((row.vec_id or 0, row.codes, row.error) for row in coded.collect()) == [
        (0, [0] * 4, 0), (7, [0] * 4, 0), (7, [0] * 4, 0), (8, [2, 2, 2, 0], 0)]
    assert books[:, 0].ravel().tolist() == [512, -1, 1024, 0]


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, 1, 1, "x")]):
        coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
        assert coded.count() == 0 and books.size == 0 and len(codebook_digest(books)) == 64
