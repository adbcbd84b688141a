"""Toxicity learned from document labels. All texts and labels are made up for the tests."""

import random

import pytest

from costlane.llm.toxicity import learn_toxicity, score_toxicity, toxic_sentences

DOCS = "doc_id long, text string, score double, toxic int, label string"
LABELS = "doc_id long, toxic int, quality int, text string"
RUDE = "rotter swine blighter".split()


def corpus(seed: int, n: int):
    """Documents of which every fourth has one rude sentence."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(60)]
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=8)) for _ in range(rng.choice((1, 4, 30)))]
        rude = None
        if i % 4 == 0:
            place = rng.randrange(len(sentences))
            rude = sentences[place] = f"You {rng.choice(RUDE).upper()}, {sentences[place]}"
        yield i, ". ".join(sentences) + ".", rude


@pytest.fixture(scope="module")
def model(spark):
    rows = list(corpus(1, 600))
    labels = [(i, int(rude is not None or i % 50 == 1), 1, "x") for i, _, rude in rows]
    labels += [(1, None, 1, "x"), (None, 1, 1, "x"), (9999, 1, 1, "x"), (3, 7, 1, "x"), labels[0]]
    docs = spark.createDataFrame([(i, text, 0.0, 1, "x") for i, text, _ in rows], DOCS)
    return learn_toxicity(docs, spark.createDataFrame(labels, LABELS))


def test_documents_of_another_sample_are_told_apart(spark, model):
    rows = list(corpus(2, 400))
    docs = spark.createDataFrame([(i, text, 0.0, 1, "x") for i, text, _ in rows], DOCS)
    scored = score_toxicity(docs.drop("score"), model).select("doc_id", "score").collect()
    wrong = [row for row in scored if (row.score >= 0.5) != (rows[row.doc_id][2] is not None)]
    assert len(scored) == 400 and len(wrong) <= 4


def test_the_rude_sentence_is_found(spark, model):
    rows = list(corpus(3, 200)) + [(2 ** 53 + 1, "All good. What a swine!", "What a swine!"), (None, "Rotter", "Rotter")]
    docs = spark.createDataFrame([(i, text, 0.0, 1, "x") for i, text, _ in rows], DOCS)
    found = {(row.doc_id, row.sentence.strip(" .")) for row in toxic_sentences(docs, model).collect()}
    assert found == {(i, rude) for i, _, rude in rows if rude}
    texts = {i: text for i, text, _ in rows}
    assert all(texts[row.doc_id][row.start:].startswith(row.sentence) for row in toxic_sentences(docs, model).collect())


def test_odd_texts_have_a_low_score(spark, model):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "\n.!?"), (3, "harmless. " * 50_000)], "doc_id long, text string")
    assert all(0 <= row.score < 0.2 for row in score_toxicity(docs, model).collect())
    assert toxic_sentences(docs, model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "You swine.", 0.0, 1, "x"), (2, None, 0.0, 1, "x")], DOCS)
    for labels in ([], [(1, 0, 1, "x")], [(2, 1, 1, "x")]):
        scored = score_toxicity(docs, learn_toxicity(docs, spark.createDataFrame(labels, LABELS)))
        assert all(0 <= row.score <= 1 for row in scored.collect())
