"""The whole corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_text_jobs import sentence

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, word string, key string"


def article(rng: random.Random) -> str:
    return "\n".join(" ".join(sentence(rng, 12).capitalize() + "." for _ in range(4)) for _ in range(4))


def tables(spark, folder: str, rows: list, items: list) -> str:
    documents = [(doc, text, "en", source, len(text or ""), None, "word", "key") for doc, text, source in rows]
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(11)
    clean = [(i, article(rng), "web") for i in range(30)]
    item = sentence(rng, 60)
    copies = [(100 + i, clean[i][1], "books") for i in range(5)]
    leaks = [(200 + i, article(rng) + "\n" + item.capitalize() + ".", None) for i in range(3)]
    junk = [(300, None, "web"), (301, "", None), (302, "Too short.", "web"), (303, "spam spam spam " * 100, "web")]
    rows = clean + [clean[3], clean[3]] + copies + leaks + junk
    stored = corpus_pipeline.run(spark, tables(spark, scratch_dir, rows, [(1, item), (2, None), (3, "")])).collect()
    # One source is left, so the mix takes each of its documents once.
    assert sorted(r.doc_id for r in stored) == list(range(30))
    assert all(r.n_tokens > 1 for r in stored)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_tables_without_text(spark, scratch_dir, rows):
    assert corpus_pipeline.run(spark, tables(spark, scratch_dir, rows, [])).count() == 0
