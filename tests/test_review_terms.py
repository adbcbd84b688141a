"""Terms of problem reviews, on made-up comments with counts worked out by hand."""

import math

import pytest

from costlane.plans import delivery
from tests.test_rules import ID, base_dims, order, write_raw


def test_terms_are_counted_once_per_review(spark, scratch_dir):
    tables = base_dims()
    tables["shop_orders"] = [order(1, delivered="2018-01-25 00:00:00"), order(2, status="canceled"), order(3), order(4, ts=None)]

    def review(i, of, text):
        return {"review_id": f"r{i}", "order_id": ID + str(of), "review_score": 1, "review_comment_message": text}

    texts = [(1, "Não chegou, NÃO chegou"), (1, "não... chegou 2 vezes"), (2, "NÃO chegou"), (2, "nao chegou"),
             (3, "não! Chegou"), (3, "chegou não"), (3, None), (3, ""), (4, "não chegou"), (9, "não chegou")]
    tables["order_reviews"] = [review(i, *row) for i, row in enumerate(texts)]
    tables["order_reviews"].append(tables["order_reviews"][0])
    got = {r.term: tuple(r)[1:] for r in delivery.problem_review_terms(spark, write_raw(scratch_dir, tables)).collect()}
    # Four reviews of problem orders, three of others (one of them empty).
    share = 5 / 7
    score = (3 / 4 - 2 / 3) / math.sqrt(share * (1 - share) * (1 / 4 + 1 / 3))
    assert got.keys() == {"não", "chegou"}
    assert got["não"] == pytest.approx((3, 2, 3 / 4, 2 / 3, score))
    assert got["chegou"][:2] == (4, 2)


def test_undefined_scores(spark, scratch_dir):
    tables = base_dims()
    tables["shop_orders"] = [order(1)]
    tables["order_reviews"] = [{"review_id": f"r{i}", "order_id": ID + "1", "review_comment_message": "bom dia"}
                               for i in range(5)]
    rows = delivery.problem_review_terms(spark, write_raw(scratch_dir, tables)).collect()
    assert {tuple(r) for r in rows} == {(t, 0, 5, None, 1.0, None) for t in ("bom", "dia", "bom dia")}
