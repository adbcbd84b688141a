"""Words and word pairs that set the reviews of delayed or cancelled orders apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from costlane.operators.cost import delivery_flags
from costlane.operators.frames import attach_row

MIN_REVIEWS = 5
# Stands for any review, so that one pass counts reviews and terms alike.
ANY = ""


@F.pandas_udf(T.StringType())
def _same_case(text: pd.Series) -> pd.Series:
    """Accents composed, then lower case."""
    return text.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def term_counts(orders: DataFrame, order_reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """(term, n_problem, n_other): reviews with each word or pair of successive words, of
    problem orders and of others, for terms in at least ``min_reviews`` reviews. The empty
    term counts all reviews. Repeated rows count once; reviews without a comment don't count."""
    reviews = (order_reviews.where("review_comment_message is not null").distinct()
               .select("order_id", "review_comment_message")
               .join(delivery_flags(orders).select("order_id", "is_problem_order"), "order_id"))
    words = reviews.select("is_problem_order", F.regexp_extract_all(
        _same_case("review_comment_message"), F.lit(r"\p{L}+"), F.lit(0)).alias("words"))
    # The last word has no successor; its "pair" is the word itself.
    pairs = F.transform("words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    terms = words.select("is_problem_order", F.explode(
        F.array_distinct(F.concat(F.array(F.lit(ANY)), "words", pairs))).alias("term"))
    problem = F.col("is_problem_order") == 1
    return (terms.groupBy("term").agg(F.count_if(problem).alias("n_problem"), F.count_if(~problem).alias("n_other"))
            .where((F.col("n_problem") + F.col("n_other") >= min_reviews) | (F.col("term") == ANY)))


def term_scores(counts: DataFrame) -> DataFrame:
    """Shares of problem and other reviews with each term of a stored ``term_counts``, and
    their difference in standard errors: positive scores mark complaints."""
    totals = counts.where(F.col("term") == ANY).agg(F.sum("n_problem").alias("n1"), F.sum("n_other").alias("n2"))
    share = (F.col("n_problem") + F.col("n_other")) / (F.col("n1") + F.col("n2"))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), "n1") + F.try_divide(F.lit(1.0), "n2")))
    return (attach_row(counts.where(F.col("term") != ANY), totals)
            .withColumns({"problem_share": F.try_divide("n_problem", "n1"), "other_share": F.try_divide("n_other", "n2")})
            .select("term", "n_problem", "n_other", "problem_share", "other_share",
                    F.try_divide(F.col("problem_share") - F.col("other_share"), error).alias("score")))
