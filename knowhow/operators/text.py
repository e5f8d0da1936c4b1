"""Text quality of answers: cleaning, words, term frequencies and entropy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knowhow.functions import text as tx


def clean_html(df: DataFrame, col: str = "body", key: str = "id") -> DataFrame:
    """``(id, text)`` for every row with a non-null body."""
    return df.where(F.col(col).isNotNull()).select(key, tx.clean_html(F.col(col)).alias("text"))


def tokenize(cleaned: DataFrame, key: str = "id") -> DataFrame:
    """``(id, word)``: one row per kept word occurrence of cleaned text."""
    return cleaned.select(key, F.explode(tx.words(F.col("text"))).alias("word"))


def term_frequencies(tokens: DataFrame, key: str = "id") -> DataFrame:
    """``(id, word, cnt, freq)``: occurrences of each word and its share of the answer's words."""
    per_answer = Window.partitionBy(key)
    return (
        tokens.groupBy(key, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("freq", F.col("cnt") / F.sum("cnt").over(per_answer))
    )


def text_measures(df: DataFrame, col: str = "body", key: str = "id") -> DataFrame:
    """``(id, entropy, word_cnt, body_len)`` of each body with at least one kept word.

    Computed inside each row from the token array (sorted, then folded over
    runs), so no shuffle is needed however many words there are. ``body_len``
    is the number of distinct words. The token array comes out of a one-element
    explode, which filters on it are not pushed through: so each body is cleaned
    once, and only after any join that narrows ``df``.
    """
    tokens = tx.words(tx.clean_html(F.col(col)))
    toks = df.where(F.col(col).isNotNull()).select(key, F.explode_outer(F.array(tokens)).alias("w"))
    return toks.where(F.size("w") > 0).select(
        key,
        tx.word_entropy(F.col("w")).alias("entropy"),
        F.size("w").cast("long").alias("word_cnt"),
        F.size(F.array_distinct("w")).cast("long").alias("body_len"),
    )


def content_quality(early: DataFrame, answers: DataFrame) -> DataFrame:
    """Text measures of the early answers (``early`` from ``early_answers`` with the period).

    Bodies are first narrowed to the early answers (a semi-join, which adaptive
    execution turns into a broadcast when the early ids are small) and only
    then cleaned: the regular-expression work costs more per byte than moving
    the bodies, so it is spent on early answers only.
    """
    candidates = answers.where(F.col("community_owned_date").isNull() & F.col("owner_user_id").isNotNull())
    bodies = candidates.select("id", "body").join(early.select("id"), "id", "left_semi")
    return text_measures(bodies)
