"""Tag catalogue operators: hot tags, tag similarity and question relevance.

Question tags are one ``|``-joined string. Splitting uses an escaped pipe,
because ``split`` takes a regular expression, and names match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import ts_literal

TAG_SEPARATOR = r"\|"


def tag_list(col: str = "tags"):
    """The pieces of a ``|``-joined tag string, exactly as written."""
    return F.split(F.col(col), TAG_SEPARATOR)


def question_tag_pairs(questions: DataFrame, distinct: bool = False) -> DataFrame:
    """``(question_id, tag)`` for every piece (or every distinct piece) of each question's tag string."""
    pieces = F.array_distinct(tag_list()) if distinct else tag_list()
    return questions.select(F.col("id").alias("question_id"), F.explode(pieces).alias("tag"))


def top_tags(tags: DataFrame, k: int) -> DataFrame:
    """The ``k`` catalogue tags with the largest count, ties by name in code-point order."""
    return tags.select("tag_name", "count").orderBy(F.desc("count"), F.asc("tag_name")).limit(k)


def frequent_tags(tags: DataFrame, min_count: int) -> DataFrame:
    """Catalogue tags whose count is strictly above ``min_count``."""
    return tags.where(F.col("count") > min_count).select("tag_name", "count")


def question_hot_tags(questions: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """For answered, non-community questions asked by the activity cutoff, their hot tags.

    Returns ``(id, tags)`` with the matching names in ascending order; questions
    with no hot tag have no row. The hot list has ``top_k`` rows, so it is
    broadcast.
    """
    hot = top_tags(tags, params.top_k).select(F.col("tag_name").alias("tag"))
    q = questions.where(
        F.col("community_owned_date").isNull()
        & (F.col("answer_count") > 0)
        & (F.col("creation_date") <= ts_literal(params.activity_cutoff))
    )
    return (
        question_tag_pairs(q)
        .join(F.broadcast(hot), "tag")
        .groupBy(F.col("question_id").alias("id"))
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )


def tag_cooccurrence(questions: DataFrame, tags: DataFrame, min_count: int, k: int) -> DataFrame:
    """Questions per (frequent source tag, top-``k`` frequent target tag) pair.

    Every question counts once per pair it carries (repeated names in one
    tag string count once), community-owned and unanswered ones too, and a tag
    paired with itself is included. A question carries at most a handful of
    tags, so the per-question pair lists are small. Returns ``(src, tar, n)``.
    """
    freq = frequent_tags(tags, min_count)
    targets = top_tags(freq, k).select(F.col("tag_name").alias("tag"), F.lit(True).alias("is_target"))
    pieces = (
        question_tag_pairs(questions, distinct=True)
        .join(freq.select(F.col("tag_name").alias("tag")), "tag")
        .join(F.broadcast(targets), "tag", "left")
    )
    per_question = pieces.groupBy("question_id").agg(
        F.collect_list("tag").alias("src"),
        F.collect_list(F.when(F.col("is_target"), F.col("tag"))).alias("tar"),
    )
    return (
        per_question.select(F.explode("src").alias("src"), "tar")
        .select("src", F.explode("tar").alias("tar"))
        .groupBy("src", "tar")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def tag_relation(cooccurrence: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """Directed similarity ``n / count(source)`` above the minimum, rounded to 3 places.

    The denominator is the catalogue count, so a stale count can move a tag's
    similarity to itself away from 1.0. Returns ``(source, target, weight)``.
    """
    counts = tags.select(F.col("tag_name").alias("src"), F.col("count"))
    return (
        cooccurrence.join(counts, "src")
        .withColumn("ratio", F.col("n") / F.col("count"))
        .where(F.col("ratio") > params.min_similarity)
        .select(
            F.col("src").alias("source"),
            F.col("tar").alias("target"),
            F.round("ratio", 3).alias("weight"),
        )
    )


def question_relevance(questions: DataFrame, relation: DataFrame, params: Params) -> DataFrame:
    """For each target tag, questions related to it and their strongest relation weight.

    Community questions and those known to have neither answers nor comments
    are dropped. Only rounded weights above the relevance minimum count.
    Returns ``(tag, id, user_id, creation_date, weight)``.
    """
    known_active = (F.col("answer_count").isNotNull() & (F.col("answer_count") != 0)) | (
        F.col("comment_count").isNotNull() & (F.col("comment_count") != 0)
    )
    q = questions.where(F.col("community_owned_date").isNull() & known_active).select(
        "id", F.col("owner_user_id").alias("user_id"), "creation_date", F.explode(tag_list()).alias("source")
    )
    rel = relation.where(F.col("weight") > params.min_relevance).select("source", "target", "weight")
    return (
        q.join(rel, "source")
        .groupBy(F.col("target").alias("tag"), "id", "user_id", "creation_date")
        .agg(F.max("weight").alias("weight"))
    )


def cohort_tags(scores: DataFrame) -> DataFrame:
    """The tags that have at least one cohort member."""
    return scores.select("tag").distinct()


def catalogue_consistency(questions: DataFrame, tags: DataFrame) -> DataFrame:
    """Catalogue count against the questions that carry each name.

    One row per name in the catalogue or in some question. ``self_weight`` is
    ``questions / count`` rounded to 3 places (null without a positive count).
    Returns ``(tag_name, count, questions, self_weight, consistent)``.
    """
    carried = (
        questions.select("id", F.array_distinct(tag_list()).alias("names"))
        .select(F.explode("names").alias("tag_name"))
        .groupBy("tag_name")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    cat = tags.select("tag_name", "count")
    return (
        cat.join(carried, "tag_name", "full")
        .select(
            "tag_name",
            "count",
            F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
        )
        .select(
            "tag_name",
            "count",
            "questions",
            F.when(F.col("count") > 0, F.round(F.col("questions") / F.col("count"), 3)).alias("self_weight"),
            F.coalesce(F.col("count") == F.col("questions"), F.lit(False)).alias("consistent"),
        )
    )
