"""Answer scores and the 600-day expert label.

Votes are reduced first: repeated deliveries are dropped by vote id and the
rest are counted per (post, vote time). A post that holds a large share of all
votes then costs one row per vote day, so the joins that follow never see the
skew of the raw vote table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import span_days, ts_literal
from knowhow.operators.tags import question_tag_pairs, top_tags

ACCEPT, UP, DOWN = 1, 2, 3


def vote_counts(votes: DataFrame, types: tuple[int, ...] = (ACCEPT, UP, DOWN)) -> DataFrame:
    """Distinct votes of the given types counted per ``(post_id, creation_date)``.

    Returns ``(post_id, creation_date, up, down, accepts)``. The type filter
    reaches the Parquet scan; the dedupe shuffles only the kept votes by id, and
    the count's map-side partial aggregation collapses heavily voted posts.
    """
    kept = votes.select("id", "post_id", "vote_type_id", "creation_date").where(
        F.col("vote_type_id").isin(*types)
    )
    return (
        kept.dropDuplicates(["id"])
        .groupBy("post_id", "creation_date")
        .agg(
            F.count_if(F.col("vote_type_id") == UP).cast("long").alias("up"),
            F.count_if(F.col("vote_type_id") == DOWN).cast("long").alias("down"),
            F.count_if(F.col("vote_type_id") == ACCEPT).cast("long").alias("accepts"),
        )
    )


def early_answers(answers: DataFrame, users: DataFrame, params: Params, days: int) -> DataFrame:
    """Answers made in the first ``days`` days after the author's sign-up.

    Keeps answers that are not community-owned, by an existing user who signed
    up by the user cutoff, with span in ``[0, days]``. ``creation_date`` is the
    author's sign-up time. Returns ``(id, span, creation_date, owner_user_id,
    parent_id)``; the join to users relies on adaptive skew handling for the
    few accounts that write a large share of answers.
    """
    a = answers.where(F.col("community_owned_date").isNull() & F.col("owner_user_id").isNotNull()).select(
        "id", "parent_id", "owner_user_id", F.col("creation_date").alias("answered_at")
    )
    u = users.where(F.col("creation_date") <= ts_literal(params.user_cutoff)).select(
        F.col("id").alias("owner_user_id"), F.col("creation_date")
    )
    return (
        a.join(u, "owner_user_id")
        .withColumn("span", span_days("creation_date", "answered_at"))
        .where(F.col("span").between(0, days))
        .select("id", "span", "creation_date", "owner_user_id", "parent_id")
    )


def answer_vote_scores(
    early: DataFrame, votes: DataFrame | None, params: Params, counts: DataFrame | None = None
) -> DataFrame:
    """Net votes of early answers within the horizon and the period from the author's sign-up.

    ``early`` is :func:`early_answers` with ``days = horizon``. Vote span counts
    whole days from the sign-up to the vote. ``counts`` may pass a stored
    :func:`vote_counts` table instead of raw ``votes``. Returns ``(id, span,
    creation_date, score600, score120, acception, owner_user_id, parent_id)``;
    answers without a counted vote have no row.
    """
    counts = (counts if counts is not None else vote_counts(votes)).withColumnRenamed("creation_date", "voted_at")
    joined = early.join(counts, early["id"] == counts["post_id"]).withColumn(
        "vspan", span_days("creation_date", "voted_at")
    ).where(F.col("vspan").between(0, params.horizon))
    in_period = F.col("vspan") <= params.period
    return joined.groupBy("id", "span", "creation_date", "owner_user_id", "parent_id").agg(
        F.sum(F.col("up") - F.col("down")).cast("long").alias("score600"),
        F.sum(F.when(in_period, F.col("up") - F.col("down")).otherwise(0)).cast("long").alias("score120"),
        F.sum("accepts").cast("long").alias("acception"),
    )


def answer_scores(early: DataFrame, vote_scores: DataFrame, params: Params) -> DataFrame:
    """Every early answer made within the period, with its period score and accept votes.

    Missing scores become 0. Returns ``(id, span, score, acception,
    owner_user_id, parent_id)``.
    """
    s = vote_scores.select("id", "score120", "acception")
    return (
        early.where(F.col("span").between(0, params.period))
        .join(s, "id", "left")
        .select(
            "id",
            "span",
            F.coalesce("score120", F.lit(0)).cast("long").alias("score"),
            F.coalesce("acception", F.lit(0)).cast("long").alias("acception"),
            "owner_user_id",
            "parent_id",
        )
    )


def cohort_question_tags(questions: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """``(question_id, tag)`` for each hot tag of the questions that are not community-owned."""
    hot = top_tags(tags, params.top_k).select(F.col("tag_name").alias("tag"))
    return question_tag_pairs(questions.where(F.col("community_owned_date").isNull()), distinct=True).join(F.broadcast(hot), "tag")


def user_tag_scores(questions: DataFrame, tags: DataFrame, vote_scores: DataFrame, params: Params) -> DataFrame:
    """The cohort: summed horizon score per answer owner and hot tag.

    An answer counts under every hot tag of its (non-community) question.
    Returns ``(tag, user_id, creation_date, score600)``; ``creation_date`` is
    the user's sign-up.
    """
    qt = cohort_question_tags(questions, tags, params)
    return (
        vote_scores.select("parent_id", "owner_user_id", "creation_date", "score600")
        .join(qt, vote_scores["parent_id"] == qt["question_id"])
        .groupBy("tag", F.col("owner_user_id").alias("user_id"))
        .agg(
            F.first("creation_date").alias("creation_date"),
            F.sum("score600").cast("long").alias("score600"),
        )
    )


def expert_labels(scores: DataFrame, params: Params) -> DataFrame:
    """``(tag, id, EXPERT_SCORE, is_expert)``: expert when the horizon score reaches the threshold."""
    return scores.select(
        "tag",
        F.col("user_id").alias("id"),
        F.col("score600").alias("EXPERT_SCORE"),
        (F.col("score600") >= params.expert_threshold).alias("is_expert"),
    )


def top_experts_per_tag(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best horizon scores per tag, ties by user id; ``position`` counts from 1."""
    from pyspark.sql import Window

    w = Window.partitionBy("tag").orderBy(F.desc("score600"), F.asc("user_id"))
    return (
        scores.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("tag", F.col("position").cast("int"), "user_id", "score600")
    )


@dataclass(frozen=True)
class VoteScoreState:
    """Stored vote scores of early answers and the vote ids already counted in them."""

    scores: DataFrame  # (id, score600, score120, acception)
    applied: DataFrame  # (id) of every counted vote row


def apply_vote_batch(state: VoteScoreState | None, batch: DataFrame, early: DataFrame, params: Params) -> VoteScoreState:
    """Merge a newly arrived batch of vote rows into stored vote scores.

    Vote ids already applied (or repeated inside the batch) count once, so
    applying a batch twice changes nothing and batches may come in any order;
    the result equals :func:`answer_vote_scores` over all votes seen.
    """
    fresh = batch.select("id", "post_id", "vote_type_id", "creation_date").dropDuplicates(["id"])
    if state is not None:
        fresh = fresh.join(state.applied, "id", "left_anti")
    delta = answer_vote_scores(early, fresh, params).select("id", "score600", "score120", "acception")
    applied = fresh.select("id")
    if state is None:
        return VoteScoreState(delta, applied)
    old = state.scores.select(
        "id", F.col("score600").alias("o600"), F.col("score120").alias("o120"), F.col("acception").alias("oacc")
    )
    merged = old.join(delta, "id", "full").select(
        "id",
        (F.coalesce("o600", F.lit(0)) + F.coalesce("score600", F.lit(0))).cast("long").alias("score600"),
        (F.coalesce("o120", F.lit(0)) + F.coalesce("score120", F.lit(0))).cast("long").alias("score120"),
        (F.coalesce("oacc", F.lit(0)) + F.coalesce("acception", F.lit(0))).cast("long").alias("acception"),
    )
    return VoteScoreState(merged, state.applied.unionByName(applied))


def answer_scores_from_state(early: DataFrame, state: VoteScoreState, params: Params) -> DataFrame:
    """Answer scores (``id, span, score, acception``) from incrementally maintained vote scores."""
    return answer_scores(early, state.scores, params).select("id", "span", "score", "acception")
