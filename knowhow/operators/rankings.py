"""Ranked lists of answerers per question and the outranked-by edges they imply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import span_days, ts_literal, utc_day_number, week_of_ts
from knowhow.operators.scores import vote_counts
from knowhow.operators.tags import question_hot_tags


def question_window_scores(
    votes: DataFrame | None,
    answers: DataFrame,
    questions: DataFrame,
    params: Params,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Net votes per answer within ``period`` days of its question being asked.

    Distinct up and down votes are pre-counted per (post, vote time) before the
    joins; ``counts`` may pass a stored :func:`vote_counts` table instead of raw
    ``votes``. Returns ``(id, scores)``; answers without such a vote have no
    row.
    """
    if counts is None:
        counts = vote_counts(votes, types=(2, 3))
    return (
        window_votes(counts, answers, questions, params)
        .groupBy("id")
        .agg(F.sum(F.col("up") - F.col("down")).cast("long").alias("scores"))
    )


def window_votes(counts: DataFrame, answers: DataFrame, questions: DataFrame, params: Params) -> DataFrame:
    """``id, parent_id, voted_at, up, down``: votes on answers within ``period`` days of their question."""
    counts = counts.where((F.col("up") + F.col("down")) > 0).withColumnRenamed("creation_date", "voted_at")
    q = questions.select(F.col("id").alias("parent_id"), F.col("creation_date").alias("asked_at"))
    a = answers.select("id", "parent_id").join(q, "parent_id")  # before the votes, which then move once
    return (
        counts.join(a, counts["post_id"] == a["id"])
        .where(span_days("asked_at", "voted_at").between(0, params.period))
        .select("id", "parent_id", "voted_at", "up", "down")
    )


def answer_ranks(answers: DataFrame, users: DataFrame, scores: DataFrame, params: Params) -> DataFrame:
    """Dense rank of each question's answers by windowed score, then answer day.

    Counts answers by known users made between the owner's sign-up and the
    activity cutoff, community-owned ones included; a missing score is 0. Equal
    score on the same UTC day share a rank. Returns ``(parent_id, answer_id,
    owner_user_id, rank)``.

    A dense rank depends only on the distinct ``(score, day)`` keys of a
    question, so those keys are ranked (after a map-side distinct that
    collapses questions with very many answers) and joined back.
    """
    s = scores.select(F.col("id").alias("answer_id"), "scores")
    keyed = counted_answers(answers, users, params).join(s, "answer_id", "left").select(
        "parent_id",
        "answer_id",
        "owner_user_id",
        F.coalesce("scores", F.lit(0)).alias("score"),
        utc_day_number("creation_date").alias("day"),
    )
    return dense_ranks(keyed, ["parent_id"]).select("parent_id", "answer_id", "owner_user_id", "rank")


def counted_answers(answers: DataFrame, users: DataFrame, params: Params) -> DataFrame:
    """``answer_id, parent_id, owner_user_id, creation_date`` of the answers that are ranked."""
    u = users.select(F.col("id").alias("owner_user_id"), F.col("creation_date").alias("signed_up"))
    a = answers.select(F.col("id").alias("answer_id"), "parent_id", "owner_user_id", "creation_date")
    return a.join(u, "owner_user_id").where(
        (F.col("creation_date") >= F.col("signed_up")) & (F.col("creation_date") <= ts_literal(params.activity_cutoff))
    ).drop("signed_up")


def dense_ranks(keyed: DataFrame, group: list[str]) -> DataFrame:
    """``keyed`` with ``rank``: the dense rank by ``score`` (high first), then ``day``, within each ``group``."""
    w = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("day"))
    key = [*group, "score", "day"]
    ranked_keys = keyed.select(*key).distinct().withColumn("rank", F.dense_rank().over(w).cast("long"))
    return keyed.join(ranked_keys, key)


def question_rankings(hot_questions: DataFrame, ranks: DataFrame, questions: DataFrame) -> DataFrame:
    """Per hot-tag question, its answerers and ranks as aligned arrays, best first.

    Entries are ordered by ``(rank, owner_user_id, answer_id)``; a user who
    answered twice appears twice. A missing asker becomes 0. Returns ``(id,
    creation_date, tags, rank_id, rank, asker_id, accepted_answer_id)``.
    """
    entries = ranks.groupBy(F.col("parent_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "owner_user_id", "answer_id"))).alias("e")
    )
    q = questions.select(
        "id",
        "creation_date",
        F.coalesce("owner_user_id", F.lit(0)).cast("long").alias("asker_id"),
        "accepted_answer_id",
    )
    return (
        hot_questions.join(entries, "id")
        .join(q, "id")
        .select(
            "id",
            "creation_date",
            "tags",
            F.col("e.owner_user_id").alias("rank_id"),
            F.col("e.rank").alias("rank"),
            "asker_id",
            "accepted_answer_id",
        )
    )


def accepted_answerers(rankings: DataFrame, answers: DataFrame) -> DataFrame:
    """Rankings with ``accept_id``: the accepted answer's owner, unless missing or the asker.

    The accepted answer need not be ranked. Returns ``(id, creation_date,
    tags, rank_id, rank, asker_id, accept_id)``.
    """
    a = answers.select(F.col("id").alias("acc_id"), F.col("owner_user_id").alias("accept_id"))
    r = rankings.alias("r")
    return (
        r.join(
            a,
            (F.col("r.accepted_answer_id") == F.col("acc_id")) & (F.col("accept_id") != F.col("r.asker_id")),
            "left",
        )
        .select("id", "creation_date", "tags", "rank_id", "rank", "asker_id", "accept_id")
    )


def with_week(df: DataFrame, params: Params, ts: str = "creation_date") -> DataFrame:
    """Adds ``week``: floor of days from the origin to the UTC date of ``ts``, over seven."""
    return df.withColumn("week", week_of_ts(ts, params.origin, params.week_days))


def weekly_edges(rankings: DataFrame, params: Params) -> DataFrame:
    """Outranked-by edges per tag and question week, with pair counts as weights.

    For each ranking, each of its tags and each ordered pair of list positions
    where the second is strictly better ranked, one edge from the worse to the
    better answerer. Each list entry is paired with the better ones in a row of
    its own, so no row ever holds all pairs of a question; equal edges are added
    up before the shuffle. Returns ``(tag, week, src, tar, weight)``.
    """
    entries = with_week(rankings, params).select("week", "tags", F.arrays_zip("rank_id", "rank").alias("entries"))
    return outranked(entries, F.lit(1))


def outranked(lists: DataFrame, weight: Column) -> DataFrame:
    """:func:`weekly_edges` of ``lists`` (``week, tags, entries`` of rank_id and rank), each pair counting ``weight``."""
    worse = lists.select("week", "tags", "entries", weight.alias("weight"), F.explode("entries").alias("worse"))
    better = F.filter("entries", lambda b: b["rank"] < F.col("worse.rank"))
    return (
        worse.select("week", "tags", "weight", F.col("worse.rank_id").alias("src"), F.explode(better).alias("better"))
        .select("week", "src", "weight", F.col("better.rank_id").alias("tar"), F.explode("tags").alias("tag"))
        .groupBy("tag", "week", "src", "tar")
        .agg(F.sum("weight").alias("weight"))
    )


def week_calendar(spark, params: Params) -> DataFrame:
    """The replayed weeks: ``(week, start, end)``, both ends inclusive dates."""
    origin = params.origin_day
    return spark.range(params.n_weeks).select(
        F.col("id").cast("int").alias("week"),
        F.date_from_unix_date(F.lit(origin) + F.col("id").cast("int") * params.week_days).alias("start"),
        F.date_from_unix_date(F.lit(origin) + F.col("id").cast("int") * params.week_days + params.week_days - 1).alias(
            "end"
        ),
    )


def week_workload(calendar: DataFrame, rankings: DataFrame, judges: DataFrame, params: Params) -> DataFrame:
    """The calendar's weeks with the ranked questions to replay and the members to judge in each.

    Returns ``(week, start, end, rankings, judged)``; weeks without any count 0,
    and questions or judge dates outside the calendar belong to no row.
    """
    ranked = with_week(rankings, params).groupBy("week").agg(F.count(F.lit(1)).alias("rankings"))
    judged = judges.groupBy("week").agg(F.count(F.lit(1)).alias("judged"))
    return calendar.join(ranked, "week", "left").join(judged, "week", "left").fillna(0, ["rankings", "judged"])


def cumulative_edges(
    edges: DataFrame, params: Params, first_week: int = 0, last_week: int | None = None
) -> DataFrame:
    """The graph of each tag at the end of every calendar week; weights only add up.

    Each edge's running weight is computed once per change (a window over its
    own weeks) and then spread over the weeks until its next change, so no
    range join against the calendar is needed. Returns ``(tag, week, src, tar,
    weight)`` for calendar weeks ``first_week .. last_week`` (all by default);
    only those weeks are generated.
    """
    last = params.n_weeks - 1 if last_week is None else min(last_week, params.n_weeks - 1)
    start = max(first_week, 0)
    w = Window.partitionBy("tag", "src", "tar").orderBy("week")
    running = edges.select(
        "tag",
        "src",
        "tar",
        "week",
        F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.lead("week").over(w).alias("next_week"),
    )
    first = F.greatest(F.col("week"), F.lit(start))
    until = F.least(F.coalesce(F.col("next_week") - 1, F.lit(last)), F.lit(last))
    return (
        running.where(first <= until)
        .select("tag", "src", "tar", "cum", F.explode(F.sequence(first, until)).alias("week"))
        .select("tag", F.col("week").cast("int"), "src", "tar", F.col("cum").cast("long").alias("weight"))
    )
