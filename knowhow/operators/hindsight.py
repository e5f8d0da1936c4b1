"""PageRank as it could be known at the time, beside the one that later answers and votes have shaped.

A ranking made today orders the answerers of an old question by votes that came
later. For a fair forecast, each member's graph must be the one of their judge
week: rankings, and the edges they imply, from what existed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import utc_day_number, week_of_ts
from knowhow.operators.graph import pagerank_at_judge_date, pagerank_timeline
from knowhow.operators.rankings import counted_answers, cumulative_edges, dense_ranks, outranked, window_votes
from knowhow.session import checkpoint_root


def rankings_over_time(
    answers: DataFrame, users: DataFrame, questions: DataFrame, hot_questions: DataFrame, counts: DataFrame, params: Params
) -> DataFrame:
    """Each hot-tag question's ranking at the end of every week in which it changed.

    A week's ranking knows the questions, answers and votes (``counts``, see
    :func:`~knowhow.operators.scores.vote_counts`) made by the end of that week.
    Weeks before the first one replayed count as that one. Returns ``(id, tags,
    week, next_week, entries)``: the ranking holds until ``next_week``, null for
    the last, and ``entries`` has ``rank_id`` and ``rank``.
    """
    week = lambda ts: F.greatest(week_of_ts(ts, params.origin, params.week_days), F.lit(0))
    asked = questions.select("id", week("creation_date").alias("asked_week"))
    hot = hot_questions.select("id", "tags").join(asked, "id").withColumnRenamed("id", "parent_id")
    ranked = counted_answers(answers, users, params).join(hot.drop("tags"), "parent_id").select(
        "parent_id", "answer_id", "owner_user_id", utc_day_number("creation_date").alias("day"),
        F.greatest(week("creation_date"), "asked_week").alias("since"),
    )
    # A vote dated before its answer or question counts from the week in which both exist.
    votes = (
        window_votes(counts, answers, questions, params)
        .select(F.col("id").alias("answer_id"), week("voted_at").alias("week"), (F.col("up") - F.col("down")).alias("net"))
        .join(ranked.select("answer_id", "parent_id", "since"), "answer_id")
        .groupBy("parent_id", "answer_id", F.greatest("week", "since").alias("week"))
        .agg(F.sum("net").alias("net"))
        .where("net <> 0")
    )
    changes = ranked.select("parent_id", F.col("since").alias("week")).unionByName(votes.select("parent_id", "week"))
    changes = changes.where(F.col("week") < params.n_weeks).distinct()

    so_far = Window.partitionBy("answer_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = (
        ranked.join(changes, "parent_id")
        .where(F.col("week") >= F.col("since"))
        .join(votes.drop("parent_id"), ["answer_id", "week"], "left")
        .withColumn("score", F.coalesce(F.sum("net").over(so_far), F.lit(0)))
    )
    lists = dense_ranks(standing, ["parent_id", "week"]).groupBy("parent_id", "week").agg(
        F.sort_array(F.collect_list(F.struct(F.col("owner_user_id").alias("rank_id"), "rank"))).alias("entries")
    )
    # Most votes leave the order as it is; only the weeks that change it are kept.
    in_order = Window.partitionBy("parent_id").orderBy("week")
    changed = lists.withColumn("before", F.lag("entries").over(in_order)).where("NOT entries <=> before")
    changed = changed.withColumn("next_week", F.lead("week").over(in_order))
    return changed.join(hot.drop("asked_week"), "parent_id").select(F.col("parent_id").alias("id"), "tags", "week", "next_week", "entries")


def edges_as_known(rankings: DataFrame, params: Params) -> DataFrame:
    """Each tag's graph at the end of every replayed week, from the rankings of that week.

    A ranking's pairs are added in its first week and taken off again when the
    next one replaces it, so the running sums of
    :func:`~knowhow.operators.rankings.cumulative_edges` hold each week's graph.
    ``rankings`` are those of :func:`rankings_over_time`.
    """
    begins, ends = F.struct("week", F.lit(1).alias("sign")), F.struct(F.col("next_week").alias("week"), F.lit(-1).alias("sign"))
    turns = rankings.select("tags", "entries", F.explode(F.array(begins, ends)).alias("turn")).where("turn.week IS NOT NULL")
    edges = outranked(turns.select("turn.week", "turn.sign", "tags", "entries"), F.col("sign"))
    return cumulative_edges(edges.where("weight <> 0"), params).where("weight > 0")


def pagerank_hindsight(cumulative: DataFrame, as_known: DataFrame, judges: DataFrame, params: Params) -> DataFrame:
    """``tag, user_id, judge_date, pagerank, pagerank_then`` for every row of ``judges``.

    ``pagerank`` comes from today's graphs (``cumulative``), ``pagerank_then`` from
    those known in the judge week (``as_known``); both are 0 for members who are not
    in their graph. Only graphs of weeks in which a member is judged are solved.
    """
    checkpoint_root(judges.sparkSession)
    judges = judges.checkpoint()
    judged = judges.select("tag", "week").distinct()

    def at_judge_date(edges: DataFrame) -> DataFrame:
        # Stored, as PageRank reads the edges once for their number and once to solve them.
        needed = edges.join(judged, ["tag", "week"], "left_semi").checkpoint()
        timeline = pagerank_timeline(needed, params)
        return pagerank_at_judge_date(timeline, judges, params)

    then = at_judge_date(as_known).select("tag", "user_id", F.col("pagerank").alias("pagerank_then"))
    return at_judge_date(cumulative).join(then, ["tag", "user_id"]).select("tag", "user_id", "judge_date", "pagerank", "pagerank_then")
