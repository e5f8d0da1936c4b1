"""Structured Streaming forms of the pipeline's incremental parts.

Votes, questions, answers and finished rankings arrive as streams; users,
posts and the tag catalogue are static tables joined to them. Each function
returns a streaming DataFrame; :func:`run_until_caught_up` drives one to its
sink with a checkpoint location, so a restarted query neither loses nor
double-counts input. Repeated vote deliveries are dropped with event-time
state that is released once the watermark (vote date plus the allowed
lateness) has passed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import span_days, ts_literal, week_of_ts
from knowhow.operators import scores as sc
from knowhow.operators import text as tx
from knowhow.operators.tags import tag_list
from knowhow.sources import store as st


def distinct_votes(votes: DataFrame) -> DataFrame:
    """Each vote id once, however late and however many times it is delivered.

    There is no watermark, as it would drop late votes; the state keeps every
    vote id, so large sites need a state store on disk.
    """
    return votes.dropDuplicates(["id"])


def running_answer_vote_scores(votes: DataFrame, early: DataFrame, params: Params) -> DataFrame:
    """Net votes of early answers kept current as votes arrive (complete output).

    ``early`` is the static result of ``early_answers`` with the horizon.
    """
    v = distinct_votes(votes).where(F.col("vote_type_id").isin(1, 2, 3))
    e = early.select("id", "span", "creation_date")
    joined = v.join(e, v["post_id"] == e["id"]).withColumn("vspan", span_days(e["creation_date"], v["creation_date"]))
    counted = joined.where(F.col("vspan").between(0, params.horizon))
    up, down = F.col("vote_type_id") == 2, F.col("vote_type_id") == 3
    in_period = F.col("vspan") <= params.period
    return counted.groupBy(e["id"], "span", e["creation_date"]).agg(
        (F.count_if(up) - F.count_if(down)).cast("long").alias("score600"),
        (F.count_if(up & in_period) - F.count_if(down & in_period)).cast("long").alias("score120"),
        F.count_if(F.col("vote_type_id") == 1).cast("long").alias("acception"),
    )


def running_question_window_scores(votes: DataFrame, answers: DataFrame, questions: DataFrame, params: Params) -> DataFrame:
    """Net votes per answer within ``period`` days of its question, kept current (complete output)."""
    v = distinct_votes(votes).where(F.col("vote_type_id").isin(2, 3))
    a = answers.select(F.col("id").alias("answer_id"), "parent_id")
    q = questions.select(F.col("id").alias("parent_id"), F.col("creation_date").alias("asked_at"))
    joined = v.join(a, v["post_id"] == a["answer_id"]).join(q, "parent_id")
    return (
        joined.where(span_days("asked_at", v["creation_date"]).between(0, params.period))
        .groupBy(F.col("answer_id").alias("id"))
        .agg((F.count_if(F.col("vote_type_id") == 2) - F.count_if(F.col("vote_type_id") == 3)).cast("long").alias("scores"))
    )


def running_weekly_votes(votes: DataFrame, posts: DataFrame, params: Params) -> DataFrame:
    """Up and down votes per (tag, week) on the posts carrying each tag (complete output).

    ``posts`` is the static ``(post_id, tag)`` map of questions and answers.
    """
    v = distinct_votes(votes).where(F.col("vote_type_id").isin(2, 3))
    return (
        v.join(posts, "post_id")
        .withColumn("week", week_of_ts(v["creation_date"], params.origin, params.week_days))
        .groupBy("tag", "week")
        .agg(
            F.count_if(F.col("vote_type_id") == 2).cast("long").alias("up_votes"),
            F.count_if(F.col("vote_type_id") == 3).cast("long").alias("down_votes"),
        )
    )


def running_tag_counts(questions: DataFrame) -> DataFrame:
    """Questions per tag name, each question counted once per distinct name (complete output)."""
    return (
        questions.select(F.explode(F.array_distinct(tag_list())).alias("tag_name"))
        .groupBy("tag_name")
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def arriving_content_quality(answers: DataFrame, users: DataFrame, params: Params) -> DataFrame:
    """Text measures of early answers as they arrive (append output; rows never change).

    ``users`` is static; an answer's row depends only on its body and its
    author's sign-up.
    """
    u = users.where(F.col("creation_date") <= ts_literal(params.user_cutoff)).select(
        F.col("id").alias("owner_user_id"), F.col("creation_date").alias("signed_up")
    )
    early = (
        answers.where(F.col("community_owned_date").isNull())
        .join(u, "owner_user_id")
        .where(span_days("signed_up", "creation_date").between(0, params.period))
        .select("id", "body")
    )
    return tx.text_measures(early)


def closed_week_edges(rankings: DataFrame, params: Params, lateness: str = "0 seconds") -> DataFrame:
    """Weekly outranked-by edges, each week emitted once its seven days have closed (append output).

    Seven-day event-time windows start on the replay origin (a whole number of
    weeks after the epoch), so each window is one replay week. ``rankings``
    arrive ordered by question time.
    """
    entries = F.arrays_zip("rank_id", "rank")
    pairs = F.flatten(
        F.transform(
            entries,
            lambda a: F.transform(
                F.filter(entries, lambda b: b["rank"] < a["rank"]),
                lambda b: F.named_struct(F.lit("src"), a["rank_id"], F.lit("tar"), b["rank_id"]),
            ),
        )
    )
    offset_days = params.origin_day % params.week_days
    # explode_outer: a plain explode lets Spark infer a non-empty-array filter
    # and push it below the watermark, so rankings without edges (and an
    # end-of-input marker) would not move event time forward.
    windowed = (
        rankings.withWatermark("creation_date", lateness)
        .select("creation_date", F.explode_outer("tags").alias("tag"), pairs.alias("p"))
        .select("creation_date", "tag", F.explode_outer("p").alias("e"))
        .where(F.col("tag").isNotNull() & F.col("e").isNotNull())
        .groupBy(
            F.window("creation_date", f"{params.week_days} days", startTime=f"{offset_days} days"),
            "tag",
            F.col("e.src").alias("src"),
            F.col("e.tar").alias("tar"),
        )
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return windowed.select(
        "tag", week_of_ts(F.col("window.start"), params.origin, params.week_days).alias("week"), "src", "tar", "weight"
    )


def run_until_caught_up(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "append",
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Process all input available now, in micro-batches, and return the stored result.

    Append output goes to a Parquet sink (exactly once through the
    checkpoint). Complete output is stored per batch as a new stage version
    (``finish`` may complete it with static tables first), and the latest
    version is returned.
    """
    spark: SparkSession = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if output_mode == "append":
        query = writer.format("parquet").option("path", sink).outputMode("append").start()
        query.awaitTermination()
        return spark.read.schema(stream.schema).parquet(sink)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        st.write_stage(finish(batch) if finish else batch, sink)

    query = writer.outputMode(output_mode).foreachBatch(store_batch).start()
    query.awaitTermination()
    return st.read_stage(spark, sink)


def store_vote_batch(path: str, batch: DataFrame, early: DataFrame, params: Params) -> sc.VoteScoreState:
    """Merge a batch of votes into the vote scores stored under ``path`` and return the stored state.

    Scores and the ids of the votes counted in them are rows of one table, so a
    new version holds both or neither: a batch that failed half way is simply
    applied again.
    """

    def stored() -> sc.VoteScoreState:
        rows = st.read_stage(early.sparkSession, path)
        return sc.VoteScoreState(rows.where("NOT is_vote").drop("is_vote"), rows.where("is_vote").select("id"))

    old = stored() if st.stage_done(early.sparkSession, path) else None
    state = sc.apply_vote_batch(old, batch, early, params)
    scores = state.scores.withColumn("is_vote", F.lit(False))
    st.write_stage(scores.unionByName(state.applied.withColumn("is_vote", F.lit(True)), allowMissingColumns=True), path)
    return stored()


def carrying_posts(questions: DataFrame, answers: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """Static ``(post_id, tag)``: hot-tag questions and the answers to them."""
    from knowhow.operators.reports import carrying_questions

    qt = carrying_questions(questions, tags, params.top_k)
    a = answers.select(F.col("id").alias("post_id"), F.col("parent_id").alias("question_id")).join(qt, "question_id")
    return qt.select(F.col("question_id").alias("post_id"), "tag").unionByName(a.select("post_id", "tag"))


def weekly_activity_with_votes(
    vote_counts: DataFrame, questions: DataFrame, answers: DataFrame, tags: DataFrame, params: Params
) -> DataFrame:
    """Completes streamed vote counts with the static question and answer counts per tag and week."""
    from knowhow.operators.reports import weekly_tag_activity

    empty_votes = questions.sparkSession.createDataFrame([], "id long, post_id long, vote_type_id long, creation_date timestamp")
    static = weekly_tag_activity(questions, answers, empty_votes, tags, params).select("tag", "week", "questions", "answers")
    merged = static.join(vote_counts, ["tag", "week"], "full")
    return merged.select(
        "tag",
        "week",
        F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        F.coalesce("up_votes", F.lit(0)).cast("long").alias("up_votes"),
        F.coalesce("down_votes", F.lit(0)).cast("long").alias("down_votes"),
    ).where((F.col("questions") + F.col("answers") + F.col("up_votes") + F.col("down_votes")) > 0)


__all__ = [
    "arriving_content_quality",
    "carrying_posts",
    "closed_week_edges",
    "distinct_votes",
    "run_until_caught_up",
    "running_answer_vote_scores",
    "running_question_window_scores",
    "running_tag_counts",
    "running_weekly_votes",
    "store_vote_batch",
    "weekly_activity_with_votes",
]
