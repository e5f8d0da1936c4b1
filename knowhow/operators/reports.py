"""Data-quality audits and summaries of the site tables and of the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import utc_date, utc_midnight, week_of_ts
from knowhow.operators.scores import vote_counts
from knowhow.operators.tags import tag_list, top_tags
from knowhow.sources.store import write_stage
from knowhow.sources.tables import Sources


def carrying_questions(questions: DataFrame, tags: DataFrame, k: int) -> DataFrame:
    """``(question_id, tag)`` for each hot tag a question carries (once per question)."""
    hot = top_tags(tags, k).select(F.col("tag_name").alias("tag"))
    return questions.select(
        F.col("id").alias("question_id"), F.explode(F.array_distinct(tag_list())).alias("tag")
    ).join(F.broadcast(hot), "tag")


def weekly_tag_activity(questions: DataFrame, answers: DataFrame, votes: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """Per hot tag and week: questions asked, answers given, up and down votes on the tag's posts.

    Weeks count from the origin (negative before it). Votes are distinct by id
    and counted in their own week; votes on missing posts never count.
    Returns ``(tag, week, questions, answers, up_votes, down_votes)``.
    """
    qt = carrying_questions(questions, tags, params.top_k)

    def wk(c: str):
        return week_of_ts(c, params.origin, params.week_days)

    q_rows = questions.select(F.col("id").alias("question_id"), wk("creation_date").alias("week")).join(qt, "question_id")
    a = answers.select(F.col("id").alias("post_id"), F.col("parent_id").alias("question_id"), wk("creation_date").alias("week"))
    a_rows = a.join(qt, "question_id")
    posts = qt.select(F.col("question_id").alias("post_id"), "tag").unionByName(a_rows.select("post_id", "tag"))
    v = vote_counts(votes, types=(2, 3)).select("post_id", wk("creation_date").alias("week"), "up", "down")
    v_rows = v.join(posts, "post_id")
    zero = F.lit(0).cast("long")
    counts = (
        q_rows.select("tag", "week", F.lit(1).cast("long").alias("q"), zero.alias("a"), zero.alias("u"), zero.alias("d"))
        .unionByName(a_rows.select("tag", "week", zero.alias("q"), F.lit(1).cast("long").alias("a"), zero.alias("u"), zero.alias("d")))
        .unionByName(v_rows.select("tag", "week", zero.alias("q"), zero.alias("a"), F.col("up").alias("u"), F.col("down").alias("d")))
    )
    return (
        counts.groupBy("tag", "week")
        .agg(
            F.sum("q").cast("long").alias("questions"),
            F.sum("a").cast("long").alias("answers"),
            F.sum("u").cast("long").alias("up_votes"),
            F.sum("d").cast("long").alias("down_votes"),
        )
        .where((F.col("questions") + F.col("answers") + F.col("up_votes") + F.col("down_votes")) > 0)
    )


def accepted_answer_audit(questions: DataFrame, answers: DataFrame, votes: DataFrame) -> DataFrame:
    """Classify each accepted answer and tell whether an accept vote backs it.

    ``status`` is the first of ``missing`` (no such answer), ``wrong_parent``
    (it answers another question), ``no_owner``, ``self`` (the asker wrote it)
    and ``ok``. Returns ``(id, accepted_answer_id, status, has_accept_vote)``.
    """
    q = questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "id", "accepted_answer_id", F.col("owner_user_id").alias("asker")
    )
    a = answers.select(
        F.col("id").alias("accepted_answer_id"), "parent_id", F.col("owner_user_id").alias("owner"), F.lit(True).alias("found")
    )
    accepted = (
        votes.where(F.col("vote_type_id") == 1)
        .select(F.col("post_id").alias("accepted_answer_id"))
        .distinct()
        .withColumn("voted", F.lit(True))
    )
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("parent_id") != F.col("id"), "wrong_parent")
        .when(F.col("owner").isNull(), "no_owner")
        .when(F.col("asker").isNotNull() & (F.col("owner") == F.col("asker")), "self")
        .otherwise("ok")
    )
    return (
        q.join(a, "accepted_answer_id", "left")
        .join(accepted, "accepted_answer_id", "left")
        .select("id", "accepted_answer_id", status.alias("status"), F.coalesce("voted", F.lit(False)).alias("has_accept_vote"))
    )


def _post_times(questions: DataFrame, answers: DataFrame) -> DataFrame:
    return questions.select(F.col("id").alias("post_id"), F.col("creation_date").alias("posted_at")).unionByName(
        answers.select(F.col("id").alias("post_id"), F.col("creation_date").alias("posted_at"))
    )


def vote_anomaly_report(questions: DataFrame, answers: DataFrame, votes: DataFrame) -> DataFrame:
    """Per vote type: distinct votes, repeated rows, votes on no post, votes dated before their post's day.

    Votes are first reduced to distinct ids with their delivery count, then
    to counts per (post, type, time), so a heavily voted post costs one row per
    vote time in the join. Returns ``(vote_type_id, votes, repeated_rows,
    dangling, before_post)``.
    """
    per_vote = votes.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("post_id").alias("post_id"),
        F.first("vote_type_id").alias("vote_type_id"),
        F.first("creation_date").alias("voted_at"),
    )
    grouped = per_vote.groupBy("post_id", "vote_type_id", "voted_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("copies") - 1).alias("extra")
    )
    joined = grouped.join(_post_times(questions, answers), "post_id", "left")
    return joined.groupBy("vote_type_id").agg(
        F.sum("n").cast("long").alias("votes"),
        F.sum("extra").cast("long").alias("repeated_rows"),
        F.sum(F.when(F.col("posted_at").isNull(), F.col("n")).otherwise(0)).cast("long").alias("dangling"),
        F.sum(F.when(F.col("voted_at") < utc_midnight("posted_at"), F.col("n")).otherwise(0)).cast("long").alias("before_post"),
    )


def dataset_summary_per_tag(scores: DataFrame, base: DataFrame, params: Params) -> DataFrame:
    """Per cohort tag: cohort size, experts, and members and experts that reach the training set."""
    cohort = scores.groupBy("tag").agg(
        F.count(F.lit(1)).alias("cohort"),
        F.count_if(F.col("score600") >= params.expert_threshold).cast("long").alias("experts"),
    )
    ds = base.groupBy("tag").agg(
        F.count(F.lit(1)).alias("dataset_rows"),
        F.count_if(F.col("EXPERT_SCORE") >= params.expert_threshold).cast("long").alias("dataset_experts"),
    )
    return cohort.join(ds, "tag", "left").select(
        "tag",
        "cohort",
        "experts",
        F.coalesce("dataset_rows", F.lit(0)).cast("long").alias("dataset_rows"),
        F.coalesce("dataset_experts", F.lit(0)).cast("long").alias("dataset_experts"),
    )


def expert_rate_by_signup_month(scores: DataFrame, params: Params) -> DataFrame:
    """Per tag and UTC sign-up month: cohort members, experts and their share."""
    return (
        scores.select(
            "tag",
            F.trunc(utc_date("creation_date"), "month").alias("month"),
            (F.col("score600") >= params.expert_threshold).alias("is_expert"),
        )
        .groupBy("tag", "month")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if("is_expert").cast("long").alias("experts"))
        .withColumn("expert_share", F.col("experts") / F.col("members"))
    )


# Every (table, rule) pair that source validation reports, including zero counts.
VALIDATION_RULES = [
    ("votes", "repeated_row"),
    ("comments", "repeated_row"),
    ("posts_answers", "dangling_parent"),
    ("posts_questions", "dangling_owner"),
    ("posts_answers", "dangling_owner"),
    ("votes", "dangling_post"),
    ("comments", "dangling_post"),
    ("posts_questions", "dangling_accept"),
    ("posts_questions", "unknown_tag"),
    ("posts_questions", "before_signup"),
    ("posts_answers", "before_signup"),
]


def quarantined_rows(src: Sources) -> dict[tuple[str, str], DataFrame]:
    """The offending rows of each ``(table, rule)``, distinct by record id (repeats: the extra copies)."""
    users = src.users.select(F.col("id").alias("uid"), F.col("creation_date").alias("signed_up"))
    q_ids = src.questions.select(F.col("id").alias("ref"))
    a_ids = src.answers.select(F.col("id").alias("ref"))
    post_ids = q_ids.unionByName(a_ids)
    known_tags = src.tags.select(F.col("tag_name").alias("piece"))

    def repeats(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)

    def dangling(df: DataFrame, col: str, refs: DataFrame) -> DataFrame:
        return df.where(F.col(col).isNotNull()).join(refs, F.col(col) == F.col("ref"), "left_anti")

    def before_signup(df: DataFrame) -> DataFrame:
        return df.join(users, F.col("owner_user_id") == F.col("uid")).where(
            F.col("creation_date") < F.col("signed_up")
        ).drop("uid", "signed_up")

    distinct_votes = src.votes.dropDuplicates(["id"])
    distinct_comments = src.comments.dropDuplicates(["id"])
    unknown = (
        src.questions.select("id", F.explode(tag_list()).alias("piece"))
        .join(known_tags, "piece", "left_anti")
        .select("id")
        .distinct()
        .join(src.questions, "id")
    )
    return {
        ("votes", "repeated_row"): repeats(src.votes),
        ("comments", "repeated_row"): repeats(src.comments),
        ("posts_answers", "dangling_parent"): dangling(src.answers, "parent_id", q_ids),
        ("posts_questions", "dangling_owner"): dangling(src.questions, "owner_user_id", users.select(F.col("uid").alias("ref"))),
        ("posts_answers", "dangling_owner"): dangling(src.answers, "owner_user_id", users.select(F.col("uid").alias("ref"))),
        ("votes", "dangling_post"): dangling(distinct_votes, "post_id", post_ids),
        ("comments", "dangling_post"): dangling(distinct_comments, "post_id", post_ids),
        ("posts_questions", "dangling_accept"): dangling(src.questions, "accepted_answer_id", a_ids),
        ("posts_questions", "unknown_tag"): unknown,
        ("posts_questions", "before_signup"): before_signup(src.questions),
        ("posts_answers", "before_signup"): before_signup(src.answers),
    }


def validate_sources(src: Sources, store: str | None = None) -> DataFrame:
    """Count, per table and rule, the rows that break referential or time rules.

    ``repeated_row`` counts rows minus distinct ids; the other rules count
    distinct offending records. With ``store``, each rule's offending rows are
    stored as a new version under ``<store>/<table>/<rule>``. Returns
    ``(table_name, rule, violations)``.
    """
    parts = []
    for (table, rule), rows in quarantined_rows(src).items():
        if store is not None:
            rows = write_stage(rows, f"{store.rstrip('/')}/{table}/{rule}")
        measure = F.sum(F.col("copies") - 1) if rule == "repeated_row" else F.count(F.lit(1))
        parts.append(
            rows.agg(F.coalesce(measure, F.lit(0)).cast("long").alias("violations")).select(
                F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
