"""Relational features of each cohort member's first ``period`` days, per tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import span_days

# The five answer measures and the feature suffix of each.
ANSWER_MEASURES = (
    ("score", "SCORE", "long"),
    ("span", "SPAN", "long"),
    ("cont_entropy", "ENTRO", "double"),
    ("cont_cnt", "CNT", "long"),
    ("cont_len", "LEN", "long"),
)

ANSWER_FEATURES = ["CNT_A"] + [f"{s}_A_{x}" for _, x, _ in ANSWER_MEASURES for s in ("AVG", "MAX", "SUM", "MED")]
RELATED_FEATURES = ["CNT_T", "SUM_T_SCORE", "MAX_T_SCORE", "SUM_T_SPAN", "MAX_T_SPAN"]
QUESTION_FEATURES = ["CNT_Q", "SUM_Q_SPAN", "MAX_Q_SPAN"]
COMMENT_FEATURES = ["CNT_C", "SUM_C_SPAN", "MAX_C_SPAN"]
RATING_FEATURES = ["VAL_U_PGR", "VAL_U_TRS"]
DATASET_COLUMNS = (
    ["tag", "id", "EXPERT_SCORE"]
    + ANSWER_FEATURES
    + RELATED_FEATURES
    + QUESTION_FEATURES
    + COMMENT_FEATURES
    + RATING_FEATURES
)
LONG_COLUMNS = {"id", "EXPERT_SCORE", "CNT_A"} | {
    f"{s}_A_{x}" for _, x, t in ANSWER_MEASURES if t == "long" for s in ("MAX", "SUM", "MED")
}
DATASET_SCHEMA = ", ".join(
    f"{c} {'string' if c == 'tag' else 'bigint' if c in LONG_COLUMNS else 'double'}" for c in DATASET_COLUMNS
)


def answer_activity(
    answer_scores: DataFrame,
    quality: DataFrame,
    relevance: DataFrame,
    cohort: DataFrame,
) -> DataFrame:
    """Early answers by cohort members to questions related to each cohort tag.

    ``answer_scores`` carries ``owner_user_id`` and ``parent_id``. Missing text
    measures become entropy 0, word count 1 and length 1. Returns ``(tag, id,
    owner_user_id, score, acception, cont_entropy, cont_cnt, cont_len, span,
    weight)``.
    """
    rel = relevance.select("tag", F.col("id").alias("parent_id"), "weight")
    members = cohort.select("tag", F.col("user_id").alias("owner_user_id"))
    q = quality.select("id", "entropy", "word_cnt", "body_len")
    return (
        answer_scores.join(rel, "parent_id")
        .join(members, ["tag", "owner_user_id"], "left_semi")
        .join(q, "id", "left")
        .select(
            "tag",
            "id",
            "owner_user_id",
            "score",
            "acception",
            F.coalesce("entropy", F.lit(0.0)).alias("cont_entropy"),
            F.coalesce("word_cnt", F.lit(1)).cast("long").alias("cont_cnt"),
            F.coalesce("body_len", F.lit(1)).cast("long").alias("cont_len"),
            "span",
            "weight",
        )
    )


def lower_median(col: str, exact: bool = True, accuracy: int = 10_000) -> Column:
    """The value at position ``ceil(n/2)`` in ascending order, never an average.

    ``exact`` uses ``percentile_disc``; otherwise ``percentile_approx`` with the
    given accuracy, which always returns a value of the group.
    """
    if exact:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")
    return F.percentile_approx(col, 0.5, accuracy)


def answer_features(activity: DataFrame, params: Params, exact_median: bool = True) -> DataFrame:
    """Count, mean, max, sum and lower median of five measures over answers in the tag itself.

    Uses rows with weight exactly 1.0 and keeps members with at least
    ``min_answers`` of them. Returns ``(tag, id, CNT_A, AVG_A_SCORE, ...)``.
    """
    aggs = [F.count(F.lit(1)).alias("CNT_A")]
    for col, suffix, typ in ANSWER_MEASURES:
        aggs += [
            F.avg(col).alias(f"AVG_A_{suffix}"),
            F.max(col).alias(f"MAX_A_{suffix}"),
            F.sum(col).cast(typ).alias(f"SUM_A_{suffix}"),
            lower_median(col, exact_median).cast(typ).alias(f"MED_A_{suffix}"),
        ]
    return (
        activity.where(F.col("weight") == 1.0)
        .groupBy("tag", F.col("owner_user_id").alias("id"))
        .agg(*aggs)
        .where(F.col("CNT_A") >= params.min_answers)
    )


def related_features(activity: DataFrame) -> DataFrame:
    """Weighted count, score and span over all related answers (weight 1.0 included)."""
    ws = F.col("weight") * F.col("score")
    wp = F.col("weight") * F.col("span")
    return activity.groupBy("tag", F.col("owner_user_id").alias("id")).agg(
        F.sum("weight").cast("double").alias("CNT_T"),
        F.sum(ws).cast("double").alias("SUM_T_SCORE"),
        F.max(ws).cast("double").alias("MAX_T_SCORE"),
        F.sum(wp).cast("double").alias("SUM_T_SPAN"),
        F.max(wp).cast("double").alias("MAX_T_SPAN"),
    )


def _activity_spans(events: DataFrame, user_col: str, cohort: DataFrame, params: Params, names: list[str]) -> DataFrame:
    """Count, mean span and max span of a member's events in the first ``period`` days.

    The events are counted once per user (not per tag) and then attached to
    every cohort row of that user, so each event joins a user only once.
    """
    users = cohort.select(F.col("user_id").alias("uid"), F.col("creation_date").alias("signed_up")).distinct()
    per_user = (
        events.select(F.col(user_col).alias("uid"), F.col("creation_date").alias("at"))
        .where(F.col("uid").isNotNull())
        .join(users, "uid")
        .withColumn("span", span_days("signed_up", "at"))
        .where(F.col("span").between(0, params.period))
        .groupBy("uid")
        .agg(
            F.count(F.lit(1)).cast("double").alias(names[0]),
            F.avg("span").cast("double").alias(names[1]),
            F.max("span").cast("double").alias(names[2]),
        )
    )
    return cohort.select("tag", F.col("user_id").alias("id")).join(
        per_user.withColumnRenamed("uid", "id"), "id"
    ).select("tag", "id", *names)


def question_features(questions: DataFrame, cohort: DataFrame, params: Params) -> DataFrame:
    """Questions asked in the first ``period`` days, in any tag: count, mean span, max span."""
    return _activity_spans(questions, "owner_user_id", cohort, params, QUESTION_FEATURES)


def comment_features(comments: DataFrame, cohort: DataFrame, params: Params) -> DataFrame:
    """Comments written in the first ``period`` days (distinct comment ids): count, mean span, max span.

    Comments are narrowed to the cohort's first. Repeats of a comment share its
    author, so dropping them needs no other partitioning than that join.
    """
    own = comments.select("id", "user_id", "creation_date").join(cohort.select("user_id"), "user_id", "left_semi")
    return _activity_spans(own.dropDuplicates(["user_id", "id"]), "user_id", cohort, params, COMMENT_FEATURES)


def base_features(
    cohort: DataFrame,
    answer_feats: DataFrame,
    related: DataFrame,
    question_feats: DataFrame,
    comment_feats: DataFrame,
) -> DataFrame:
    """The label and 32 relational features for members with answer features."""
    label = cohort.select("tag", F.col("user_id").alias("id"), F.col("score600").alias("EXPERT_SCORE"))
    return (
        label.join(answer_feats, ["tag", "id"])
        .join(related, ["tag", "id"], "left")
        .join(question_feats, ["tag", "id"], "left")
        .join(comment_feats, ["tag", "id"], "left")
        .select("tag", "id", "EXPERT_SCORE", *ANSWER_FEATURES, *RELATED_FEATURES, *QUESTION_FEATURES, *COMMENT_FEATURES)
    )


def expert_dataset(base: DataFrame, pagerank: DataFrame, ratings: DataFrame) -> DataFrame:
    """The training set: base features plus PageRank and skill at the judge date, gaps as 0."""
    pg = pagerank.select("tag", F.col("user_id").alias("id"), F.col("pagerank").alias("VAL_U_PGR"))
    ts = ratings.where(F.col("judge_date").isNotNull()).select(
        "tag", F.col("user_id").alias("id"), F.col("ts").alias("VAL_U_TRS")
    )
    joined = base.join(pg, ["tag", "id"], "left").join(ts, ["tag", "id"], "left")
    cols = []
    for c in DATASET_COLUMNS:
        if c == "tag":
            cols.append(F.col(c))
        elif c in LONG_COLUMNS:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
    return joined.select(*cols)
