"""How experts differ from other members: feature by feature, and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import span_days
from knowhow.operators.features import DATASET_COLUMNS
from knowhow.operators.scores import cohort_question_tags
from knowhow.session import checkpoint_root

FEATURES = [c for c in DATASET_COLUMNS if c not in ("tag", "id", "EXPERT_SCORE")]


def feature_separation(dataset: DataFrame, params: Params) -> DataFrame:
    """How well each feature alone tells a tag's experts from its other members.

    ``auc`` is the share of (expert, other) pairs in which the expert has the larger
    value, equal ones counting half. It comes from running counts over the sorted
    distinct values: no pair is formed, and ranges of values are counted in tasks of
    their own, so neither a large tag nor a common value gathers in one. Returns
    ``(tag, feature, experts, others, mean_expert, mean_other, auc)``; means and auc
    are null where a group is empty.
    """
    checkpoint_root(dataset.sparkSession)
    named = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES]
    is_expert = F.col("EXPERT_SCORE") >= params.expert_threshold
    values = (
        dataset.select("tag", is_expert.alias("expert"), F.inline(F.array(*named)))
        .groupBy("tag", "feature", "value")
        .agg(F.count_if("expert").alias("experts"), F.count_if(~F.col("expert")).alias("others"))
        .repartitionByRange("tag", "feature", "value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    key = ["tag", "feature"]
    below = Window.partitionBy(*key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = values.groupBy(*key, "part").agg(F.sum("others").alias("n")).select(*key, "part", F.sum("n").over(below).alias("before"))
    within = Window.partitionBy(*key, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.coalesce("before", F.lit(0)) + F.coalesce(F.sum("others").over(within), F.lit(0))
    wins = values.join(parts, [*key, "part"]).withColumn("wins", F.col("experts") * (smaller + F.col("others") / 2))

    def mean(group: str):
        return F.try_divide(F.sum(F.col("value") * F.col(group)), F.sum(group))

    return wins.groupBy(*key).agg(
        F.sum("experts").alias("experts"),
        F.sum("others").alias("others"),
        mean("experts").alias("mean_expert"),
        mean("others").alias("mean_other"),
        F.try_divide(F.sum("wins"), F.sum("experts").cast("double") * F.sum("others")).alias("auc"),
    )


def expert_growth_curves(early: DataFrame, counts: DataFrame, questions: DataFrame, tags: DataFrame, params: Params) -> DataFrame:
    """Net votes and members above the expert threshold per tag, group and day since sign-up.

    ``early`` are the answers within the horizon, ``counts`` the votes per post and
    day. Days on which a member's running score crosses the threshold are added up,
    so the day axis is filled for groups, never for members. Returns ``(tag,
    is_expert, day, members, net_votes, over_threshold)`` for days 0 to the horizon.
    """
    votes = counts.withColumnRenamed("creation_date", "voted_at")
    tagged = cohort_question_tags(questions, tags, params)
    daily = (
        early.join(votes, early["id"] == votes["post_id"])
        .withColumn("day", span_days("creation_date", "voted_at").cast("int"))
        .where(F.col("day").between(0, params.horizon))
        .groupBy("parent_id", "owner_user_id", "day")
        .agg(F.sum(F.col("up") - F.col("down")).alias("net"))
        .join(tagged, F.col("parent_id") == F.col("question_id"))
        .groupBy("tag", "owner_user_id", "day")
        .agg(F.sum("net").alias("net"))
    )
    member = Window.partitionBy("tag", "owner_user_id")
    above = (F.sum("net").over(member.orderBy("day")) >= params.expert_threshold).cast("int")
    daily = daily.select("tag", "owner_user_id", "day", "net", above.alias("above"), (F.sum("net").over(member) >= params.expert_threshold).alias("is_expert"))
    before = F.lag("above").over(member.orderBy("day"))
    daily = daily.select("tag", "is_expert", "day", "net", before.isNull().alias("first"), (F.col("above") - F.coalesce(before, F.lit(0))).alias("crossed"))
    group = ["tag", "is_expert"]
    changes = daily.groupBy(*group, "day").agg(F.sum("net").alias("net"), F.sum("crossed").alias("crossed"), F.count_if("first").alias("first"))
    axis = changes.groupBy(*group).agg(F.sum("first").alias("members")).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(params.horizon))))
    to_day = Window.partitionBy(*group).orderBy("day")
    return axis.join(changes, [*group, "day"], "left").select(
        *group,
        "day",
        "members",
        F.sum(F.coalesce("net", F.lit(0))).over(to_day).alias("net_votes"),
        F.sum(F.coalesce("crossed", F.lit(0))).over(to_day).alias("over_threshold"),
    )
