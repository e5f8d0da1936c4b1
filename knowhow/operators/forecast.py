"""Which newcomers will become experts, learned from the members whose label is known.

A newcomer has finished the observed first days, but not yet the horizon that
decides who is an expert. Both groups are described by the same features, so a
model learned from the older members ranks the newer ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import ts_literal
from knowhow.operators.experts import FEATURES
from knowhow.session import checkpoint_root

#: Members are scored by models that never saw anyone with the same id modulo this.
FOLDS = 5
#: Weight of the penalty on large coefficients; features overlap, and a small site has few experts.
PENALTY = 0.05


def newcomer_params(params: Params) -> Params:
    """Parameters under which everyone past the observed period counts as a member, without waiting for the horizon."""
    return params.with_(horizon=params.period)


def newcomer_dataset(dataset: DataFrame, users: DataFrame, params: Params) -> DataFrame:
    """Rows of ``dataset``, built with :func:`newcomer_params`, of users too new to have a label under ``params``."""
    new = users.where(F.col("creation_date") > ts_literal(params.user_cutoff)).select("id")
    return dataset.join(new, "id", "left_semi").select("tag", "id", *FEATURES)


def expert_forecast(dataset: DataFrame, newcomers: DataFrame, params: Params) -> DataFrame:
    """``tag, id, newcomer, probability, position`` for every row of both tables.

    ``probability`` is the chance of becoming an expert in the tag. Newcomers are
    scored by a model of all labelled members, and each labelled member by one
    learned without their own fold, so that the probabilities of known members
    show how far those of newcomers can be trusted. Where the members to learn
    from are all experts or all not, or there are none, everyone gets their
    smoothed share of experts. ``position`` ranks each tag's newcomers, the
    likeliest first, and is null for labelled members.
    """
    checkpoint_root(dataset.sparkSession)
    label = (F.col("EXPERT_SCORE") >= params.expert_threshold).cast("double")
    fold = F.pmod("id", F.lit(FOLDS)).cast("int")
    known = dataset.select("tag", "id", fold.alias("fold"), label.alias("label"), *_scaled())
    unknown = newcomers.select("tag", "id", F.lit(FOLDS).alias("fold"), F.lit(None).cast("double").alias("label"), *_scaled())
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.unionByName(unknown))
    rows = rows.select("tag", "id", "fold", "label", "features").checkpoint()
    labelled = rows.where("label IS NOT NULL")
    counts = {r.fold: (r.n, r.experts) for r in labelled.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("experts")).collect()}

    scored = None
    for left_out in range(FOLDS + 1):  # the last leaves out no labelled member and scores the newcomers
        members = sum(n for k, (n, _) in counts.items() if k != left_out)
        experts = sum(e for k, (_, e) in counts.items() if k != left_out)
        own = rows.where(F.col("fold") == left_out)
        if 0 < experts < members:
            model = LogisticRegression(regParam=PENALTY, maxIter=50).fit(labelled.where(F.col("fold") != left_out))
            own = model.transform(own).withColumn("chance", vector_to_array("probability")[1])
        else:
            own = own.withColumn("chance", F.lit((experts + 1) / (members + 2)))
        own = own.select("tag", "id", (F.col("fold") == FOLDS).alias("newcomer"), F.col("chance").alias("probability"))
        scored = own if scored is None else scored.unionByName(own)

    ranked = _positions(scored.where("newcomer"))
    return scored.where("NOT newcomer").withColumn("position", F.lit(None).cast("long")).unionByName(ranked)


def _scaled() -> list[Column]:
    """The features on a logarithmic scale that keeps their sign: a few members are hundreds of times as active as most."""
    return [(F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double")))).alias(c) for c in FEATURES]


def _positions(scored: DataFrame) -> DataFrame:
    """``scored`` with ``position``, from 1 in each tag by falling probability, then id.

    The sorted rows are cut into ranges that are numbered apart and shifted by the
    rows of the ranges before, so a large tag is not sorted in one task.
    """
    order = [F.desc("probability"), F.asc("id")]
    ranges = scored.repartitionByRange("tag", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("tag").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("tag", "part").agg(F.count("*").alias("n"))
    starts = sizes.select("tag", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("tag", "part").orderBy(*order))
    return ranges.withColumn("place", within).join(starts, ["tag", "part"]).select(
        "tag", "id", "newcomer", "probability", (F.col("start") + F.col("place")).cast("long").alias("position")
    )
