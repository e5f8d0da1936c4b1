"""How experts differ from other members, on hand-made rows and by the laws of the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from knowhow.operators import experts as ex
from knowhow.operators.features import DATASET_COLUMNS
from knowhow.plans.stages import Stages, example_params


def test_separation_counts_pairs_and_ties(spark):
    rows = [("a", 100, 3.0, 7.0), ("a", 900, 5.0, 7.0), ("a", 99, 1.0, 7.0), ("a", 0, 3.0, 7.0), ("b", 100, 2.0, -1.0)]
    df = spark.createDataFrame(rows, "tag string, EXPERT_SCORE long, first double, rest double")
    first = ex.FEATURES[0]
    others = [F.col("rest").alias(c) for c in ex.FEATURES[1:]]
    df = df.select("tag", F.lit(1).alias("id"), "EXPERT_SCORE", F.col("first").alias(first), *others).select(*DATASET_COLUMNS)
    found = {(r.tag, r.feature): tuple(r)[2:] for r in ex.feature_separation(df, example_params()).collect()}
    assert len(found) == 2 * len(ex.FEATURES) == 68
    assert found["a", first] == (2, 2, 4.0, 2.0, 0.875)
    assert found["a", ex.FEATURES[5]] == (2, 2, 7.0, 7.0, 0.5)
    assert found["b", first] == (1, 0, 2.0, None, None)


def test_growth_ends_at_the_labels(spark, small_dir):
    s = Stages.from_location(spark, small_dir)
    curves = ex.expert_growth_curves(s.early_600, s.vote_counts, s.src.questions, s.src.tags, s.params).persist()
    labels = s.expert_labels.groupBy("tag", "is_expert").agg(F.count("*"), F.sum("EXPERT_SCORE"), F.sum(F.col("is_expert").cast("int")))
    last = curves.where("day = 600").drop("day")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, labels.collect()))
    assert curves.count() == 601 * last.count() > 0
    assert curves.where("over_threshold < 0 OR over_threshold > members").isEmpty()


def test_growth_may_fall_again(spark):
    p = example_params().with_(expert_threshold=2, horizon=4)
    early = spark.sql("SELECT 1L id, 0L span, timestamp'2009-01-01' creation_date, 7L owner_user_id, 5L parent_id")
    votes = spark.sql("SELECT 1L post_id, timestamp'2009-01-02' creation_date, 3L up, 0L down, 0L accepts UNION ALL SELECT 1L, timestamp'2009-01-04', 0L, 2L, 1L")
    questions = spark.sql("SELECT 5L id, 'x|y' tags, CAST(NULL AS timestamp) community_owned_date")
    tags = spark.sql("SELECT 1L id, 'x' tag_name, 1L count")
    found = sorted(tuple(r)[2:] for r in ex.expert_growth_curves(early, votes, questions, tags, p).collect())
    assert found == [(0, 1, 0, 0), (1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 1, 0), (4, 1, 1, 0)]
