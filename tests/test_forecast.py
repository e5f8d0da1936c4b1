"""Newcomers and their forecast: who counts as one, and what each probability was learned from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from knowhow.operators import forecast as fc
from knowhow.operators import scores as sc
from knowhow.operators import text as tx
from knowhow.operators.experts import FEATURES
from knowhow.operators.features import DATASET_COLUMNS
from knowhow.plans.stages import EXAMPLE_AS_OF, Stages, example_params


def members(spark, n: int, first_id: int, score: str):
    """Made-up members whose first feature grows with ``id % 20``; ``score`` is their 600-day score."""
    rows = spark.range(first_id, first_id + n).withColumn("tag", F.when(F.col("id") % 3 == 0, "a").otherwise("b"))
    rows = rows.withColumn("EXPERT_SCORE", F.expr(score).cast("long")).withColumn(FEATURES[0], F.col("id") % 20)
    rest = [((F.col("id") * (k + 3)) % 7 - 3).cast("double").alias(c) for k, c in enumerate(FEATURES[1:])]
    return rows.select("tag", "id", "EXPERT_SCORE", FEATURES[0], *rest).select(*DATASET_COLUMNS)


def forecast(spark, score: str):
    newcomers = members(spark, 60, 1000, "0").drop("EXPERT_SCORE")
    return {(r.tag, r.id): r for r in fc.expert_forecast(members(spark, 400, 0, score), newcomers, example_params()).collect()}


@pytest.fixture(scope="module")
def found(spark):
    return forecast(spark, "IF(id % 20 >= 14, 100, 99)")


def test_members_are_scored_without_their_own_fold(spark, found):
    assert len(found) == 460 and all(0 <= r.probability <= 1 for r in found.values())
    known = [r for r in found.values() if not r.newcomer]
    assert min(r.probability for r in known if r.id % 20 >= 14) > max(r.probability for r in known if r.id % 20 < 10)

    turned = forecast(spark, "IF((id % 20 >= 14) = (id % 5 <> 2), 100, 99)")  # other labels in one fold
    same = {k for k in found if abs(found[k].probability - turned[k].probability) < 1e-9}
    assert same == {k for k, r in found.items() if not r.newcomer and r.id % 5 == 2}


def test_positions_number_the_newcomers_of_each_tag(found):
    assert all(r.position is None for r in found.values() if not r.newcomer)
    for tag in "ab":
        own = sorted((r for r in found.values() if r.newcomer and r.tag == tag), key=lambda r: (-r.probability, r.id))
        assert [r.position for r in own] == list(range(1, len(own) + 1)) != []


def test_equal_labels_and_empty_tables(spark):
    assert {r.probability for r in forecast(spark, "99").values()} == {1 / 322, 1 / 402}
    nobody = members(spark, 0, 0, "0")
    assert fc.expert_forecast(nobody, nobody.drop("EXPERT_SCORE"), example_params()).isEmpty()
    alone = fc.expert_forecast(nobody, members(spark, 3, 0, "0").drop("EXPERT_SCORE"), example_params()).collect()
    assert sorted((r.tag, r.id, r.probability, r.position) for r in alone) == [("a", 0, 0.5, 1), ("b", 1, 0.5, 1), ("b", 2, 0.5, 2)]


def test_newcomers_have_no_label_yet(spark, small_dir):
    params = fc.newcomer_params(example_params())
    assert (str(params.user_cutoff.date()), str(params.activity_cutoff.date()), params.n_weeks) == ("2011-08-03", "2011-12-01", 174)
    s = Stages.from_location(spark, small_dir)
    new = s.newcomer_dataset.persist()
    assert new.columns == ["tag", "id", *FEATURES]
    assert new.count() == new.select("tag", "id").distinct().count() > 0
    signed_up = new.select("id").distinct().join(s.src.users, "id").agg(F.min("creation_date"), F.max("creation_date")).first()
    assert str(signed_up[0]) > "2010-04-10 00:00:00" and str(signed_up[1]) <= "2011-08-03 00:00:00"
    assert EXAMPLE_AS_OF == s.params.as_of
    assert new.join(s.user_tag_scores, new["id"] == F.col("user_id"), "left_semi").isEmpty()


def test_newcomers_and_members_share_votes_and_texts(spark, tiny_dir, monkeypatch):
    """Both groups' features come from one count of the votes and one reading of the texts."""
    read = []
    for module, name in ((sc, "vote_counts"), (tx, "content_quality")):
        monkeypatch.setattr(module, name, lambda *args, run=getattr(module, name), name=name: read.append(name) or run(*args))
    monkeypatch.setattr(fc, "expert_forecast", lambda dataset, newcomers, params: dataset)
    s = Stages.from_location(spark, tiny_dir)
    assert s.expert_forecast.columns == DATASET_COLUMNS
    assert sorted(read) == ["content_quality", "vote_counts"]
