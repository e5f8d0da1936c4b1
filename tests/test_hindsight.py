"""PageRank as known at the time, against a replay of tables cut off at the end of the week."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from knowhow.operators import hindsight
from knowhow.plans.stages import Stages


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    return Stages.from_location(spark, small_dir)


def cut(sources, before):
    """The tables without questions, answers and votes from ``before`` on."""
    early = F.col("creation_date") < F.lit(f"{before} 00:00:00").cast("timestamp")
    return replace(sources, questions=sources.questions.where(early), answers=sources.answers.where(early), votes=sources.votes.where(early))


def as_known(stages):
    src = stages.src
    rankings = hindsight.rankings_over_time(
        src.answers, src.users, src.questions, stages.question_hot_tags, stages.vote_counts, stages.params
    )
    return hindsight.edges_as_known(rankings, stages.params)


def test_graphs_equal_a_replay_of_the_tables_as_they_were(stages):
    edges = as_known(stages).cache()
    differ = 0
    for week in (20, 60, stages.params.n_weeks - 1):
        end = stages.params.origin + timedelta(days=7 * (week + 1))
        then = Stages(cut(stages.src, end), stages.params).cumulative_edges.where(F.col("week") == week).collect()
        now = stages.cumulative_edges.where(F.col("week") == week).collect()
        assert set(edges.where(F.col("week") == week).select("tag", "week", "src", "tar", "weight").collect()) == set(then)
        differ += set(now) != set(then)
    assert then and differ


def test_later_votes_and_answers_change_nothing(stages):
    found = stages.pagerank_hindsight.collect()
    judged = sorted(r.judge_date for r in found if r.pagerank_then > 0)
    middle = judged[len(judged) // 2]
    earlier = Stages(cut(stages.src, middle + timedelta(days=7)), stages.params)
    # The members stay those of the whole tables.
    earlier.overrides["user_tag_scores"] = stages.user_tag_scores
    values = {(r.tag, r.user_id): r.pagerank_then for r in earlier.pagerank_hindsight.collect()}
    assert len(values) == len(found) == stages.judge_dates.count()
    for r in found:
        if r.judge_date <= middle:
            assert values[r.tag, r.user_id] == pytest.approx(r.pagerank_then, rel=1e-6)
    today = {(r.tag, r.user_id): r.pagerank for r in stages.pagerank_at_judge_date.collect()}
    assert {(r.tag, r.user_id): r.pagerank for r in found} == pytest.approx(today, rel=1e-6)
