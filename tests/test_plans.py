"""Physical-plan checks: filters reach the scans, wide columns are read only where needed."""

from __future__ import annotations

from knowhow.plans.stages import Stages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_vote_type_filter_reaches_the_scan(spark, tiny_dir):
    s = Stages.from_location(spark, tiny_dir)
    plan = _plan(s.vote_scores)
    assert "PushedFilters: [In(vote_type_id, [1,2,3])]" in plan
    assert "LessThanOrEqual(creation_date,2010-04-10" in plan


def test_only_text_measures_read_answer_bodies(spark, tiny_dir):
    s = Stages.from_location(spark, tiny_dir)
    for df in (s.user_tag_scores, s.accepted_answerers, s.answer_scores):
        plan = _plan(df)
        assert "body" not in plan
    assert "body" in _plan(s.content_quality)


def test_no_row_at_a_time_python(spark, tiny_dir):
    s = Stages.from_location(spark, tiny_dir)
    for df in (s.base_features, s.pagerank_timeline, s.rating_replay):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan


def test_hot_tag_list_is_broadcast(spark, tiny_dir):
    s = Stages.from_location(spark, tiny_dir)
    assert "BroadcastHashJoin" in _plan(s.question_hot_tags)


def test_top_experts_limit_rows_before_the_shuffle(spark, tiny_dir):
    from knowhow.plans import jobs

    plan = _plan(jobs.top_experts_per_tag(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_training_set_derives_votes_and_texts_once(spark, tiny_dir):
    s = Stages.from_location(spark, tiny_dir)
    plan = _plan(s.expert_dataset)
    assert "vote_type_id" not in plan and "body#" not in plan  # read from stored tables
