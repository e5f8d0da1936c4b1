"""Streamed judge snapshots: every member once, in the run that closes their week, also after restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from knowhow.functions.time import week_of_ts
from knowhow.plans.runs import judged_values
from knowhow.plans.stages import Stages, example_params
from knowhow.streaming.judges import JudgedMembers
from tests.compare import canonical


def _rows(df):
    return canonical([tuple(r) for r in df.select("tag", "user_id", "judge_date", "pagerank", "ts").collect()], 4)


def test_members_come_once_as_their_week_closes(spark, tiny_dir):
    s, folder = Stages.from_location(spark, tiny_dir), tempfile.mkdtemp(prefix="run-")
    week = week_of_ts("creation_date", s.params.origin, s.params.week_days)
    judges, roster = s.judge_dates.persist(), s.rating_roster.persist()
    inputs = {"rankings": s.accepted_answerers.persist(), "matches": s.weekly_matches.persist()}
    weeks = {(r.tag, r.user_id): r.week for r in judges.collect()}
    seen, closed = set(), -1
    for first, end in [(-9, 60), (60, 90), (90, 90), (90, 999)]:  # the third run has nothing new
        streams = []
        for name, rows in inputs.items():
            rows.where((week >= first) & (week < end)).write.mode("append").parquet(f"{folder}/{name}")
            streams.append(spark.readStream.schema(rows.schema).parquet(f"{folder}/{name}"))
        new = JudgedMembers(f"{folder}/store", judges, roster, s.params).advance(*streams)  # as after a restart
        if new is not None:
            found = {(r.tag, r.user_id) for r in new.collect()}
            now = max((weeks[k] for k in found), default=closed)
            assert not found & seen and now < end
            assert found == {k for k, w in weeks.items() if closed < w <= now}
            seen, closed = seen | found, now
    assert seen
    # The last weeks have had no later input that closes them: the end does.
    judged = JudgedMembers(f"{folder}/store", judges, roster, s.params)
    rows = judged.finish()
    assert rows.count() == len(weeks) == judged.finish().count()
    batch = judged_values(judges, s.pagerank_timeline, s.rating_replay, roster, s.params)
    early = F.col("week") <= closed
    assert _rows(rows.join(judges.where(early), ["tag", "user_id", "judge_date"])) == _rows(batch.join(judges.where(early), ["tag", "user_id", "judge_date"]))


def test_members_are_derived_once(spark):
    """Each run that closes weeks reads the members; their tables are not derived from the sources again."""
    members = spark.range(3).selectExpr("'t' AS tag", "id AS user_id", "current_date() AS judge_date", "1 AS week").distinct()
    judged = JudgedMembers(tempfile.mkdtemp(prefix="run-"), members, members.drop("week"), example_params())
    for table in (judged.judges, judged.roster):
        assert "Aggregate" not in table._jdf.queryExecution().toString()
