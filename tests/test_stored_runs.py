"""Stored runs on changed inputs and parameters equal fresh ones."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from knowhow.plans import runs
from knowhow.plans.stages import example_params
from knowhow.sources import store as st
from knowhow.sources.tables import read_sources
from tests.compare import canonical


def _new_store() -> str:
    return tempfile.mkdtemp(prefix="run-") + "/store"


def _rows(df):
    return canonical([tuple(r) for r in df.collect()])


def test_full_run_on_changed_votes_equals_a_fresh_one(spark, small_dir):
    sources, params, store = read_sources(spark, small_dir), example_params(), _new_store()
    first = _rows(runs.expert_dataset_full_run(spark, sources, params, store))
    kept = st.list_children(spark, f"{store}/rating/result")
    assert _rows(runs.expert_dataset_full_run(spark, sources, params, store)) == first
    assert st.list_children(spark, f"{store}/rating/result") == kept  # nothing was made again

    fewer = replace(sources, votes=sources.votes.where(F.col("id") % 3 > 0))
    again = _rows(runs.expert_dataset_full_run(spark, fewer, params, store))
    assert again == _rows(runs.expert_dataset_full_run(spark, fewer, params, _new_store())) != first
    assert len(st.list_children(spark, f"{store}/rating/result")) == 1


def test_replay_as_of_another_date_equals_a_fresh_one(spark, small_dir):
    sources, params, store = read_sources(spark, small_dir), example_params(), _new_store()
    earlier = params.with_(as_of=params.as_of - timedelta(days=90))
    first = _rows(runs.rating_replay_run(spark, sources, params, store))
    again = _rows(runs.rating_replay_run(spark, sources, earlier, store))
    assert again == _rows(runs.rating_replay_run(spark, sources, earlier, _new_store())) != first


def test_replay_stopped_midway_on_other_votes_starts_anew(spark, tiny_dir):
    sources, params, store = read_sources(spark, tiny_dir), example_params(), _new_store()
    fewer = replace(sources, votes=sources.votes.where(F.col("id") % 3 > 0))
    runs.rating_history_run(spark, fewer, params, store, chunk_weeks=20, through_week=60)
    runs.rating_history_run(spark, sources, params, store, chunk_weeks=20, through_week=70)
    resumed = _rows(runs.rating_history_run(spark, sources, params, store, chunk_weeks=20))
    assert resumed == _rows(runs.rating_history_run(spark, sources, params, _new_store()))
