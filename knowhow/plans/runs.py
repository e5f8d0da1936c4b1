"""Stored runs: preprocessing, the two weekly replays, the export and the whole pipeline.

Each run writes its outputs below one ``store`` folder and skips work whose
output is already complete, so a run stopped at any point continues from the
stored stages. Each stored table names the inputs and parameters it was made
from; with other ones it is made anew, and so is all that follows. The replays store their results in chunks of weeks: a chunk is
either complete (and skipped on restart) or recomputed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.operators import features as ft
from knowhow.operators import graph as gr
from knowhow.operators import ratings as rt
from knowhow.operators import rankings as rk
from knowhow.plans.stages import Stages
from knowhow.sources import store as st
from knowhow.sources.tables import SCHEMAS, Sources

#: What all stages but the export read.
ACTIVITY_TABLES = ("users", "posts_questions", "posts_answers", "votes", "tags")
PREPROCESS_TABLES = ("answer_scores", "user_tag_scores", "content_quality", "tag_relation")


@dataclass(frozen=True)
class Layout:
    """Folder names of one run's stored tables."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def rankings(self) -> str:
        return self.path("preprocess", "question_rankings")

    def preprocess(self, name: str) -> str:
        return self.path("preprocess", name)


def made_from(sources: Sources, params: Params, tables: Iterable[str] = ACTIVITY_TABLES) -> str:
    """A short name of the rows of ``tables`` and of all parameters."""
    return hashlib.sha256(f"{sources.fingerprint(tables)} {params}".encode()).hexdigest()[:16]


def _stored_stages(spark: SparkSession, sources: Sources, params: Params, layout: Layout) -> Stages:
    """Stages whose preprocessing tables come from storage, made first if the stored ones have another origin."""
    if not preprocess_done(spark, layout, made_from(sources, params)):
        preprocess_stage(spark, sources, params, layout.root)
    stages = Stages(sources, params)
    for name in PREPROCESS_TABLES:
        stages.overrides[name] = st.read_stage(spark, layout.preprocess(name))
    stages.overrides["accepted_answerers"] = st.read_rankings(spark, layout.rankings, params).drop("week")
    return stages


def preprocess_done(spark: SparkSession, layout: Layout, origin: str) -> bool:
    """Whether all tables of preprocessing are stored; the rankings lie between two tables that name their origin."""
    return all(st.stage_done(spark, layout.preprocess(n), origin) for n in PREPROCESS_TABLES)


def preprocess_stage(spark: SparkSession, sources: Sources, params: Params, store: str) -> DataFrame:
    """Build and store answer scores, user-tag scores, content quality, tag relation and rankings.

    Votes are deduplicated and counted per (post, vote time) once and stored;
    both vote windows (from sign-up and from the question) read that table.
    The early answers' vote scores feed two tables, so they are stored next
    and read back once. Every table is replaced on a rerun. Returns the stored
    user-tag scores.
    """
    layout, origin = Layout(store), made_from(sources, params)
    stages = Stages(sources, params)
    stages.overrides["vote_counts"] = st.write_stage(stages.vote_counts, layout.preprocess("vote_counts"), origin)
    stages.overrides["vote_scores"] = st.write_stage(stages.vote_scores, layout.preprocess("answer_vote_scores"), origin)
    st.write_stage(stages.answer_scores, layout.preprocess("answer_scores"), origin)
    st.write_rankings(stages.accepted_answerers, layout.rankings, params)
    st.write_stage(stages.user_tag_scores, layout.preprocess("user_tag_scores"), origin)
    st.write_stage(stages.content_quality, layout.preprocess("content_quality"), origin)
    st.write_stage(stages.tag_relation, layout.preprocess("tag_relation"), origin)
    return st.read_stage(spark, layout.preprocess("user_tag_scores"))


CHUNK_PREFIX = "weeks="


def _chunk_name(a: int, b: int) -> str:
    return f"{CHUNK_PREFIX}{a:05d}-{b:05d}"


def stored_chunks(spark: SparkSession, folder: str, origin: str) -> list[tuple[int, int]]:
    """Complete week chunks ``[a, b)`` of this origin stored under ``folder``, in week order."""
    chunks = []
    for name in st.list_children(spark, folder):
        if name.startswith(CHUNK_PREFIX) and st.stage_done(spark, f"{folder}/{name}", origin):
            a, b = name[len(CHUNK_PREFIX) :].split("-")
            chunks.append((int(a), int(b)))
    return sorted(chunks)


def _covered_prefix(chunks: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stored chunks that cover weeks from 0 without a gap."""
    prefix, end = [], 0
    for a, b in chunks:
        if a == end:
            prefix.append((a, b))
            end = b
    return prefix


def _todo(params: Params, chunk_weeks: int, done: list[tuple[int, int]], through_week: int | None) -> list[tuple[int, int]]:
    start = done[-1][1] if done else 0
    stop = params.n_weeks if through_week is None else min(params.n_weeks, through_week + 1)
    return [(a, min(a + chunk_weeks, stop)) for a in range(start, stop, chunk_weeks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pagerank_timeline_run(
    spark: SparkSession,
    sources: Sources,
    params: Params,
    store: str,
    chunk_weeks: int = 52,
    through_week: int | None = None,
) -> DataFrame:
    """Weekly PageRank per hot tag, stored chunk by chunk of weeks; returns the stored timeline.

    Stores the weekly edges once and every finished chunk of the timeline. A
    run continues after the last stored week (converged values do not depend
    on where the iteration started) and stops after ``through_week`` when it
    is given.
    """
    layout, origin = Layout(store), made_from(sources, params)
    edges_path = layout.path("pagerank", "weekly_edges")
    if not st.stage_done(spark, edges_path, origin):
        st.write_stage(_stored_stages(spark, sources, params, layout).weekly_edges, edges_path, origin)
    weekly = st.read_stage(spark, edges_path)
    folder = layout.path("pagerank", "timeline")
    done = _covered_prefix(stored_chunks(spark, folder, origin))
    for a, b in _todo(params, chunk_weeks, done, through_week):
        st.write_stage(gr.pagerank_of_weeks(weekly, params, first_week=a, last_week=b - 1), f"{folder}/{_chunk_name(a, b)}", origin)
    chunks = _covered_prefix(stored_chunks(spark, folder, origin))
    return _union([st.read_stage(spark, f"{folder}/{_chunk_name(a, b)}") for a, b in chunks])


def pagerank_replay(
    spark: SparkSession, sources: Sources, params: Params, store: str, chunk_weeks: int = 52
) -> DataFrame:
    """Each cohort member's PageRank times node count at the judge week, stored per tag.

    Stores the cohort with judge dates, the timeline (see
    :func:`pagerank_timeline_run`) and the result, which a rerun replaces.
    """
    layout = Layout(store)
    stages = _stored_stages(spark, sources, params, layout)
    judges = st.write_stage(stages.judge_dates, layout.path("pagerank", "judges"))
    timeline = pagerank_timeline_run(spark, sources, params, store, chunk_weeks)
    result = gr.pagerank_at_judge_date(timeline, judges, params)
    return st.write_stage(result, layout.path("pagerank", "result"), made_from(sources, params))


def rating_history_run(
    spark: SparkSession,
    sources: Sources,
    params: Params,
    store: str,
    chunk_weeks: int = 52,
    through_week: int | None = None,
) -> DataFrame:
    """Replay matches per tag chunk by chunk of weeks; returns the stored rating history.

    The roster is stored once. Each chunk is seeded with the state after the
    previous chunks (every user's latest stored rating) and stored when
    finished, so a stopped replay resumes after its last stored week, applies
    no week twice and reaches the same ratings as one uninterrupted replay.
    """
    layout, origin = Layout(store), made_from(sources, params)
    roster_path = layout.path("rating", "roster")
    stages = _stored_stages(spark, sources, params, layout)
    if not st.stage_done(spark, roster_path, origin):
        st.write_stage(stages.rating_roster, roster_path, origin)
    roster = st.read_stage(spark, roster_path)
    matches = rt.weekly_matches(stages.accepted_answerers, roster, params)
    folder = layout.path("rating", "history")
    done = _covered_prefix(stored_chunks(spark, folder, origin))
    for a, b in _todo(params, chunk_weeks, done, through_week):
        stored = [st.read_stage(spark, f"{folder}/{_chunk_name(x, y)}") for x, y in done]
        state = rt.latest_ratings(_union(stored)).select("tag", "user_id", "mu", "sigma") if stored else None
        part = matches.where((F.col("week") >= a) & (F.col("week") < b))
        st.write_stage(rt.rating_replay(part, params, state), f"{folder}/{_chunk_name(a, b)}", origin)
        done.append((a, b))
    return _union([st.read_stage(spark, f"{folder}/{_chunk_name(a, b)}") for a, b in done])


def rating_replay_run(
    spark: SparkSession, sources: Sources, params: Params, store: str, chunk_weeks: int = 52
) -> DataFrame:
    """Each cohort member's conservative skill at the judge week, from the stored replay."""
    layout = Layout(store)
    history = rating_history_run(spark, sources, params, store, chunk_weeks)
    roster = st.read_stage(spark, layout.path("rating", "roster"))
    result = rt.rating_at_judge_date(history, roster, params)
    return st.write_stage(result, layout.path("rating", "result"), made_from(sources, params))


def export_expert_dataset(spark: SparkSession, sources: Sources, params: Params, store: str) -> DataFrame:
    """Join the relational features with both ratings, check them and store the set per tag.

    Tags with a repeated key or a null value are reported by the check and not
    stored. Replays whose results are missing run first. Returns the stored rows.
    """
    layout, origin = Layout(store), made_from(sources, params)
    if not st.stage_done(spark, layout.path("pagerank", "result"), origin):
        pagerank_replay(spark, sources, params, store)
    if not st.stage_done(spark, layout.path("rating", "result"), origin):
        rating_replay_run(spark, sources, params, store)
    stages = _stored_stages(spark, sources, params, layout)
    pagerank = st.read_stage(spark, layout.path("pagerank", "result"))
    ratings = st.read_stage(spark, layout.path("rating", "result"))
    dataset = st.write_stage(
        ft.expert_dataset(stages.base_features, pagerank, ratings), layout.path("export", "staged")
    )
    checks = st.write_stage(st.check_features(dataset), layout.path("export", "checks"))
    written = st.write_by_tag(dataset, layout.path("export", "by_tag"), checks)
    st.write_stage(written, layout.path("export", "written"), made_from(sources, params, SCHEMAS))
    return _exported(spark, layout)


def _exported(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored rows of the tags that the last export wrote."""
    names = {r.store_name for r in st.read_stage(spark, layout.path("export", "written")).select("store_name").collect()}
    return st.read_by_tag(spark, layout.path("export", "by_tag"), names)


def expert_dataset_full_run(spark: SparkSession, sources: Sources, params: Params, store: str) -> DataFrame:
    """Preprocess, run both replays and export, skipping what is stored under ``store`` from the same inputs and parameters."""
    layout = Layout(store)
    if not st.stage_done(spark, layout.path("export", "written"), made_from(sources, params, SCHEMAS)):
        return export_expert_dataset(spark, sources, params, store)
    return _exported(spark, layout)


def judged_values(judges: DataFrame, timeline: DataFrame, history: DataFrame, roster: DataFrame, params: Params) -> DataFrame:
    """One row per cohort member and tag with PageRank and skill at the judge week (0 when absent).

    Starts from every member at 0 and merges the values by key, as each judge
    week's members would be filled in when that week closes.
    """
    table = judges.select("tag", "user_id", "judge_date", F.lit(0.0).alias("pagerank"), F.lit(0.0).alias("ts"))
    pg = gr.pagerank_at_judge_date(timeline, judges, params)
    skill = rt.rating_at_judge_date(history, roster, params).select("tag", "user_id", "ts")
    judged = pg.join(skill, ["tag", "user_id"], "left").select(
        "tag", "user_id", "pagerank", F.coalesce("ts", F.lit(0.0)).alias("ts")
    )
    return st.upsert_judged_week(table, judged)
