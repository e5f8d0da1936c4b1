"""Every derived table of a run, built lazily from one set of sources and parameters.

``Stages`` wires the operators together the way the pipeline uses them. Each
attribute is a DataFrame plan; few run anything before an action: graphs and the
training set first store what they read several times. Stored runs (see
``knowhow.plans.runs``) replace the expensive attributes with tables read back
from storage, so later stages start from materialised inputs.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.operators import features as ft
from knowhow.operators import forecast as fc
from knowhow.operators import graph as gr
from knowhow.operators import hindsight as hs
from knowhow.operators import ratings as rt
from knowhow.operators import rankings as rk
from knowhow.operators import scores as sc
from knowhow.operators import tags as tg
from knowhow.operators import text as tx
from knowhow.sources.tables import Sources, read_sources

# The as_of date that fits the bundled example extracts, whose activity ends in 2011.
EXAMPLE_AS_OF = date(2011, 12, 31)


def example_params(as_of: date = EXAMPLE_AS_OF) -> Params:
    """Default parameters for small extracts, where every tag that is used counts as frequent."""
    return Params(as_of=as_of, min_tag_count=0)


class Stages:
    """Lazy plans of all derived tables for ``sources`` under ``params``."""

    def __init__(self, sources: Sources, params: Params):
        self.src = sources
        self.params = params
        self.overrides: dict[str, DataFrame] = {}

    @classmethod
    def from_location(cls, spark: SparkSession, location: str, params: Params | None = None) -> "Stages":
        src = read_sources(spark, location)
        return cls(src, params or example_params())

    @property
    def spark(self) -> SparkSession:
        return self.src.users.sparkSession

    def _get(self, name: str, build) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return build()

    def _store(self, *names: str) -> None:
        """Store derived tables that later stages read several times, unless they are stored already."""
        for name in names:
            if name not in self.overrides:
                self.overrides[name] = gr.stored(getattr(self, name))

    # Scores and labels.
    @cached_property
    def early_600(self) -> DataFrame:
        return sc.early_answers(self.src.answers, self.src.users, self.params, self.params.horizon)

    @cached_property
    def early_120(self) -> DataFrame:
        return sc.early_answers(self.src.answers, self.src.users, self.params, self.params.period)

    @property
    def vote_counts(self) -> DataFrame:
        """Distinct accept, up and down votes counted per (post, vote time)."""
        return self._get("vote_counts", lambda: sc.vote_counts(self.src.votes))

    @property
    def vote_scores(self) -> DataFrame:
        return self._get(
            "vote_scores", lambda: sc.answer_vote_scores(self.early_600, None, self.params, counts=self.vote_counts)
        )

    @property
    def answer_scores(self) -> DataFrame:
        return self._get("answer_scores", lambda: sc.answer_scores(self.early_600, self.vote_scores, self.params))

    @property
    def user_tag_scores(self) -> DataFrame:
        return self._get(
            "user_tag_scores", lambda: sc.user_tag_scores(self.src.questions, self.src.tags, self.vote_scores, self.params)
        )

    @property
    def expert_labels(self) -> DataFrame:
        return sc.expert_labels(self.user_tag_scores, self.params)

    # Tags.
    @property
    def top_tags(self) -> DataFrame:
        return tg.top_tags(self.src.tags, self.params.top_k)

    @property
    def frequent_tags(self) -> DataFrame:
        return tg.frequent_tags(self.src.tags, self.params.min_tag_count)

    @property
    def question_hot_tags(self) -> DataFrame:
        return tg.question_hot_tags(self.src.questions, self.src.tags, self.params)

    @property
    def tag_cooccurrence(self) -> DataFrame:
        return tg.tag_cooccurrence(self.src.questions, self.src.tags, self.params.min_tag_count, self.params.top_k)

    @property
    def tag_relation(self) -> DataFrame:
        return self._get(
            "tag_relation", lambda: tg.tag_relation(self.tag_cooccurrence, self.src.tags, self.params)
        )

    @property
    def question_relevance(self) -> DataFrame:
        return tg.question_relevance(self.src.questions, self.tag_relation, self.params)

    @property
    def cohort_tags(self) -> DataFrame:
        return tg.cohort_tags(self.user_tag_scores)

    # Text.
    @property
    def content_quality(self) -> DataFrame:
        return self._get("content_quality", lambda: tx.content_quality(self.early_120, self.src.answers))

    # Rankings.
    @property
    def question_window_scores(self) -> DataFrame:
        return rk.question_window_scores(
            None, self.src.answers, self.src.questions, self.params, counts=self.vote_counts
        )

    @property
    def answer_ranks(self) -> DataFrame:
        return rk.answer_ranks(self.src.answers, self.src.users, self.question_window_scores, self.params)

    @property
    def question_rankings(self) -> DataFrame:
        return rk.question_rankings(self.question_hot_tags, self.answer_ranks, self.src.questions)

    @property
    def accepted_answerers(self) -> DataFrame:
        return self._get("accepted_answerers", lambda: rk.accepted_answerers(self.question_rankings, self.src.answers))

    # Graph.
    @property
    def judge_dates(self) -> DataFrame:
        return gr.judge_dates(self.user_tag_scores, self.params)

    @property
    def week_calendar(self) -> DataFrame:
        calendar = rk.week_calendar(self.spark, self.params)
        return rk.week_workload(calendar, self.accepted_answerers, self.judge_dates, self.params)

    @property
    def weekly_edges(self) -> DataFrame:
        return rk.weekly_edges(self.accepted_answerers, self.params)

    @property
    def cumulative_edges(self) -> DataFrame:
        return rk.cumulative_edges(self.weekly_edges, self.params)

    @property
    def pagerank(self) -> DataFrame:
        return gr.pagerank_of_weeks(self.weekly_edges, self.params).drop("n_nodes")

    @property
    def pagerank_timeline(self) -> DataFrame:
        return self._get("pagerank_timeline", lambda: gr.pagerank_of_weeks(self.weekly_edges, self.params))

    @property
    def pagerank_at_judge_date(self) -> DataFrame:
        def build() -> DataFrame:
            judges = self.judge_dates
            timeline = self._get(
                "pagerank_timeline", lambda: gr.pagerank_of_weeks(self.weekly_edges, self.params, judges=judges)
            )
            return gr.pagerank_at_judge_date(timeline, judges, self.params)

        return self._get("pagerank_at_judge_date", build)

    @property
    def pagerank_hindsight(self) -> DataFrame:
        src = self.src
        rankings = hs.rankings_over_time(
            src.answers, src.users, src.questions, self.question_hot_tags, self.vote_counts, self.params
        )
        as_known = hs.edges_as_known(rankings, self.params)
        return hs.pagerank_hindsight(self.cumulative_edges, as_known, self.judge_dates, self.params)

    # Ratings.
    @property
    def rating_roster(self) -> DataFrame:
        return self._get(
            "rating_roster",
            lambda: rt.rating_roster(self.accepted_answerers, self.user_tag_scores, self.judge_dates, self.params),
        )

    @property
    def weekly_matches(self) -> DataFrame:
        return rt.weekly_matches(self.accepted_answerers, self.rating_roster, self.params)

    @property
    def acceptance_duels(self) -> DataFrame:
        return rt.acceptance_duels(self.weekly_matches, self.params)

    @property
    def ranked_match_updates(self) -> DataFrame:
        return rt.ranked_match_updates(self.weekly_matches, self.params)

    @property
    def rating_replay(self) -> DataFrame:
        return self._get("rating_replay", lambda: rt.rating_replay(self.weekly_matches, self.params))

    @property
    def rating_at_judge_date(self) -> DataFrame:
        return self._get(
            "rating_at_judge_date", lambda: rt.rating_at_judge_date(self.rating_replay, self.rating_roster, self.params)
        )

    # Features.
    @property
    def answer_activity(self) -> DataFrame:
        return ft.answer_activity(
            self.answer_scores, self.content_quality, self.question_relevance, self.user_tag_scores
        )

    @property
    def answer_features(self) -> DataFrame:
        return ft.answer_features(self.answer_activity, self.params)

    @property
    def approx_answer_features(self) -> DataFrame:
        return ft.answer_features(self.answer_activity, self.params, exact_median=False)

    @property
    def related_features(self) -> DataFrame:
        return ft.related_features(self.answer_activity)

    @property
    def question_features(self) -> DataFrame:
        return ft.question_features(self.src.questions, self.user_tag_scores, self.params)

    @property
    def comment_features(self) -> DataFrame:
        return ft.comment_features(self.src.comments, self.user_tag_scores, self.params)

    @property
    def base_features(self) -> DataFrame:
        return self._get(
            "base_features",
            lambda: ft.base_features(
                self.user_tag_scores,
                self.answer_features,
                self.related_features,
                self.question_features,
                self.comment_features,
            ),
        )

    @property
    def expert_dataset(self) -> DataFrame:
        self._store("vote_counts", "vote_scores", "user_tag_scores", "accepted_answerers", "tag_relation", "content_quality")
        return ft.expert_dataset(self.base_features, self.pagerank_at_judge_date, self.rating_at_judge_date)

    # Forecast.
    @cached_property
    def _everyone(self) -> "Stages":
        """The stages of all members past the observed period, with a label or not."""
        return Stages(self.src, fc.newcomer_params(self.params))

    @property
    def newcomer_dataset(self) -> DataFrame:
        """Features of members without a label yet; graphs, rosters and replays still include the older ones."""
        return fc.newcomer_dataset(self._everyone.expert_dataset, self.src.users, self.params)

    @property
    def expert_forecast(self) -> DataFrame:
        newcomers = self.newcomer_dataset
        # Votes and tags are the same for both groups, and the text measures include the early answers of either.
        for name in ("vote_counts", "tag_relation", "content_quality"):
            self.overrides.setdefault(name, self._everyone.overrides[name])
        return fc.expert_forecast(self.expert_dataset, newcomers, self.params)


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the named columns in order."""
    return df.select(*[F.col(c) for c in columns])
