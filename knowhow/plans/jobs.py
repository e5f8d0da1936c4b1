"""Named jobs: each takes a session and the folder of the six raw tables, returns a DataFrame.

These are the entry points a data team schedules. They read the tables under
``location`` (``<location>/<table>.parquet``), use the example parameters for
those extracts (``as_of`` 2011-12-31, every tag in use counts as
frequent) and return the result as a lazy DataFrame. Jobs that store
tables write below a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.operators import experts as ex
from knowhow.operators import features as ft
from knowhow.operators import reports as rp
from knowhow.operators import scores as sc
from knowhow.operators import tags as tg
from knowhow.operators import text as tx
from knowhow.plans import runs
from knowhow.plans.stages import Stages
from knowhow.session import new_work_dir
from knowhow.sources import store as st
from knowhow.sources.tables import load_sources as _load_sources
from knowhow.sources.tables import read_sources


def _stages(spark: SparkSession, location: str) -> Stages:
    return Stages.from_location(spark, location)


# Sources and storage.
def load_sources(spark: SparkSession, location: str) -> DataFrame:
    """Store typed copies of the six tables (one copy per vote and comment id); rows read and kept."""
    return _load_sources(spark, location, new_work_dir(spark, "sources"))


def validate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Violations per table and rule; offending rows are stored for inspection."""
    return rp.validate_sources(read_sources(spark, location), new_work_dir(spark, "quarantine"))


def write_stage(spark: SparkSession, location: str) -> DataFrame:
    """Answer scores stored as a stage table and read back."""
    s = _stages(spark, location)
    return st.write_stage(s.answer_scores.select("id", "span", "score", "acception"), new_work_dir(spark, "stage"))


def write_rankings(spark: SparkSession, location: str) -> DataFrame:
    """Question rankings stored partitioned by question week and read back."""
    s = _stages(spark, location)
    return st.write_rankings(s.accepted_answerers, new_work_dir(spark, "rankings"), s.params)


def read_rankings(spark: SparkSession, location: str) -> DataFrame:
    """Stored rankings of questions asked in 2009 (both ends inclusive)."""
    s = _stages(spark, location)
    path = new_work_dir(spark, "rankings")
    st.write_rankings(s.accepted_answerers, path, s.params)
    return st.read_rankings(spark, path, s.params, date(2009, 1, 1), date(2009, 12, 31))


def write_by_tag(spark: SparkSession, location: str) -> DataFrame:
    """The training set stored per tag under export-safe names; rows per tag written."""
    s = _stages(spark, location)
    return st.write_by_tag(s.expert_dataset, new_work_dir(spark, "export"))


def check_features(spark: SparkSession, location: str) -> DataFrame:
    """Repeated keys and null values of the training set, per tag and rule."""
    return st.check_features(_stages(spark, location).expert_dataset)


# Scores and labels.
def early_answers(spark: SparkSession, location: str) -> DataFrame:
    """Answers within 600 days of their author's sign-up."""
    return _stages(spark, location).early_600.select("id", "span", "creation_date")


def answer_vote_scores(spark: SparkSession, location: str) -> DataFrame:
    """Net votes of early answers within 600 and 120 days of sign-up, and accept votes."""
    return _stages(spark, location).vote_scores.select("id", "span", "creation_date", "score600", "score120", "acception")


def answer_scores(spark: SparkSession, location: str) -> DataFrame:
    """Period score and accepts of each early answer made within 120 days."""
    return _stages(spark, location).answer_scores.select("id", "span", "score", "acception")


def user_tag_scores(spark: SparkSession, location: str) -> DataFrame:
    """The cohort: 600-day net votes per user and hot tag."""
    return _stages(spark, location).user_tag_scores


def expert_labels(spark: SparkSession, location: str) -> DataFrame:
    """Expert label per cohort member and tag."""
    return _stages(spark, location).expert_labels


def top_experts_per_tag(spark: SparkSession, location: str) -> DataFrame:
    """The ten best 600-day scores of each hot tag."""
    return sc.top_experts_per_tag(_stages(spark, location).user_tag_scores, 10)


def expert_rate_by_signup_month(spark: SparkSession, location: str) -> DataFrame:
    """Members, experts and expert share per tag and sign-up month."""
    s = _stages(spark, location)
    return rp.expert_rate_by_signup_month(s.user_tag_scores, s.params)


# Tags.
def top_tags(spark: SparkSession, location: str) -> DataFrame:
    """The ten hot tags."""
    return _stages(spark, location).top_tags


def frequent_tags(spark: SparkSession, location: str) -> DataFrame:
    """Tags above the frequent-tag minimum."""
    return _stages(spark, location).frequent_tags


def question_hot_tags(spark: SparkSession, location: str) -> DataFrame:
    """Hot tags of answered, non-community questions asked by the activity cutoff."""
    return _stages(spark, location).question_hot_tags


def tag_cooccurrence(spark: SparkSession, location: str) -> DataFrame:
    """Questions per (frequent tag, top frequent tag) pair."""
    return _stages(spark, location).tag_cooccurrence


def tag_relation(spark: SparkSession, location: str) -> DataFrame:
    """Directed tag similarity above 0.2."""
    return _stages(spark, location).tag_relation


def question_relevance(spark: SparkSession, location: str) -> DataFrame:
    """Questions related to each target tag with their strongest weight above 0.4."""
    return _stages(spark, location).question_relevance


def cohort_tags(spark: SparkSession, location: str) -> DataFrame:
    """Tags with at least one cohort member."""
    return _stages(spark, location).cohort_tags


def catalogue_consistency(spark: SparkSession, location: str) -> DataFrame:
    """Catalogue counts against the questions carrying each tag."""
    src = read_sources(spark, location)
    return tg.catalogue_consistency(src.questions, src.tags)


# Text.
def clean_html(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned prose of every answer body."""
    return tx.clean_html(read_sources(spark, location).answers)


def tokenize(spark: SparkSession, location: str) -> DataFrame:
    """Kept words of every answer body."""
    return tx.tokenize(tx.clean_html(read_sources(spark, location).answers))


def term_frequencies(spark: SparkSession, location: str) -> DataFrame:
    """Word counts and shares per answer."""
    return tx.term_frequencies(tx.tokenize(tx.clean_html(read_sources(spark, location).answers)))


def content_quality(spark: SparkSession, location: str) -> DataFrame:
    """Entropy, word count and distinct words of early answers."""
    return _stages(spark, location).content_quality


# Rankings and graph.
def question_window_scores(spark: SparkSession, location: str) -> DataFrame:
    """Net votes per answer within 120 days of its question."""
    return _stages(spark, location).question_window_scores


def answer_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Dense rank of answers within each question."""
    return _stages(spark, location).answer_ranks


def question_rankings(spark: SparkSession, location: str) -> DataFrame:
    """Ranked answerers per hot-tag question."""
    return _stages(spark, location).question_rankings


def accepted_answerers(spark: SparkSession, location: str) -> DataFrame:
    """Rankings with the accepted answer's owner."""
    return _stages(spark, location).accepted_answerers


def judge_dates(spark: SparkSession, location: str) -> DataFrame:
    """Judge date and week of each cohort member."""
    return _stages(spark, location).judge_dates


def week_calendar(spark: SparkSession, location: str) -> DataFrame:
    """The weeks that both replays step through, with the questions and members of each."""
    return _stages(spark, location).week_calendar


def weekly_edges(spark: SparkSession, location: str) -> DataFrame:
    """Outranked-by edges per tag and week."""
    return _stages(spark, location).weekly_edges


def cumulative_edges(spark: SparkSession, location: str) -> DataFrame:
    """Outranked-by graph per tag at the end of each week."""
    return _stages(spark, location).cumulative_edges


def pagerank(spark: SparkSession, location: str) -> DataFrame:
    """PageRank of every weekly graph."""
    return _stages(spark, location).pagerank


def pagerank_timeline(spark: SparkSession, location: str) -> DataFrame:
    """PageRank and node count per tag, week and node."""
    return _stages(spark, location).pagerank_timeline


def pagerank_at_judge_date(spark: SparkSession, location: str) -> DataFrame:
    """PageRank times node count at each member's judge week."""
    return _stages(spark, location).pagerank_at_judge_date


def pagerank_hindsight(spark: SparkSession, location: str) -> DataFrame:
    """Each member's PageRank at the judge week beside the one that could be known by then."""
    return _stages(spark, location).pagerank_hindsight


# Ratings.
def rating_roster(spark: SparkSession, location: str) -> DataFrame:
    """Everyone ranked under each cohort tag, at the initial rating."""
    return _stages(spark, location).rating_roster


def weekly_matches(spark: SparkSession, location: str) -> DataFrame:
    """One match per ranking and cohort tag in the replayed weeks."""
    return _stages(spark, location).weekly_matches


def acceptance_duels(spark: SparkSession, location: str) -> DataFrame:
    """Accepted answerer's rating after beating the asker, from initial ratings."""
    return _stages(spark, location).acceptance_duels


def ranked_match_updates(spark: SparkSession, location: str) -> DataFrame:
    """Free-for-all ratings of each match, from initial ratings."""
    return _stages(spark, location).ranked_match_updates


def rating_replay(spark: SparkSession, location: str) -> DataFrame:
    """Ratings changed per tag, week and user in the sequential replay."""
    return _stages(spark, location).rating_replay


def rating_at_judge_date(spark: SparkSession, location: str) -> DataFrame:
    """Conservative skill of each member at the judge week."""
    return _stages(spark, location).rating_at_judge_date


# Features.
def answer_activity(spark: SparkSession, location: str) -> DataFrame:
    """Early answers of cohort members to related questions, per tag."""
    return _stages(spark, location).answer_activity


def answer_features(spark: SparkSession, location: str) -> DataFrame:
    """21 answer features per tag and member (exact lower medians)."""
    return _stages(spark, location).answer_features


def approx_answer_features(spark: SparkSession, location: str) -> DataFrame:
    """Answer count and approximate medians per tag and member."""
    f = _stages(spark, location).approx_answer_features
    return f.select("tag", "id", "CNT_A", "MED_A_SCORE", "MED_A_SPAN", "MED_A_ENTRO", "MED_A_CNT", "MED_A_LEN")


def related_features(spark: SparkSession, location: str) -> DataFrame:
    """Weighted activity over related questions per tag and member."""
    return _stages(spark, location).related_features


def question_features(spark: SparkSession, location: str) -> DataFrame:
    """Questions asked in the first 120 days per cohort row."""
    return _stages(spark, location).question_features


def comment_features(spark: SparkSession, location: str) -> DataFrame:
    """Comments written in the first 120 days per cohort row."""
    return _stages(spark, location).comment_features


def base_features(spark: SparkSession, location: str) -> DataFrame:
    """Label and 32 relational features per tag and member."""
    return _stages(spark, location).base_features


def expert_dataset(spark: SparkSession, location: str) -> DataFrame:
    """The training set with both ratings."""
    return _stages(spark, location).expert_dataset


def dataset_summary_per_tag(spark: SparkSession, location: str) -> DataFrame:
    """Cohort and training-set sizes per tag."""
    s = _stages(spark, location)
    return rp.dataset_summary_per_tag(s.user_tag_scores, s.base_features, s.params)


def feature_separation(spark: SparkSession, location: str) -> DataFrame:
    """How well each feature of the training set alone tells experts from other members, per tag."""
    s = _stages(spark, location)
    return ex.feature_separation(s.expert_dataset, s.params)


def expert_growth_curves(spark: SparkSession, location: str) -> DataFrame:
    """Running net votes per day since sign-up, experts against other members, per tag."""
    s = _stages(spark, location)
    return ex.expert_growth_curves(s.early_600, s.vote_counts, s.src.questions, s.src.tags, s.params)


# Forecast.
def newcomer_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Features of members past their first 120 days whose 600-day label is still unknown."""
    return _stages(spark, location).newcomer_dataset


def newcomer_expert_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Newcomers ranked by their chance of becoming an expert, beside the scores of known members."""
    return _stages(spark, location).expert_forecast


# Reports.
def weekly_tag_activity(spark: SparkSession, location: str) -> DataFrame:
    """Weekly questions, answers and votes per hot tag."""
    s = _stages(spark, location)
    return rp.weekly_tag_activity(s.src.questions, s.src.answers, s.src.votes, s.src.tags, s.params)


def accepted_answer_audit(spark: SparkSession, location: str) -> DataFrame:
    """Status of every accepted answer."""
    src = read_sources(spark, location)
    return rp.accepted_answer_audit(src.questions, src.answers, src.votes)


def vote_anomaly_report(spark: SparkSession, location: str) -> DataFrame:
    """Repeated, dangling and early votes per vote type."""
    src = read_sources(spark, location)
    return rp.vote_anomaly_report(src.questions, src.answers, src.votes)


# Stored runs.
def preprocess_stage(spark: SparkSession, location: str) -> DataFrame:
    """Preprocessing run; returns the stored user-tag scores."""
    s = _stages(spark, location)
    return runs.preprocess_stage(spark, s.src, s.params, new_work_dir(spark, "run"))


def _preprocessed(spark: SparkSession, location: str) -> tuple[Stages, str]:
    s = _stages(spark, location)
    store = new_work_dir(spark, "run")
    runs.preprocess_stage(spark, s.src, s.params, store)
    return s, store


def expert_pagerank_replay(spark: SparkSession, location: str) -> DataFrame:
    """Stored weekly PageRank replay; each member's value at the judge week."""
    s, store = _preprocessed(spark, location)
    return runs.pagerank_replay(spark, s.src, s.params, store)


def expert_rating_replay(spark: SparkSession, location: str) -> DataFrame:
    """Stored skill replay; each member's conservative skill at the judge week."""
    s, store = _preprocessed(spark, location)
    return runs.rating_replay_run(spark, s.src, s.params, store)


def export_expert_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Checked, per-tag stored training set after both replays."""
    s, store = _preprocessed(spark, location)
    runs.pagerank_replay(spark, s.src, s.params, store)
    runs.rating_replay_run(spark, s.src, s.params, store)
    return runs.export_expert_dataset(spark, s.src, s.params, store)


def expert_dataset_full_run(spark: SparkSession, location: str) -> DataFrame:
    """The whole pipeline from raw tables to the stored training set."""
    s = _stages(spark, location)
    return runs.expert_dataset_full_run(spark, s.src, s.params, new_work_dir(spark, "run"))


def upsert_judged_ratings(spark: SparkSession, location: str) -> DataFrame:
    """One stored row per member and tag, filled with both values by key as judge weeks close."""
    s = _stages(spark, location)
    table = runs.judged_values(s.judge_dates, s.pagerank_timeline, s.rating_replay, s.rating_roster, s.params)
    return st.write_stage(table, new_work_dir(spark, "judged"))


def resume_pagerank_timeline(spark: SparkSession, location: str) -> DataFrame:
    """The weekly PageRank timeline computed in two runs: stopped mid-calendar, then resumed."""
    s, store = _preprocessed(spark, location)
    runs.pagerank_timeline_run(spark, s.src, s.params, store, through_week=s.params.n_weeks // 2)
    return runs.pagerank_timeline_run(spark, s.src, s.params, store)


def resume_rating_replay(spark: SparkSession, location: str) -> DataFrame:
    """The rating history computed in two runs: stopped mid-calendar, then resumed from the stored state."""
    s, store = _preprocessed(spark, location)
    runs.rating_history_run(spark, s.src, s.params, store, through_week=s.params.n_weeks // 2 - 3)
    return runs.rating_history_run(spark, s.src, s.params, store)


def pagerank_sequential(spark: SparkSession, location: str) -> DataFrame:
    """Warm-started weekly PageRank with the loose stopping rule and keep-previous fallback."""
    from knowhow.operators import graph as gr

    s = _stages(spark, location)
    return gr.sequential_pagerank_of_weeks(s.weekly_edges, s.params)
