"""Bayesian skill ratings of answerers, replayed match by match per tag.

Each ranked question is a match among its answerers; an accepted answerer
also beats the asker one-on-one. Matches of one tag depend on each other
through the ratings they write, so the replay is a fold: the tag's matches are
co-located by a hash of the tag, sorted by ``(creation_date, id)`` within the
partition and streamed through ``mapInPandas`` batch by batch, keeping only
that tag's ratings in memory. Tags never interact, and a partition may hold
several tags, so the fold resets its state whenever the tag changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knowhow.config import Params, TrueSkillParams
from knowhow.functions import trueskill as ts
from knowhow.operators.rankings import with_week

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
    ]
)


def rating_roster(rankings: DataFrame, cohort: DataFrame, judges: DataFrame, params: Params) -> DataFrame:
    """Everyone ranked under each cohort tag, at the initial rating.

    ``judge_date`` is the member's judge date for cohort members and null for
    everyone else. Returns ``(tag, user_id, judge_date, ts, mu, sigma)``.
    """
    tags = cohort.select("tag").distinct()
    ranked = (
        rankings.select(F.explode("tags").alias("tag"), "rank_id")
        .join(F.broadcast(tags), "tag", "left_semi")
        .select("tag", F.explode("rank_id").alias("user_id"))
        .distinct()
    )
    p = params.trueskill
    return ranked.join(judges.select("tag", "user_id", "judge_date"), ["tag", "user_id"], "left").select(
        "tag",
        "user_id",
        "judge_date",
        F.lit(0.0).alias("ts"),
        F.lit(p.mu).alias("mu"),
        F.lit(p.sigma).alias("sigma"),
    )


def weekly_matches(rankings: DataFrame, roster: DataFrame, params: Params) -> DataFrame:
    """One match per ranking and cohort tag in a replayed week.

    ``asker_known`` tells whether the asker is on that tag's roster. Returns
    ``(tag, week, creation_date, id, rank_id, rank, asker_id, accept_id,
    asker_known)``.
    """
    tags = roster.select("tag").distinct()
    known = roster.select("tag", F.col("user_id").alias("asker_id"), F.lit(True).alias("known"))
    m = (
        with_week(rankings, params)
        .where((F.col("week") >= 0) & (F.col("week") < params.n_weeks))
        .select("week", "creation_date", "id", "rank_id", "rank", "asker_id", "accept_id", F.explode("tags").alias("tag"))
        .join(F.broadcast(tags), "tag", "left_semi")
    )
    return m.join(known, ["tag", "asker_id"], "left").select(
        "tag",
        "week",
        "creation_date",
        "id",
        "rank_id",
        "rank",
        "asker_id",
        "accept_id",
        F.coalesce("known", F.lit(False)).alias("asker_known"),
    )


def pandas_batch(cols: dict[str, list], schema: T.StructType) -> pd.DataFrame:
    """A pandas batch with the dtypes of ``schema``."""
    dtypes = {T.StringType: object, T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64"}
    return pd.DataFrame({f.name: pd.Series(cols[f.name], dtype=dtypes[type(f.dataType)]) for f in schema.fields})


def acceptance_duels(matches: DataFrame, params: Params) -> DataFrame:
    """Rating of each accepted answerer who beats the asker, every player at the initial rating.

    Applies to matches whose accepted answerer is ranked; the asker plays at
    the initial rating when known and at the fixed low rating otherwise, and
    never changes. Returns ``(tag, id, user_id, mu, sigma)``.
    """
    p = params.trueskill
    eligible = matches.where(F.col("accept_id").isNotNull() & F.array_contains("rank_id", F.col("accept_id")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = ts.duel((p.mu, p.sigma), (p.mu, p.sigma), p)
        unknown = ts.duel((p.mu, p.sigma), (p.unknown_mu, p.unknown_sigma), p)
        for pdf in batches:
            res = [known if k else unknown for k in pdf["asker_known"]]
            yield pd.DataFrame(
                {
                    "tag": pdf["tag"],
                    "id": pdf["id"],
                    "user_id": pdf["accept_id"].astype("int64"),
                    "mu": [r[0] for r in res],
                    "sigma": [r[1] for r in res],
                }
            )

    return eligible.select("tag", "id", "accept_id", "asker_known").mapInPandas(run, UPDATE_SCHEMA)


def ranked_match_updates(matches: DataFrame, params: Params) -> DataFrame:
    """Free-for-all update of every match with two or more entries, all at the initial rating.

    Equal ranks are draws. A user listed twice ends with the later,
    worse-ranked entry's result. Returns ``(tag, id, user_id, mu, sigma)``.
    """
    p = params.trueskill

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: dict[str, list] = {"tag": [], "id": [], "user_id": [], "mu": [], "sigma": []}
            for tag, mid, users, ranks in zip(pdf["tag"], pdf["id"], pdf["rank_id"], pdf["rank"]):
                n = len(users)
                post = ts.rate_ranked([p.mu] * n, [p.sigma] * n, [int(r) for r in ranks], p)
                final: dict[int, tuple[float, float]] = {}
                for u, r in zip(users, post):
                    final[int(u)] = r
                for u, (mu, sigma) in final.items():
                    out["tag"].append(tag)
                    out["id"].append(mid)
                    out["user_id"].append(u)
                    out["mu"].append(mu)
                    out["sigma"].append(sigma)
            yield pandas_batch(out, UPDATE_SCHEMA)

    return (
        matches.where(F.size("rank_id") >= 2)
        .select("tag", "id", "rank_id", "rank")
        .mapInPandas(run, UPDATE_SCHEMA)
    )


def apply_match(
    ratings: dict[int, tuple[float, float]],
    users: list[int],
    ranks: list[int],
    asker: int,
    accept: int | None,
    asker_known: bool,
    p: TrueSkillParams,
) -> list[int]:
    """Apply one match to ``ratings`` in place; returns the users whose rating changed.

    First the acceptance duel, when the accepted answerer is ranked (only the
    winner changes; an asker off the roster plays at the fixed low rating),
    then the free-for-all update of all ranked entries on the ratings after
    the duel. A user listed twice keeps the later entry's result.
    """
    initial = (p.mu, p.sigma)
    changed = []
    if accept is not None and accept in users:
        loser = ratings.get(asker, initial) if asker_known else (p.unknown_mu, p.unknown_sigma)
        ratings[accept] = ts.duel(ratings.get(accept, initial), loser, p)
        changed.append(accept)
    if len(users) >= 2:
        prior = [ratings.get(u, initial) for u in users]
        post = ts.rate_ranked([m for m, _ in prior], [s for _, s in prior], ranks, p)
        for u, r in zip(users, post):
            ratings[u] = r
            changed.append(u)
    return changed


def _replay_partition(p: TrueSkillParams):
    """The per-partition fold: state rows seed ratings, matches update them in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tag = None
        week = None
        ratings: dict[int, tuple[float, float]] = {}
        changed: dict[int, tuple[float, float]] = {}
        out: dict[str, list] = {"tag": [], "week": [], "user_id": [], "mu": [], "sigma": []}

        def flush():
            for u, (mu, sigma) in changed.items():
                out["tag"].append(tag)
                out["week"].append(week)
                out["user_id"].append(u)
                out["mu"].append(mu)
                out["sigma"].append(sigma)
            changed.clear()

        for pdf in batches:
            cols = [pdf[c].tolist() for c in ("tag", "kind", "week", "user_id", "mu", "sigma", "rank_id", "rank", "asker_id", "accept_id", "asker_known")]
            for r_tag, kind, r_week, uid, mu, sigma, rank_id, rank, asker, accept, asker_known in zip(*cols):
                if r_tag != tag:
                    flush()
                    tag, week = r_tag, None
                    ratings = {}
                if kind == 0:
                    ratings[int(uid)] = (float(mu), float(sigma))
                    continue
                if r_week != week:
                    flush()
                    week = r_week
                acc = None if accept is None or pd.isna(accept) else int(accept)
                users = [int(u) for u in rank_id]
                for u in apply_match(ratings, users, [int(x) for x in rank], int(asker), acc, bool(asker_known), p):
                    changed[u] = ratings[u]
            if len(out["tag"]) >= 10_000:
                yield pandas_batch(out, HISTORY_SCHEMA)
                out = {k: [] for k in out}
        flush()
        if out["tag"]:
            yield pandas_batch(out, HISTORY_SCHEMA)

    return run


def rating_replay(matches: DataFrame, params: Params, state: DataFrame | None = None) -> DataFrame:
    """Replay every match of each tag in ``(creation_date, id)`` order, carrying ratings forward.

    A match first applies its acceptance duel (when the accepted answerer is
    ranked), changing only the winner, then the free-for-all update on the
    ratings after the duel. ``state`` (``tag, user_id, mu, sigma``) seeds the
    ratings, for resuming after the weeks it covers. Returns ``(tag, week,
    user_id, mu, sigma)``: a row per user updated in a week, with the rating at
    that week's end.
    """
    p = params.trueskill
    m = matches.select(
        "tag",
        F.lit(1).alias("kind"),
        "week",
        "creation_date",
        "id",
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("double").alias("mu"),
        F.lit(None).cast("double").alias("sigma"),
        "rank_id",
        "rank",
        "asker_id",
        "accept_id",
        "asker_known",
    )
    if state is not None:
        s = state.select(
            "tag",
            F.lit(0).alias("kind"),
            F.lit(None).cast("int").alias("week"),
            F.lit(None).cast("timestamp").alias("creation_date"),
            F.lit(None).cast("long").alias("id"),
            "user_id",
            "mu",
            "sigma",
            F.lit(None).cast("array<bigint>").alias("rank_id"),
            F.lit(None).cast("array<bigint>").alias("rank"),
            F.lit(None).cast("long").alias("asker_id"),
            F.lit(None).cast("long").alias("accept_id"),
            F.lit(None).cast("boolean").alias("asker_known"),
        )
        m = s.unionByName(m)
    n_part = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        m.repartition(n_part, "tag")
        .sortWithinPartitions("tag", "kind", "creation_date", "id", "user_id")
        .mapInPandas(_replay_partition(p), HISTORY_SCHEMA)
    )


def latest_ratings(history: DataFrame, through_week: int | None = None) -> DataFrame:
    """Each user's last rating in ``history`` up to ``through_week``: ``(tag, user_id, mu, sigma, week)``."""
    h = history if through_week is None else history.where(F.col("week") <= through_week)
    return h.groupBy("tag", "user_id").agg(
        F.max_by(F.struct("mu", "sigma"), "week").alias("r"), F.max("week").alias("week")
    ).select("tag", "user_id", "r.mu", "r.sigma", "week")


def rating_at_judge_date(history: DataFrame, roster: DataFrame, params: Params) -> DataFrame:
    """Conservative skill ``mu - 3 sigma`` at the end of each member's judge week.

    Uses the latest replayed rating with ``week <= judge week``; a member not
    rated by then, or judged outside the replayed calendar, gets 0. Returns
    ``(tag, user_id, judge_date, ts)`` for roster rows with a judge date.
    """
    from knowhow.functions.time import week_of_date

    members = roster.where(F.col("judge_date").isNotNull()).select(
        "tag", "user_id", "judge_date", week_of_date("judge_date", params.origin, params.week_days).alias("jw")
    )
    h = history.select("tag", "user_id", "week", "mu", "sigma")
    rated = (
        members.join(h, ["tag", "user_id"])
        .where(F.col("week") <= F.col("jw"))
        .groupBy("tag", "user_id")
        .agg(F.max_by(F.col("mu") - 3.0 * F.col("sigma"), "week").alias("rated_ts"))
    )
    in_calendar = (F.col("jw") >= 0) & (F.col("jw") < params.n_weeks)
    return members.join(rated, ["tag", "user_id"], "left").select(
        "tag",
        "user_id",
        "judge_date",
        F.when(in_calendar, F.coalesce("rated_ts", F.lit(0.0))).otherwise(F.lit(0.0)).alias("ts"),
    )
