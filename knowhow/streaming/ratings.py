"""Streamed skill replay: per-tag rating state across micro-batches.

Matches (rows of ``weekly_matches``) arrive roughly in question-date order,
possibly out of order within a week. Each tag's state holds its ratings and
the matches of weeks not yet closed; when the event-time watermark passes a
week's end, that week's matches are applied in ``(creation_date, id)`` order
and the changed ratings are emitted. The result equals the batch replay.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from knowhow.config import Params
from knowhow.operators.ratings import HISTORY_SCHEMA, apply_match, pandas_batch

STATE_SCHEMA = "ratings string, pending string"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def replay_closed_weeks(matches: DataFrame, params: Params, lateness: str | None = None) -> DataFrame:
    """Streaming replay keyed by tag; emits ``(tag, week, user_id, mu, sigma)`` per closed week.

    A week closes ``lateness`` after its end, by default a week: matches may come
    in any order within their week.
    """
    p = params.trueskill
    week_ms = params.week_days * 86_400_000
    origin_ms = params.origin_day * 86_400_000

    def week_end_ms(week: int) -> int:
        return origin_ms + (week + 1) * week_ms

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        tag = key[0]
        if state.exists:
            raw_ratings, raw_pending = state.get
            ratings = {int(k): tuple(v) for k, v in json.loads(raw_ratings).items()}
            pending = json.loads(raw_pending)
        else:
            ratings, pending = {}, []
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.rank_id is None or len(row.rank_id) == 0:
                    continue
                accept = None if pd.isna(row.accept_id) else int(row.accept_id)
                pending.append(
                    [int(row.week), int((row.creation_date.to_pydatetime().replace(tzinfo=timezone.utc) - _EPOCH).total_seconds() * 1e6),
                     int(row.id), [int(u) for u in row.rank_id], [int(r) for r in row.rank], int(row.asker_id), accept,
                     bool(row.asker_known)]
                )
        watermark = state.getCurrentWatermarkMs()
        closed = sorted({m[0] for m in pending if week_end_ms(m[0]) <= watermark})
        out = {"tag": [], "week": [], "user_id": [], "mu": [], "sigma": []}
        for week in closed:
            changed: dict[int, tuple[float, float]] = {}
            for m in sorted((m for m in pending if m[0] == week), key=lambda m: (m[1], m[2])):
                for u in apply_match(ratings, m[3], m[4], m[5], m[6], m[7], p):
                    changed[u] = ratings[u]
            for u, (mu, sigma) in changed.items():
                out["tag"].append(tag)
                out["week"].append(week)
                out["user_id"].append(u)
                out["mu"].append(mu)
                out["sigma"].append(sigma)
        pending = [m for m in pending if m[0] not in set(closed)]
        state.update((json.dumps({str(k): v for k, v in ratings.items()}), json.dumps(pending)))
        if pending:
            state.setTimeoutTimestamp(max(week_end_ms(min(m[0] for m in pending)), watermark + 1))
        if out["tag"]:
            yield pandas_batch(out, HISTORY_SCHEMA)

    return (
        matches.withWatermark("creation_date", lateness or f"{params.week_days} days")
        .groupBy("tag")
        .applyInPandasWithState(step, HISTORY_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )


__all__ = ["replay_closed_weeks"]
