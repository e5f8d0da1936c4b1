"""Run parameters shared by every stage of the expert-prediction pipeline.

One frozen object carries every constant, so that a whole run (preprocessing,
both rating replays and the export) sees the same ``as_of`` date and the same
windows. Nothing in the library reads the clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

UTC = timezone.utc
MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class TrueSkillParams:
    """Bayesian skill model constants (Herbrich, Minka and Graepel, 2006)."""

    mu: float = 25.0
    sigma: float = 25.0 / 3.0
    beta: float = 25.0 / 6.0
    tau: float = 25.0 / 300.0
    draw_probability: float = 0.2
    # Rating an asker plays with when they are not on the tag's roster.
    unknown_mu: float = 8.3333
    unknown_sigma: float = 2.7778
    # Expectation propagation along a ranked chain stops when no message moves
    # by more than this, or after this many sweeps.
    ep_tolerance: float = 1e-8
    ep_max_sweeps: int = 500


@dataclass(frozen=True)
class PageRankParams:
    """Weighted PageRank constants."""

    damping: float = 0.85
    # A graph is converged when no node's value changes by more than this
    # fraction of itself in one iteration.
    tolerance: float = 1e-9
    max_iterations: int = 400
    # Iterations chained lazily between convergence checks and checkpoints.
    check_every: int = 10
    # Graphs with at most this many edges are solved inside one task; larger
    # ones are iterated as distributed joins. The bound keeps every task's
    # input proven small.
    max_local_edges: int = 2_000_000


@dataclass(frozen=True)
class Params:
    """Every parameter of a run. ``as_of`` is required."""

    as_of: date
    period: int = 120
    horizon: int = 600
    data_lag: int = 30
    origin: date = date(2008, 7, 31)
    week_days: int = 7
    top_k: int = 10
    min_tag_count: int = 10_000
    min_similarity: float = 0.2
    min_relevance: float = 0.4
    min_answers: int = 3
    expert_threshold: int = 100
    pagerank: PageRankParams = field(default_factory=PageRankParams)
    trueskill: TrueSkillParams = field(default_factory=TrueSkillParams)

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)

    @property
    def user_cutoff(self) -> datetime:
        """Latest sign-up considered: horizon plus data lag before ``as_of``, at midnight UTC."""
        d = self.as_of - timedelta(days=self.horizon + self.data_lag)
        return datetime(d.year, d.month, d.day, tzinfo=UTC)

    @property
    def activity_cutoff(self) -> datetime:
        """End of the first ``period`` days of the latest users, at midnight UTC."""
        return self.user_cutoff + timedelta(days=self.period)

    @property
    def n_weeks(self) -> int:
        """Number of whole weeks replayed from ``origin``; the partial last week is skipped."""
        days = (self.as_of - self.origin).days
        return max(0, (days - (self.horizon + self.data_lag - 1) + self.period) // self.week_days)

    @property
    def origin_day(self) -> int:
        """``origin`` as days since 1970-01-01."""
        return (self.origin - date(1970, 1, 1)).days


def micros(ts: datetime) -> int:
    """Microseconds since the epoch of an aware or UTC-naive datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return (ts - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
