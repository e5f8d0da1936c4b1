"""Property tests of the numeric kernels on generated inputs (no Spark needed)."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from knowhow.config import TrueSkillParams
from knowhow.functions import trueskill as ts
from knowhow.operators.graph import power_iteration, warm_power_iteration

edge_lists = st.lists(
    st.tuples(st.integers(1, 8), st.integers(1, 8), st.integers(1, 5)), min_size=1, max_size=25
)


def _solve(src, tar, w, damping=0.85):
    nodes = np.unique(np.concatenate([src, tar]))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, x in zip(src, tar, w):
        m[idx[t], idx[s]] += x
        out[idx[s]] += x
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    x = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return nodes, x / x.sum()


@settings(max_examples=60, deadline=None)
@given(edge_lists)
def test_power_iteration_matches_linear_solve(edges):
    src = np.array([e[0] for e in edges], dtype=np.int64)
    tar = np.array([e[1] for e in edges], dtype=np.int64)
    w = np.array([e[2] for e in edges], dtype=np.float64)
    nodes, x = power_iteration(src, tar, w, 0.85, 1e-12, 2000)
    ref_nodes, ref = _solve(src, tar, w)
    assert list(nodes) == list(ref_nodes)
    assert abs(x.sum() - 1) < 1e-9
    assert np.allclose(x, ref, rtol=1e-6)
    scaled_nodes, scaled = power_iteration(src, tar, w * 3.5, 0.85, 1e-12, 2000)
    assert np.allclose(scaled, x, rtol=1e-9)
    _, warm, ok = warm_power_iteration(src, tar, w, nodes[:1], np.array([0.9]), 0.85, 1e-9, 2000)
    assert ok and np.allclose(warm, ref, rtol=1e-4)


ratings = st.tuples(st.floats(0, 50), st.floats(0.5, 9))


@settings(max_examples=60, deadline=None)
@given(ratings, ratings)
def test_duel_winner_gains_and_gets_surer(winner, loser):
    p = TrueSkillParams()
    mu, sigma = ts.duel(winner, loser, p)
    # The gain of a near-certain win is too small for a double to show.
    assert mu > winner[0] if winner[0] - loser[0] < 20 else mu >= winner[0]
    assert sigma < np.sqrt(winner[1] ** 2 + p.tau**2)
    both = ts.rate_ranked([winner[0], loser[0]], [winner[1], loser[1]], [1, 2], p)
    assert np.allclose(both[0], (mu, sigma), rtol=1e-9)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=2, max_size=8))
def test_ranked_match_orders_and_shrinks(rank_draws):
    p = TrueSkillParams()
    ranks = sorted(rank_draws)
    n = len(ranks)
    post = ts.rate_ranked([p.mu] * n, [p.sigma] * n, ranks, p)
    prior_sd = np.sqrt(p.sigma**2 + p.tau**2)
    assert all(s < prior_sd for _, s in post)
    for i in range(n - 1):
        if ranks[i] < ranks[i + 1]:
            assert post[i][0] > post[i + 1][0] - 1e-9
    assert abs(sum(m for m, _ in post) - n * p.mu) < 1e-6 * n
