"""Bayesian skill updates for ranked matches of one-player teams.

Implements the model of Herbrich, Minka and Graepel, *TrueSkill: A Bayesian
Skill Rating System* (NIPS 2006): each player's performance is their skill
plus Gaussian noise, neighbours in rank order must differ by more than a draw
margin (a win) or by at most it (a draw), and expectation propagation along
the chain of neighbour differences is iterated to its fixed point. Gaussians
are kept in natural parameters (precision, precision times mean).
"""

from __future__ import annotations

import math
from statistics import NormalDist

from knowhow.config import TrueSkillParams

_SQRT2 = math.sqrt(2.0)
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
_TAIL = -30.0


def draw_margin(params: TrueSkillParams, players: int = 2) -> float:
    """Performance difference below which two players draw."""
    return NormalDist().inv_cdf((params.draw_probability + 1.0) / 2.0) * math.sqrt(players) * params.beta


def _pdf(x: float) -> float:
    return _INV_SQRT_2PI * math.exp(-0.5 * x * x)


def _cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / _SQRT2)


def _mills(x: float) -> float:
    """``cdf(x) / pdf(x)`` for very negative ``x``, by its asymptotic series."""
    x2 = x * x
    return (1.0 - 1.0 / x2 + 3.0 / (x2 * x2) - 15.0 / (x2 * x2 * x2)) / -x


def v_win(t: float, e: float) -> float:
    x = t - e
    if x < _TAIL:
        return 1.0 / _mills(x)
    return _pdf(x) / _cdf(x)


def w_win(t: float, e: float) -> float:
    v = v_win(t, e)
    return v * (v + t - e)


def _draw_terms(t: float, e: float) -> tuple[float, float]:
    """``(v, w)`` of a draw for ``t >= 0``."""
    a, b = e - t, -e - t
    if a < _TAIL:
        r = math.exp(0.5 * (a * a - b * b))
        den = _mills(a) - r * _mills(b)
        v = (r - 1.0) / den
        return v, v * v + (a - b * r) / den
    den = _cdf(a) - _cdf(b)
    v = (_pdf(b) - _pdf(a)) / den
    return v, v * v + (a * _pdf(a) - b * _pdf(b)) / den


def v_draw(t: float, e: float) -> float:
    v, _ = _draw_terms(abs(t), e)
    return -v if t < 0 else v


def w_draw(t: float, e: float) -> float:
    return _draw_terms(abs(t), e)[1]


def _sum_message(pi1: float, tau1: float, c1: float, pi2: float, tau2: float, c2: float) -> tuple[float, float]:
    """Message to ``y = c1 * x1 + c2 * x2`` from Gaussians on ``x1`` and ``x2``."""
    if pi1 <= 0.0 or pi2 <= 0.0:
        return 0.0, 0.0
    var = c1 * c1 / pi1 + c2 * c2 / pi2
    mean = c1 * tau1 / pi1 + c2 * tau2 / pi2
    return 1.0 / var, mean / var


def rate_ranked(
    mus: list[float], sigmas: list[float], ranks: list[int], params: TrueSkillParams
) -> list[tuple[float, float]]:
    """Posterior ``(mu, sigma)`` of each player of a ranked match, in input order.

    Players are chained in the given order, which must be by rank (ties keep
    their order). Equal neighbouring ranks are draws. ``tau^2`` is added to
    every prior variance first.
    """
    n = len(mus)
    beta2 = params.beta * params.beta
    tau2 = params.tau * params.tau
    prior_var = [s * s + tau2 for s in sigmas]
    if n < 2:
        return [(mus[i], math.sqrt(prior_var[i])) for i in range(n)]
    eps = draw_margin(params)
    # Skill-to-performance messages.
    perf_pi = [1.0 / (v + beta2) for v in prior_var]
    perf_tau = [mus[i] * perf_pi[i] for i in range(n)]
    # Messages from difference factor j to its left (p_j) and right (p_{j+1}) performance.
    left_pi, left_tau = [0.0] * (n - 1), [0.0] * (n - 1)
    right_pi, right_tau = [0.0] * (n - 1), [0.0] * (n - 1)
    trunc_pi, trunc_tau = [0.0] * (n - 1), [0.0] * (n - 1)
    draws = [ranks[j] == ranks[j + 1] for j in range(n - 1)]

    def update(j: int) -> float:
        # Cavities of the two performances, excluding this factor's own messages.
        a_pi = perf_pi[j] + (right_pi[j - 1] if j > 0 else 0.0)
        a_tau = perf_tau[j] + (right_tau[j - 1] if j > 0 else 0.0)
        b_pi = perf_pi[j + 1] + (left_pi[j + 1] if j + 1 < n - 1 else 0.0)
        b_tau = perf_tau[j + 1] + (left_tau[j + 1] if j + 1 < n - 1 else 0.0)
        d_pi, d_tau = _sum_message(a_pi, a_tau, 1.0, b_pi, b_tau, -1.0)
        sqrt_pi = math.sqrt(d_pi)
        t, e = d_tau / sqrt_pi, eps * sqrt_pi
        if draws[j]:
            v, w = v_draw(t, e), w_draw(t, e)
        else:
            v, w = v_win(t, e), w_win(t, e)
        denom = 1.0 - w
        new_pi = d_pi / denom
        new_tau = (d_tau + sqrt_pi * v) / denom
        m_pi, m_tau = new_pi - d_pi, new_tau - d_tau
        delta = max(abs(m_pi - trunc_pi[j]), abs(m_tau - trunc_tau[j]))
        trunc_pi[j], trunc_tau[j] = m_pi, m_tau
        # p_j = d_j + p_{j+1};  p_{j+1} = p_j - d_j.
        left_pi[j], left_tau[j] = _sum_message(m_pi, m_tau, 1.0, b_pi, b_tau, 1.0)
        right_pi[j], right_tau[j] = _sum_message(a_pi, a_tau, 1.0, m_pi, m_tau, -1.0)
        return delta

    for _ in range(params.ep_max_sweeps):
        delta = 0.0
        for j in range(n - 1):
            delta = max(delta, update(j))
        for j in range(n - 2, -1, -1):
            delta = max(delta, update(j))
        if delta <= params.ep_tolerance:
            break

    result = []
    for i in range(n):
        m_pi = (right_pi[i - 1] if i > 0 else 0.0) + (left_pi[i] if i < n - 1 else 0.0)
        m_tau = (right_tau[i - 1] if i > 0 else 0.0) + (left_tau[i] if i < n - 1 else 0.0)
        if m_pi > 0.0:
            s_var = 1.0 / m_pi + beta2
            s_pi, s_tau = 1.0 / s_var, (m_tau / m_pi) / s_var
        else:
            s_pi, s_tau = 0.0, 0.0
        post_pi = 1.0 / prior_var[i] + s_pi
        post_tau = mus[i] / prior_var[i] + s_tau
        result.append((post_tau / post_pi, math.sqrt(1.0 / post_pi)))
    return result


def duel(winner: tuple[float, float], loser: tuple[float, float], params: TrueSkillParams) -> tuple[float, float]:
    """Winner's posterior ``(mu, sigma)`` after beating ``loser`` one-on-one (closed form)."""
    tau2, beta2 = params.tau * params.tau, params.beta * params.beta
    var_w = winner[1] ** 2 + tau2
    var_l = loser[1] ** 2 + tau2
    c = math.sqrt(2.0 * beta2 + var_w + var_l)
    eps = draw_margin(params)
    t, e = (winner[0] - loser[0]) / c, eps / c
    v, w = v_win(t, e), w_win(t, e)
    return winner[0] + v * var_w / c, math.sqrt(var_w * (1.0 - w * var_w / (c * c)))
