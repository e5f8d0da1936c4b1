"""Small hand-built inputs with known results, including odd rows (nulls, repeats, boundaries).

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from knowhow.config import PageRankParams, Params
from knowhow.functions.time import span_days
from knowhow.operators import features as ft
from knowhow.operators import graph as gr
from knowhow.operators import rankings as rk
from knowhow.operators import ratings as rt
from knowhow.operators import scores as sc
from knowhow.operators import tags as tg
from knowhow.operators import text as tx
from knowhow.sources.tables import ANSWERS, QUESTIONS, TAGS, USERS, VOTES

UTC = timezone.utc
PARAMS = Params(as_of=date(2011, 12, 31))
SIGNUP = datetime(2008, 8, 1, 12, 0, tzinfo=UTC)


def ts(d: datetime, days: float = 0.0) -> datetime:
    return d + timedelta(days=days)


def users_df(spark, rows):
    return spark.createDataFrame([(i, None, c, 1, None) for i, c in rows], USERS)


def answers_df(spark, rows):
    return spark.createDataFrame(rows, ANSWERS)


def votes_df(spark, rows):
    return spark.createDataFrame(rows, VOTES)


def questions_df(spark, rows):
    return spark.createDataFrame(rows, QUESTIONS)


def test_span_truncates_toward_zero(spark):
    events = [
        (datetime(2008, 7, 31, 12, tzinfo=UTC), -1),
        (datetime(2008, 8, 1, 0, tzinfo=UTC), 0),
        (datetime(2008, 11, 30, 11, tzinfo=UTC), 120),
        (datetime(2008, 11, 30, 12, tzinfo=UTC), 121),
    ]
    df = spark.createDataFrame([(SIGNUP, e) for e, _ in events], "s timestamp, e timestamp")
    got = [r[0] for r in df.select(span_days("s", "e")).collect()]
    assert got == [want for _, want in events]


def test_vote_windows_from_signup(spark):
    users = users_df(spark, [(7, SIGNUP)])
    answers = answers_df(
        spark,
        [
            (1, 100, 7, ts(SIGNUP, 5), None, "<p>a</p>"),
            (2, 100, 7, ts(SIGNUP, 6), None, "<p>b</p>"),
            (3, 100, 7, ts(SIGNUP, 200), None, "<p>c</p>"),
            (4, 100, None, ts(SIGNUP, 5), None, None),
            (5, 100, 7, ts(SIGNUP, 5), ts(SIGNUP, 5), None),
        ],
    )
    votes_spec = [(1, 2, 10), (1, 5, 20), (1, 2, 100), (1, 3, 110), (1, 2, 300), (1, 1, 400), (1, 2, 601), (3, 2, 201)]
    rows = [(i, post, vt, ts(SIGNUP, day)) for i, (post, vt, day) in enumerate(votes_spec)]
    rows.append(rows[0])  # a repeated delivery of the first vote
    votes = votes_df(spark, rows)
    early = sc.early_answers(answers, users, PARAMS, PARAMS.horizon)
    assert sorted(r.id for r in early.collect()) == [1, 2, 3]
    avs = {r.id: (r.score600, r.score120, r.acception) for r in sc.answer_vote_scores(early, votes, PARAMS).collect()}
    assert avs == {1: (2, 1, 1), 3: (1, 0, 0)}
    scores = {r.id: (r.score, r.acception) for r in sc.answer_scores(early, sc.answer_vote_scores(early, votes, PARAMS), PARAMS).collect()}
    assert scores == {1: (1, 1), 2: (0, 0)}


def test_user_cutoff_excludes_late_signups(spark):
    late = PARAMS.user_cutoff + timedelta(seconds=1)
    users = users_df(spark, [(1, PARAMS.user_cutoff), (2, late)])
    answers = answers_df(spark, [(10, 5, 1, ts(PARAMS.user_cutoff, 1), None, None), (11, 5, 2, ts(late, 1), None, None)])
    assert [r.id for r in sc.early_answers(answers, users, PARAMS, 600).collect()] == [10]


@pytest.mark.parametrize(
    "body, entropy, word_cnt, body_len",
    [
        ("<p>The cat, the dog.</p>", 1.5, 4, 3),
        ("<p>Use <code>x = 1</code> now</p>", 1.0, 2, 2),
        ("don't re-run a &amp; b2", 2.0, 4, 4),
        ("<blockquote>a <code>b</code> c</blockquote>", 0.0, 1, 1),
        ("one\r\ntwo", 0.0, 1, 1),
    ],
)
def test_text_measures(spark, body, entropy, word_cnt, body_len):
    df = spark.createDataFrame([(1, body)], "id long, body string")
    rows = tx.text_measures(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.entropy == pytest.approx(entropy)
    assert str(r.entropy) != "-0.0"
    assert (r.word_cnt, r.body_len) == (word_cnt, body_len)


def test_text_without_words_has_no_row(spark):
    df = spark.createDataFrame([(1, "<pre><code>x</code></pre>"), (2, None)], "id long, body string")
    assert tx.text_measures(df).count() == 0


def test_term_frequencies_agree_with_entropy(spark, small_dir):
    answers = spark.read.parquet(f"{small_dir}/posts_answers.parquet").select("id", "body")
    tf = tx.term_frequencies(tx.tokenize(tx.clean_html(answers)))
    by_id = tf.groupBy("id").agg(
        (-F.sum(F.col("freq") * F.log2("freq"))).alias("e"), F.sum("cnt").alias("c"), F.count(F.lit(1)).alias("n"),
        F.sum("freq").alias("total"),
    )
    joined = tx.text_measures(answers).join(by_id, "id", "full")
    bad = joined.where(
        (F.abs(F.col("entropy") - F.col("e")) > 1e-9)
        | (F.col("word_cnt") != F.col("c"))
        | (F.col("body_len") != F.col("n"))
        | (F.abs(F.col("total") - 1) > 1e-9)
        | F.col("entropy").isNull()
        | F.col("e").isNull()
    )
    assert bad.count() == 0
    laws = tx.text_measures(answers).where(
        (F.col("entropy") < 0) | (F.col("entropy") > F.log2("body_len") + 1e-12) | (F.col("body_len") > F.col("word_cnt"))
    )
    assert laws.count() == 0


def _tag_fixture(spark, counts):
    tag_sets = [["a", "b"], ["a", "b"], ["a"], ["a", "c"], ["c"], ["c"], ["a", "d"]]
    q = questions_df(
        spark,
        [
            (i, "t", 1, datetime(2009, 1, 1, tzinfo=UTC), "|".join(t), None, 1, 0, None, 1)
            for i, t in enumerate(tag_sets)
        ],
    )
    tags = spark.createDataFrame([(i, n, c) for i, (n, c) in enumerate(counts.items())], TAGS)
    return q, tags


def test_tag_relation_and_relevance(spark):
    params = PARAMS.with_(top_k=1, min_tag_count=1)
    q, tags = _tag_fixture(spark, {"a": 5, "b": 2, "c": 3, "d": 1})
    rel = tg.tag_relation(tg.tag_cooccurrence(q, tags, 1, 1), tags, params)
    assert {(r.source, r.target): r.weight for r in rel.collect()} == {("a", "a"): 1.0, ("b", "a"): 1.0, ("c", "a"): 0.333}
    relevance = {r.id: r.weight for r in tg.question_relevance(q, rel, params).collect()}
    assert relevance == {0: 1.0, 1: 1.0, 2: 1.0, 3: 1.0, 6: 1.0}
    q2, tags2 = _tag_fixture(spark, {"a": 6, "b": 2, "c": 3, "d": 1})
    rel2 = {(r.source, r.target): r.weight for r in tg.tag_relation(tg.tag_cooccurrence(q2, tags2, 1, 1), tags2, params).collect()}
    assert rel2[("a", "a")] == 0.833


def test_top_tags_break_ties_by_name(spark):
    tags = spark.createDataFrame([(1, "b", 5), (2, "a", 5), (3, "c", 9), (4, "A", 5)], TAGS)
    assert [r.tag_name for r in tg.top_tags(tags, 3).collect()] == ["c", "A", "a"]


def test_rankings_edges_and_accept(spark):
    day1 = datetime(2009, 3, 2, 0, 0, tzinfo=UTC)
    users = users_df(spark, [(u, datetime(2008, 8, 1, tzinfo=UTC)) for u in (1, 2, 3, 4, 9)])
    q = questions_df(spark, [(50, "t", 9, day1, "x", None, 5, 0, 502, 1)])
    a = answers_df(
        spark,
        [
            (501, 50, 1, ts(day1, 0.5), None, None),
            (502, 50, 2, ts(day1, 0.375), None, None),
            (503, 50, 3, ts(day1, 0.75), None, None),
            (504, 50, 4, ts(day1, 1.1), None, None),
            (505, 50, 1, ts(day1, 1.2), None, None),
        ],
    )
    scores = spark.createDataFrame([(501, 5), (502, 2), (503, 2), (504, 2)], "id long, scores long")
    ranks = rk.answer_ranks(a, users, scores, PARAMS)
    hot = spark.createDataFrame([(50, ["x"])], "id long, tags array<string>")
    qr = rk.question_rankings(hot, ranks, q)
    row = qr.collect()[0]
    assert (row.rank_id, row.rank) == ([1, 2, 3, 4, 1], [1, 2, 2, 3, 4])
    acc = rk.accepted_answerers(qr, a).collect()[0]
    assert acc.accept_id == 2
    edges = {(r.src, r.tar): r.weight for r in rk.weekly_edges(rk.accepted_answerers(qr, a), PARAMS).collect()}
    assert edges == {(2, 1): 1, (3, 1): 1, (4, 1): 1, (4, 2): 1, (4, 3): 1, (1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 1}
    q_self = questions_df(spark, [(50, "t", 2, day1, "x", None, 5, 0, 502, 1)])
    assert rk.accepted_answerers(rk.question_rankings(hot, ranks, q_self), a).collect()[0].accept_id is None


def _solve(edges: list[tuple[int, int, float]]) -> dict[int, float]:
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    x = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    x = x / x.sum()
    return {node: x[idx[node]] * n for node in nodes}


@pytest.mark.parametrize(
    "edges, expected",
    [
        ([(2, 1, 1)], {1: 1.298246, 2: 0.701754}),
        ([(2, 1, 1), (3, 1, 1), (3, 2, 1)], {1: 1.562608, 2: 0.844653, 3: 0.592739}),
        ([(2, 1, 1), (3, 1, 3), (3, 2, 1)], {1: 1.640031, 2: 0.745294, 3: 0.614675}),
    ],
)
def test_pagerank_matches_linear_solve(spark, edges, expected):
    df = spark.createDataFrame([("t", 0, s, d, w) for s, d, w in edges], "tag string, week int, src long, tar long, weight long")
    tl = gr.pagerank(df, ("tag", "week"), PageRankParams())
    n = len(expected)
    got = {r.user_id: r.pagerank * n for r in tl.collect()}
    exact = _solve(edges)
    for u, v in expected.items():
        assert got[u] == pytest.approx(v, rel=1e-4)
        assert exact[u] == pytest.approx(v, rel=1e-4)


def test_distributed_pagerank_equals_local(spark):
    edges = [("t", 0, 2, 1, 1), ("t", 0, 3, 1, 3), ("t", 0, 3, 2, 1), ("u", 1, 5, 6, 2), ("u", 1, 6, 6, 1)]
    df = spark.createDataFrame(edges, "tag string, week int, src long, tar long, weight long")
    local = {(r.tag, r.user_id): r.pagerank for r in gr.pagerank(df, ("tag", "week"), PageRankParams()).collect()}
    spread = gr.pagerank(df, ("tag", "week"), PageRankParams(max_local_edges=-1, tolerance=1e-7))
    got = {(r.tag, r.user_id): r.pagerank for r in spread.collect()}
    assert set(got) == set(local)
    for k, v in local.items():
        assert got[k] == pytest.approx(v, rel=1e-5)
    assert local[("t", 1)] * 3 == pytest.approx(1.640031, rel=1e-4)


def test_pagerank_laws_on_real_graphs(spark, small_dir):
    from knowhow.plans.stages import Stages

    s = Stages.from_location(spark, small_dir)
    ce = s.cumulative_edges.where(F.col("week").isin(40, 80))
    pr = gr.pagerank(ce, ("tag", "week"), s.params.pagerank)
    sums = pr.groupBy("tag", "week").agg(F.sum("pagerank").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)
    scaled = gr.pagerank(ce.withColumn("weight", F.col("weight") * 7), ("tag", "week"), s.params.pagerank)
    j = pr.join(scaled.withColumnRenamed("pagerank", "p2"), ["tag", "week", "user_id"])
    assert j.where(F.abs(F.col("pagerank") / F.col("p2") - 1) > 1e-6).count() == 0


def test_cumulative_edges_only_add_up(spark):
    p = PARAMS
    edges = spark.createDataFrame(
        [("t", 0, 1, 2, 1), ("t", 2, 1, 2, 3), ("t", 1, 3, 2, 1), ("t", 500, 4, 2, 1)],
        "tag string, week int, src long, tar long, weight long",
    )
    got = {(r.week, r.src): r.weight for r in rk.cumulative_edges(edges, p).where("week < 4").collect()}
    assert got == {(0, 1): 1, (1, 1): 1, (2, 1): 4, (3, 1): 4, (1, 3): 1, (2, 3): 1, (3, 3): 1}


def _matches(spark, rows):
    return spark.createDataFrame(
        rows,
        "tag string, week int, creation_date timestamp, id long, rank_id array<long>, rank array<long>, "
        "asker_id long, accept_id long, asker_known boolean",
    )


def test_rating_updates(spark):
    t = datetime(2009, 1, 1, tzinfo=UTC)
    m = _matches(
        spark,
        [
            ("x", 1, t, 1, [1, 2], [1, 2], 9, None, False),
            ("x", 1, t, 2, [1, 2, 3], [1, 2, 3], 9, None, False),
            ("x", 1, t, 3, [5], [1], 9, 5, True),
            ("x", 1, t, 4, [6], [1], 9, 6, False),
        ],
    )
    ffa = {(r.id, r.user_id): (r.mu, r.sigma) for r in rt.ranked_match_updates(m, PARAMS).collect()}
    assert ffa[(1, 1)] == pytest.approx((29.5929, 7.1484), rel=1e-4)
    assert ffa[(1, 2)] == pytest.approx((20.4071, 7.1484), rel=1e-4)
    assert ffa[(2, 1)] == pytest.approx((32.0554, 6.6135), rel=1e-4)
    assert ffa[(2, 2)] == pytest.approx((25.0000, 6.1784), rel=1e-4)
    assert ffa[(2, 3)] == pytest.approx((17.9446, 6.6135), rel=1e-4)
    duels = {r.id: (r.mu, r.sigma) for r in rt.acceptance_duels(m, PARAMS).collect()}
    assert duels == {3: pytest.approx((29.5929, 7.1484), rel=1e-4), 4: pytest.approx((26.0129, 7.6737), rel=1e-4)}


def _sequential_replay(rows, params: Params) -> dict[tuple[int, int], tuple[float, float]]:
    """A plain in-memory replay of one tag, for comparison with the distributed fold."""
    from knowhow.functions import trueskill as k

    p = params.trueskill
    ratings: dict[int, tuple[float, float]] = {}
    out = {}
    for _, week, _, _, users, ranks, asker, accept, known in sorted(rows, key=lambda r: (r[2], r[3])):
        if accept is not None and accept in users:
            loser = ratings.get(asker, (p.mu, p.sigma)) if known else (p.unknown_mu, p.unknown_sigma)
            ratings[accept] = k.duel(ratings.get(accept, (p.mu, p.sigma)), loser, p)
            out[(week, accept)] = ratings[accept]
        if len(users) >= 2:
            prior = [ratings.get(u, (p.mu, p.sigma)) for u in users]
            post = k.rate_ranked([a for a, _ in prior], [b for _, b in prior], ranks, p)
            for u, r in zip(users, post):
                ratings[u] = r
                out[(week, u)] = r
    return out


def test_replay_is_sequential_and_split_independent(spark):
    t = datetime(2009, 1, 1, tzinfo=UTC)
    rows = []
    rng = np.random.default_rng(3)
    for i in range(60):
        n = int(rng.integers(1, 5))
        users = [int(u) for u in rng.choice(12, size=n, replace=True)]
        ranks = sorted(int(r) for r in rng.integers(1, 3, size=n))
        accept = users[0] if rng.random() < 0.5 else None
        asker = int(rng.integers(0, 14))
        rows.append(("x", i // 10, t + timedelta(hours=int(rng.integers(0, 2000))), 1000 + i, users, ranks, asker, accept, bool(asker < 12)))
    expected = _sequential_replay(rows, PARAMS)
    for parts in (1, 5):
        m = _matches(spark, rows).repartition(parts)
        got = {(r.week, r.user_id): (r.mu, r.sigma) for r in rt.rating_replay(m, PARAMS).collect()}
        assert set(got) == set(expected)
        for key, val in expected.items():
            assert got[key] == pytest.approx(val, rel=1e-9)


def test_replay_resumes_from_state(spark):
    t = datetime(2009, 1, 1, tzinfo=UTC)
    rows = [("x", w, t + timedelta(days=7 * w), 10 + w, [1, 2, 3], [1, 2, 2], 4, 2, True) for w in range(6)]
    full = {(r.week, r.user_id): (r.mu, r.sigma) for r in rt.rating_replay(_matches(spark, rows), PARAMS).collect()}
    first = rt.rating_replay(_matches(spark, rows[:3]), PARAMS)
    state = rt.latest_ratings(first).select("tag", "user_id", "mu", "sigma")
    rest = rt.rating_replay(_matches(spark, rows[3:]), PARAMS, state)
    resumed = {(r.week, r.user_id): (r.mu, r.sigma) for r in first.unionByName(rest).collect()}
    assert set(resumed) == set(full)
    for key, val in full.items():
        assert resumed[key] == pytest.approx(val, rel=1e-12)


def test_answer_and_related_features(spark):
    act = spark.createDataFrame(
        [("x", i, 7, s, 0, 0.5, 10, 5, span, w) for i, (w, s, span) in enumerate([(1.0, 1, 0), (1.0, 2, 10), (1.0, 3, 20), (1.0, 10, 30), (0.5, 4, 100)])]
        + [("x", 100 + i, 8, 1, 0, 0.5, 10, 5, 1, 1.0) for i in range(2)],
        "tag string, id long, owner_user_id long, score long, acception long, cont_entropy double, cont_cnt long, "
        "cont_len long, span long, weight double",
    )
    a = {r.id: r for r in ft.answer_features(act, PARAMS).collect()}
    assert set(a) == {7}
    r = a[7]
    assert (r.CNT_A, r.AVG_A_SCORE, r.MAX_A_SCORE, r.SUM_A_SCORE, r.MED_A_SCORE) == (4, 4.0, 10, 16, 2)
    assert (r.AVG_A_SPAN, r.MAX_A_SPAN, r.SUM_A_SPAN, r.MED_A_SPAN) == (15.0, 30, 60, 10)
    t = {r.id: r for r in ft.related_features(act).collect()}[7]
    assert (t.CNT_T, t.SUM_T_SCORE, t.MAX_T_SCORE, t.SUM_T_SPAN, t.MAX_T_SPAN) == (4.5, 18.0, 10.0, 110.0, 50.0)


def test_question_features_mean_span(spark):
    cohort = spark.createDataFrame([("x", 7, SIGNUP, 5)], "tag string, user_id long, creation_date timestamp, score600 long")
    q = questions_df(
        spark, [(i, "t", 7, ts(SIGNUP, d), "x", None, 0, 0, None, 1) for i, d in enumerate([10, 30, 121])]
    )
    r = ft.question_features(q, cohort, PARAMS).collect()[0]
    assert (r.CNT_Q, r.SUM_Q_SPAN, r.MAX_Q_SPAN) == (2.0, 20.0, 30.0)


def test_sequential_pagerank_warm_start_and_fallback(spark):
    rows = [("t", w, 2, 1, 1) for w in range(3)] + [("t", w, 3, 1, 1) for w in (1, 2)] + [("t", 2, 3, 2, 1)]
    cum = spark.createDataFrame(rows, "tag string, week int, src long, tar long, weight long")
    p = PARAMS.with_(as_of=date(2010, 1, 15))
    assert p.n_weeks == 3
    seq = {(r.week, r.user_id): r for r in gr.sequential_pagerank_timeline(cum, p).collect()}
    assert all(r.converged for r in seq.values())
    assert seq[(2, 1)].pagerank * 3 == pytest.approx(1.562608, rel=1e-3)
    # One step never meets the stopping rule, so every week keeps the previous (empty) vector.
    assert gr.sequential_pagerank_timeline(cum, p, max_iterations=1).count() == 0


def test_pagerank_of_weeks_needs_no_graph_for_each_week(spark, monkeypatch):
    """Weekly edges give the values of the weekly graphs, within a task and for tags too large for one."""
    rows = [("t", -2, 2, 1, 1), ("t", 1, 3, 1, 2), ("t", 1, 3, 2, 1), ("t", 20, 1, 3, 4), ("u", 14, 5, 6, 2), ("u", 99, 6, 5, 1)]
    weekly = spark.createDataFrame(rows, "tag string, week int, src long, tar long, weight long")
    p = PARAMS.with_(as_of=date(2010, 7, 1))
    assert 20 < p.n_weeks < 99

    def values(df):
        return {(r.tag, r.week, r.user_id, r.n_nodes): round(r.pagerank, 7) for r in df.collect()}

    graphs = rk.cumulative_edges(weekly, p).persist()
    timeline, sequential = values(gr.pagerank_timeline(graphs, p)), values(gr.sequential_pagerank_timeline(graphs, p))
    some = values(gr.pagerank_timeline(graphs.where("week BETWEEN 3 AND 18"), p))
    bounded = p.with_(pagerank=PageRankParams(max_local_edges=3))
    assert values(gr.pagerank_of_weeks(weekly, bounded, 3, 18)) == some
    monkeypatch.setattr(gr, "cumulative_edges", None)  # from here on, no graph is made for each week
    assert values(gr.pagerank_of_weeks(weekly, p)) == timeline
    assert values(gr.pagerank_of_weeks(weekly, p, 3, 18)) == some
    assert values(gr.sequential_pagerank_of_weeks(weekly, p)) == sequential


def test_pagerank_of_weeks_returns_only_the_judged_users(spark):
    """All values of all weeks are many times the edges, so only those asked for leave the tasks."""
    rows = [("t", 1, 2, 1, 1), ("t", 1, 3, 1, 2), ("t", 1, 3, 3, 1), ("t", 20, 1, 3, 4), ("u", 14, 5, 6, 2)]
    weekly = spark.createDataFrame(rows, "tag string, week int, src long, tar long, weight long")
    # Twice the same; on an edge to itself; before the tag's first edge; not in the graph; outside the weeks; unknown tag.
    asked = [("t", 2, 1), ("t", 2, 1), ("t", 1, 3), ("u", 3, 5), ("t", 20, 9), ("t", 99, 1), ("v", 2, 1), ("u", 15, 6)]
    judges = spark.createDataFrame(asked, "tag string, week int, user_id long")
    p = PARAMS.with_(as_of=date(2010, 7, 1))
    every = {(r.tag, r.week, r.user_id): (r.n_nodes, pytest.approx(r.pagerank)) for r in gr.pagerank_of_weeks(weekly, p).collect()}
    for bound in (100, 3):  # the second sends tag t the way of large ones
        found = gr.pagerank_of_weeks(weekly, p.with_(pagerank=PageRankParams(max_local_edges=bound)), judges=judges).collect()
        assert sorted((r.tag, r.week, r.user_id) for r in found) == [("t", 1, 3), ("t", 2, 1), ("u", 15, 6)]
        assert all((r.n_nodes, r.pagerank) == every[r.tag, r.week, r.user_id] for r in found)


def test_sequential_pagerank_of_large_graphs_equals_small_ones(spark):
    rows = [("t", w, 2, 1, 1) for w in range(3)] + [("t", w, 3, 1, 3) for w in (1, 2)] + [("t", 2, 3, 2, 1), ("u", 1, 5, 6, 2), ("u", 2, 5, 6, 2)]
    cum = spark.createDataFrame(rows, "tag string, week int, src long, tar long, weight long")
    p = PARAMS.with_(as_of=date(2010, 1, 15))

    def held(bound):
        bounded = p.with_(pagerank=PageRankParams(max_local_edges=bound))
        found = gr.sequential_pagerank_timeline(cum, bounded, tolerance=1e-3, max_iterations=8).collect()
        return {(r.tag, r.week, r.user_id, r.n_nodes, r.converged): r.pagerank for r in found}

    # In 8 steps the second week does not converge; with a bound of 1 edge it is the first that counts as large.
    small, large = held(2_000_000), held(1)
    assert ("t", 1, 1, 3, False) in small and ("t", 2, 1, 3, True) in small
    assert large == pytest.approx(small, rel=1e-9)


def test_cumulative_edges_week_bounds(spark, small_dir):
    from knowhow.plans.stages import Stages

    s = Stages.from_location(spark, small_dir)
    weekly = s.weekly_edges.persist()
    full = rk.cumulative_edges(weekly, s.params).where("week between 30 and 55")
    bounded = rk.cumulative_edges(weekly, s.params, first_week=30, last_week=55)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, bounded.collect()))


def test_week_calendar_counts_questions_and_members(spark):
    origin = datetime(2008, 7, 31, tzinfo=UTC)
    asked = [(ts(origin, d),) for d in (-0.5, 0, 6.99, 7, 735)]
    rankings = spark.createDataFrame(asked, "creation_date timestamp")
    judges = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("a", 2, 104), ("a", 3, 105)], "tag string, user_id long, week int")
    rows = rk.week_workload(rk.week_calendar(spark, PARAMS), rankings, judges, PARAMS).orderBy("week").collect()
    assert [r.week for r in rows] == list(range(105))
    assert (rows[0].start, rows[0].end, rows[-1].end) == (date(2008, 7, 31), date(2008, 8, 6), date(2010, 8, 4))
    assert {r.week: (r.rankings, r.judged) for r in rows if r.rankings or r.judged} == {0: (2, 0), 1: (1, 2), 104: (0, 1)}
