"""Near copies by chosen paths against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from knowhow.llm import chosen_path

SCHEMA = "doc_id long, text string, short string, family string"


def groups(sets, similarity):
    """The least index reachable from each set by links."""
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and a and len(a & b) >= similarity * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize(("width", "similarity"), [(2, Fraction(4, 5)), (5, Fraction(4, 5)), (1, Fraction(1, 2))])
def test_groups_equal_brute_force(spark, monkeypatch, width, similarity):
    # Small nodes and blocks, so that few documents reach the large ones as well.
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 6)
    monkeypatch.setattr(chosen_path, "TASK_NODE", 60)
    monkeypatch.setattr(chosen_path, "BLOCK_DOCUMENTS", 16)
    pick, texts = random.Random(7), ["", None, " \n"]
    for copies in [1] * 30 + [3] * 20 + [40, 90]:
        base = [str(pick.randint(0, 999)) for _ in range(pick.choice([1, 2, 9, 40, 200]) if copies < 40 else 150)]
        for _ in range(copies):
            texts.append(" ".join(w if pick.random() > 0.03 else f"new{pick.random()}" for w in base))
            if copies == 40:  # a chain whose ends are not alike
                base = texts[-1].split()
    words = [(t or "").split() for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in chosen_path.near_copies(df, width, similarity).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, groups(sets, similarity)))}


def test_one_round_takes_documents_down_their_trees(spark, monkeypatch):
    """Documents that share half of their words meet in large nodes; a task parts them all, without a round for each level."""
    pick, rounds = random.Random(3), []
    common = [f"common{i}" for i in range(100)]
    rows = [(i, " ".join(common + [str(pick.random()) for _ in range(40)]), "x", "y") for i in range(600)]
    monkeypatch.setattr(chosen_path, "stored", lambda df: rounds.append(df) or df.localCheckpoint())
    chosen_path.near_copies(spark.createDataFrame(rows, SCHEMA), 1, Fraction(4, 5)).count()
    assert len(rounds) < 15


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "other words here"), (None, "A b C"), (None, "alone at last"), (5, None), (6, None)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in chosen_path.near_copies(df).collect())
    assert found == [(0, 1, 0), (0, 1, 1), (1, 1, 1), (1, 1, 1), (5, 0, 5), (6, 0, 6)]
    assert chosen_path.near_copies(df.limit(0)).count() == 0


def test_signatures_estimate_similarity_and_trees_reach_the_recall():
    pick = np.random.default_rng(1)
    a, fresh = pick.integers(0, 1 << 63, 900).astype(np.uint64), pick.integers(0, 1 << 63, 100).astype(np.uint64)
    same = [(chosen_path.signature(np.sort(np.r_[a[i:], fresh])) == chosen_path.signature(np.sort(a[i:]))).mean() for i in range(0, 400, 20)]
    assert abs(np.mean(same) - 0.88) < 0.04
    assert chosen_path.trees_for(0.9999, 0.8, 2) == 4
    assert chosen_path.trees_for(0.9999, 0.6, 2) > 9
