"""Phrases against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from knowhow.llm import collocations

SCHEMA = "lang string, text string, phrase string, id long"


def plain(rows, least, top):
    """The same phrases from counters of word tuples."""
    n, f, out = Counter(), defaultdict(Counter), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in chosen.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        within[p[i:j]] = max(within[p[i:j]], a)
        rows = []
        for p, a in chosen.items():
            if 100 * within[p] < 80 * a:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counting(spark, monkeypatch, small):
    if small:  # many ranges and filters, texts cut into many chunks
        monkeypatch.setattr(collocations, "RANGE_PHRASES", 64)
        monkeypatch.setattr(collocations, "COUNTED_PHRASES", 500)
        monkeypatch.setattr(collocations, "REMEMBERED_WORDS", 40)
        monkeypatch.setattr(collocations, "CHUNK", 30)
    pick, rows = random.Random(3), [("en", None), (None, ""), (None, "New York " * 9), ("de", "É\u00a0b  c\t" * 400)]
    words = ["New", "york", "city", "é", "the", "of", "x\x1fy", "a b", "。", *(f"w{i}" for i in range(30))]
    for _ in range(400):
        some = pick.choices(words, [9, 9, 5, 3, 9, 9, 2, 2, 2, *[1] * 30], k=pick.randint(0, 40))
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r"]) for w in some)
        rows.append((pick.choice(["en", "en", "de", None, "und"]), text.replace("of the", "of the united states")))
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(df, 8, top=40).collect())) == plain(rows, 8, 40)
    assert collocations.collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("range_bits", [0, 3])
def test_filters_lose_nothing(range_bits):
    pick = np.random.default_rng(2)
    for size, width in [(1, 2), (2, 3), (1000, 4)]:
        phrases = pick.integers(0, 1 << 63, (size, width)).astype(np.uint64)
        scrambled = collocations.scramble(phrases)
        assert (collocations.scramble(scrambled, back=True) == phrases).all()
        scrambled[:, -1] = scrambled[:, -1] >> np.uint64(range_bits) | np.uint64(5 << (64 - range_bits) if range_bits else 0)
        kept, counts = collocations.add_up(np.r_[scrambled, scrambled], pick.integers(1, 600, 2 * size))
        assert len(kept) == size
        found = collocations.unpack_filter(collocations.pack_filter(kept, counts, range_bits), range_bits, 5 if range_bits else 0)
        assert (found[0] == kept).all() and (found[1] == counts).all()
