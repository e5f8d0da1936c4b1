"""Conversation repair against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from heapq import heappop, heappush

from knowhow.llm.conversations import Turn, align, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least cost and string by trying edits in order of cost."""
    heap, done = [(0, "", 0, "", 0)], set()
    while True:
        cost, audit, i, last, pairs = heappop(heap)
        if i == len(turns) and (last == "a" or not audit.strip("D")):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in NEXT[last]:
            if role != "s":
                heappush(heap, (cost + 2, audit + "I", i, role, 0))
            if i < len(turns) and not turns[i].goes:
                if turns[i].initial == role:
                    heappush(heap, (cost + turns[i].cut, audit + "K", i + 1, role, 0))
                elif role != "s":
                    heappush(heap, (cost + turns[i].cut + 2, audit + "R", i + 1, role, 0))
        if i < len(turns):
            heappush(heap, (cost + 3, audit + "D", i + 1, last, 0))


def test_alignment_equals_a_search_of_all_edits():
    pick = random.Random(5)
    for _ in range(4000):
        turns = [Turn(pick.choice("suuuaaa x"), pick.random() < 0.2, pick.random() < 0.2) for _ in range(pick.randint(0, 9))]
        turns = [t._replace(cut=t.cut and not t.goes) for t in turns]
        assert align(turns) == cheapest(turns), turns


def test_long_conversations_stay_near_the_diagonal():
    turns = [Turn("ua"[i % 2], False, False) for i in range(20_001)]
    assert align(turns) == (2, "K" * 20_001 + "I")


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"),
        (2, None, "assistant", "Hello."), (2, 3, "user", " \n"), (2, 3, None, None),
        (3, 7, "tool", "x."), (None, 1, "user", "No id."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "'' AS digest")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df).collect()}

    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be brief.", "user:Why?", "assistant:Because")),
        2: (0, 2, 0, 0, 2, 8, "IKDD", digest("user:", "assistant:Hello.")),
        3: (0, 0, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 0, 0, 2, "KI", digest("user:No id.", "assistant:")),
    }
    assert repair_conversations(df.limit(0)).count() == 0
