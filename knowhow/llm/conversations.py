"""Conversations brought back to their alternating form with the fewest edits.

A sound conversation is empty, or has pairs of a user and an assistant turn,
after one system turn at most. A Wagner-Fischer table aligns the turns with that
pattern. Patterns of all lengths end alike, so one table, filled from the end,
holds the alignment with each of them. It is filled only as far from its diagonal
as the cost of a repair already known allows (Ukkonen's band).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import SPACE

DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: Adjacent roles of a sound conversation.
LEGAL = {"su", "ua", "au"}


class Turn(NamedTuple):
    """What the alignment needs of a turn: initial of its role, whether it must go, whether its text is cut off."""

    initial: str
    goes: bool
    cut: bool


def _known_repair(turns: Sequence[Turn]) -> int:
    """Cost, beyond what every repair pays, of the repair that inserts or reroles at each break of the pattern."""
    extra, last = 0, ""
    for initial, goes, _ in turns:
        if goes:
            continue
        wanted = "a" if last == "u" else "u"
        if initial == wanted or (initial == "s" and not last):
            last = initial
        elif initial in ROLES:
            extra, last = extra + INSERT, initial
        else:
            extra, last = extra + REROLE, wanted
    return extra + {"": 0, "a": 0, "u": INSERT, "s": 2 * INSERT}[last]


def align(turns: Sequence[Turn]) -> tuple[int, str]:
    """Least cost of a repair, and its edits: D(elete), I(nsert), K(eep), R(erole); of equal costs the least string."""
    n = len(turns)
    pays = sum(DELETE if t.goes else CUT * t.cut for t in turns)  # no repair costs less
    band = min(_known_repair(turns), DELETE * n - pays) // 2  # each step off the diagonal costs 2 more at least
    staying = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        staying[i] = staying[i + 1] + (not turns[i].goes)

    # rows[i][q - low[i]]: cost of aligning the turns from i on with the last q roles of the pattern.
    low = [max(0, s - band) for s in staying]
    rows: list[list[float]] = [[]] * n + [[INSERT * q for q in range(staying[n] + band + 1)]]

    def cost(i: int, q: int) -> float:
        return rows[i][q - low[i]] if 0 <= q - low[i] < len(rows[i]) else inf

    def aligned(turn: Turn, q: int) -> float:
        """Cost of letting a turn stand for the role that has q - 1 others after it."""
        return inf if turn.goes else CUT * turn.cut + (0 if turn.initial == "ua"[q % 2] else REROLE)

    for i in range(n - 1, -1, -1):
        turn, row = turns[i], []
        for q in range(low[i], staying[i] + band + 1):
            least = DELETE + cost(i + 1, q)
            if q:
                least = min(least, aligned(turn, q) + cost(i + 1, q - 1), INSERT + row[-1] if row else inf)
            row.append(least)
        rows[i] = row

    def edits(i: int, q: int) -> str:
        """The least string among the cheapest alignments from there."""
        found = []
        while i < n or q:
            left = cost(i, q)
            if i < n and DELETE + cost(i + 1, q) == left:
                found.append("D")
                i += 1
            elif q and INSERT + cost(i, q - 1) == left:
                found.append("I")
                q -= 1
            else:
                found.append("K" if turns[i].initial == "ua"[q % 2] else "R")
                i, q = i + 1, q - 1
        return "".join(found)

    # Each length of the pattern, without a system turn or with the one of turn i first.
    starts = [(cost(0, q), "", 0, q) for q in range(low[0] + low[0] % 2, staying[0] + band + 1, 2)]
    for i, turn in enumerate(turns):
        if turn.initial == "s" and not turn.goes:
            first = DELETE * i + CUT * turn.cut
            starts += [
                (first + cost(i + 1, q), "D" * i + "K", i + 1, q)
                for q in range(max(2, low[i + 1] + low[i + 1] % 2), staying[i + 1] + band + 1, 2)
            ]
    least = min(s[0] for s in starts)
    return int(least), min(before + edits(i, q) for c, before, i, q in starts if c == least)


class _Repair:
    """One conversation as its rows arrive: first all turns without their texts, then all with them."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self.seen: set[bytes] = set()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.distinct = 0
        self.audit: str | None = None

    def judge(self, turn: int | None, initial: str, digest: bytes, blank: bool, cut: bool) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        fault = "blank" if blank else "duplicate" if digest in self.seen else "truncated" if cut else None
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        if self.turns and self.turns[-1].initial + initial not in LEGAL:
            self.counts["illegal"] += 1
        self.turns.append(Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"))

    def _start(self) -> None:
        self.cost, self.audit = align(self.turns)
        self.at, self.role, self.hash = 0, "", None

    def _put(self, role: str, text: str) -> None:
        line = f"{role}:{text}".encode("utf-8", "surrogatepass")
        if self.hash is None:
            self.hash = hashlib.sha256(line)
        else:
            self.hash.update(b"\n" + line)
        self.role = role[:1]

    def _wanted(self) -> str:
        return ROLES["a" if self.role == "u" else "u"]

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._put(self._wanted(), "")
            self.at += 1

    def write(self, role: str, text: str) -> None:
        """The next turn with its text, as its edit says."""
        if self.audit is None:
            self._start()
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._put(role if edit == "K" else self._wanted(), text)

    def result(self) -> dict:
        self._insert()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        digest = (self.hash or hashlib.sha256()).hexdigest()
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "cost": self.cost, "audit": self.audit, "repaired_sha256": digest}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are left out. A null
    role or text counts as one space, and turns without a number come first. Turns
    of one number are taken by role, then by a digest of their text. The first
    fault of a turn counts: blank, duplicate (role and text came before) or
    truncated (its last visible character ends no sentence). Blank and duplicate
    turns go. ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours
    out of order. ``audit`` has the edits of the cheapest repair, and the digest is
    that of its lines ``role:text``. Rows without a conv_id are one conversation.

    Each turn is sent twice, at first without its text, so that a task
    holds a few bytes per turn however long the texts of a conversation are.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", F.char_length("role"), "role", "text"))))
    rows = rows.withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("cut", ~F.col("text").rlike(rf"[.!?]{SPACE}*\z"))
    both = rows.withColumn("text", F.explode(F.array(F.lit(None).cast("string"), F.col("text"))))
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("text").isNotNull(), "turn", "role", "digest")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, schema = None, None
        for batch in batches:
            schema = schema or pa.schema(
                [batch.schema.field("conv_id"), *((c, pa.int64()) for c in longs), ("audit", pa.string()), ("repaired_sha256", pa.string())]
            )
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    if current is not None:
                        done.append(current.result())
                    current = _Repair(row["conv_id"])
                if row["text"] is None:
                    current.judge(row["turn"], row["role"][:1], row["digest"], row["blank"], row["cut"])
                else:
                    current.write(row["role"], row["text"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    return both.mapInArrow(repair, f"conv_id {id_type}, {', '.join(f'{c} long' for c in longs)}, audit string, repaired_sha256 string")
