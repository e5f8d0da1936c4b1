"""Even, stable placement of rows on named shards through a lookup table.

Each shard ranks the slots of a table of prime size in an order of its own, and
the shards take turns claiming their next free slot. Shares then differ by one
slot at most, and a shard added or removed moves few keys between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of a table: a prime, far above the number of shards.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claims it. ``slots`` is a prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct names, at least one and no more than there are slots")
    steps = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        start, step = int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1
        steps.append([start, step])
    table, free = [-1] * slots, slots
    while True:
        for shard, turn in enumerate(steps):
            while table[turn[0]] >= 0:
                turn[0] = (turn[0] + turn[1]) % slots
            table[turn[0]] = shard
            free -= 1
            if not free:
                return table


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` (a name) for every slot."""
    claimed = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(claimed), ",")).alias("slot", "shard"))
        .select("slot", F.get(names, F.col("shard").cast("int")).alias("shard"))
    )


def assign_shards(df: DataFrame, key: str, shards: Sequence[str], spread: Sequence[str] = (), slots: int = SLOTS) -> DataFrame:
    """Every row of ``df`` with the ``slot`` of its key and the ``shard`` that owns the slot.

    Equal keys land together, so ``key`` should be one that few rows share. Rows
    without a key are placed by the ``spread`` columns instead. Columns named
    slot or shard are replaced. The broadcast table has ``slots`` rows.
    """
    place = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("no key"), *spread))
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(place, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot").select(*placed.columns, "shard")
