"""Exact duplicates by naming blocks.

Texts are cut into blocks of fixed size. Distinct blocks are sorted and numbered;
then adjacent pairs of numbers are numbered in the same way, level by level,
until one number is left for each text. Two texts have the same number exactly
if they are equal: no hash decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import lower_ascii, stored

#: Characters of a block.
BLOCK = 2_048
#: The most frequent values, at most so many, are named apart when they have HOT_ROWS rows.
HOT_VALUES = 1_000
HOT_ROWS = 1_000


def name_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``columns`` replaced by ``name``, a number that equal values share.

    Distinct values are sorted and numbered. Values with very many rows would
    gather in one task of the join that brings the numbers back; they are found
    first and joined by broadcast (at most :data:`HOT_VALUES` values), while
    their rows are dealt out evenly over the other join. Any other value has less
    than one in :data:`HOT_VALUES` of the rows, or fewer than :data:`HOT_ROWS`.
    """
    digest = F.xxhash64(*columns)
    frequent = (
        df.groupBy(digest.alias("digest")).count().where(F.col("count") >= HOT_ROWS)
        .orderBy(F.desc("count"), "digest").limit(HOT_VALUES).collect()
    )
    hot = digest.isin([r.digest for r in frequent]) if frequent else F.lit(False)
    names = df.where(~hot).select(*columns).distinct().sortWithinPartitions(*columns)
    names = names.withColumn("name", F.monotonically_increasing_id())
    rest = [c for c in df.columns if c not in columns]
    if not frequent:
        return df.join(names, list(columns)).select(*rest, "name")
    hot_names = df.where(hot).select(*columns).distinct().sortWithinPartitions(*columns)
    hot_names = hot_names.withColumn("hot_name", -1 - F.monotonically_increasing_id())
    known = df.join(F.broadcast(hot_names), list(columns), "left")
    is_hot = F.col("hot_name").isNotNull()
    known = known.select(
        *rest,
        "hot_name",
        *(F.when(~is_hot, F.col(c)).alias(c) for c in columns),
        F.when(is_hot, F.xxhash64(*rest)).otherwise(digest).alias("apart"),
    )
    # A digest on both sides: a constant would be dropped from the keys, and all rows of hot values would meet in one task.
    return known.join(names.withColumn("apart", digest), [*columns, "apart"], "left").select(*rest, F.coalesce("hot_name", "name").alias("name"))


def text_identities(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, text_sha256, identity`` for every document, equal identities for equal texts.

    Texts are compared after A-Z are put in lower case. Rows that agree in both
    doc_id and text are one document.
    """
    # A column of its own, as Spark would otherwise lower the text once for each use.
    lowered = documents.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(rf"(?s)\A\z|.{{1,{block}}}"), F.lit(0))
    cut = lowered.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), blocks.alias("blocks"))
    cut = cut.select("doc_id", "digest", F.size("blocks").alias("left"), F.posexplode("blocks").alias("at", "block"))
    level, found = stored(name_values(cut, ["block"])), []
    key = ["doc_id", "digest"]
    while True:
        depth = F.lit(len(found))
        found.append(level.where("left = 1").select(*key, F.struct(depth.alias("level"), "name").alias("identity")))
        level = level.where("left > 1")
        if level.isEmpty():
            break
        second = F.col("at") % 2 == 1
        pairs = level.groupBy(*key, F.ceil(F.col("left") / 2).alias("left"), F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(~second, F.col("name"))).alias("first"),
            F.max(F.when(second, F.col("name"))).alias("second"),
        )
        pairs = pairs.withColumn("paired", F.col("second").isNotNull()).fillna(0, ["second"])
        level = stored(name_values(pairs, ["first", "second", "paired"]))
    return reduce(DataFrame.unionByName, found).distinct().withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def mark_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: of equal texts the largest doc_id stays.

    A null text counts as empty. Rows that agree in doc_id and text are one
    document and give one row. A document without an id stays only if no equal
    text has one. Other columns are left out.
    """
    named = stored(text_identities(documents, block))
    # Stored, so that adaptive execution can split the join where one text has very many copies.
    groups = stored(named.groupBy("identity").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return named.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each text, that of the largest doc_id, with all its columns."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    key = [F.col("doc_id").alias("_id"), digest.alias("_digest")]
    dropped = mark_duplicates(documents, block).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    # Rows that come more than once with the same id and text: only they are compared with each other.
    again = stored(documents.select(*key).groupBy("_id", "_digest").count().where("count > 1").drop("count"))
    if again.isEmpty():
        return documents.join(dropped, _same(digest), "left_anti")
    dropped = stored(dropped)
    single = documents.join(dropped.unionByName(again), _same(digest), "left_anti")
    staying = again.subtract(dropped)
    repeated = documents.join(staying, _same(digest))
    return single.unionByName(repeated.dropDuplicates(["_id", "_digest"]).select(documents.columns))


def _same(digest: Column) -> Column:
    """Whether a document is the one of ``_id`` and ``_digest``; null-safe, so that joins of both kinds share a shuffle."""
    return F.col("doc_id").eqNullSafe(F.col("_id")) & digest.eqNullSafe(F.col("_digest"))
