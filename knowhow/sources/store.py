"""Storing derived tables: stage tables, week-partitioned rankings and the per-tag export.

Paths may be on any Hadoop-compatible file system; listing and existence
checks go through the JVM's Hadoop ``FileSystem`` of the session.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.functions.time import utc_date, week_of_ts
from knowhow.operators.features import DATASET_COLUMNS, DATASET_SCHEMA

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


#: Version folders that this process has written; only they are ever removed.
_own_versions: set[str] = set()


def write_stage(df: DataFrame, path: str, made_from: str | None = None) -> DataFrame:
    """Store ``df`` as the version under ``path`` and return the stored table read back.

    Each write goes to a fresh ``version=...`` folder and becomes visible only
    once complete, so a failed write leaves the previous version readable and
    a repeated write never appends a second copy. Then earlier versions go, if this
    process wrote them; those of other runs stay, unread. ``made_from`` names what
    the rows were made from, for :func:`stage_done`.
    """
    spark, folder = df.sparkSession, path.rstrip("/")
    name = f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-{made_from}" if made_from else "")
    df.write.mode("error").parquet(f"{folder}/{name}")
    for old in list_children(spark, folder):
        if old < name and f"{folder}/{old}" in _own_versions:
            fs, p = _fs(spark, f"{folder}/{old}")
            fs.delete(p, True)
            _own_versions.discard(f"{folder}/{old}")
    _own_versions.add(f"{folder}/{name}")
    return read_stage(spark, path)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder of a stage, or None."""
    versions = sorted(n for n in list_children(spark, path) if n.startswith(VERSION_PREFIX))
    for name in reversed(versions):
        full = f"{path.rstrip('/')}/{name}"
        if is_complete(spark, full):
            return full
    return None


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a stage written by :func:`write_stage`."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete stage under {path}")
    return spark.read.parquet(latest)


def stage_done(spark: SparkSession, path: str, made_from: str | None = None) -> bool:
    """Whether the stage is stored and, if given, its newest version was made from the same."""
    latest = latest_version(spark, path)
    return latest is not None and (made_from is None or latest.endswith(f"-{made_from}"))


def _version_name(kind: str) -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{kind}"


def write_partitioned(df: DataFrame, path: str, column: str, full: bool) -> str:
    """Store ``df`` partitioned by ``column`` as a new version folder under ``path``.

    A ``full`` version supersedes every earlier version; a partial one
    supersedes earlier versions only for the partition values it contains.
    Nothing stored before is removed or rewritten. Adaptive execution splits a
    large partition value over several tasks and files. Returns the version folder.
    """
    target = f"{path.rstrip('/')}/{_version_name('full' if full else 'part')}"
    df.hint("rebalance", F.col(column)).write.mode("error").partitionBy(column).parquet(target)
    return target


def live_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Partition value -> folder of its newest complete version (since the newest full one)."""
    versions = sorted(
        n for n in list_children(spark, path) if n.startswith(VERSION_PREFIX) and is_complete(spark, f"{path.rstrip('/')}/{n}")
    )
    fulls = [i for i, n in enumerate(versions) if n.endswith("-full")]
    live: dict[str, str] = {}
    for name in versions[fulls[-1] if fulls else 0 :]:
        folder = f"{path.rstrip('/')}/{name}"
        for child in list_children(spark, folder):
            if child.startswith(f"{column}="):
                live[child[len(column) + 1 :]] = f"{folder}/{child}"
    return live


def partitioned_done(spark: SparkSession, path: str) -> bool:
    return any(n.startswith(VERSION_PREFIX) and is_complete(spark, f"{path.rstrip('/')}/{n}") for n in list_children(spark, path))


def read_partitioned(spark: SparkSession, path: str, column: str, keep=None) -> DataFrame:
    """The live rows of a partitioned store, with ``column`` restored from folder names.

    ``keep`` may filter partition values (as strings) before any file is read.
    """
    live = live_partitions(spark, path, column)
    chosen = [folder for value, folder in sorted(live.items()) if keep is None or keep(value)]
    if not chosen:
        if not live:
            raise FileNotFoundError(f"no stored partitions under {path}")
        # Nothing selected: read one partition and keep no rows, so the schema stays.
        any_folder = next(iter(live.values()))
        return spark.read.option("basePath", any_folder.rsplit("/", 1)[0]).parquet(any_folder).limit(0)
    by_base: dict[str, list[str]] = {}
    for folder in chosen:
        by_base.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
    parts = [spark.read.option("basePath", base).parquet(*folders) for base, folders in sorted(by_base.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rankings_with_week(rankings: DataFrame, params: Params) -> DataFrame:
    """Adds the question week used to partition stored rankings."""
    return rankings.withColumn("week", week_of_ts("creation_date", params.origin, params.week_days))


def write_rankings(rankings: DataFrame, path: str, params: Params) -> DataFrame:
    """Store rankings partitioned by question week as a new full version; returns them read back.

    Rows are shuffled by week so that each week folder gets one file. The new
    version replaces every earlier one for readers.
    """
    spark = rankings.sparkSession
    write_partitioned(rankings_with_week(rankings, params), path, "week", full=True)
    return read_rankings(spark, path, params)


def read_rankings(
    spark: SparkSession,
    path: str,
    params: Params,
    start: date | None = None,
    end: date | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Stored rankings whose question UTC date lies in ``[start, end]``, optionally carrying ``tag``.

    Only the week folders inside the derived week bounds are read.
    """
    lo = None if start is None else (start - params.origin).days // params.week_days
    hi = None if end is None else (end - params.origin).days // params.week_days

    def keep(value: str) -> bool:
        w = int(value)
        return (lo is None or w >= lo) and (hi is None or w <= hi)

    df = read_partitioned(spark, path, "week", keep).where("id IS NOT NULL")
    if start is not None:
        df = df.where(utc_date("creation_date") >= F.lit(start))
    if end is not None:
        df = df.where(utc_date("creation_date") <= F.lit(end))
    if tag is not None:
        df = df.where(F.array_contains("tags", tag))
    return df.select("id", "creation_date", "tags", "rank_id", "rank", "asker_id", "accept_id", F.col("week").cast("int"))


def upsert_rankings_by_week(stored_path: str, current: DataFrame, params: Params) -> DataFrame:
    """Store new versions of only the week partitions whose rankings differ from ``current``.

    A week's content is compared through an order-independent fingerprint (the
    sum and count of row hashes); unchanged weeks keep their files. A stored week
    without rankings any more gets one row without an id, which readers leave out.
    Returns the stored rankings read back.
    """
    spark = current.sparkSession
    fresh = rankings_with_week(current, params)
    cols = ["id", "creation_date", "tags", "rank_id", "rank", "asker_id", "accept_id"]

    def fingerprint(df: DataFrame) -> DataFrame:
        return df.groupBy("week").agg(
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"), F.count(F.lit(1)).alias("n")
        )

    if partitioned_done(spark, stored_path):
        stored = read_rankings(spark, stored_path, params)
        old = fingerprint(stored).withColumnRenamed("h", "h0").withColumnRenamed("n", "n0")
        differs = F.col("h0").isNull() | (F.col("h") != F.col("h0")) | (F.col("n") != F.col("n0"))
        weeks = fingerprint(fresh).join(old, "week", "full").select("week", F.col("h").isNull().alias("gone"), differs.alias("changed")).persist()
        if not weeks.where("gone OR changed").isEmpty():
            changed = fresh.join(weeks.where("changed AND NOT gone"), "week", "left_semi")
            emptied = weeks.where("gone").select("week")
            write_partitioned(changed.unionByName(emptied, allowMissingColumns=True), stored_path, "week", full=False)
        weeks.unpersist()
    else:
        write_partitioned(fresh, stored_path, "week", full=True)
    return read_rankings(spark, stored_path, params)


def export_name(tag_col: str = "tag"):
    """Export-safe name of a tag: ``#`` becomes ``_sharp`` and ``++`` becomes ``_plus``."""
    return F.replace(F.replace(F.col(tag_col), F.lit("#"), F.lit("_sharp")), F.lit("++"), F.lit("_plus"))


def check_features(dataset: DataFrame) -> DataFrame:
    """Per tag: ``duplicate_id`` (rows minus distinct ids) and ``null_value`` (rows with any null).

    Both rules are reported for every tag present, zero counts included.
    Returns ``(tag, rule, violations)``.
    """
    any_null = F.lit(False)
    for c in dataset.columns:
        any_null = any_null | F.col(c).isNull()
    per_tag = dataset.groupBy("tag").agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).cast("long").alias("duplicate_id"),
        F.count_if(any_null).cast("long").alias("null_value"),
    )
    return per_tag.select(
        "tag", F.explode(F.array(F.struct(F.lit("duplicate_id").alias("rule"), F.col("duplicate_id").alias("violations")),
                                 F.struct(F.lit("null_value").alias("rule"), F.col("null_value").alias("violations")))).alias("r")
    ).select("tag", "r.rule", "r.violations")


def write_by_tag(dataset: DataFrame, path: str, checks: DataFrame | None = None) -> DataFrame:
    """Store the training set split by tag under export-safe names.

    The written tags get a new version; other stored tags stay as they were
    and earlier versions are never removed. With ``checks`` (from
    :func:`check_features`), tags with any violation are not written. Returns
    ``(tag, store_name, rows)`` for the tags written.
    """
    spark = dataset.sparkSession
    data = dataset
    if checks is not None:
        bad = checks.where(F.col("violations") > 0).select("tag").distinct()
        data = dataset.join(F.broadcast(bad), "tag", "left_anti")
    data = data.withColumn("store_name", export_name()).persist()
    if data.isEmpty():
        return spark.createDataFrame([], "tag string, store_name string, rows bigint")
    write_partitioned(data, path, "store_name", full=False)
    written = data.select("tag", "store_name").distinct()
    counts = read_partitioned(spark, path, "store_name").groupBy("store_name").agg(F.count(F.lit(1)).alias("rows"))
    return written.join(counts, "store_name").select("tag", "store_name", "rows")


def read_by_tag(spark: SparkSession, path: str, names: Collection[str] | None = None) -> DataFrame:
    """The stored training set (newest version of every tag, or of the export-safe ``names``) in its output column order."""
    if not partitioned_done(spark, path):
        return spark.createDataFrame([], DATASET_SCHEMA)
    return read_partitioned(spark, path, "store_name", None if names is None else lambda name: name in names).select(*DATASET_COLUMNS)


def upsert_judged_week(table: DataFrame, judged: DataFrame) -> DataFrame:
    """Keyed merge of judged members into the per-member table.

    ``table`` is ``(tag, user_id, judge_date, pagerank, ts)``; ``judged`` holds
    the members whose judge week just closed, with their values. Rows are
    replaced by key, never added, so re-applying a week changes nothing.
    """
    j = judged.select("tag", "user_id", F.col("pagerank").alias("pg_new"), F.col("ts").alias("ts_new"))
    return table.join(j, ["tag", "user_id"], "left").select(
        "tag",
        "user_id",
        "judge_date",
        F.coalesce("pg_new", "pagerank").alias("pagerank"),
        F.coalesce("ts_new", "ts").alias("ts"),
    )
