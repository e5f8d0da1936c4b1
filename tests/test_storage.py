"""Stored tables: repeated writes, per-week refreshes and per-tag replacement.

All rows here are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.operators.features import DATASET_COLUMNS, DATASET_SCHEMA
from knowhow.sources import store as st

PARAMS = Params(as_of=date(2011, 12, 31))
UTC = timezone.utc
RANKINGS = "id long, creation_date timestamp, tags array<string>, rank_id array<long>, rank array<long>, asker_id long, accept_id long"


def _rankings(spark, rows):
    return spark.createDataFrame(rows, RANKINGS)


def test_stage_written_twice_reads_once(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/stage"
    df = spark.createDataFrame([(1, 2), (3, 4)], "id long, v long")
    st.write_stage(df, path)
    again = st.write_stage(df, path)
    assert sorted(tuple(r) for r in again.collect()) == [(1, 2), (3, 4)]
    assert again.schema == df.schema


def test_week_refresh_touches_only_changed_weeks(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/rankings"
    t1 = datetime(2009, 1, 5, tzinfo=UTC)
    t2 = datetime(2009, 3, 2, tzinfo=UTC)
    old = _rankings(spark, [(1, t1, ["a"], [5], [1], 0, None), (2, t2, ["a"], [6, 7], [1, 2], 9, 6)])
    st.write_rankings(old, path, PARAMS)
    new = _rankings(spark, [(1, t1, ["a"], [5], [1], 0, None), (2, t2, ["a"], [7, 6], [1, 2], 9, 6)])
    before = set(st.live_partitions(spark, path, "week").items())
    st.upsert_rankings_by_week(path, new, PARAMS)
    after = set(st.live_partitions(spark, path, "week").items())
    changed = {w for w, _ in after - before}
    assert changed == {str((t2.date() - PARAMS.origin).days // 7)}
    st.upsert_rankings_by_week(path, new, PARAMS)
    assert set(st.live_partitions(spark, path, "week").items()) == after
    got = {r.id: r.rank_id for r in st.read_rankings(spark, path, PARAMS).collect()}
    assert got == {1: [5], 2: [7, 6]}
    # A week without rankings any more goes from the store as well.
    st.upsert_rankings_by_week(path, new.where("id = 2"), PARAMS)
    assert [r.id for r in st.read_rankings(spark, path, PARAMS).collect()] == [2]


def test_read_rankings_by_date_range_and_tag(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/rankings"
    rows = [
        (1, datetime(2008, 12, 31, 23, 59, tzinfo=UTC), ["a"], [1], [1], 0, None),
        (2, datetime(2009, 1, 1, 0, 0, tzinfo=UTC), ["a", "b"], [1], [1], 0, None),
        (3, datetime(2009, 12, 31, 23, 59, tzinfo=UTC), ["b"], [1], [1], 0, None),
        (4, datetime(2010, 1, 1, 0, 0, tzinfo=UTC), ["b"], [1], [1], 0, None),
    ]
    st.write_rankings(_rankings(spark, rows), path, PARAMS)
    ids = sorted(r.id for r in st.read_rankings(spark, path, PARAMS, date(2009, 1, 1), date(2009, 12, 31)).collect())
    assert ids == [2, 3]
    tagged = st.read_rankings(spark, path, PARAMS, date(2009, 1, 1), date(2009, 12, 31), tag="a").collect()
    assert [r.id for r in tagged] == [2]
    assert st.read_rankings(spark, path, PARAMS, date(2011, 1, 1), date(2011, 2, 1)).count() == 0


def _dataset(spark, rows):
    data = []
    for tag, ident in rows:
        values = {c: 0 for c in DATASET_COLUMNS}
        values.update({"tag": tag, "id": ident})
        data.append(tuple(values[c] if c in ("tag", "id") else (0.0 if "double" in _type(c) else 0) for c in DATASET_COLUMNS))
    return spark.createDataFrame(data, DATASET_SCHEMA)


def _type(col: str) -> str:
    return dict(part.split(" ") for part in DATASET_SCHEMA.split(", "))[col]


def test_export_replaces_only_written_tags(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/export"
    st.write_by_tag(_dataset(spark, [("c++", 1), ("c#", 2), ("x", 3)]), path)
    written = st.write_by_tag(_dataset(spark, [("c#", 5), ("c#", 6)]), path)
    assert sorted((r.tag, r.store_name, r.rows) for r in written.collect()) == [("c#", "c_sharp", 2)]
    stored = sorted((r.tag, r.id) for r in st.read_by_tag(spark, path).collect())
    assert stored == [("c#", 5), ("c#", 6), ("c++", 1), ("x", 3)]
    names = {r.store_name for r in st.read_partitioned(spark, path, "store_name").select("store_name").distinct().collect()}
    assert names == {"c_plus", "c_sharp", "x"}


def test_checks_block_bad_tags(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/export"
    ds = _dataset(spark, [("a", 1), ("a", 1), ("b", 2)])
    checks = st.check_features(ds)
    got = {(r.tag, r.rule): r.violations for r in checks.collect()}
    assert got == {("a", "duplicate_id"): 1, ("a", "null_value"): 0, ("b", "duplicate_id"): 0, ("b", "null_value"): 0}
    st.write_by_tag(ds, path, checks)
    assert {r.tag for r in st.read_by_tag(spark, path).collect()} == {"b"}
    assert st.read_by_tag(spark, path).where(F.col("tag") == "a").count() == 0


def test_load_sources_twice_keeps_one_typed_copy(spark, tiny_dir):
    from knowhow.sources.tables import load_sources, read_stored_sources, read_table

    store = tempfile.mkdtemp(prefix="run-") + "/sources"
    load_sources(spark, tiny_dir, store)
    report = {r.table_name: (r.rows_read, r.rows_kept) for r in load_sources(spark, tiny_dir, store).collect()}
    stored = read_stored_sources(spark, store)
    votes = read_table(spark, tiny_dir, "votes")
    assert report["votes"] == (votes.count(), votes.select("id").distinct().count())
    assert stored.votes.count() == report["votes"][1]
    assert stored.votes.select("id").distinct().count() == stored.votes.count()
    assert stored.users.count() == report["users"][0] == report["users"][1]
    assert dict(stored.votes.dtypes)["creation_date"] == "timestamp"
