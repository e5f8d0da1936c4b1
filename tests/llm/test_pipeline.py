"""Stages of the corpus pipeline on rows made up for the tests: missing ids, shared ids, repeated rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "host", len(t or "")) for i, t in rows], SCHEMA)


def left(df):
    return sorted(((-1 if r.doc_id is None else r.doc_id), r.text or "") for r in df.collect())


def test_toxic_texts_go_whatever_their_id(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    kept = pipeline.remove_toxic(spark, docs, small_dir).select("doc_id")
    gone = docs.join(kept, "doc_id", "left_anti").orderBy("doc_id").first()
    clean = docs.join(kept, "doc_id").orderBy("doc_id").first()
    extra = documents(spark, [(None, gone.text), (gone.doc_id, clean.text), (None, clean.text), (None, None)]).select(docs.columns)
    after = pipeline.remove_toxic(spark, docs.unionByName(extra), small_dir)
    assert after.columns == docs.columns
    odd = after.where((F.col("doc_id").isNull()) | (F.col("doc_id") == gone.doc_id))
    assert left(odd) == sorted([(-1, ""), (-1, clean.text), (gone.doc_id, clean.text)])


def test_one_copy_stays(spark):
    docs = documents(spark, [(1, "Same"), (2, "same"), (2, "other"), (None, "SAME"), (None, "alone"), (None, "alone"), (3, None), (4, "")])
    assert left(pipeline.remove_copies(spark, docs, "")) == [(-1, "alone"), (2, "other"), (2, "same"), (4, "")]


def test_one_near_copy_stays(spark):
    words = [f"w{i}" for i in range(200)]
    text, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    docs = documents(spark, [(1, text), (2, near), (2, other), (None, near + " still"), (None, None), (5, ""), (6, "")])
    after = pipeline.remove_near_copies(spark, docs, "")
    assert after.columns == docs.columns
    assert left(after) == sorted([(1, text), (2, other), (-1, ""), (5, ""), (6, "")])


def test_credentials_are_masked_and_lengths_follow(spark):
    docs = documents(spark, [(1, "so password=abcdef1 it is"), (1, "plain"), (None, "token: abcdef1"), (None, None)])
    after = pipeline.mask_credentials(spark, docs, "")
    assert left(after) == [(-1, ""), (-1, "[removed]"), (1, "plain"), (1, "so [removed] it is")]
    assert after.where("n_chars <> char_length(text)").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (1, "a text"), (None, None)]])
def test_every_row_is_packed(spark, rows):
    packed = pipeline.pack_batches(spark, documents(spark, rows), "")
    assert sorted(r.n_tokens for r in packed.collect()) == sorted(0 if t is None else 2 for _, t in rows)
