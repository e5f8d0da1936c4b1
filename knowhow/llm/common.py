"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knowhow.session import checkpoint_root

#: White space that separates words: space and the ASCII controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    A lambda that mentions an expression directly evaluates it for every
    element; bound as a lambda's own variable, it is evaluated once per row.
    """
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written to the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts and labels (``doc_id, text, label``) of at most ``limit`` labelled documents.

    The documents are picked by a hash of their id, so a repeated run picks the
    same ones. Rows without an id or a label are not used; of contradicting
    labels the larger counts.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id"
    )


#: Bits of a filter of hashes, 4 MB however many hashes it holds.
FILTER_BITS = 1 << 25


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits that :func:`may_hold` reads: those of the hashes (long) in the first column of ``hashes`` are set."""
    slot = hashes[hashes.columns[0]].bitwiseAND(F.lit(FILTER_BITS - 1))
    pages = (
        hashes.groupBy(F.shiftright(slot, 15).alias("page"))
        .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32_767))).alias("bits")).collect()
    )
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for page in pages:
        bits[page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash (int64) whether it is among those of the filter; few others pass as well."""
    at = hashes & (FILTER_BITS - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def only(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` (long) is not in the first column of ``hashes``, before a join."""
    bits = rows.sparkSession.sparkContext.broadcast(hash_filter(hashes))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bits.value, batch.column(column).to_numpy())))

    return rows.mapInArrow(keep, rows.schema)
