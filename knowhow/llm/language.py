"""Language of a text by rank order of its n-grams.

The most frequent letter n-grams of a language, in order of frequency, are its
profile. A text's own list is compared with each profile: every n-gram adds the
number of places it is out of its place, and one that the profile lacks adds the
profile's length. The language with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE_LENGTH = 300
#: Documents that a language's profile is learned from, at most.
TRAINING_DOCUMENTS = 4_000
UNDETERMINED = "und"

_is_letter: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    global _is_letter
    if _is_letter is None:
        _is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _is_letter


def ngrams(text: str) -> np.ndarray:
    """Every n-gram of one to three characters as a number (21 bits a character).

    The text is in lower case; whatever lies between letters counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)[letter | np.append(letter[1:], False) | np.append(False, letter[:-1])]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))] if len(codes) else codes
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]])


def ranked(text: str, length: int = PROFILE_LENGTH) -> np.ndarray:
    """The most frequent n-grams of ``text``, most frequent first; equal counts by n-gram."""
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(
    documents: DataFrame, length: int = PROFILE_LENGTH, limit: int = TRAINING_DOCUMENTS
) -> dict[str, list[int]]:
    """Profiles by language, from ``text`` and ``lang`` of at most ``limit`` documents a language.

    The documents are chosen by a hash of their id. Rows that lack an id, a text
    or a language are not used; a language without a letter in its texts gets no
    profile.
    """
    usable = documents.select("doc_id", "lang", "text").where(
        F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        usable.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= limit)
        .select("doc_id", "lang")
        .distinct()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                grams, counts = np.unique(np.concatenate([ngrams(t) for t in own]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        usable.join(ids, ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(top))
        .where(F.col("place") <= length)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "gram")))["gram"].alias("grams"))
        .collect()
    )
    return {r.lang: list(r.grams) for r in sorted(rows, key=lambda r: r.lang)}


def identify_language(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row.

    A null text, one without a letter, or no profile at all gives ``und`` and
    score 0. The score is the winner's share of the room between no and full
    agreement, weighed against the runner-up: 0.5 for a tie (the language first
    in the alphabet wins), 1 for a perfect match. Null and repeated ids are
    passed on; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = []
        for lang, grams in shared.value.items():
            order = np.argsort(grams)
            known.append((lang, np.array(grams)[order], order))

        def best(text: str | None) -> tuple[str, float]:
            own = ranked(text) if text and known else ()
            if not len(own):
                return UNDETERMINED, 0.0
            sums = []
            for _, grams, places in known:
                at = np.searchsorted(grams, own).clip(max=len(grams) - 1)
                off = np.abs(places[at] - np.arange(len(own)))
                sums.append(int(np.where(grams[at] == own, off, PROFILE_LENGTH).sum()))
            order = np.argsort(sums, kind="stable")
            first, second = sums[order[0]], sums[order[1]] if len(sums) > 1 else PROFILE_LENGTH * len(own)
            return known[order[0]][0], 0.5 if first == second else second / (first + second)

        for batch in batches:
            found = [best(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )
