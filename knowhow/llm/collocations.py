"""Phrases whose words belong together, by exact counts of all phrases.

Words have 64-bit ids, so a phrase is a few numbers. An invertible permutation
scrambles them, and a counting quotient filter holds the result: the first bits of
the scrambled phrase, the quotient, follow from the place of an entry, and the rest
is stored in full beside its count. So filters are small and sorted, yet lossless.
Tasks count into filters of their own, which are merged for each range of quotients.

Phrases are counted from short to long. Only those whose parts are frequent
themselves can be, and two small bit filters keep out most others.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knowhow.llm.chosen_path import mix
from knowhow.llm.common import hash_filter, may_hold, stored

#: Occurrences that a phrase needs.
LEAST = 30
#: Words of a phrase, at most.
LONGEST = 4
#: A phrase goes if a longer one holds it and has this share of its occurrences.
ABSORBED_PERCENT = 80
#: Phrases returned for each language.
TOP = 2_000
#: Bytes of text that a task splits into words at a time, about.
CHUNK = 1 << 20
#: Distinct words that a task remembers, and phrases that it counts, before it starts afresh.
REMEMBERED_WORDS, COUNTED_PHRASES = 200_000, 500_000
#: Phrases of one range of quotients, about.
RANGE_PHRASES = 1 << 20

#: A-Z in lower case, tabs as spaces, and all that ends a piece of text as a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,:;!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_END, _NOTHING = 0, 1


class WordIds(dict[bytes, int]):
    """Ids of a language's words; 0 ends a piece, 1 is no word."""

    def __init__(self, lang: str, seed: int) -> None:
        super().__init__({b"\n": _END, b"": _NOTHING})
        self.of_language = hashlib.blake2b(f"{seed} {lang}\n".encode(), digest_size=8)

    def __missing__(self, word: bytes) -> int:
        digest = self.of_language.copy()
        digest.update(word)
        self[word] = found = int.from_bytes(digest.digest(), "little") % ((1 << 64) - 2) + 2
        return found


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    r"""Languages with words of their texts in order; ``\n`` stands between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()

    def split(lang: str) -> Iterator[tuple[str, list[bytes]]]:
        joined, start = b"\n".join(waiting.pop(lang)), 0
        sizes[lang] = 0
        while start < len(joined):
            end = joined.find(b"\n", start + CHUNK) + 1 or len(joined)
            yield lang, joined[start:end].replace(b"\n", b" \n ").split(b" ")
            start = end

    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
        plain = text.as_buffer().to_pybytes().translate(_PLAIN)
        waiting.setdefault(lang, []).append(plain)
        sizes[lang] += len(plain)
        if sizes[lang] > CHUNK:
            yield from split(lang)
    for lang in list(waiting):
        yield from split(lang)


def _count_words(documents: DataFrame, seed: int) -> DataFrame:
    """``lang, word, id, n`` of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                ids = WordIds(lang, seed)
                words = [w for w in own if w and w != b"\n"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(words), pa.string()),
                        pa.array([w.decode("utf-8", "replace") for w in words], pa.string()),
                        pa.array(np.array([ids[w] for w in words], np.uint64).view(np.int64)),
                        pa.array([own[w] for w in words], pa.int64()),
                    ],
                    ["lang", "word", "id", "n"],
                )
            counts.clear()

        for batch in batches:
            for lang, words in _pieces(batch):
                counts.setdefault(lang, Counter()).update(words)
                if sum(map(len, counts.values())) > REMEMBERED_WORDS:
                    yield from counted()
        yield from counted()

    return documents.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def scramble(phrases: np.ndarray, back: bool = False) -> np.ndarray:
    """Phrases (rows of word ids) permuted so that the last number depends on all; ``back`` undoes it."""
    phrases = phrases.copy()
    places = range(phrases.shape[1])
    for i in reversed(places) if back else places:
        phrases[:, i] ^= mix(phrases[:, i - 1] + np.uint64(i + 1))
    return phrases


def add_up(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scrambled phrases in order of their last number, with the sums of their counts."""
    if not len(phrases):
        return phrases, counts
    order = np.argsort(phrases[:, -1])
    ordered = phrases[order]
    differ = (ordered[1:] != ordered[:-1]).any(axis=1)
    if (differ & (ordered[1:, -1] == ordered[:-1, -1])).any():
        order = np.lexsort(phrases.T)
        ordered = phrases[order]
        differ = (ordered[1:] != ordered[:-1]).any(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], differ]))
    return ordered[starts], np.add.reduceat(counts[order], starts)


def pack_filter(phrases: np.ndarray, counts: np.ndarray, range_bits: int) -> dict[str, int | bytes]:
    """The counting quotient filter of phrases that agree in the first ``range_bits`` of their last number.

    ``runs`` has the number of entries of each quotient, ``rests`` the last bytes of
    the last numbers, ``others`` the other numbers, and ``large`` the counts from 255 on.
    """
    last, place_bits = phrases[:, -1], int(log2(len(phrases)))
    bits = range_bits + place_bits
    places = (last >> np.uint64(64 - bits)) & np.uint64((1 << place_bits) - 1) if place_bits else np.zeros(len(last), np.uint64)
    runs = np.bincount(places.astype(np.int64), minlength=1 << place_bits)
    rests = last.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (71 - bits) // 8]
    return {
        "place_bits": place_bits,
        "runs": runs.astype(np.min_scalar_type(runs.max())).tobytes(),
        "rests": rests.tobytes(),
        "others": phrases[:, :-1].astype("<u8").tobytes(),
        "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(),
        "large": counts[counts >= 255].astype("<i8").tobytes(),
    }


def unpack_filter(packed: dict[str, int | bytes], range_bits: int, range_number: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts that :func:`pack_filter` packed."""
    counts, place_bits = np.frombuffer(packed["counts"], np.uint8).astype(np.int64), packed["place_bits"]
    counts[counts == 255] = np.frombuffer(packed["large"], "<i8")
    bits, runs = range_bits + place_bits, np.frombuffer(packed["runs"], f"<u{len(packed['runs']) >> place_bits}")
    rests = np.zeros((len(counts), 8), np.uint8)
    stored_rests = np.frombuffer(packed["rests"], np.uint8).reshape(len(counts), -1)
    rests[:, : stored_rests.shape[1]] = stored_rests
    last = rests.view("<u8").ravel()
    if bits:
        quotients = np.repeat(np.arange(1 << place_bits, dtype=np.uint64), runs) + np.uint64(range_number << place_bits)
        last = (last & np.uint64((1 << (64 - bits)) - 1)) | (quotients << np.uint64(64 - bits))
    others = np.frombuffer(packed["others"], "<u8").reshape(len(counts), -1)
    return np.column_stack([others, last]), counts


_PACKED_SCHEMA = pa.schema(
    [("words", pa.int32()), ("range", pa.int64()), ("place_bits", pa.int32()), *((c, pa.binary()) for c in ("runs", "rests", "others", "counts", "large"))]
)
PACKED = "words int, range long, place_bits int, runs binary, rests binary, others binary, counts binary, large binary"


def _count_phrases(documents: DataFrame, seed: int, lengths: Sequence[int], filters: Sequence[np.ndarray], range_bits: int, least: int) -> DataFrame:
    """``phrase, last, n`` of the phrases of these lengths that occur ``least`` times; ``last`` is their last number, scrambled.

    ``filters`` are those of the frequent words and, once known, of the frequent pairs.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[str, WordIds] = {}
        waiting: dict[int, list[np.ndarray]] = {length: [] for length in lengths}

        def filled() -> Iterator[pa.RecordBatch]:
            for length, found in waiting.items():
                if not found:
                    continue
                phrases = scramble(np.concatenate(found))
                phrases, counts = add_up(phrases, np.ones(len(phrases), np.int64))
                found.clear()
                ranges = phrases[:, -1] >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(phrases), np.uint64)
                cuts = [0, *(np.flatnonzero(ranges[1:] != ranges[:-1]) + 1).tolist(), len(ranges)]
                rows = [
                    {"words": length, "range": int(ranges[i]), **pack_filter(phrases[i:j], counts[i:j], range_bits)}
                    for i, j in zip(cuts, cuts[1:])
                    if j > i
                ]
                for start in range(0, len(rows), 64):
                    yield pa.RecordBatch.from_pylist(rows[start : start + 64], _PACKED_SCHEMA)

        for batch in batches:
            for lang, words in _pieces(batch):
                known = ids.setdefault(lang, WordIds(lang, seed))
                text = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                if sum(map(len, ids.values())) > REMEMBERED_WORDS:
                    ids.clear()
                text = text[text != _NOTHING]
                possible = (text != _END) & may_hold(shared.value[0], text.view(np.int64))
                starts = possible[:-1] & possible[1:]  # of pairs that may be frequent
                if len(shared.value) > 1:
                    at = np.flatnonzero(starts)
                    pairs = scramble(np.column_stack([text[at], text[at + 1]]))
                    starts[at] = may_hold(shared.value[1], pairs[:, -1].view(np.int64))
                for length in lengths:
                    whole = starts[: len(text) - length + 1].copy()
                    for i in range(1, length - 1):
                        whole &= starts[i : i + len(whole)]
                    at = np.flatnonzero(whole)
                    if len(at):
                        waiting[length].append(np.column_stack([text[at + i] for i in range(length)]))
            if sum(len(x) for found in waiting.values() for x in found) > COUNTED_PHRASES:
                yield from filled()
        yield from filled()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, phrases, counts, size = None, [], [], 0

        def frequent() -> pa.RecordBatch:
            sums = add_up(np.concatenate(phrases), np.concatenate(counts))
            found, n = (x[sums[1] >= least] for x in sums)
            ids = scramble(found, back=True).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(list(ids), pa.list_(pa.int64())), pa.array(found[:, -1].view(np.int64)), pa.array(n)], ["phrase", "last", "n"])

        for batch in batches:
            for row in batch.to_pylist():
                key = row["words"], row["range"]
                if key != current:
                    if current:
                        yield frequent()
                    current, phrases, counts, size = key, [], [], 0
                more = unpack_filter(row, range_bits, row["range"])
                phrases.append(more[0])
                counts.append(more[1])
                size += len(more[1])
                if size > 2 * len(counts[0]) + COUNTED_PHRASES:
                    sums = add_up(np.concatenate(phrases), np.concatenate(counts))
                    phrases, counts, size = [sums[0]], [sums[1]], len(sums[1])
        if current:
            yield frequent()

    filters_of_tasks = documents.mapInArrow(count, PACKED).repartition("words", "range").sortWithinPartitions("words", "range")
    return filters_of_tasks.mapInArrow(merge, "phrase array<long>, last long, n long")


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Texts are cut into pieces at punctuation and line breaks, A-Z count as lower
    case. ``n`` is the number of words of the language and ``a`` that of the phrase's
    occurrences, ``least`` at least. Cutting a phrase in two gives parts with ``l`` and
    ``r`` occurrences and the score 2,000,000 a / (l + r), rounded down; the lowest one
    counts. Phrases that mostly occur inside a longer one are left out. A null
    language counts as ``und``, a null text as empty; repeated rows count again.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    seed = 0
    while True:
        words = stored(_count_words(texts, seed))
        same_id = words.groupBy("id").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if same_id.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
        seed += 1  # ids are exact: with another seed, no frequent word shares its own
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent_words = words.where(F.col("n") >= least)
    occurrences = totals.agg(F.sum("total")).first()[0] or 0
    range_bits = max(0, (occurrences // RANGE_PHRASES).bit_length())
    filters = [hash_filter(frequent_words.select("id"))]
    pairs = stored(_count_phrases(texts, seed, [2], filters, range_bits, least))
    filters.append(hash_filter(pairs.select("last")))
    found = pairs.unionByName(stored(_count_phrases(texts, seed, range(3, longest + 1), filters, range_bits, least))).drop("last")

    size = F.size("phrase")
    counts = frequent_words.select(F.array("id").alias("part"), "n").unionByName(found.select(F.col("phrase").alias("part"), "n"))
    cuts = found.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.slice("phrase", F.lit(1), F.col("cut"))).withColumn("rest", F.slice("phrase", F.col("cut") + 1, size - F.col("cut")))
    cuts = cuts.join(counts.select(F.col("part").alias("first"), F.col("n").alias("l")), "first").join(counts.select(F.col("part").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("(CAST(a AS decimal(20, 0)) * 2000000) div CAST(l + r AS decimal(20, 0))")
    scored = cuts.withColumn("score", score).groupBy("phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst")).select("phrase", "a", "worst.*")

    inner = found.where(size > 2).select("n", "phrase", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"))
    inner = inner.select("n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("width") + 1), lambda i: F.slice("phrase", i, F.col("width")))).alias("phrase"))
    inner = inner.groupBy("phrase").agg(F.max("n").alias("within"))
    left = scored.join(inner, "phrase", "left").where(F.coalesce("within", F.lit(0)) * F.lit(100).cast("decimal(20, 0)") < ABSORBED_PERCENT * F.col("a").cast("decimal(20, 0)"))

    spelled = left.select("a", "l", "r", "score", "phrase", F.posexplode("phrase").alias("at", "id")).join(frequent_words.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("phrase", "a", "l", "r", "score", "lang").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text"))
    order = [F.desc("score"), F.desc("a"), "text"]
    # The best of 64 parts of a language first, so that no task sorts all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = spelled.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("total").alias("n"), "score")
