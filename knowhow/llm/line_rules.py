"""Quality rules of texts, with lines that many documents of a host share taken out.

Menus, notices and other boilerplate stand word for word in many documents of
their host. A document that hardly consists of anything else is rejected, as is
one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import SPACE, WORD, let

#: A line is boilerplate if it stands in more different documents of its host than this.
LINE_DOCUMENTS = 100
#: A document is depleted if boilerplate lines hold more than this share of its word characters,
#: or if fewer words than MIN_WORDS are left without them.
DEPLETED_SHARE = 0.8
#: Rules on a text alone: fewest words, and most words in repeated windows for each hundred.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words stand in a window of ``width`` words that the array holds twice or more.

    Windows are told apart by 64-bit hashes. Only a text with a repeated window
    has its windows sorted; equal ones are then neighbours.
    """

    def covered(places: Column) -> Column:
        """Words covered by windows that start at the given rising places."""
        steps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def from_sorted(s: Column) -> Column:
        twin = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
        return let(F.sort_array(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False)))["i"]), covered)

    def from_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, from_sorted))

    def from_words(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(own) - width + 1)
        return F.when(F.size(own) <= width, 0).otherwise(
            let(F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, width))), from_hashes)
        )

    return let(words, from_words).cast("long")


def text_measures(text: Column) -> list[Column]:
    """Counts of a text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return [
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
    ]


def _host(host: str) -> Column:
    return F.coalesce(host, F.lit("")).alias("host")


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def _shared_lines(documents: DataFrame, host: str, limit: int) -> DataFrame:
    """``id, text_hash, host, places``: where the lines stand that more than ``limit`` texts of the host hold, rising from 0."""
    lines = (
        documents.select(F.col("doc_id").alias("id"), _text_hash(), _host(host), F.posexplode(F.split("text", "\n")).alias("place", "own"))
        .where(F.col("own").rlike(WORD))
        .select("id", "text_hash", "host", "place", F.xxhash64(F.lower(F.regexp_replace("own", SPACE + "+", ""))).alias("line"))
    )
    common = (
        lines.groupBy("host", "line", "text_hash").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") > limit)
        .select("host", "line")
    )
    return lines.join(common, ["host", "line"]).groupBy("id", "text_hash", "host").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )


def _without(text: Column, places: Column) -> Column:
    """``text`` without the lines at the given rising places; the others keep their order."""

    def between(lines: Column, gone: Column) -> Column:
        def stretch(i: Column) -> Column:
            after = F.coalesce(F.get(gone, i - 1), F.lit(-1))
            return F.slice(lines, after + 2, F.coalesce(F.get(gone, i), F.size(lines)) - after - 1)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")

    return let(F.split(text, "\n"), lambda lines: between(lines, places))


def drop_shared_lines(documents: DataFrame, host: str = "source", limit: int = LINE_DOCUMENTS) -> DataFrame:
    """Every row with ``own_text``, its text without the lines its host's documents share, and their number ``n_shared_lines``.

    Lines are compared without case and white space. A line's documents are
    counted by their text, so that copies of a whole document count once.
    """
    shared = _shared_lines(documents, host, limit).select(
        "id", F.col("text_hash").alias("hash"), F.col("host").alias("at"), "places"
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (_text_hash() == F.col("hash")) & (_host(host) == F.col("at"))
    return documents.join(shared, same, "left").select(
        *[documents[c] for c in documents.columns],
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("own_text"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_shared_lines"),
    )


def apply_rules(
    documents: DataFrame, host: str = "source", limit: int = LINE_DOCUMENTS, share: float = DEPLETED_SHARE
) -> DataFrame:
    """Measures and verdict of every row: ``doc_id``, :func:`text_measures`, ``base_failed, kept, n_shared_lines, own_text``.

    The measures and ``base_failed`` are those of the whole text; a document is
    kept if also what is left without shared lines, ``own_text``, is not
    depleted. A null text has no words and fails. Documents without a host
    count as those of one host. Repeated rows give as many rows with the same
    verdict.
    """
    own = drop_shared_lines(documents.select("doc_id", "text", F.col(host).alias("host")), "host", limit)
    measured = own.select("doc_id", "own_text", "n_shared_lines", *text_measures(F.coalesce("text", F.lit(""))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own_chars = F.char_length("own_text") - F.regexp_count("own_text", F.lit(SPACE))
    too_little = (F.regexp_count("own_text", F.lit(WORD)) < MIN_WORDS) | (
        F.col("word_chars") - own_chars > share * F.col("word_chars")
    )
    depleted = F.when(F.col("n_shared_lines") > 0, too_little).otherwise(False)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "n_shared_lines", "own_text",
    )
