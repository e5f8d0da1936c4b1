"""Answer-body cleaning and word measures as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements removed together with their content: an opening tag whose name
# starts with one of these prefixes, through the next closing tag that starts
# with any of them (kbd, code, sup/sub, pre, a/abbr/article, blockquote, ...).
NON_PROSE_PREFIXES = ("kb", "co", "su", "pr", "a", "bl")

_PREFIX = "(?:" + "|".join(NON_PROSE_PREFIXES) + ")"
# Step 4. DOTALL so that any character, carriage return included, may sit in
# between; possessive ``[^>]*+`` ends each tag at its first '>' without
# backtracking, which is what a lazy ``.*?>`` there amounts to.
NON_PROSE_ELEMENT = "(?s)<" + _PREFIX + "[^>]*+>.*?</" + _PREFIX + "[^>]*+>"
# Step 3: the two bare void tags.
BARE_BREAK = "<(?:b|h)r>"
# Step 5: any remaining tag, content kept.
ANY_TAG = "</?[^<>]+>"
# Step 6: punctuation replaced by a space.
PUNCTUATION = "[,.!?:;\"'()&]"
# Step 7: runs of spaces.
SPACE_RUN = " {2,}"
# A kept word consists of a to z only.
NOT_A_TO_Z = "[^a-z]"


def clean_html(body: Column) -> Column:
    """Lower-cased prose of an HTML body, markup and punctuation replaced by spaces.

    Steps, in order, each replacing every match by one space: lower-case; line
    feeds (carriage returns stay); bare ``<br>``/``<hr>``; non-prose elements
    with their content; all other tags; punctuation; runs of spaces.
    Entities are not decoded, so ``&amp;`` becomes the word ``amp``.
    """
    t = F.replace(F.lower(body), F.lit("\n"), F.lit(" "))
    for pattern in (BARE_BREAK, NON_PROSE_ELEMENT, ANY_TAG, PUNCTUATION, SPACE_RUN):
        t = F.regexp_replace(t, pattern, " ")
    return t


def words(text: Column) -> Column:
    """Pieces of ``text`` split on single spaces that are non-empty and only a to z."""
    return F.filter(F.split(text, " "), lambda w: (F.length(w) > 0) & ~w.rlike(NOT_A_TO_Z))


def word_entropy(tokens: Column) -> Column:
    """Entropy in bits of the word distribution of a token array, computed in the row.

    Sorts the tokens and folds over runs of equal words, adding
    ``-(c/n) * log2(c/n)`` per distinct word; no shuffle is needed. A single
    distinct word gives 0.0 (not -0.0). The token count travels in the fold's
    state, so ``tokens`` is evaluated once per row even when it is an
    expression (lambdas get no common-subexpression elimination).
    """

    def term(run: Column, n: Column) -> Column:
        share = run.cast("double") / n
        return F.when(run > 0, -share * F.log2(share)).otherwise(F.lit(0.0))

    sorted_tokens = F.array_sort(tokens)
    init = F.struct(
        F.lit("").alias("p"), F.lit(0).alias("r"), F.lit(0.0).alias("a"), F.size(sorted_tokens).cast("double").alias("n")
    )

    def step(s: Column, w: Column) -> Column:
        same = w == s["p"]
        return F.struct(
            w.alias("p"),
            F.when(same, s["r"] + 1).otherwise(F.lit(1)).alias("r"),
            F.when(same, s["a"]).otherwise(s["a"] + term(s["r"], s["n"])).alias("a"),
            s["n"].alias("n"),
        )

    return F.aggregate(sorted_tokens, init, step, lambda s: s["a"] + term(s["r"], s["n"]) + F.lit(0.0))
