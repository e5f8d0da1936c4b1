"""Training batches with little padding.

Documents are put into buckets of similar length and each document is padded to
the longest of its bucket. Dynamic programming over the histogram of all lengths
picks the bucket boundaries with the least padding. Within a bucket, documents
form batches that stay within a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knowhow.llm.common import stored

BUCKETS = 16
#: Padded tokens of a batch, at most; a longer document is a batch of its own.
BATCH_TOKENS = 65_536
#: Documents that are numbered together when batches are formed, about.
GROUP_DOCUMENTS = 4_096
#: Lengths up to this have a histogram bin each; a longer one shares its bin with lengths within 1%.
EXACT_LENGTHS = 1_024


def _bin(length: Column) -> Column:
    """Width of a length's histogram bin and its number: some 128 bins for each doubling of the length."""
    width = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 7, F.lit(0)))
    width = F.when(length <= EXACT_LENGTHS, F.lit(1.0)).otherwise(width)
    return F.struct(width.alias("width"), F.ceil(length / width).alias("number"))


def bucket_bounds(lengths: Sequence[int], counts: Sequence[int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least total padding.

    ``lengths`` rise; ``counts`` are the documents of each length. The last bound
    is the greatest length.
    """
    size, n = np.array(lengths, float), np.array(counts, float)
    before = np.concatenate([[0.0], np.cumsum(n)])
    least = size * before[1:]  # one bucket up to and with each length; the documents' own tokens are the same for any choice
    cuts: list[np.ndarray] = []
    for _ in range(min(buckets, len(size)) - 1):
        fewer, least, cut = least, np.empty_like(least), np.zeros(len(size), int)
        for i in range(len(size)):
            # cost of ending the bucket before at j - 1, for j = 1..i, or of one bucket only
            costs = np.concatenate([[size[i] * before[i + 1]], fewer[:i] + size[i] * (before[i + 1] - before[1 : i + 1])])
            cut[i] = costs.argmin()
            least[i] = costs[cut[i]]
        cuts.append(cut)
    bounds, i = [], len(size) - 1
    for cut in [*reversed(cuts), np.zeros(len(size), int)]:
        bounds.append(int(size[i]))
        i = cut[i] - 1
        if i < 0:
            break
    return bounds[::-1]


def pack(
    documents: DataFrame, length: Column, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, group: int = GROUP_DOCUMENTS
) -> DataFrame:
    """``doc_id, n_tokens, padded_tokens, batch`` for every row.

    ``length`` is the expression for a document's tokens; a null one counts as 0.
    ``padded_tokens`` is the upper bound of the document's bucket, and ``batch``
    names its batch: bucket, group and number. Documents are dealt to groups by a
    hash, so no task holds a whole bucket; only a group's last batch can be
    partly filled. Repeated rows are packed as often as they come. A table
    without rows gives none. The lengths are stored once found, as both the
    histogram and the batches need them.
    """
    sized = stored(documents.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")))
    histogram = (
        sized.groupBy(_bin(F.col("n_tokens")).alias("bin"))
        .agg(F.max("n_tokens").alias("length"), F.count("*").alias("n"))
        .orderBy("length")
        .collect()
    )
    bounds = bucket_bounds([r["length"] for r in histogram], [r["n"] for r in histogram], buckets) if histogram else [0]
    padded, groups, low = F.lit(bounds[-1]), F.lit(1), -1
    rows = []
    for bound in bounds:
        rows.append((bound, max(1, round(sum(r["n"] for r in histogram if low < r["length"] <= bound) / group))))
        low = bound
    for bound, parts in reversed(rows):
        padded = F.when(F.col("n_tokens") <= bound, bound).otherwise(padded)
        groups = F.when(F.col("n_tokens") <= bound, parts).otherwise(groups)
    dealt = sized.withColumn("padded_tokens", padded.cast("long")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "n_tokens"), groups.cast("long"))
    )
    number = F.row_number().over(Window.partitionBy("padded_tokens", "part").orderBy("n_tokens", "doc_id")) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1))))
    return dealt.withColumn("number", F.floor(number / room)).select(
        "doc_id", "n_tokens", "padded_tokens", F.concat_ws("-", "padded_tokens", "part", "number").alias("batch")
    )
