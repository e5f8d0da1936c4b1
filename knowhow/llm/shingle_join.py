"""All documents whose word shingles overlap almost wholly, as connected groups.

Documents by shingles form a sparse 0/1 matrix; its product with its own
transpose holds the overlap of every pair. Only small blocks of that product can
hold a pair that is similar enough, and only they are computed:

1. Sets that are similar differ in few shingles, and two ways use that to put
   them into one family. For a high similarity, all possible shingles are cut
   into more parts than that, so in one part at least the two sets are equal
   (``_equal_part_keys``). Below it, sets are compared by their rarest
   shingles: of one more than can differ, they share at least one
   (``_rare_shingle_keys``). Neither way misses a pair.
2. The rows of a family are cut into blocks, and each pair of blocks is
   multiplied in a task of its own, which keeps the pairs that pass and returns a
   tree over them. So a family of near copies never becomes a table of pairs.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import only, stored
from knowhow.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
#: From here on, equal parts find the families; below, parts hold so few shingles that unlike texts share them.
EQUAL_PARTS_FROM = Fraction(9, 10)
#: Share of all possible shingles, in percent, that first tells which sets consist of their own shingles.
FIRST_LOOK = 30
#: Shingles and documents in one block of a family's rows, about.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_024
#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Sets of which a task remembers that it has given their keys.
REMEMBERED_SETS = 200_000

Words = dict[bytes, int]


def shingles(text: str | None, width: int, known: Words) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words, if there are fewer.

    A-Z count as lower case; words lie between spaces and ASCII controls.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return np.unique(total)


class Parts:
    """The keys of a set: for its range of sizes, the contents of each part of the shingles.

    Two similar sets have a key in common at least. There are some more parts
    than differences can touch, so that a set can leave out its empty ones; one
    with more empty parts than that gives their keys as well.
    """

    def __init__(self, similarity: Fraction) -> None:
        self.t = similarity
        width = float(similarity) ** -3
        self.bounds = sorted({int(np.ceil(width**k)) for k in range(int(40 / log(width)))})

    def keys(self, own: np.ndarray) -> np.ndarray:
        """Keys of one sorted set."""
        t, n, found = self.t, len(own), []
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * np.uint64(0xD6E8FEB86659FD93))])
        largest_partner = n * t.denominator // t.numerator
        for size_range in range(bisect_right(self.bounds, n) - 1, bisect_right(self.bounds, largest_partner)):
            # Most shingles in which similar sets of this range of sizes differ.
            differ = 2 * (self.bounds[size_range + 1] - 1) * (t.denominator - t.numerator) // (t.denominator + t.numerator)
            spare = 2 + differ // 128
            parts = differ + 1 + spare
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            cuts = np.concatenate([[0], np.searchsorted(own, edges), [n]])
            place = np.arange(parts, dtype=np.uint64) + np.uint64(size_range << 40)
            keys = (total[cuts[1:]] - total[cuts[:-1]]) ^ (place * np.uint64(0x9E3779B97F4A7C15))
            keys *= np.uint64(0xBF58476D1CE4E5B9)
            keys ^= keys >> np.uint64(32)
            filled = np.diff(cuts) > 0
            found.append(keys if (~filled).sum() > spare else keys[filled])
        return np.concatenate(found).view(np.int64)


def _first_look(own: np.ndarray) -> np.ndarray:
    """The shingles of a sorted set that lie in the first ``FIRST_LOOK`` percent of all possible ones."""
    return own[: np.searchsorted(own, np.uint64((1 << 64) // 100 * FIRST_LOOK))].view(np.int64)


def _all_shingles(own: np.ndarray) -> np.ndarray:
    return own.view(np.int64)


def _signatures(documents: DataFrame, width: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id, text_hash, size, node, keys, short`` per row: set size, digest of the set, its keys, 64 bits of the digest.

    Sets with the same digest are equal; a task gives the keys of such sets once.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Words = {}
        given: set[bytes] = set()
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), width, known)
                node = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                sizes.append(len(own))
                nodes.append(node)
                keys.append(keys_of(own) if len(own) and node not in given else np.empty(0, np.int64))
                if len(given) < REMEMBERED_SETS:
                    given.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "size", "node", "keys"],
            )

    signed = documents.mapInArrow(sign, "doc_id long, text_hash long, size long, node binary, keys array<long>")
    return signed.withColumn("short", F.xxhash64("node"))


def _one_of_each_set(sets: DataFrame) -> DataFrame:
    """``node, short, size, doc_id, text_hash``: one document for each set that has shingles."""
    least = sets.where("size > 0").groupBy("node", "short").agg(F.min(F.struct("doc_id", "text_hash")).alias("d"), F.max("size").alias("size"))
    return least.select("node", "short", "size", "d.*")


def texts_of(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``text`` of the ``chosen`` documents (columns _id and _hash), with the other columns of ``chosen``."""
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return only(documents, "text_hash", chosen.select("_hash")).join(chosen, same)


def _equal_part_keys(sets: DataFrame) -> DataFrame:
    """``short, key``: the contents of the parts of each set."""
    return sets.select("short", F.explode("keys").alias("key"))


def _rare_shingle_keys(documents: DataFrame, sets: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """``short, key``: the rarest shingles of each set, one more than a similar set can lack.

    A set with more shingles of its own than that is similar to none. A part of
    the shingles (``keys`` of ``sets``) rules out most sets in this way, so that
    only the others need all of their shingles counted.
    """
    lacking = F.floor(F.col("size") * (similarity.denominator - similarity.numerator) / similarity.denominator)
    own = (
        sets.select("short", F.explode("keys").alias("gram")).groupBy("gram").agg(F.min("short").alias("short"), F.max("short").alias("last"))
        .where("short = last").groupBy("short").agg(F.count("*").alias("own"))
    )
    possible = _one_of_each_set(sets).join(own, "short", "left").where(F.coalesce("own", F.lit(0)) <= lacking)
    possible = stored(possible.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    texts = texts_of(documents, possible).select("doc_id", "text_hash", "text")
    grams = stored(_signatures(texts, width, _all_shingles).select("short", "size", F.explode("keys").alias("gram")))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    # Repeated rows of a document give its shingles again, hence a set.
    shared = grams.join(counts, "gram").groupBy("short", "size").agg(F.sort_array(F.collect_set(F.struct("n", "gram"))).alias("shared"))
    rarest = (lacking + 1 - (F.col("size") - F.size("shared"))).cast("int")
    rare = shared.where(rarest > 0).select("short", F.explode(F.slice("shared", F.lit(1), rarest)).alias("entry"))
    return stored(rare.select("short", F.col("entry.gram").alias("key")))


def _families(entries: DataFrame) -> DataFrame:
    """``short, family`` for sets that share a key with another (``entries``: short, key).

    The least set of each shared key is found by partial sums and joined back, so
    that the sets of a frequent key need not meet in one task.
    """
    hubs = entries.groupBy("key").agg(F.min("short").alias("hub"), F.max("short").alias("last")).where("hub < last")
    hubs = stored(hubs.select("key", "hub"))
    edges = only(entries, "key", hubs).join(hubs, "key").select(F.col("short").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).select(F.col("node").alias("short"), F.col("root").alias("family"))


def multiply(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each pair of sets, whether they are similar: the product of their 0/1 rows against the bound."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(n), sizes)
    grams, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    overlap = np.zeros((n, n), np.float32)
    # Columns that many rows share are multiplied as dense blocks, the others pair by pair.
    dense = counts >= 16
    place = np.cumsum(dense) - 1
    own, at = rows[dense[column]], place[column[dense[column]]]
    by_column = np.argsort(at, kind="stable")
    own, at = own[by_column], at[by_column]
    for start in range(0, int(dense.sum()), 2048):
        low, high = np.searchsorted(at, [start, start + 2048])
        block = np.zeros((n, 2048), np.float32)
        block[own[low:high], at[low:high] - start] = 1
        overlap += block @ block.T
    few = (counts > 1) & ~dense
    own, at = rows[few[column]], column[few[column]]
    by_column = np.argsort(at, kind="stable")
    own, at = own[by_column], at[by_column]
    for gap in range(1, 16):
        pair = at[gap:] == at[:-gap]
        if not pair.any():
            break
        np.add.at(overlap, (own[:-gap][pair], own[gap:][pair]), 1)
        np.add.at(overlap, (own[gap:][pair], own[:-gap][pair]), 1)
    union = sizes[:, None] + sizes[None, :] - overlap.astype(np.int64)
    similar = overlap.astype(np.int64) * similarity.denominator >= similarity.numerator * union
    np.fill_diagonal(similar, False)
    return similar


def similar_groups(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, n_links`` for every document.

    Two documents are linked if the shared part of their shingle sets is at least
    ``similarity`` of the union; ``component_id`` is the least doc_id reachable by
    links, and ``n_links`` counts the other sets that a document's set is linked
    with (documents with equal sets are linked as well and count as one). A text
    without words, or null, has no shingles and is linked with nothing. Rows that
    agree in doc_id and text are one document; a group whose documents all lack
    an id has a null component_id.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = documents.select(documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash"), "text")
    if similarity >= EQUAL_PARTS_FROM:
        sets = stored(_signatures(keyed, width, Parts(similarity).keys))
        families = _families(_equal_part_keys(sets))
    else:
        sets = stored(_signatures(keyed, width, _first_look))
        families = _families(_rare_shingle_keys(keyed, sets, width, similarity))

    # One document of each set that has a family, with its block of the family's rows.
    chosen = stored(_one_of_each_set(sets).join(families, "short").select("node", "family", "size", "doc_id", "text_hash"))
    blocks = chosen.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"), F.count("*").alias("members")
    )
    chosen = chosen.join(blocks.where("members > 1"), "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "node", "family", "block", "blocks")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Words = {}
        for batch in batches:
            sets = [shingles(t.as_py(), width, known).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], [*batch.schema.names[1:], "grams"])

    members = texts_of(keyed, chosen).select("text", "node", "family", "block", "blocks")
    members = members.mapInArrow(rows, "node binary, family long, block long, blocks long, grams binary").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    members = members.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "grams")

    def link(table: pa.Table) -> pa.Table:
        first = {node: k for k, node in enumerate(table["node"].to_pylist())}  # repeated rows of one document
        table = table.take(sorted(first.values()))
        nodes, block = np.array(table["node"].to_pylist(), object), table["block"].to_numpy()
        similar = multiply([np.frombuffer(g.as_py(), np.uint64) for g in table["grams"]], similarity)
        if table["i"][0] != table["j"][0]:
            similar &= block[:, None] != block[None, :]
        root = np.arange(len(nodes))
        while True:  # the least row reachable from each
            least = np.minimum(root, np.where(similar, root[None, :], len(nodes)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        linked = similar.any(axis=1)
        return pa.table(
            {"a": pa.array(nodes[linked], pa.binary()), "b": pa.array(nodes[root[linked]], pa.binary()), "n": pa.array(similar.sum(axis=1)[linked].astype(np.int64))}
        )

    links = stored(members.groupBy("family", "i", "j").applyInArrow(link, "a binary, b binary, n long"))
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    alone = F.when(F.col("size") == 0, F.concat(F.lit("empty"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"))
    found = (
        sets.groupBy("doc_id", "text_hash", "size", "node").agg(F.lit(1))
        .join(roots, "node", "left").join(counts, "node", "left")
        .select("doc_id", "text_hash", "size", "n_links", F.coalesce(alone, "root", "node").alias("root"))
    )
    found = stored(found)
    least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "root").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """The document with the least id of each group, with all its columns.

    Documents go by id and text, so another text with the id of a near copy stays.
    One without an id goes if its group has one with an id; a group without any
    id stays whole.
    """
    rest = similar_groups(documents, width, similarity).where("component_id IS NOT NULL AND NOT doc_id <=> component_id")
    rest = rest.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    text_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    same = documents["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash"))
    return documents.join(rest, same, "left_anti")
