"""Near copies by chosen paths: trees that branch documents by some of their minwise shingles.

The share of equal minwise values (a signature) estimates how similar two
shingle sets are. A node of a tree picks a few places of the signature; the
documents with the same value there go on to a node together. Similar documents
keep meeting, others part soon. Small nodes are compared exhaustively. In a large
one all documents are compared with one of them, and those near it stop there:
whatever else they resemble is linked with that document as well. Independent
trees are repeated until a similar pair meets with the probability wanted.

What the trees link are families of candidates. The full shingle sets of each
family are compared after that, so only confirmed pairs count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import chain
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.llm.common import stored
from knowhow.llm.components import connected_components
from knowhow.llm.shingle_join import Words, multiply, shingles, texts_of

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
#: Probability that a pair of just the least similarity meets in a tree.
RECALL = 0.9999
#: Minwise values of a signature.
PLACES = 128
#: Branches of a node in which a pair of the least similarity stays together, on average at least.
KEPT_BRANCHES = 1.6
#: Levels that documents go down before they are counted: few unlike ones share two values, many share one.
FIRST_LEVELS = 2
#: Documents of a node that are compared pair by pair, at most.
SMALL_NODE = 128
#: Documents of a node that one task takes down its tree, at most; a larger node is parted by all tasks first.
TASK_NODE = 16_384
#: Share of different places up to which a document stops at the one that its large node is compared with.
NEAR = 0.4
#: Shingles and documents whose full sets one task compares, about.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_024
#: Sets of which a task remembers that it has signed them.
REMEMBERED_SETS = 200_000


def trees_for(recall: float, similarity: float, branches: int) -> int:
    """Trees needed for a pair to meet in one at least with probability ``recall``, however deep they grow."""
    missed = 0.0
    for _ in range(100):  # probability that a pair parts in a tree: all branches part at once or later
        missed = (1 - similarity + similarity * missed) ** branches
    return ceil(log(1 - recall) / log(missed)) if missed else 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:PLACES, None] | np.uint32(1), _SEEDS[PLACES:, None]


def signature(own: np.ndarray) -> np.ndarray:
    """The least value of a set's hashes under each of ``PLACES`` permutations."""
    short, least = (own >> np.uint64(32)).astype(np.uint32), np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        np.minimum(least, (short[start : start + 4096] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def branch(paths: np.ndarray, signatures: np.ndarray, branches: int) -> np.ndarray:
    """For each document (row) at a node, the nodes below that it goes on to."""
    first = (mix(paths) % np.uint64(PLACES)).astype(np.int64)
    below = []
    for j in range(branches):
        place = (first + j * (PLACES // branches)) % PLACES
        below.append(mix(mix(paths + np.uint64(j + 1)) ^ signatures[np.arange(len(paths)), place].astype(np.uint64)))
    return np.stack(below, axis=1)


def _signed(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_hash, size, node, signature`` per row; ``node`` is the digest of the shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Words = {}
        given: set[bytes] = set()
        for batch in batches:
            sizes, nodes, signatures = [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), width, known)
                node = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                sizes.append(len(own))
                nodes.append(node)
                signatures.append(signature(own).tobytes() if len(own) and node not in given else None)
                if len(given) < REMEMBERED_SETS:
                    given.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "text_hash", "size", "node", "signature"],
            )

    return documents.mapInArrow(sign, "doc_id long, text_hash long, size long, node binary, signature binary")


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``short, sketch``: the last byte of each minwise value."""
    for batch in batches:
        sketches = [np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in batch.column("signature").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("short"), pa.array(sketches, pa.binary())], ["short", "sketch"])


def _first_nodes(sets: DataFrame, branches: int, trees: int) -> DataFrame:
    """``path, short``: the nodes that the documents (short, signature) reach after the first levels of ``trees``."""

    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            signatures, short = _matrix(batch.column("signature"), np.uint32), batch.column("short").to_numpy()
            for tree in range(1, trees + 1):
                paths, row = mix(np.full(len(short), tree, np.uint64)), np.arange(len(short))
                for _ in range(FIRST_LEVELS):
                    paths, row = branch(paths, signatures[row], branches).ravel(), np.repeat(row, branches)
                yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), pa.array(short[row])], ["path", "short"])

    return sets.mapInArrow(go, "path long, short long")


def least_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points the least one that the links between ``a`` and ``b`` reach."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def differences(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of places in which the sketches of rows ``a`` and ``b`` differ, pair by pair."""
    parts = len(a) // 65_536 + 1
    pairs = zip(np.array_split(a, parts), np.array_split(b, parts))
    return np.concatenate([(sketches[x] != sketches[y]).mean(axis=1) for x, y in pairs])


def links_below(path: np.ndarray, sketches: np.ndarray, branches: int, differing: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between documents (rows) that meet in the nodes ``path`` or below them, level by level."""
    row = np.arange(len(path))
    while len(path):
        order = np.argsort(path, kind="stable")
        path, row = path[order], row[order]
        starts = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
        sizes = np.diff(np.r_[starts, len(path)])
        large, first = np.repeat(sizes > SMALL_NODE, sizes), np.repeat(row[starts], sizes)
        small_path, small_row = path[~large], row[~large]
        a, b = [], []
        for gap in range(1, SMALL_NODE):
            at = np.flatnonzero(small_path[gap:] == small_path[:-gap]) if gap < len(small_path) else np.empty(0, np.int64)
            if not len(at):
                break
            alike = at[differences(sketches, small_row[at], small_row[at + gap]) <= differing]
            a.append(small_row[alike])
            b.append(small_row[alike + gap])
        path, row, first = path[large], row[large], first[large]
        apart = differences(sketches, row, first)
        near, on = apart <= NEAR + differing, apart > NEAR
        yield np.concatenate([*a, row[near]]), np.concatenate([*b, first[near]])
        path, row = branch(path[on], sketches[row[on]], branches).ravel(), np.repeat(row[on], branches)


def _compare(nodes: DataFrame, branches: int, differing: float) -> DataFrame:
    """Links (a, b) from nodes that one task can hold, and all below them; ``nodes`` has path, short and sketch."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is None:
                if not rest:
                    return
                path, short, sketch = rest
            elif not len(batch):
                continue
            else:
                path, short = batch.column("path").to_numpy(), batch.column("short").to_numpy()
                sketch = _matrix(batch.column("sketch"), np.uint8)
                if rest:
                    path, short, sketch = (np.concatenate(x) for x in zip(rest, (path, short, sketch)))
                whole = np.searchsorted(path, path[-1])  # the last node may go on in the next batch
                rest = path[whole:], short[whole:], sketch[whole:]
                path, short, sketch = path[:whole], short[:whole], sketch[:whole]
            for a, b in links_below(path.view(np.uint64), sketch, branches, differing):
                root = least_reachable(a, b, len(path))
                linked = np.flatnonzero(root != np.arange(len(path)))
                yield pa.RecordBatch.from_arrays([pa.array(short[linked]), pa.array(short[root[linked]])], ["a", "b"])

    return nodes.repartition("path").sortWithinPartitions("path").mapInArrow(compare, "a long, b long")


def _part(nodes: DataFrame, branches: int, differing: float) -> DataFrame:
    """``short, pivot, path, sketch``: links of documents with the pivot of their node, and the nodes that the others go on to.

    ``nodes`` has path, short, sketch, pivot and pivot_sketch. Sketches differ by a
    metric: what resembles a document near the pivot differs from the pivot by
    ``NEAR + differing`` at most, hence is linked with it. A link has no path, and
    a document that goes on has no pivot.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sketches = _matrix(batch.column("sketch"), np.uint8)
            apart = (sketches != _matrix(batch.column("pivot_sketch"), np.uint8)).mean(axis=1)
            near, on = batch.filter(pa.array(apart <= NEAR + differing)), np.flatnonzero(apart > NEAR)
            yield pa.RecordBatch.from_arrays(
                [near.column("short"), near.column("pivot"), pa.nulls(len(near), pa.int64()), pa.nulls(len(near), pa.binary())], ["short", "pivot", "path", "sketch"]
            )
            below = branch(batch.column("path").to_numpy().view(np.uint64)[on], sketches[on], branches)
            for paths in below.T:
                going = batch.take(pa.array(on))
                yield pa.RecordBatch.from_arrays(
                    [going.column("short"), pa.nulls(len(on), pa.int64()), pa.array(paths.copy().view(np.int64)), going.column("sketch")], ["short", "pivot", "path", "sketch"]
                )

    return nodes.mapInArrow(part, "short long, pivot long, path long, sketch binary")


def _candidates(sets: DataFrame, similarity: Fraction, recall: float) -> DataFrame:
    """Links (a, b) between documents that meet in a tree; ``sets`` has short and signature."""
    # Places in which a pair of the least similarity differs, with four standard deviations.
    differing = float(1 - similarity) + 4 * sqrt(float(similarity * (1 - similarity)) / PLACES)
    branches = ceil(KEPT_BRANCHES / similarity)
    first = _first_nodes(sets, branches, trees_for(recall, float(similarity), branches))
    met = first.groupBy("path").agg(F.count("*").alias("n")).where("n > 1").select("path")
    sketches = sets.mapInArrow(_sketched, "short long, sketch binary")
    nodes = stored(first.join(met.hint("merge"), "path").join(sketches.hint("merge"), "short"))
    links = []
    while True:
        # Few nodes have so many documents, hence the broadcasts below are small.
        pivots = nodes.groupBy("path").agg(F.count("*").alias("n"), F.min("short").alias("pivot")).where(F.col("n") > TASK_NODE)
        pivots = F.broadcast(pivots.select("path", "pivot"))
        pivots = stored(nodes.join(pivots, "path").where("short = pivot").select("path", "pivot", F.col("sketch").alias("pivot_sketch")))
        links.append(_compare(nodes.join(F.broadcast(pivots.select("path")), "path", "left_anti"), branches, differing))
        if pivots.isEmpty():
            return reduce(DataFrame.unionByName, links)
        parted = stored(_part(nodes.join(F.broadcast(pivots), "path"), branches, differing))
        links.append(parted.where("path IS NULL AND short <> pivot").select(F.col("short").alias("a"), F.col("pivot").alias("b")))
        nodes = parted.where("path IS NOT NULL").select("path", "short", "sketch")


def _confirm(documents: DataFrame, members: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Confirmed links (a, b) between sets: a tree for each group of similar ones.

    ``members`` has family, node, size, doc_id and text_hash, one document for each
    set. Families are compared in blocks. Few sets of a large family stay apart
    once its blocks have been compared within and with one common set; only those
    go on to the other blocks.
    """
    families = members.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"),
        F.count("*").alias("n"), F.sum("size").alias("shingles"), F.min("node").alias("pivot"),
    ).where("n > 1")
    families = stored(families)
    small = families.where("blocks = 1").agg(F.sum("n"), F.sum("shingles")).first()
    # Families that fit into a block share one with others: more sets are compared then, but tasks are fewer.
    shared = ceil(max((small[0] or 0) * 4 / BLOCK_DOCUMENTS, (small[1] or 0) * 4 / BLOCK_SHINGLES)) or 1
    chosen = members.join(families.select("family", "blocks", "pivot").hint("merge"), "family")
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "node", "family", "blocks", "pivot")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Words = {}
        for batch in batches:
            grams = [shingles(t.as_py(), width, known).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(grams, pa.binary())], [*batch.schema.names[1:], "grams"])

    rows = texts_of(documents, chosen).select("text", "node", "family", "blocks", "pivot")
    rows = rows.mapInArrow(sets_of, "node binary, family long, blocks long, pivot binary, grams binary")
    large = F.col("blocks") > 1
    rows = stored(rows.withColumn("block", F.when(large, F.pmod(F.xxhash64("node"), "blocks")).otherwise(F.pmod(F.xxhash64("family"), F.lit(shared)))))

    def link(table: pa.Table) -> pa.Table:
        first = {node: k for k, node in enumerate(table["node"].to_pylist())}  # repeated rows of one document
        if (pivot := table["pivot"][0].as_py()) in first:
            first = {pivot: first[pivot], **first}  # all that it reaches is linked with it
        nodes = np.array(list(first), object)
        similar = multiply([np.frombuffer(table["grams"][k].as_py(), np.uint64) for k in first.values()], similarity)
        a, b = np.nonzero(similar)
        root = least_reachable(a, b, len(nodes))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": pa.array(nodes[linked], pa.binary()), "b": pa.array(nodes[root[linked]], pa.binary())})

    everywhere = F.when(large & (F.col("node") == F.col("pivot")), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    within = rows.select(F.when(large, F.col("family")).alias("family"), F.explode(everywhere).alias("block"), "node", "pivot", "grams")
    links = stored(within.groupBy("family", "block").applyInArrow(link, "a binary, b binary"))
    rows = rows.where(large)
    if rows.isEmpty():
        return links

    reached = links.select(F.col("a").alias("node"), F.col("b").alias("pivot"), F.lit(False).alias("apart"))
    rows = rows.join(reached, ["node", "pivot"], "left").withColumn("apart", F.coalesce("apart", F.col("node") != F.col("pivot")))
    rows = stored(rows)
    parts = rows.groupBy("family").agg(F.ceil(F.count_if("apart") / BLOCK_DOCUMENTS).alias("parts"))
    rows = rows.join(parts.where("parts > 0"), "family")
    every_part, every_block = F.sequence(F.lit(0), F.col("parts") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    stay = rows.select("family", "block", F.explode(every_part).alias("part"), "node", "pivot", "grams")
    move = rows.where("apart").withColumn("part", F.pmod(F.xxhash64("pivot", "node"), "parts"))
    move = move.select("family", F.explode(every_block).alias("block"), "part", "node", "pivot", "grams")
    return links.unionByName(stored(stay.unionByName(move).groupBy("family", "block", "part").applyInArrow(link, "a binary, b binary")))


def near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id`` for every document.

    Two documents are linked if their shingle sets share ``similarity`` of the
    union; ``component_id`` is the least doc_id reachable by links. A pair of just
    that similarity is found with probability ``recall``, closer ones more surely.
    A text without words, or null, has no shingles and is linked with nothing. Rows
    that agree in doc_id and text are one document; documents without an id never
    give their group its name, and one that has no other is null.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = documents.select(documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash"), "text")
    signed = stored(_signed(keyed, width))
    sets = stored(
        signed.where("size > 0").groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("d"), F.max("size").alias("size"), F.first("signature", ignorenulls=True).alias("signature"))
        .select(F.xxhash64("node").alias("short"), "node", "size", "signature", "d.*")
    )
    families = connected_components(_candidates(sets.select("short", "signature"), similarity, recall))
    families = families.select(F.col("node").alias("short"), F.col("root").alias("family"))
    members = stored(sets.drop("signature").join(families.hint("merge"), "short"))
    roots = connected_components(_confirm(keyed, members, width, similarity))

    alone = F.when(F.col("size") == 0, F.concat(F.lit("empty"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"))
    found = signed.select("doc_id", "text_hash", "size", "node").distinct().join(roots.hint("merge"), "node", "left")
    found = stored(found.select("doc_id", "text_hash", F.col("size").alias("n_shingles"), F.coalesce(alone, "root", "node").alias("root")))
    least = stored(found.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return found.join(least.hint("merge"), "root").select("doc_id", "text_hash", "n_shingles", "component_id")
