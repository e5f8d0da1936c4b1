"""Byte-level BPE: token ids of whole texts, and texts back from ids.

Each piece of text that the split pattern yields is merged with a segment tree
over the ranks of its adjacent symbol pairs. The root names the leftmost pair
of the lowest rank; a merge changes three leaves and their ancestors, so a piece
of n symbols takes O(n log n) steps however long it is. Only where tokens are
counted and not returned do short pieces go without the tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The pieces of the byte-level scheme: runs of letters, digits or other symbols, each with
#: one leading space at most, English contractions, and white space.
PIECES = regex.compile(
    r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The letters, numbers and white space among the first 256 characters, and the same pieces for
#: texts that hold no other characters; fixed sets are searched twice as fast as properties.
L, N, S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\x09-\x0d\x20\x85\xa0"
LATIN_PIECES = re.compile(
    f" ?[{L}]++|'(?:s|t|re|ve|m|ll|d)| ?[{N}]++| ?[^{S}{L}{N}]++|[{S}]+(?![^{S}])|[{S}]+"
)
#: To count tokens, pieces of at most so many bytes are merged by searching all their pairs, which is faster for them.
SHORT_PIECE = 64
#: Pieces whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PairTree:
    """Ranks of adjacent pairs by position; the root holds the least ``rank * width + position``."""

    def __init__(self, keys: list[int], none: int) -> None:
        self.width = 1 << max(0, len(keys) - 1).bit_length()
        self.nodes = [none] * self.width + keys + [none] * (self.width - len(keys))
        for at in range(self.width - 1, 0, -1):
            left, right = self.nodes[2 * at], self.nodes[2 * at + 1]
            self.nodes[at] = left if left < right else right

    def put(self, position: int, key: int) -> None:
        nodes = self.nodes
        at = position + self.width
        nodes[at] = key
        while at > 1:
            other = nodes[at ^ 1]
            if other < key:
                key = other
            at >>= 1
            if nodes[at] == key:
                return
            nodes[at] = key


class PieceCounts(dict[str, int]):
    """Token counts by piece; a piece that is not there is merged, and remembered if it is short."""

    def __init__(self, count: Callable[[bytes], int]) -> None:
        self.count = count

    def __missing__(self, piece: str) -> int:
        n = self.count(piece.encode())
        if len(piece) < 40:
            self[piece] = n
        return n


class ByteBPE:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        vocabulary, symbols = parts["model"]["vocab"], byte_symbols()
        to_byte = {ord(s): b for b, s in enumerate(symbols)}
        self.first_ids = [vocabulary[s] for s in symbols]
        #: For each mergeable pair (``left << 32 | right``) its ``rank << 32 | merged id``.
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(vocabulary[left] << 32 | vocabulary[right], rank << 32 | vocabulary[left + right])
        #: The same for the pairs of two single bytes (``left << 8 | right``); the greatest value stands for no merge.
        self.byte_merges = [
            self.merges.get(a << 32 | b, len(self.merges) << 32) for a in self.first_ids for b in self.first_ids
        ]
        self.token_bytes = {i: bytes(to_byte[ord(c)] for c in t) for t, i in vocabulary.items() if all(ord(c) in to_byte for c in t)}
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(names)})").split if names else None
        self.known: dict[str, bytes] = {}
        self.known_counts = PieceCounts(self.count_merged)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.first_ids[b] for b in piece]
        n = len(ids)
        if n < 2:
            return ids
        found = self.merges.get
        unmergeable = len(self.merges) << 32
        none = unmergeable * n
        tree = PairTree(
            [found(a << 32 | b, unmergeable) * n + i for i, (a, b) in enumerate(zip(ids, ids[1:]))], none
        )
        nodes, put = tree.nodes, tree.put
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while nodes[1] < none:
            merged, at = divmod(nodes[1], n)
            gone = after[at]
            following, previous = after[gone], before[at]
            ids[at] = new = merged & 0xFFFFFFFF
            ids[gone] = -1
            after[at] = following
            if following < n:
                put(gone, none)
                before[following] = at
                put(at, found(new << 32 | ids[following], unmergeable) * n + at)
            else:
                put(at, none)
            if previous >= 0:
                put(previous, found(ids[previous] << 32 | new, unmergeable) * n + previous)
        return [i for i in ids if i >= 0]

    def count_merged(self, piece: bytes) -> int:
        """How many ids :meth:`merge` gives."""
        if not 1 < len(piece) <= SHORT_PIECE:
            return len(self.merge(piece))
        ids, found, unmergeable = [self.first_ids[b] for b in piece], self.merges.get, len(self.merges) << 32
        pairs = [self.byte_merges[a << 8 | b] for a, b in zip(piece, piece[1:])]
        while pairs and (least := min(pairs)) < unmergeable:
            at = pairs.index(least)
            ids[at] = new = least & 0xFFFFFFFF
            del ids[at + 1], pairs[at]
            if at:
                pairs[at - 1] = found(ids[at - 1] << 32 | new, unmergeable)
            if at < len(pairs):
                pairs[at] = found(new << 32 | ids[at + 1], unmergeable)
        return len(ids)

    @staticmethod
    def _pieces(text: str) -> list[str]:
        try:
            text.encode("latin-1")
            return LATIN_PIECES.findall(text)
        except UnicodeEncodeError:
            return PIECES.findall(text)

    def _packed(self, text: str) -> bytes:
        known, out = self.known, []
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        for piece in self._pieces(text):
            if (ids := known.get(piece)) is None:
                ids = array("I", self.merge(piece.encode())).tobytes()
                if len(piece) < 40:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def _counted(self, text: str) -> int:
        if len(self.known_counts) > REMEMBERED_PIECES:
            self.known_counts.clear()
        return sum(map(self.known_counts.__getitem__, self._pieces(text)))

    def _parts(self, text: str) -> list[str]:
        """``text`` cut at its special tokens, which stand at the odd places."""
        if self.split_special is None or not any(s in text for s in self.special):
            return [text]
        return self.split_special(text)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; special tokens in it count as such."""
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else self._packed(p) for i, p in enumerate(self._parts(text))
        )

    def count(self, text: str) -> int:
        """How many ids :meth:`encode` gives for ``text``."""
        return sum(1 if i % 2 else self._counted(p) for i, p in enumerate(self._parts(text)))

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def encode_documents(documents: DataFrame, definition: str, keep_ids: bool = True) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256[, ids]``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer file. One row
    comes out for each row that goes in; a null text counts as empty (no tokens),
    a null or repeated ``doc_id`` is passed on, other columns are left out.
    ``ids`` (array of int) is the encoded text itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        bpe = ByteBPE(shared.value)
        for batch in batches:
            counts, ids_sums, text_sums, all_ids = [], [], [], []
            for text in batch.column(1):
                packed = bpe.encode(text.as_py() or "")
                ids = np.frombuffer(packed, "<u4")
                counts.append(len(ids))
                ids_sums.append(hashlib.sha256(packed).hexdigest())
                text_sums.append(hashlib.sha256(bpe.decode(ids.tolist()).encode()).hexdigest())
                if keep_ids:
                    all_ids.append(ids.astype("int32"))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(
        encode, columns + ", ids array<int>" * keep_ids
    )


def count_tokens(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens`` of every row: the tokens that :func:`encode_documents` finds, without making the ids.

    A null text counts as empty; a null or repeated ``doc_id`` is passed on.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(shared.value)
        for batch in batches:
            counts = [bpe.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    own = documents.select("doc_id", "text")
    return own.mapInArrow(count, T.StructType([own.schema["doc_id"], T.StructField("n_tokens", T.LongType())]))


def read_definition(folder: str | None = None) -> str:
    """The JSON text of ``byte_bpe_50k.json`` in ``folder``, by default the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
