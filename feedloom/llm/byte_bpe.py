"""Byte-level BPE: encode texts by a file of merge ranks, and decode the ids.

A text is split by a pattern and each piece encoded for itself. A piece that is
a token of the vocabulary is that token. In any other, the neighbouring pair
whose bytes together have the lowest rank is merged, the leftmost first, until
no pair is in the vocabulary. A segment tree over the piece's byte positions
holds the lowest rank and its leftmost place at the root, so that each merge
updates three leaves and the nodes above them. The trees of many pieces are
rows of one array and are merged side by side.

Null texts count as empty, and empty texts have no ids. Special tokens are
ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, then runs of letters, of digits and of other characters with a space before, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.iinfo(np.int64).max
# A space before visible text always starts a piece, so texts can be cut there first.
CUT = r" (?=\S)"
# Positions held in one array of trees, few enough for a processor's cache, and
# stretches of text that a task remembers.
POSITIONS = 1 << 15
REMEMBERED = 500_000
# And so many bytes of text, as texts without spaces are remembered whole.
REMEMBERED_BYTES = 64_000_000


@dataclass
class Vocabulary:
    """Tokens by id, ids of single bytes, and the pairs that may be merged with their ranks."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a file of base64 tokens and their ranks, one pair per line."""
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    tokens = [b""] * (max(ids.values()) + 1)
    merges, factor = {}, len(tokens)
    for token, rank in ids.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ids.get(token[:cut]), ids.get(token[cut:])
            if left is not None and right is not None:
                merges[left * factor + right] = rank
    pairs = np.array(sorted(merges), np.uint32 if factor < 1 << 16 else np.int64)
    byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int64)
    return Vocabulary(tokens, byte_ids, pairs, np.array([merges[p] for p in pairs.tolist()], np.int64))


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Ids of each piece, found by merging its bytes, as the bytes of 32-bit numbers."""
    pairs, ranks, factor = vocabulary.pairs, vocabulary.ranks, len(vocabulary.tokens)

    def merge(rows: list[bytes], levels: int) -> list[bytes]:
        n, width = len(rows), 1 << levels
        # Each row has a column per byte position, then one for what lies after the end and one for what
        # lies before the start. A live column holds a token's id, all others -1.
        columns = width + 2
        live = np.arange(width) < np.fromiter(map(len, rows), np.int64, n)[:, None]
        raw = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.uint8).reshape(n, width)
        table = np.full((n, columns), -1, np.int64)
        table[:, :width] = np.where(live, vocabulary.byte_ids[raw], -1)
        ids = table.ravel()
        after = np.tile(np.append(np.arange(1, width + 1), (width, 0)), n)
        before = np.tile(np.append(width + 1, np.append(np.arange(width), width + 1)), n)

        def keys(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank of the merged pair and its position in one number, or NONE."""
            pair = np.where((left < 0) | (right < 0), 0, left * factor + right)
            i = pairs.searchsorted(pair.astype(pairs.dtype))
            i[i == len(pairs)] = 0
            found = (pairs.take(i) == pair) & (left >= 0) & (right >= 0)
            return np.where(found, (ranks.take(i) << levels) + at, NONE)

        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:-1] = keys(table[:, : width - 1], table[:, 1:width], np.arange(width - 1))
        size = width
        while size > 1:
            tree[:, size // 2 : size] = np.minimum(tree[:, size : 2 * size : 2], tree[:, size + 1 : 2 * size : 2])
            size //= 2
        nodes, active = tree.ravel(), np.arange(n)
        while True:
            lowest = nodes.take(active * (2 * width) + 1)
            going = lowest < NONE
            active, lowest = active[going], lowest[going]
            if not len(active):
                break
            row, at, merged = active * columns, lowest & (width - 1), lowest >> levels
            gone, previous = after.take(row + at), before.take(row + at)
            following = after.take(row + gone)
            ids[row + at], ids[row + gone] = merged, -1
            after[row + at], before[row + following] = following, at
            left, right = ids.take(row + previous), ids.take(row + following)
            key = keys(np.concatenate((merged, left)), np.concatenate((right, merged)), np.concatenate((at, previous)))
            root = active * (2 * width)
            # The place before the start has no leaf; what would go there is written to the unused node 0.
            leaves = (gone + width, at + width, np.where(previous < width, previous + width, 0))
            nodes[root + leaves[0]] = NONE
            nodes[root + leaves[1]] = key[: len(active)]
            nodes[root + leaves[2]] = key[len(active) :]
            start, node = np.concatenate((root, root, root)), np.concatenate(leaves)
            for _ in range(levels):
                node >>= 1
                child = start + 2 * node
                nodes[start + node] = np.minimum(nodes.take(child), nodes.take(child + 1))
        kept = table[:, :width] >= 0
        flat = table[:, :width][kept].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    by_width: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        by_width.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(i)
    found = [b""] * len(pieces)
    for levels, members in by_width.items():
        step = max(1, POSITIONS >> levels)
        for first in range(0, len(members), step):
            part = members[first : first + step]
            for i, ids in zip(part, merge([pieces[i] for i in part], levels)):
                found[i] = ids
    return found


class Encoder:
    """Encodes texts, remembering the ids of the stretches between spaces met so far."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        import regex

        self.vocabulary = vocabulary
        self.pieces = regex.compile(pattern).findall
        self.cut = re.compile(CUT).split
        self.whole = {token: np.int32(i).tobytes() for i, token in enumerate(vocabulary.tokens) if token}
        self.merged = dict(self.whole)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def learn(self, stretches: list[str]) -> list[bytes]:
        """Ids of each stretch, as the bytes of 32-bit numbers."""
        # A plain word needs no splitting.
        plain = lambda s: s.isascii() and s[1:].isalpha() and s[0] == " "
        pieces = [[s.encode()] if plain(s) else [p.encode() for p in self.pieces(s)] for s in stretches]
        new = list(set().union(*pieces).difference(self.merged))
        self.merged.update(zip(new, merge_pieces(new, self.vocabulary)))
        self.held += sum(map(len, new))
        return [b"".join([self.merged[p] for p in row]) for row in pieces]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.known) > REMEMBERED or self.held > REMEMBERED_BYTES:
            self.known, self.merged, self.held = {}, dict(self.whole), 0
        cut = [self.cut(t) for t in texts]
        first = self.learn([c.pop(0) for c in cut])
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self.learn([" " + s for s in new])))
        self.held += sum(map(len, new))
        return [np.frombuffer(f + b"".join(map(self.known.__getitem__, c)), np.int32) for f, c in zip(first, cut)]

    def encode_column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a column, about a megabyte at a time."""
        held: list[str] = []
        size = 0
        for t in texts:
            held.append(t.as_py())
            size += len(held[-1])
            if size > 1_000_000:
                yield from self.encode(held)
                held, size = [], 0
        yield from self.encode(held)


def encoded(vocabulary: Vocabulary, text: str = "text", pattern: str = PATTERN) -> Column:
    """The text's token ids."""
    encoders: list[Encoder] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary, pattern))
        ids = list(encoders[0].encode_column(texts))
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Spark would encode anew for each use of a deterministic column.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(F.coalesce(F.col(text), F.lit("")))


def decoded(vocabulary: Vocabulary, ids: str) -> Column:
    """The bytes that the ids stand for."""
    tokens = vocabulary.tokens

    def decode(rows: pa.Array) -> pa.Array:
        found = pa.array(tokens, pa.binary()).take(rows.flatten())
        # The tokens' bytes already lie one after another; only the ends of the rows are needed.
        ends = np.frombuffer(found.buffers()[1], np.int32)[: len(found) + 1]
        lengths = np.asarray(pc.fill_null(pc.list_value_length(rows), 0))
        row_ends = ends[np.cumsum(np.append(0, lengths))]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(row_ends), found.buffers()[2]])

    decode.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, "binary")(F.col(ids))


def round_trip(vocabulary: Vocabulary, text: str = "text", pattern: str = PATTERN) -> Column:
    """Number of tokens, and digests of the ids and of the bytes decoded from them.

    The ids are decoded where they were made, so that only digests leave the task."""
    encoders: list[Encoder] = []
    names = [str(i) for i in range(len(vocabulary.tokens))]

    def digests(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(vocabulary, pattern))
        sizes, of_ids, of_bytes = [], [], []
        for found in encoders[0].encode_column(texts):
            ids = found.tolist()
            sizes.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(b"".join(map(vocabulary.tokens.__getitem__, ids))).hexdigest())
        columns = [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    digests.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    made = F.arrow_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string").asNondeterministic()
    return made(F.coalesce(F.col(text), F.lit("")))
