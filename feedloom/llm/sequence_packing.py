"""Packing of documents into training sequences of a fixed number of tokens, by bulk best fit.

Documents longer than a sequence are cut into pieces of its length; nothing else
is cut. Pieces go from the longest to the shortest, each into the fullest
sequence that still has room for it, and new sequences are begun only when none
has. Pieces of equal length are placed at once: in each step, all pieces of one
length meet the smallest gaps that hold them, and their ranks decide which piece
goes into which of these gaps. Then the gaps shrink, and the next step follows.

As only lengths matter, the steps run over the number of pieces and gaps of each
length, tables that never have more rows than a sequence has tokens. Spark
tokenizes the texts, sorts the pieces into ranges by length, which gives them
their ranks, and looks up each rank's place.

A null text counts as an empty one, which leaves only the end-of-document id.
Repeated rows are separate documents; an empty table gives no sequences.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, insort
from collections.abc import Callable
from types import ModuleType
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1

# Stretches that the tokenizer treats alike wherever they stand: runs of letters and digits, or of
# punctuation other than apostrophes, between each other or white space; else all up to white space.
LETTERS, PUNCTUATION, SPACE = "A-Za-z0-9À-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~", r" \t-\r"
STRETCH = rf"[{LETTERS}]++(?=[{SPACE}{PUNCTUATION}]|\Z)|[{PUNCTUATION}]++(?=[{SPACE}{LETTERS}]|\Z)|[^{SPACE}]+"
# Stretches whose ids a worker remembers at most, of so many characters at most.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40


def worker_memory(name: str, make: Callable[[], object]) -> object:
    """What ``make`` gives, made once per Python worker, which outlives its tasks."""
    kept = sys.modules.setdefault("feedloom_worker_memory", ModuleType("feedloom_worker_memory"))
    if not hasattr(kept, name):
        setattr(kept, name, make())
    return getattr(kept, name)


class Encoder(dict):
    """Texts to token ids by a tokenizer that drops white space, remembering the stretches between."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        # Strings of special tokens in a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.stretches = re.compile(STRETCH).findall

    def __missing__(self, stretch: str) -> bytes:
        ids = np.array(self.tokenizer.encode(stretch, add_special_tokens=False).ids, "<u4").tobytes()
        if len(stretch) <= LONGEST_REMEMBERED:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.stretches(text)))


def tokenized(definition: str, text: str = "text", capacity: int = CAPACITY) -> Column:
    """The document's number of tokens, its end included, and the checksum of the ids of each piece."""
    end, size = np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * capacity
    name = f"encoder_{crc32(definition.encode())}"

    def measure(texts: pd.Series) -> pd.DataFrame:
        encoder = worker_memory(name, lambda: Encoder(definition))
        lengths, checksums = [], []
        for value in texts:
            ids = encoder.encode(value) + end
            lengths.append(len(ids) // 4)
            checksums.append([crc32(ids[i : i + size]) for i in range(0, len(ids), size)])
        return pd.DataFrame({"n_tokens": lengths, "checksums": checksums})

    measure.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    made = F.pandas_udf(measure, "n_tokens bigint, checksums array<bigint>").asNondeterministic()
    return made(F.coalesce(F.col(text), F.lit("")))


def best_fit(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Places for ``counts[n]`` pieces of each length n, as runs of ranks.

    Ranks follow length. From rank ``rank`` on, ``each`` pieces of length
    ``length`` go into sequence ``sequence`` from ``offset`` on, as many into the
    next one, and so on.
    """
    firsts = np.cumsum(counts) - counts
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs: list[tuple[int, ...]] = []
    sequences = 0

    def leave(gap: int, first: int, n: int) -> None:
        """``n`` sequences from ``first`` on have this gap now."""
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        rank, left = int(firsts[length]), int(counts[length])
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            each = gap // length
            full = min(n, left // each)
            runs.append((rank, first, each, capacity - gap, length))
            leave(gap - each * length, first, full)
            rest = min(left - full * each, each) if full < n else 0
            leave(gap - rest * length, first + full, 1 if rest else 0)
            used = full + (rest > 0)
            leave(gap, first + used, n - used)
            rank, left = rank + full * each + rest, left - full * each - rest
    names = ("rank", "sequence", "each", "offset", "length")
    table = np.array(sorted(runs), np.int64).reshape(-1, len(names))
    return dict(zip(names, table.T))


def placed(runs: dict[str, np.ndarray], rank: Column) -> Column:
    """The sequence and the offset of the piece with this rank."""

    def place(ranks: pd.Series) -> pd.DataFrame:
        ranks = ranks.to_numpy()
        run = {name: values[np.searchsorted(runs["rank"], ranks, "right") - 1] for name, values in runs.items()}
        step, inside = np.divmod(ranks - run["rank"], run["each"])
        return pd.DataFrame({"sequence_id": run["sequence"] + step, "offset": run["offset"] + inside * run["length"]})

    place.__annotations__ = {"ranks": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(place, "sequence_id bigint, offset bigint")(rank)


def packed(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """Each piece of each document and its place.

    ``definition`` is the tokenizer's JSON. Columns: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.
    """
    measured = docs.select("doc_id", tokenized(definition, "text", capacity).alias("t"))
    cut = measured.select("doc_id", F.col("t.n_tokens").alias("n_tokens"), F.posexplode("t.checksums").alias("piece", "ids_crc32"))
    start = F.col("piece").cast("bigint") * capacity
    pieces = cut.select("doc_id", "piece", start.alias("start"), F.least(F.col("n_tokens") - start, F.lit(capacity)).alias("length"), "ids_crc32")
    # Stored first, as finding the ranges takes a pass of its own.
    pieces = materialize(pieces, "pieces")
    n_ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = pieces.repartitionByRange(n_ranges, "length", "doc_id", "piece").sortWithinPartitions("length")
    number = F.monotonically_increasing_id()
    ranges = materialize(ranges.withColumns({"range": F.shiftright(number, 33), "place": number.bitwiseAND(F.lit((1 << 33) - 1))}), "piece-ranges")

    # One row per range and length, of which a length has many only where it fills whole ranges.
    sizes = ranges.groupBy("range", "length").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counts = np.bincount(sizes["length"].astype(np.int64), sizes["n"], capacity + 1).astype(np.int64)
    in_range = sizes.groupby("range")["n"].sum().sort_index()
    firsts = (in_range.cumsum() - in_range).astype("int64").reset_index()
    offsets = docs.sparkSession.createDataFrame(firsts.to_numpy().tolist(), "range bigint, first bigint")
    ranked = ranges.join(F.broadcast(offsets), "range").withColumn("at", placed(best_fit(counts, capacity), F.col("first") + F.col("place")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
