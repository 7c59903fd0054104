"""The prefix trie of conversations: which openings they share, and what that saves.

A node stands for the conversations that begin with the same turns, equal in role
and text; the root, without turns, stands for all. Conversations are sorted by
their turns, so that those of a node lie next to each other, and divided into
ranges. A range's turn ids form padded matrices, a few columns at a time, and
numpy sorts their rows. Comparing each row with the one before and carrying
differences along the columns shows from which depth on it begins new nodes;
sums between these starts give the figures of every depth.

Nodes that go on in a neighbouring range are put together afterwards: they lie
on the way to a range's first or last conversation, so there are few. Equal
conversations can fill many ranges.

Turns are ordered by number, null first, then by role and digest of the text.
A null role or text counts as empty. Turns are known by their MD5 digests, and a
task holds a conversation's digests, not its texts. A table without
conversations has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import materialize

# Turns in a range, and columns of a matrix.
RANGE_TURNS, COLUMNS = 200_000, 32
ID_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"

NODE = (
    "range int, key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words) per conversation: its turn ids in order, and how many words each turn has.

    ``conversations`` may name some that have no turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), digest.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    gathered = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        gathered = named.join(gathered, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array()))
    return gathered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words"))


def matrix(paths: list[bytes], first: int) -> np.ndarray:
    """Turn ids from turn ``first`` on, ``COLUMNS`` of them, short conversations padded with zeros; two numbers each."""
    width = ID_BYTES * COLUMNS
    cells = b"".join([p[ID_BYTES * first : ID_BYTES * first + width].ljust(width, b"\0") for p in paths])
    return np.frombuffer(cells, ">u8").reshape(len(paths), -1).astype(np.uint64)


def sorted_rows(paths: list[bytes], ids: np.ndarray) -> np.ndarray:
    """The order of the paths, shorter ones before longer ones that begin with them, equal ones by id."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // ID_BYTES
    order = np.argsort(ids, kind="stable")
    # The sort is stable, so the last columns come first.
    for first in reversed(range(0, int(lengths.max(initial=0)), COLUMNS)):
        longer = lengths[order] > first
        rest = order[longer]
        ranks = np.lexsort(matrix([paths[i] for i in rest], first).T[::-1])
        order = np.concatenate((order[~longer], rest[ranks]))
    return order


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many first turns each path has in common with the next one."""
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // ID_BYTES
    least = np.minimum(lengths[:-1], lengths[1:])
    shared, same = np.zeros(len(least), np.int64), np.arange(len(least))
    first = 0
    while len(same := same[least[same] > first]):
        changed = matrix([paths[i] for i in same], first) != matrix([paths[i + 1] for i in same], first)
        changed = np.logical_or.accumulate(changed.reshape(len(same), COLUMNS, 2).any(axis=2), axis=1)
        shared[same] += (~changed).sum(axis=1)
        same, first = same[~changed[:, -1]], first + COLUMNS
    return np.minimum(shared, least)


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of each prefix of the path, the empty one included."""
    digest, keys = hashlib.md5(), []
    for at in range(0, len(path) + 1, ID_BYTES):
        keys.append(digest.digest())
        digest.update(path[at : at + ID_BYTES])
    return keys


def range_nodes(frame: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range, or the parts that it holds of them.

    Rows with ``side`` -1 and 1 are the last conversation of the range before and
    the first of the next. A node that goes on there has a key, and in ``ends`` the
    ids of the conversations that end in it; others have the digest of these ids.
    """
    before, after = (frame.loc[frame["side"] == side, "path"].tolist() for side in (-1, 1))
    own = frame[frame["side"] == 0]
    ids, paths, words = own["conv_id"].to_numpy(np.int64), own["path"].tolist(), own["words"].tolist()
    order = sorted_rows(paths, ids)
    ids, paths, words = ids[order], [paths[i] for i in order], [words[i] for i in order]
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // ID_BYTES
    shared = shared_turns([*(before or [b""]), *paths, *(after or [b""])])
    # Beyond the first and the last conversation of all, not even the root is shared.
    shared[0] = shared[0] if before else -1
    shared[-1] = shared[-1] if after else -1
    earlier, later = shared[:-1], shared[1:]
    sums = np.concatenate(([0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *words])))).astype(np.int64)
    at = np.cumsum(lengths) - lengths
    keys = {1: prefix_keys(paths[0]), 2: prefix_keys(paths[-1])}

    rows = np.arange(len(ids))
    parent, parent_side = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    out = []
    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        begins = earlier[rows] < depth
        begins[0] = True
        starts = np.flatnonzero(begins)
        total = lambda values: np.add.reduceat(values.astype(np.int64), starts)
        n_convs = np.diff(np.append(starts, len(rows)))
        saved = np.where(earlier[rows] >= depth, sums[at[rows] + np.maximum(earlier[rows], 0)] - sums[at[rows] + max(depth - 1, 0)], 0)
        smallest = np.minimum.reduceat(ids[rows], starts)
        side = np.zeros(len(starts), np.int64)
        side[-1] = 2 if later[-1] >= depth else 0
        if earlier[0] >= depth:
            side[0] = 1

        node = np.repeat(np.arange(len(starts)), n_convs)
        ending = lengths[rows] == depth
        ends = [""] * len(starts)
        in_node, first = np.unique(node[ending], return_index=True)
        for i, some in zip(in_node.tolist(), np.split(ids[rows][ending], first[1:])):
            ends[i] = ",".join(map(str, some.tolist()))
        above, top = parent[rows[starts]], parent_side[rows[starts]]
        out.append(
            pd.DataFrame(
                {
                    "range": frame["range"].iloc[0],
                    "key": pd.Series([keys[s][depth] if s else None for s in side.tolist()], dtype=object),
                    "parent_key": pd.Series([keys[s][depth - 1] if s else None for s in top.tolist()], dtype=object),
                    "conv_id": smallest,
                    "depth": depth,
                    "parent_conv_id": pd.array(np.where((top > 0) | (depth == 0), 0, above), "Int64"),
                    "n_convs": n_convs,
                    "n_children": total((lengths[rows] > depth) & (earlier[rows] <= depth)),
                    "n_leaves": total(later[rows] < lengths[rows]),
                    "saved_tokens": total(saved),
                    "ends": pd.Series([e if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, side.tolist())], dtype=object),
                }
            )
        )
        out[-1].loc[(top > 0) | (depth == 0), "parent_conv_id"] = pd.NA
        parent[rows], parent_side[rows] = np.repeat(smallest, n_convs), np.repeat(side, n_convs)
    return pd.concat(out, ignore_index=True)


def whole_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put together parts sorted by key and range; the ids of a node's ends pass by one part at a time."""
    node: dict | None = None

    def finished() -> pd.DataFrame:
        return pd.DataFrame([{**node, "ends": node["ends"].hexdigest()}])

    for frame in frames:
        for part in frame.to_dict("records"):
            if node is None or part["key"] != node["key"]:
                if node is not None:
                    yield finished()
                node = {**part, "ends": hashlib.sha256(part["ends"].encode()), "any": bool(part["ends"])}
                continue
            if part["ends"]:
                node["ends"].update(("," if node["any"] else "").encode() + part["ends"].encode())
                node["any"] = True
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for name in SUMS:
                node[name] += part[name]
    if node is not None:
        yield finished()


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest of the conversations that begin with the
    node's turns; ``depth``, the number of these turns; ``parent_conv_id``, that
    of its parent; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without
    children below it or itself; ``saved_tokens``, the words that need not be read
    again when its conversations share their common turns; ``ends_sha256``, the
    digest of the ids of conversations that end here, ascending, joined by commas.
    """
    paths = materialize(conversation_paths(turns, conversations), "trie-paths")
    cells = paths.agg(F.sum(F.octet_length("path") / ID_BYTES + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(int(cells // RANGE_TURNS) + 1, "path", "conv_id")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()), "trie-ranges")

    edges = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("range")
    near = edges.select("range", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    sides = F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("path")), F.struct(F.lit(1).alias("side"), F.col("after").alias("path")))
    neighbours = near.select("range", F.inline(sides)).where("path IS NOT NULL")
    rows = ranges.withColumn("side", F.lit(0)).unionByName(neighbours, allowMissingColumns=True)
    parts = materialize(rows.groupBy("range").applyInPandas(range_nodes, NODE), "trie-parts")

    open_parts = parts.where("key IS NOT NULL")
    whole = open_parts.repartition("key").sortWithinPartitions("key", "range").mapInPandas(whole_nodes, NODE)
    whole = materialize(whole, "trie-whole")
    names = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    # Each range looks up the few nodes that it shares, so that no parent's children meet in one task.
    names_by_range = open_parts.select("range", F.col("key").alias("parent_key")).distinct().join(names, "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends"]
    below = parts.where("key IS NULL AND parent_key IS NOT NULL").drop("parent_conv_id").join(names_by_range, ["range", "parent_key"])
    nodes = (
        parts.where("key IS NULL AND parent_key IS NULL").select(*columns)
        .unionByName(below.withColumnRenamed("above", "parent_conv_id").select(*columns))
        .unionByName(whole.drop("parent_conv_id").join(names, "parent_key", "left").withColumnRenamed("above", "parent_conv_id").select(*columns))
    )
    return nodes.withColumnRenamed("ends", "ends_sha256")
