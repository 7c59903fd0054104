"""N-gram Jaccard join: groups of near-duplicate documents.

A text's A-Z are lowered and its words taken; its set holds every distinct
window of ``words`` words, or the whole text as one where it is shorter. Two
documents link when their sets' intersection is at least ``percent`` of their
union. Texts without words have an empty set and no links.

Sets are compared by T-occurrence search: a partner must occur in T of the
inverted lists of a document's n-grams. Across the cluster, each document looks
only into its shortest lists, as many as T leaves over, because a partner must
occur in one of them. What meets there forms blocks of documents of similar
size. Before any set is sent to its blocks, outlines are compared: how many of a
set's n-grams fall into each of some hashed cells. Two sets can't share more
than the smaller counts add up to, so sets without a possible partner stay
behind, and a group that meets in many blocks is brought together in one. Inside a block the search is DivideSkip: the short lists are merged, the
long ones probed by binary search for the candidates found, and those that
reach the required overlap are kept.

Equal sets are joined before the search, so exact copies cost one row each.
A block too large for one task is cut into parts, each with the block's hub
(the document with the fewest n-grams of its own). What links to the hub in its
part needs no more comparison with the other parts. Whatever does not is divided
into parts of its own, and these are compared with every part in pairs, outlines
first, so that no search holds more than two parts. Many sets that are almost
similar enough still take as many comparisons as they have pairs. No link between different texts is lost, though only
enough links to connect each group are given out.

N-grams and sets are known by 64-bit hashes. Rows that repeat an id are separate
documents. A document without an id gets the smallest id of its group, if any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.partials import sum_tables, whole_groups
from feedloom.llm.text import utf8
from feedloom.operators.relational import drop_by_keys, split_by_keys
from feedloom.session import materialize

# How often n-grams occur is counted in 2 ** 18 hashed cells, 64 to a row.
CELL_BITS, WIDTH = 18, 64
# Documents that one search holds.
PART = 1000
# Weighs merging against probing when the lists are divided into short and long.
MERGE_COST = 0.0085
# A block's label is so many bits of its hub's set id.
LABEL = (1 << 47) - 1

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def ngram_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct n-grams."""
    from xxhash import xxh3_64_intdigest

    split = text.lower().split()
    if not split:
        return np.zeros(0, np.uint64)
    if len(split) < words:
        return np.array([xxh3_64_intdigest(b" ".join(split), len(split))], np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    mixed = np.zeros(len(h) - words + 1, np.uint64)
    for i in range(words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[i % len(MULTIPLIERS)] + h[i : i + len(mixed)]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * MULTIPLIERS[0])


def set_id(grams: np.ndarray) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a partner of any size shares at least with a set of this size."""
    return -(-size * percent // 100)


def outline(grams: np.ndarray) -> np.ndarray:
    """How many of the n-grams fall into each hashed cell, four to eight on average, so that a byte holds each count."""
    bits = max(4, len(grams).bit_length() - 3)
    return np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint8)


def count_cells(docs: DataFrame, words: int) -> np.ndarray:
    """Documents per hashed cell of n-grams, over all documents."""

    def build(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        cells = np.zeros(1 << CELL_BITS)
        for frame in frames:
            for text in frame["text"]:
                np.add.at(cells, (ngram_set(text, words) >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
        return cells.reshape(-1, WIDTH)

    return sum_tables(docs, build, (1 << CELL_BITS) // WIDTH, WIDTH).ravel().astype(np.float32)


def profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, size, set_id, outline, rarest) for each row; ``rarest`` are the n-grams whose lists it looks into."""
    cells = count_cells(docs.select("text"), words)

    def profile(texts: pd.Series) -> pd.DataFrame:
        sizes, ids, outlines, rarest = [], [], [], []
        for text in texts:
            grams = ngram_set(text, words)
            order = np.lexsort((grams, cells[(grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)]))
            sizes.append(len(grams))
            ids.append(set_id(grams) if len(grams) else None)
            outlines.append(outline(grams).tobytes())
            rarest.append(grams[order[: len(grams) - least_overlap(len(grams), percent) + 1]].view(np.int64))
        return pd.DataFrame({"size": sizes, "set_id": pd.array(ids, "Int64"), "outline": outlines, "rarest": rarest})

    profile.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    profiled = F.pandas_udf(profile, "size bigint, set_id bigint, outline binary, rarest array<bigint>")("text")
    return docs.select("doc_id", profiled.alias("p")).select("doc_id", "p.*")


class Groups:
    """Disjoint groups of numbers."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def flatten(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
            self.parent = up
        return self.parent


def search(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], Groups]:
    """Links that connect the groups among the sets, and the groups."""
    n, groups, links = len(sets), Groups(len(sets)), []
    sizes = np.fromiter(map(len, sets), np.int64, n)
    owner = np.repeat(np.arange(n), sizes)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    postings = np.sort(lists * n + owner)
    lengths = np.bincount(lists)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    own = np.split(lists, np.cumsum(sizes)[:-1])
    # Sets with few n-grams of their own come first: they link to most others of their group.
    alone = np.array([(lengths[o] == 1).sum() for o in own])
    for q in np.argsort(alone, kind="stable").tolist():
        mine, size = own[q], int(sizes[q])
        least = least_overlap(size, percent)
        if size - alone[q] < least:
            continue
        mine = mine[np.argsort(lengths[mine], kind="stable")]
        n_long = min(least - 1, int(least / (MERGE_COST * np.log2(lengths[mine[-1]] + 1) + 1)))
        short, long = mine[: size - n_long], mine[size - n_long :]
        runs = [postings[starts[i] : starts[i + 1]] - i * n for i in short[lengths[short] > 1].tolist()]
        if not runs:
            continue
        # The runs are sorted, and the stable sort merges runs.
        found, hits = np.unique(np.sort(np.concatenate(runs), kind="stable"), return_counts=True)
        needed = -(-percent * (size + sizes[found]) // (100 + percent))
        roots = groups.flatten()
        open_ = (hits + n_long >= needed) & (roots[found] != roots[q]) & (np.minimum(size, sizes[found]) >= needed)
        for c, hit, need in zip(found[open_].tolist(), hits[open_].tolist(), needed[open_].tolist()):
            if groups.root(c) == groups.root(q):
                continue
            if len(long):
                wanted = np.sort(long) * n + c
                at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                hit += int((postings[at] == wanted).sum())
            if hit >= need:
                groups.parent[groups.root(c)] = groups.root(q)
                links.append((q, c))
    return links, groups


def possible_groups(sizes: np.ndarray, own: np.ndarray, outlines: list[bytes], percent: int) -> np.ndarray:
    """The group of each set by what their outlines allow, or -1 where no partner is possible."""
    n, width = len(sizes), min(map(len, outlines))
    cells = np.stack([np.frombuffer(o, np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for o in outlines])
    groups = Groups(n)
    for q in range(n):
        others = np.flatnonzero((groups.flatten() != groups.root(q)) & (own | own[q]))
        shared = np.minimum(cells[others], cells[q]).sum(axis=1, dtype=np.int64)
        for c in others[shared * (100 + percent) >= percent * (sizes[others] + sizes[q])].tolist():
            groups.parent[groups.root(c)] = groups.root(q)
    roots = groups.flatten()
    return np.where(np.bincount(roots, minlength=n)[roots] > 1, roots, -1)


def _with_possible_partners(members: DataFrame, percent: int, regroup: bool = True) -> DataFrame:
    """Members of blocks that fit into one search, without those that have no possible partner.

    With ``regroup``, each group of possible partners becomes a block named by its smallest set."""
    columns = ["block", "band", "set_id", "own", "place"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "key"):
            starts = np.flatnonzero(np.diff(frame["key"].to_numpy(), prepend=frame["key"].iloc[0] - 1))
            sizes, own, ids = frame["size"].to_numpy(), frame["own"].to_numpy(bool), frame["set_id"].to_numpy()
            outlines, named = frame["outline"].tolist(), frame["block"].to_numpy(copy=True)
            kept = np.zeros(len(frame), bool)
            for a, b in zip(starts, np.append(starts[1:], len(frame))):
                group = possible_groups(sizes[a:b], own[a:b], outlines[a:b], percent)
                kept[a:b] = group >= 0
                for g in np.unique(group[group >= 0]) if regroup else ():
                    named[a:b][group == g] = ids[a:b][group == g].min() & LABEL
            yield frame.assign(block=named)[columns][kept]

    keyed = members.withColumn("key", F.xxhash64("block", "band")).repartition("key").sortWithinPartitions("key")
    return keyed.mapInPandas(run, "block bigint, band bigint, set_id bigint, own boolean, place int")


def _search_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Search each part of each block; rows have block, band, part, parts, is_hub, set_id and grams.

    Gives links (src, dst), and for parts of larger blocks the members that
    don't connect to the hub, as (src, null) with their block."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def searched(held: list[tuple]) -> pd.DataFrame:
            ids = {r[5]: i for i, r in reversed(list(enumerate(held)))}
            number = {s: i for i, s in enumerate(ids)}
            links, groups = search([np.frombuffer(held[i][6], np.uint64) for i in ids.values()], percent)
            names = list(ids)
            out = [(names[a], names[b], None, None) for a, b in links]
            hubs = {r[:3]: groups.root(number[r[5]]) for r in held if r[4]}
            out += [(r[5], None, r[0], r[1]) for r in held if r[3] > 1 and groups.root(number[r[5]]) != hubs.get(r[:3])]
            # Plain columns with nulls would turn to floats, which can't hold every id.
            return pd.DataFrame({c: pd.array([r[i] for r in out], "Int64") for i, c in enumerate(("src", "dst", "block", "band"))})

        held: list[tuple] = []
        begun = 0
        for frame in frames:
            for row in frame.itertuples(index=False, name=None):
                # A part is complete when the next one begins; small ones are searched together, large ones alone.
                if held and row[:3] != held[-1][:3]:
                    begun = len(held)
                if begun and len(held) >= PART:
                    yield searched(held[:begun])
                    held, begun = held[begun:], 0
                held.append(row)
        if held:
            yield searched(held)

    keyed = rows.repartition("block", "band", "part").sortWithinPartitions("block", "band", "part")
    columns = ["block", "band", "part", "parts", "is_hub", "set_id", "grams"]
    return keyed.select(*columns).mapInPandas(run, "src bigint, dst bigint, block bigint, band bigint")


def _pairs_of_parts(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Divide blocks anew, sets left apart from the others, and make a block of each two parts of which one was left apart."""
    key = ["block", "band"]
    marked = members.join(apart.withColumn("own", F.lit(True)), [*key, "set_id"], "left").withColumn("own", F.coalesce("own", F.lit(False)))
    count = lambda rows: F.ceil(F.count_if(rows) / PART).cast("int")
    counts = marked.groupBy(*key).agg(count(F.col("own")).alias("n_apart"), count(~F.col("own")).alias("n_rest")).where("n_apart > 0")
    place = lambda n: F.pmod(F.xxhash64("set_id"), F.greatest(n, F.lit(1))).cast("int")
    part = F.when(F.col("own"), place(F.col("n_apart"))).otherwise(F.col("n_apart") + place(F.col("n_rest")))
    n_others = F.when(F.col("own"), F.col("n_apart") + F.col("n_rest")).otherwise(F.col("n_apart"))
    placed = marked.join(counts, key).withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), n_others - 1)))
    # A part meets itself in each of its pairs.
    placed = placed.where("part != other OR n_apart + n_rest = 1")
    pair = F.xxhash64("block", "band", F.least("part", "other"), F.greatest("part", "other"))
    return placed.select(pair.alias("block"), "band", "set_id", "own", F.lit(0).alias("place"))


def connected_sets(links: DataFrame) -> DataFrame:
    """(set_id, group) for each set in links (src, dst): the smallest set id that it reaches.

    Each round takes the smallest group among a set's neighbours, then the group
    of that. Rounds are stored, so that plans stay short, and joined by merging:
    broadcasts of many rounds would pile up in the driver."""
    turned = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    both = materialize(links.unionByName(turned).distinct(), "ngram-neighbours")
    first = F.least(F.min("dst"), F.col("src"))
    groups = materialize(both.groupBy(F.col("src")).agg(first.alias("group")).withColumnRenamed("src", "set_id"), "ngram-round")
    while True:
        named = groups.select(F.col("set_id").alias("dst"), "group")
        nearest = both.join(named.hint("merge"), "dst").groupBy(F.col("src").alias("set_id")).agg(F.min("group").alias("nearest"))
        reached = groups.select("set_id", "group").join(nearest.hint("merge"), "set_id").withColumn("reached", F.least("group", "nearest"))
        above = groups.select(F.col("set_id").alias("reached"), F.col("group").alias("above"))
        lower = F.least("reached", "above")
        jumped = reached.join(above.hint("merge"), "reached").select("set_id", lower.alias("group"), (lower < F.col("group")).alias("changed"))
        groups = materialize(jumped, "ngram-round")
        if groups.where("changed").isEmpty():
            return groups.select("set_id", "group")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: its set's size, and the smallest id of its group."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), utf8("text").alias("text"))
    found = materialize(profiles(docs, words, percent).withColumn("row", F.monotonically_increasing_id()), "ngram-profiles")
    filled = found.where("size > 0")
    firsts = filled.groupBy("set_id").agg(F.min("row").alias("row")).select("row")
    copies = materialize(filled.select("row").join(firsts, "row", "left_anti"), "ngram-copies")
    distinct = drop_by_keys(filled, "row", copies)

    # A list's hub is the document that looks into it first; packed with its place, it is found by a plain minimum.
    seen = distinct.select("set_id", "size", F.posexplode("rarest").alias("place", "gram"))
    ranked = F.shiftleft(F.least("place", F.lit(65535)).cast("bigint"), 47).bitwiseOR(F.col("set_id").bitwiseAND(F.lit(LABEL)))
    lists = seen.groupBy("gram").agg(F.min(ranked).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Sets that can link lie in one band of sizes or in neighbouring ones: each looks for partners
    # from its own band down in one block, and for those of the band above in another.
    step = 100 / percent
    band = F.floor(F.log(F.col("size") + 0.0) / float(np.log(step)) + 1e-9)
    above = F.greatest(F.col("size"), F.floor(F.pow(F.lit(step), band + 1) - 1e-6))
    own = F.struct(band.alias("band"), F.lit(True).alias("own"), F.ceil(F.col("size") * percent / 100 - 1e-9).alias("least"))
    higher = F.struct((band + 1).alias("band"), F.lit(False).alias("own"), above.alias("least"))
    met = seen.join(lists.select("gram", "hub"), "gram").select("set_id", "size", "place", "hub", F.explode(F.array(own, higher)).alias("to"))
    # At the first n-gram that two sets share, enough must be left of each to reach the overlap.
    met = met.where((F.col("size") - F.col("place")) * (100 + percent) >= percent * (F.col("size") + F.col("to.least")))
    met = met.select("set_id", "place", F.col("hub").bitwiseAND(F.lit(LABEL)).alias("block"), F.col("to.band").alias("band"), F.col("to.own").alias("own"))
    first_place = F.min("place").alias("place")
    members = materialize(met.groupBy("block", "band", "set_id", "own").agg(first_place), "ngram-blocks")

    def blocks(members: DataFrame) -> DataFrame:
        found = members.groupBy("block", "band").agg(F.count(F.lit(1)).alias("n"), F.min(ranked).bitwiseAND(F.lit(LABEL)).alias("hub"), F.max("own").alias("any_own"))
        return found.where("n > 1 AND any_own")

    met = members.join(blocks(members), ["block", "band"])
    outlines = distinct.select("set_id", "size", "outline")
    possible = _with_possible_partners(met.where(F.col("n") <= PART).join(outlines, "set_id"), percent)
    members = possible.unionByName(met.where(F.col("n") > PART).select(*possible.columns))
    members = materialize(members.groupBy("block", "band", "set_id").agg(F.max("own").alias("own"), first_place), "ngram-partners")
    parts = F.ceil(F.col("n") / PART).cast("int")
    rows = members.join(blocks(members), ["block", "band"]).select("block", "band", "set_id", parts.alias("parts"), (F.col("set_id").bitwiseAND(F.lit(LABEL)) == F.col("hub")).alias("is_hub"))
    rows = materialize(rows, "ngram-members")

    # The sets themselves are made again, for the members only.
    needed = materialize(distinct.join(rows.select("set_id").distinct(), "set_id", "left_semi").select(F.col("doc_id").alias("id"), "set_id"), "ngram-needed")

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [ngram_set(t, words) for t in frame["text"]]
            same = [bool(len(g)) and set_id(g) == s for g, s in zip(grams, frame["set_id"])]
            yield pd.DataFrame({"set_id": frame["set_id"], "grams": [g.tobytes() for g in grams]})[same]

    # Most texts have no partner and stay where they are.
    possible, _ = split_by_keys(docs, "doc_id", needed.select("id"))
    texts = possible.join(needed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id"))).select("text", "set_id")
    grams = texts.mapInPandas(sets, "set_id bigint, grams binary")
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    own_part = F.array(F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    first = rows.withColumn("part", F.explode(F.when(F.col("is_hub"), everywhere).otherwise(own_part)))
    result = materialize(_search_blocks(first.join(grams, "set_id"), percent), "ngram-links")
    links = result.where("dst IS NOT NULL").select("src", "dst")
    apart = result.where("dst IS NULL").select("block", "band", F.col("src").alias("set_id")).distinct()
    if not apart.isEmpty():
        pairs = _pairs_of_parts(rows.where("parts > 1").select("block", "band", "set_id"), apart)
        again = materialize(_with_possible_partners(pairs.join(outlines, "set_id"), percent, regroup=False), "ngram-pairs")
        again = again.select("block", "band", F.lit(0).alias("part"), F.lit(1).alias("parts"), F.lit(False).alias("is_hub"), "set_id")
        links = links.unionByName(_search_blocks(again.join(grams, "set_id"), percent).where("dst IS NOT NULL").select("src", "dst"))
    links = materialize(links.distinct(), "ngram-all-links")

    placed = found.select("doc_id", "size", "set_id").join(connected_sets(links), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "group", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, columns unchanged.

    Rows that repeat both id and text count as one; documents without an id stay."""
    found = materialize(near_duplicates(docs, words, percent), "ngram-groups")
    removed = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = materialize(found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    left = drop_by_keys(docs, "doc_id", removed.union(repeated))
    if repeated.isEmpty():
        return left
    possible, _ = split_by_keys(docs, "doc_id", repeated)
    again = possible.join(repeated, "doc_id", "left_semi").join(removed, "doc_id", "left_anti")
    return left.unionByName(again.dropDuplicates(["doc_id", "text"]).select(*docs.columns))
