"""Approximate nearest neighbours by NN-descent.

Equal vectors are one node, which keeps the smallest ids that hold it. A first
graph links each node to the nearest of those beside it, after sorting by which
side of random planes they lie on. NN-descent then improves it by joins: the
neighbours of a node, in both directions, meet there and are compared with each
other, and each keeps the nearest it has met.

A query starts at its own node and at the nearest of a bounded number of fixed
nodes, and goes through the graph greedily: in each round the best nodes found so
far give their neighbours, until none of the best is new. Links are followed in
both directions, as a node may be among the nearest of none of its neighbours.

Nearness is Euclidean distance in double precision. Vectors that are null, zero,
or hold null or non-finite components take no part, neither do rows without an
id; rows that repeat an id and its vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.partials import whole_groups
from feedloom.session import materialize

DEGREE = 20
# The graph is done when a round shortens its links by less than this share.
LEAST_GAIN = 0.005
# Sorted orders that the first graph is made from, planes for each, and nodes compared with each other.
ORDERS, PLANES, BLOCK = 4, 10, 100
# Fixed nodes at which queries may start, and best nodes that a query keeps.
STARTS, BEAM = 1000, 100

LINKS = "node bigint, near array<bigint>, far array<double>"


def nodes_of(rows: DataFrame, copies: int) -> tuple[DataFrame, DataFrame]:
    """(node, vector) for each distinct usable vector, and (node, vec_id) with each one's smallest ids."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    found = usable.select(F.xxhash64(vector).alias("node"), F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"))
    order = Window.partitionBy("node").orderBy("vec_id")
    # Limiting a rank lets every task drop the rest before the shuffle.
    ids = materialize(found.withColumn("n", F.dense_rank().over(order)).where(F.col("n") <= copies).dropDuplicates(["node", "vec_id"]), "vector-ids")
    return materialize(ids.where("n = 1").dropDuplicates(["node"]).select("node", "vector"), "vectors"), ids.select("node", "vec_id")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between the rows of two matrices; near enough for choosing links."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def closest(ids: np.ndarray, vectors: np.ndarray, degree: int) -> pd.DataFrame:
    """Each vector's nearest among the others."""
    d = distances(vectors, vectors)
    np.fill_diagonal(d, np.inf)
    best = np.argsort(d, axis=1)[:, : min(degree, len(ids) - 1)]
    return pd.DataFrame({"node": ids, "near": list(ids[best]), "far": list(np.take_along_axis(d, best, 1).astype(float))})


def merged(links: DataFrame, degree: int) -> DataFrame:
    """One row per node with the nearest of all its links."""

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "node"):
            node = np.repeat(frame["node"].to_numpy(), frame["near"].map(len))
            near, far = np.concatenate(frame["near"].to_numpy()), np.concatenate(frame["far"].to_numpy())
            _, once = np.unique(np.stack((node, near)), axis=1, return_index=True)
            order = once[np.lexsort((near[once], far[once], node[once]))]
            node, near, far = node[order], near[order], far[order]
            starts = np.flatnonzero(np.append(True, node[1:] != node[:-1])) if len(node) else np.zeros(0, int)
            ends = np.minimum(np.append(starts[1:], len(node)), starts + degree)
            yield pd.DataFrame({"node": node[starts], "near": [near[a:b] for a, b in zip(starts, ends)], "far": [far[a:b] for a, b in zip(starts, ends)]})

    return links.repartition("node").sortWithinPartitions("node").mapInPandas(merge, LINKS)


def first_graph(vectors: DataFrame, degree: int) -> DataFrame:
    """Links between nodes that lie beside each other in some order."""

    def order_by(number: int) -> DataFrame:
        def place(rows: pd.Series) -> pd.Series:
            x = np.stack(rows.to_numpy())
            planes = np.random.default_rng(number).normal(size=(x.shape[1], PLANES + 1))
            sides = x @ planes
            return pd.Series((sides[:, :PLANES] > 0) @ (1 << np.arange(PLANES)) + 1 / (1 + np.exp(-sides[:, PLANES])) * 0.999)

        def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rest = None
            for frame in frames:
                rest = frame if rest is None else pd.concat((rest, frame))
                while len(rest) >= 2 * BLOCK:
                    yield closest(rest["node"].to_numpy()[:BLOCK], np.stack(rest["vector"].to_numpy()[:BLOCK]), degree)
                    rest = rest.iloc[BLOCK:]
            if rest is not None and len(rest):
                yield closest(rest["node"].to_numpy(), np.stack(rest["vector"].to_numpy()), degree)

        place.__annotations__ = {"rows": pd.Series, "return": pd.Series}
        placed = materialize(vectors.withColumn("place", F.pandas_udf(place, "double")("vector")), "placed-vectors")
        return placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node").select("node", "vector").mapInPandas(link, LINKS)

    links = order_by(0)
    for number in range(1, ORDERS):
        links = links.unionByName(order_by(number))
    return materialize(merged(links, degree), "neighbour-graph")


def descend(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    """One round of NN-descent: neighbours of each node are introduced to each other."""
    edges = graph.select("node", F.explode(F.arrays_zip("near", "far")).alias("e")).select("node", F.col("e.near").alias("near"), F.col("e.far").alias("far"))
    # Of the nodes that point to one, as many take part as it points to itself, the nearest first.
    order = Window.partitionBy("near").orderBy("far", "node")
    back = edges.withColumn("n", F.row_number().over(order)).where(F.col("n") <= degree)
    met = edges.select(F.col("node").alias("at"), F.col("near").alias("node")).unionByName(back.select(F.col("near").alias("at"), "node"))
    met = met.unionByName(graph.select(F.col("node").alias("at"), "node")).distinct()

    def introduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "at"):
            at, ids, x = frame["at"].to_numpy(), frame["node"].to_numpy(), np.stack(frame["vector"].to_numpy())
            cuts = [0, *(np.flatnonzero(at[1:] != at[:-1]) + 1).tolist(), len(at)]
            yield pd.concat([closest(ids[a:b], x[a:b], degree) for a, b in zip(cuts, cuts[1:])])

    groups = met.join(vectors, "node").select("at", "node", "vector").repartition("at").sortWithinPartitions("at")
    return materialize(merged(groups.mapInPandas(introduce, LINKS).unionByName(graph), degree), "neighbour-graph")


def build_graph(vectors: DataFrame, degree: int = DEGREE, least_gain: float = LEAST_GAIN) -> DataFrame:
    """(node, near, far): each node's nearest neighbours, nearest first."""

    def length(graph: DataFrame) -> float:
        return graph.select(F.explode("far").alias("far")).agg(F.sum("far")).first()[0] or 0.0

    # Links are chosen in single precision, which halves what the rounds move.
    vectors = materialize(vectors.select("node", F.col("vector").cast("array<float>").alias("vector")), "graph-vectors")
    graph = first_graph(vectors, degree)
    before, now = float("inf"), length(graph)
    while before - now > least_gain * now:
        graph = descend(graph, vectors, degree)
        before, now = now, length(graph)
    return graph


def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([float(np.sqrt(((x - y) ** 2).sum())) for x, y in zip(a, b)], dtype=float)


def walk(queries: DataFrame, graph: DataFrame, vectors: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query_id, node, score): the best nodes that greedy search finds for (query_id, node, target)."""
    distance = F.pandas_udf(_distance, "double")
    best = Window.partitionBy("query_id").orderBy("score", "node")
    links = graph.select("node", F.explode("near").alias("near"))
    links = materialize(links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct(), "both-directions")
    # Both the number of starts and the vectors' length are bounded.
    starts = vectors.orderBy("node").limit(STARTS).agg(F.collect_list(F.struct("node", "vector")).alias("s"))
    begun = queries.join(F.broadcast(starts)).select("query_id", "target", F.explode("s").alias("s"))
    found = begun.select("query_id", F.col("s.node").alias("node"), distance("target", "s.vector").alias("score"))
    found = found.withColumn("n", F.row_number().over(best)).where("n <= 10").drop("n")
    found = found.unionByName(queries.select("query_id", "node", F.lit(0.0).alias("score"))).distinct().withColumn("seen", F.lit(False))
    targets = queries.select("query_id", "target")
    found = materialize(found, "search")
    while not found.where("NOT seen").isEmpty():
        fresh = found.where("NOT seen").join(links, "node").select("query_id", F.col("near").alias("node")).distinct()
        fresh = fresh.join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        fresh = fresh.join(vectors, "node").join(targets, "query_id").select("query_id", "node", distance("target", "vector").alias("score"), F.lit(False).alias("seen"))
        both = found.withColumn("seen", F.lit(True)).unionByName(fresh)
        found = materialize(both.withColumn("n", F.row_number().over(best)).where(F.col("n") <= beam).drop("n"), "search")
    return found.drop("seen")


def nearest(rows: DataFrame, is_query, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for each row that ``is_query`` selects."""
    vectors, ids = nodes_of(rows, k + 1)
    graph = build_graph(vectors)
    vector = F.col("embedding").cast("array<double>")
    asked = rows.where(is_query).select(F.col("vec_id").cast("bigint").alias("query_id"), vector.alias("target"), F.xxhash64(vector).alias("node"))
    queries = materialize(asked.join(vectors.select("node"), "node", "left_semi").dropDuplicates(["query_id"]), "queries")
    found = walk(queries, graph, vectors).join(ids, "node").where("vec_id != query_id")
    # An id with several vectors counts by its nearest.
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
