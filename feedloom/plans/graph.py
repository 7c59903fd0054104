"""The reply graph between users: communities and influence.

Nodes are users; an edge links a commenter to the author of the issue the
comment is on. Both algorithms iterate DataFrame joins and aggregations. Each
round is stored in the shared checkpoint folder, which keeps plans short, and
joined by merging: broadcasts of many rounds would pile up in the driver. A hot
node (a bot commenting everywhere) is handled by partial aggregation before each
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import materialize


def reply_edges(users: DataFrame, issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct directed edges (src commenter, dst issue author) between distinct users."""
    nodes = users.select("user_id")
    e = (
        comments.where(F.col("issue_id").isNotNull() & F.col("user_id").isNotNull())
        .select("issue_id", F.col("user_id").alias("src"))
        .join(issues.where(F.col("user_id").isNotNull()).select("issue_id", F.col("user_id").alias("dst")), "issue_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    e = e.join(nodes.select(F.col("user_id").alias("src")), "src", "left_semi")
    return e.join(nodes.select(F.col("user_id").alias("dst")), "dst", "left_semi").select("src", "dst")


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """(user_id, component_id): the smallest user id in each node's component.

    Min-label propagation with pointer jumping: every round each node takes
    the smallest label among itself and its neighbours, then the label of that
    label, which halves long chains. Stops when no label changes.
    """
    edges = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    und = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "graph-neighbours")
    labels = materialize(nodes.select(F.col("user_id").alias("node"), F.col("user_id").alias("comp")).distinct(), "graph-round")
    for _ in range(max_iterations):
        known = labels.select("node", "comp", F.col("comp").alias("old"))
        from_neighbours = und.join(labels.select(F.col("node").alias("a"), "comp").hint("merge"), "a").select(F.col("b").alias("node"), "comp")
        best = known.unionByName(from_neighbours, allowMissingColumns=True).groupBy("node").agg(F.min("comp").alias("comp"), F.min("old").alias("old"))
        # Labels are nodes, so the label of a label is found among the last round's.
        above = labels.select(F.col("node").alias("comp"), F.col("comp").alias("comp2"))
        lower = F.least("comp", "comp2")
        jumped = best.join(above.hint("merge"), "comp", "left").select("node", lower.alias("comp"), (lower < F.col("old")).alias("changed"))
        labels = materialize(jumped, "graph-round")
        if labels.where("changed").isEmpty():
            break
    else:
        raise RuntimeError(f"components still change after {max_iterations} rounds")
    return labels.select(F.col("node").alias("user_id"), F.col("comp").alias("component_id"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9, max_iterations: int = 1000
) -> DataFrame:
    """(user_id, rank): PageRank with dangling mass spread evenly; ranks sum to 1.

    Power iteration until the largest relative change of any rank is below
    ``tolerance``. Each round is one join and one aggregation; the dangling
    mass and the change come back to the driver as two numbers.
    """
    spark = nodes.sparkSession
    # Every round reads the edges again.
    edges = materialize(edges.select("src", "dst"), "graph-edges")
    degrees = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    nodes = nodes.select(F.col("user_id").alias("node")).distinct()
    nodes = materialize(nodes.join(degrees, "node", "left").select("node", F.coalesce("deg", F.lit(0)).alias("deg")), "graph-nodes")
    n_nodes, n_dangling = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("deg") == 0)).first()
    if n_nodes == 0:
        return spark.createDataFrame([], "user_id bigint, rank double")
    ranks = nodes.withColumn("rank", F.lit(1.0 / n_nodes))
    dangling = n_dangling / n_nodes
    for _ in range(max_iterations):
        shares = ranks.where("deg > 0").select(F.col("node").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
        received = edges.join(shares.hint("merge"), "src").select(F.col("dst").alias("node"), "share")
        # A node's own row brings its last rank and its degree along.
        own = ranks.select("node", "deg", F.col("rank").alias("old"))
        base = (1.0 - damping + damping * dangling) / n_nodes
        summed = own.unionByName(received, allowMissingColumns=True).groupBy("node").agg(
            F.max("deg").alias("deg"), F.max("old").alias("old"), F.coalesce(F.sum("share"), F.lit(0.0)).alias("share")
        )
        new = summed.where("old IS NOT NULL").select("node", "deg", "old", (F.lit(base) + damping * F.col("share")).alias("rank"))
        ranks = materialize(new, "graph-round")
        change, dangling = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")), F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0))
        ).first()
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} rounds")
    return ranks.select(F.col("node").cast("bigint").alias("user_id"), F.col("rank").cast("double").alias("rank"))
