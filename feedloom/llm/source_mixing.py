"""Mixing sources to target weights.

Sources form a tree (say domain, language, source). A token budget is divided
from the root down: each node's children share it by weight, none gets more
than its documents can supply within the allowed epochs, and what it can't use
goes to its siblings first; only what a whole subtree can't use goes on to the
parent's siblings. Each leaf then reads its documents in a seeded order, a new
one for each epoch, up to its number of tokens.

A node's weight is the given one, or else its number of tokens, so that nodes
which aren't named keep their natural proportions among themselves; given
weights are fractions of the siblings' tokens. A document belongs to the
leaf of its values, null being one of them. Documents without words
cost nothing and are in every epoch that their leaf finishes. The document at
which a leaf's tokens run out is still taken. Rows that repeat an id are taken
together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Each leaf's order is first summed in so many slices, then row by row in one of them.
SLICES = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("id"))


def _slice(order: Column) -> Column:
    return F.pmod(F.shiftrightunsigned(order, 40), F.lit(SLICES))


def divide_budget(leaves: DataFrame, depth: int, budget: float, weights: Mapping[tuple, float], epochs: int) -> DataFrame:
    """(path, tokens, target): the tokens that each leaf is to give. ``leaves`` has path and tokens."""
    given = F.create_map(*[x for path, w in weights.items() for x in (F.lit("/".join(path)), F.lit(float(w)))]) if weights else None
    parents = None
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, level).alias("path")).agg(F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("parent", F.slice("path", 1, level - 1))
        if parents is None:
            nodes = nodes.withColumn("share", F.lit(float(budget)))
        else:
            nodes = nodes.join(parents.select(F.col("path").alias("parent"), F.col("target").alias("share")), "parent")
        siblings = Window.partitionBy("parent")
        natural = F.col("tokens").cast("double")
        weight = natural if given is None else F.coalesce(given[F.array_join("path", "/")] * F.sum("tokens").over(siblings), natural)
        nodes = nodes.withColumn("weight", weight).withColumn("supply", natural * epochs)
        # The nodes that run out first, relative to their weight, are served in full for as long
        # as the budget left would give them more than they have; the others share what remains.
        order = siblings.orderBy(F.col("supply") / F.greatest("weight", F.lit(1e-9)), "path")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("share") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
        weights_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("left", left).withColumn("weights_left", weights_left)
        nodes = nodes.withColumn("full", F.col("left") * F.col("weight") >= F.col("supply") * F.col("weights_left"))
        used = F.sum(F.when(F.col("full"), F.col("supply")).otherwise(0.0)).over(siblings)
        rest = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings)
        target = F.when(F.col("full"), F.col("supply")).otherwise((F.col("share") - used) * F.col("weight") / F.greatest(rest, F.lit(1e-9)))
        parents = nodes.withColumn("target", target).select("path", "tokens", "target")
    return parents


def mix(
    docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple, float] = {}, share: float = 1.0, epochs: int = 2, seed: int = 0, text: str = "text"
) -> DataFrame:
    """The documents of the mixture, columns unchanged, once for each epoch that takes them.

    ``levels`` are the tree's levels from the top, ``weights`` maps paths such as
    ``("web", "en")`` to weights among siblings, and the budget is ``share`` of all tokens.
    """
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])
    sizes = materialize(docs.select(F.col("doc_id").alias("id"), path.alias("path"), word_count(text).alias("n")), "mixing-sizes")
    leaves = sizes.groupBy("path").agg(F.sum("n").alias("tokens"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    plan = divide_budget(leaves, len(levels), total * share, weights, epochs)
    whole = F.floor(F.col("target") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = plan.select("path", whole.alias("whole"), (F.col("target") - whole * F.col("tokens")).alias("rest"))
    plan = materialize(plan, "mixing-plan")

    # How far into its next epoch does each leaf read? Sums per slice find the slice, its rows the place.
    ordered = sizes.join(plan, "path").where("rest >= 1").withColumn("order", _order(seed, F.col("whole")))
    ordered = ordered.withColumn("slice", _slice(F.col("order")))
    running = Window.partitionBy("path").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy("path", "slice").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    slices = slices.withColumn("read", F.coalesce(F.sum("n").over(running), F.lit(0)))
    last = slices.where("read < rest AND read + n >= rest").groupBy("path").agg(F.min(F.struct("slice", "read")).alias("at"))
    last = materialize(last.select("path", F.col("at.slice").alias("slice"), F.col("at.read").alias("read")), "mixing-slices")
    within = Window.partitionBy("path").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rows = ordered.join(last, ["path", "slice"]).withColumn("read", F.col("read") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    ends = rows.where("read < rest").groupBy("path").agg(F.max("order").alias("end"), F.first("slice").alias("end_slice"))
    plan = materialize(plan.join(ends, "path", "left").withColumnRenamed("path", "leaf"), "mixing-ends")

    held = docs.select(F.struct(*docs.columns).alias("doc"), path.alias("path"), F.col("doc_id").alias("id"))
    order = _order(seed, F.col("whole"))
    taken = (_slice(order) < F.col("end_slice")) | ((_slice(order) == F.col("end_slice")) & (order <= F.col("end")))
    copies = F.col("whole") + F.coalesce(taken, F.lit(False)).cast("bigint")
    joined = held.join(plan, F.col("path") == F.col("leaf"))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("doc.*")
