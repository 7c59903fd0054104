"""Keep one whole row per key by a total order (survivor selection)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.paths import require_keys


def latest_first(*cols: str | Column) -> list[Column]:
    """Sort terms that put the largest value first and nulls last."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per non-null key: the first row under ``order``.

    ``order`` should end with every remaining column so that the choice is
    total and does not depend on partitioning. The plan filters on
    ``row_number() = 1``, which Spark turns into a partial per-partition limit
    before the shuffle, so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        require_keys(df, list(keys))
        .withColumn("_survivor_rank", F.row_number().over(w))
        .where(F.col("_survivor_rank") == 1)
        .drop("_survivor_rank")
    )
