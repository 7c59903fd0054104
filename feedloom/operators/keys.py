"""Dense surrogate keys assigned in key order, at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_dir

# Row index within a partition: monotonically_increasing_id() puts the
# partition index in the upper 31 bits and the row position in the lower 33.
_POSITION_BITS = 33


def assign_keys(
    df: DataFrame,
    natural_key: str,
    id_col: str,
    existing: DataFrame | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Give each distinct natural key an id, 1..n in ascending key order.

    With ``existing`` (a frame of ``natural_key`` and ``id_col``), keys already
    there keep their ids and only the new ones are numbered, from the largest
    existing id plus one. Returns (``natural_key``, ``id_col``, ``is_new``) for
    the union of both.

    No single task sees every key: the new keys are range-partitioned and
    sorted, materialized once in the checkpoint folder (range bounds are
    sampled, so the layout must be fixed before counting), counted per
    partition, and numbered by adding each partition's offset to the row's
    position inside it. Only one count per partition reaches the driver side.
    """
    checkpoint_dir(df.sparkSession)
    keys = df.select(natural_key).where(F.col(natural_key).isNotNull()).distinct()
    start = 0
    if existing is not None:
        keys = keys.join(existing.select(natural_key), natural_key, "left_anti")
        top = existing.agg(F.max(id_col)).first()[0]
        start = int(top) if top is not None else 0
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(n, natural_key).sortWithinPartitions(natural_key).checkpoint(eager=True)
    placed = ranged.select(
        natural_key,
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)).alias(
            "_pos"
        ),
    )
    sizes = placed.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: a size bounded by num_ranges.
    numbered = placed.join(F.broadcast(offsets), "_part").select(
        natural_key,
        (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(id_col),
        F.lit(True).alias("is_new"),
    )
    return _with_existing(numbered, existing, natural_key, id_col)


def _with_existing(numbered: DataFrame, existing: DataFrame | None, natural_key: str, id_col: str) -> DataFrame:
    if existing is None:
        return numbered
    kept = existing.select(natural_key, F.col(id_col).cast("bigint").alias(id_col), F.lit(False).alias("is_new"))
    return kept.unionByName(numbered)
