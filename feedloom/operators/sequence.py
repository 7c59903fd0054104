"""The previous row of the same key, in order, without putting a key in one task.

A ``lag`` window partitioned by key sends every row of a key to one task; a
key holding a third of the data would then run alone. Here the rows are
range-partitioned on (key, order) instead, so a hot key spreads over many
consecutive ranges. Each range computes ``lag`` locally; the first row of a
key inside a range takes its predecessor from the last row of the same key
in an earlier range, found in a small table of one row per (key, range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_dir

RANGE = "_range"


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    num_ranges: int | None = None,
) -> DataFrame:
    """``df`` plus ``prev_<v>`` for each value column and ``is_first``.

    Rows are ordered by ``order`` ascending within ``key``; ``order`` must make
    the order total. ``is_first`` marks the first row of each key, whose
    ``prev_`` columns are null.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled, so the layout is fixed once by a checkpoint.
    ranged = df.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order).persist(StorageLevel.MEMORY_AND_DISK)
    fixed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    placed = fixed.withColumn(RANGE, F.spark_partition_id())

    local = Window.partitionBy(key, RANGE).orderBy(*order)
    prev_local = {f"prev_{v}": F.lag(v).over(local) for v in values}
    rows = placed.withColumns({**prev_local, "_local_first": F.row_number().over(local) == 1})

    # Last row of each key in each range, then the same key's last row in the
    # nearest earlier range: one row per (key, range), bounded by the ranges.
    last = placed.groupBy(key, RANGE).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    earlier = Window.partitionBy(key).orderBy(RANGE)
    carry = last.select(key, RANGE, F.lag("_last").over(earlier).alias("_carry"))

    joined = rows.join(carry, [key, RANGE], "left")
    out = joined.withColumns(
        {
            **{
                f"prev_{v}": F.when(F.col("_local_first"), F.col("_carry").getField(v)).otherwise(F.col(f"prev_{v}"))
                for v in values
            },
            "is_first": F.col("_local_first") & F.col("_carry").isNull(),
        }
    )
    return out.drop("_local_first", "_carry", RANGE)
