"""Small relational building blocks: explode, key lookup, joins of wide rows with few keys, union and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hashed keys are marked in so many bits at most, 64 to a row.
MARK_BITS = 1 << 24


def explode_children(df: DataFrame, parent_cols: Sequence[str], array_col: str, alias: str = "element") -> DataFrame:
    """One row per array element beside the parent columns, with its 1-based position.

    Null and empty arrays give no rows.
    """
    return df.select(*parent_cols, F.posexplode(array_col).alias("position", alias)).withColumn(
        "position", (F.col("position") + 1).cast("int")
    )


def lookup_keys(df: DataFrame, dim: DataFrame, on: str, id_col: str, salt: int = 1) -> DataFrame:
    """Swap a natural key for its generated id by an inner equi-join.

    Rows whose key is null or unknown drop out. By default the join is left
    to adaptive execution: it becomes a broadcast join when the dimension's
    measured size is under the broadcast threshold, and a skew-split
    sort-merge join otherwise. With ``salt`` > 1 the dimension is repeated
    ``salt`` times and each fact row joins one copy chosen by a hash of its
    other columns, so one hot key is spread over ``salt`` tasks whatever the
    session settings; the dimension grows ``salt``-fold, so keep it small.
    """
    keyed_dim = dim.select(on, id_col)
    if salt <= 1:
        return df.join(keyed_dim, on, "inner")
    others = [F.col(c) for c in df.columns if c != on] or [F.col(on)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(salt)).cast("int"))
    copies = keyed_dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return salted.join(copies, [on, "_salt"], "inner").drop("_salt")


def split_by_keys(df: DataFrame, on: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``on`` may be in ``keys``, rows whose ``on`` certainly isn't), without a shuffle of ``df``.

    ``keys`` has one column; null counts as a value. Its hashes are marked in a
    bitmap that is broadcast and never exceeds 2 ** 18 rows of 64 bits, however many
    keys there are. The first part holds every match and a few chance ones, so an
    exact join of that part alone moves few of the wide rows.
    """

    def cell(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(MARK_BITS))

    kind = keys.schema[0]
    marks = keys.select(cell(F.col(kind.name)).alias("_cell")).groupBy(F.shiftright("_cell", 6).alias("_word"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, cast(_cell % 64 AS int)))").alias("_bits"))
    own = cell(F.col(on).cast(kind.dataType))
    marked = df.join(F.broadcast(marks), F.shiftright(own, 6) == F.col("_word"), "left")
    possible = F.coalesce(F.getbit("_bits", (own % 64).cast("int")) == 1, F.lit(False))
    return marked.where(possible).select(*df.columns), marked.where(~possible).select(*df.columns)


def drop_by_keys(df: DataFrame, on: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``on`` isn't in ``keys``, an anti-join that shuffles only rows that may match."""
    possible, others = split_by_keys(df, on, keys)
    left = possible.join(keys.toDF(on), on, "left_anti").select(*df.columns)
    return others.unionByName(left)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union matched on column names; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``n_rows`` (0 for an empty table).

    All counts run in a single Spark job.
    """
    parts = [
        t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, t in tables.items()
    ]
    return union_all(parts)
