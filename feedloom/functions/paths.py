"""Bringing nested rows of any shape to one declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_value(c: Column, found: T.DataType, dtype: T.DataType) -> Column:
    """``c`` (of type ``found``) reshaped to ``dtype``, matching struct fields by name.

    Spark casts structs by field position; data read with an inferred schema
    orders fields alphabetically, so nested values are rebuilt field by field.
    Missing fields become typed nulls, extra fields are dropped, and leaves
    that cannot be cast become null. A value that already has the type is left
    as it is, so that Spark reads only the fields that are used.
    """
    if found == dtype:
        return c
    if isinstance(dtype, T.StructType):
        if not isinstance(found, T.StructType):
            return F.lit(None).cast(dtype)
        have = {f.name: f.dataType for f in found.fields}
        parts = [
            (conform_value(c.getField(f.name), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in dtype.fields
        ]
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(dtype, T.ArrayType):
        if not isinstance(found, T.ArrayType):
            return F.lit(None).cast(dtype)
        inner_found, inner = found.elementType, dtype.elementType
        if isinstance(inner, T.StructType) and not isinstance(inner_found, T.StructType):
            # An array inferred from empty arrays only: it holds no objects.
            return F.when(c.isNotNull(), F.array().cast(dtype))
        return F.transform(c, lambda x: conform_value(x, inner_found, inner))
    if isinstance(found, (T.StructType, T.ArrayType, T.MapType)):
        return F.lit(None).cast(dtype)
    return c.try_cast(dtype)


def require_keys(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Drop rows in which any key column is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
