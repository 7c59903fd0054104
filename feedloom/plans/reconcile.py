"""Comparing the document store with the relational tables, field by field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.parse import parse_instant, parse_long
from feedloom.model import SPECS
from feedloom.operators.relational import union_all
from feedloom.plans.checks import row_key
from feedloom.plans.export import STRING_EVENT_ID
from feedloom.sources.raw import is_json_value

# Longer values travel as digests.
DIGEST_LENGTH = 64


def _named(name: str | Column, kind: str | Column, value: Column) -> Column:
    """A field's name and its value as text that is equal for equal JSON values of one type only."""
    text = F.concat(F.lit(kind) if isinstance(kind, str) else kind, F.lit(":"), value.cast("string"))
    name = F.lit(name) if isinstance(name, str) else name
    return F.struct(name.alias("name"), F.when(F.length(text) > DIGEST_LENGTH, F.sha2(text, 256)).otherwise(text).alias("value"))


def _table_fields(table: str, df: DataFrame) -> Column:
    """The fields that a row's document should have."""
    fields = []
    for f in df.select(*SPECS[table].column_names).schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            fields.append(_named(f.name, "time", F.unix_micros(c)))
        elif isinstance(f.dataType, T.BooleanType):
            fields.append(_named(f.name, "bool", c))
        elif isinstance(f.dataType, T.StringType) or (f.name == "event_id" and table in STRING_EVENT_ID):
            fields.append(_named(f.name, "text", c))
        else:
            fields.append(_named(f.name, "number", c))
    return F.array(*fields)


def _of_collection(values) -> Column:
    """What ``values(spec)`` gives for the table that the document's collection is named after."""
    chosen = None
    for name, spec in SPECS.items():
        chosen = (F if chosen is None else chosen).when(F.col("collection") == name, F.array(*values(spec)))
    return chosen


def _document_field(fields: Column, column: Column) -> Column:
    """One of the document's fields; ``column`` has the name and whether it holds a time."""
    x = F.try_element_at(fields, column["name"])
    shape = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    kind = F.when(shape == "STRING", "text").when(shape == "BOOLEAN", "bool").when(shape.rlike("^(OBJECT|ARRAY)"), "json").otherwise("number")
    # 5.0 and 5 are the same JSON number.
    whole = F.try_variant_get(x, "$", "decimal(38,0)")
    number = F.when(F.try_variant_get(x, "$", "double") == whole.cast("double"), whole.cast("string")).otherwise(text)
    value = F.when(kind == "json", F.to_json(x)).when(kind == "number", number).otherwise(text)
    instant = F.when(column["is_time"] & (kind == "text"), parse_instant(text))
    kind = F.when(instant.isNotNull(), "time").otherwise(kind)
    value = F.coalesce(F.unix_micros(instant).cast("string"), value)
    return _named(column["name"], kind, F.when(~F.is_variant_null(x), value))


def _document_key(fields: Column, names: Column) -> Column:
    """The document's key fields, read as 64-bit integers, joined by ':'; null when one can't be."""

    def part(name: Column) -> Column:
        x = F.try_element_at(fields, name)
        readable = F.schema_of_variant(x).isin("BIGINT", "STRING")
        return F.when(readable, parse_long(F.try_variant_get(x, "$", "string"))).cast("string")

    parts = F.transform(names, part)
    return F.when(~F.exists(parts, lambda p: p.isNull()), F.array_join(parts, ":"))


def reconcile(tables: Mapping[str, DataFrame], docs: DataFrame) -> DataFrame:
    """One row per fault of the document store: (collection, doc_key, doc_id, problem, differing).

    ``docs`` holds exported documents (doc_id, collection, doc). ``problem`` is
    'unreadable' for what is not one JSON object with a key, 'surplus' for a
    document without a table row, 'missing' for a row without a document, and
    'different' where they disagree; ``differing`` then lists the columns. Types
    count, except that times are compared as instants and an absent field equals
    null. Documents that share a key are each compared; fields that are no
    columns are ignored. Only digests of long values are shuffled.
    """
    expected = union_all(
        [t.select(F.lit(n).alias("collection"), row_key(SPECS[n].primary_key).alias("doc_key"), _table_fields(n, t).alias("expected")) for n, t in tables.items()]
    )
    # Null for anything but one JSON object.
    fields = F.try_variant_get(F.when(is_json_value(F.col("doc")), F.try_parse_json("doc")), "$", "map<string,variant>")
    columns = _of_collection(lambda spec: [F.struct(F.lit(c.name).alias("name"), F.lit(isinstance(c.built, T.TimestampType)).alias("is_time")) for c in spec.columns])
    key = _document_key(F.col("fields"), _of_collection(lambda spec: [F.lit(k) for k in spec.primary_key]))
    parsed = docs.select("doc_id", "collection", fields.alias("fields"))
    found = parsed.select("doc_id", "collection", key.alias("doc_key"), F.transform(columns, lambda c: _document_field(F.col("fields"), c)).alias("found"))

    # A document without a key meets no row, so the outer join keeps it as it is.
    both = expected.withColumn("_row", F.lit(True)).join(found.withColumn("_doc", F.lit(True)), ["collection", "doc_key"], "full")
    unequal = F.zip_with("expected", "found", lambda e, d: F.when(~e["value"].eqNullSafe(d["value"]), e["name"]))
    differing = F.array_sort(F.filter(unequal, lambda name: name.isNotNull()))
    problem = (
        F.when(F.col("_doc").isNull(), "missing")
        .when(F.col("doc_key").isNull(), "unreadable")
        .when(F.col("_row").isNull(), "surplus")
        .when(F.size("differing") > 0, "different")
    )
    judged = both.withColumn("differing", differing).withColumn("problem", problem).where("problem IS NOT NULL")
    return judged.select("collection", "doc_key", "doc_id", "problem", F.when(F.col("problem") == "different", F.col("differing")).alias("differing"))
