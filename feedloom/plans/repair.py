"""Mending documents that break their collection's schema.

Only changes that lose nothing are made: a quoted integer becomes the integer, an
integer where text is due becomes its digits, 'true' and 'false' become
booleans, and optional fields that are null are left out. A document that still
breaks the schema after that is set aside as it was, with its faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.model import COLLECTIONS, DOC_FIELD_TYPES, NULLABLE_DOC_FIELDS
from feedloom.plans.checks import document_faults, parsed_document
from feedloom.session import materialize
from feedloom.sources.targets import Target, write_table

QUARANTINE = "quarantine"
PLAIN_INTEGER = r"\A(0|-?[1-9][0-9]*)\z"


def _change(document: Column, field: str, required: bool) -> Column:
    """(name, value) where the field can be mended, else null; a null value means to leave the field out."""
    value = F.try_variant_get(document, f"$.{field}", "variant")
    shape, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    kind = DOC_FIELD_TYPES.get(field, "string")
    if kind in ("long", "int"):
        mended = F.when((shape == "STRING") & F.regexp_like(text, F.lit(PLAIN_INTEGER)), text)
    elif kind == "bool":
        mended = F.when((shape == "STRING") & text.isin("true", "false"), text)
    elif kind == "string":
        # Integers of more than 64 bits are read as decimals without places, and so is 12.0, which is no integer.
        large = F.regexp_like(shape, F.lit(r"\ADECIMAL\([0-9]+,0\)\z")) & F.try_variant_get(value, "$", "bigint").isNull()
        mended = F.when((shape == "BIGINT") | large, F.concat(F.lit('"'), text, F.lit('"')))
    else:
        mended = F.lit(None).cast("string")
    changes = mended.isNotNull()
    if not required and field not in NULLABLE_DOC_FIELDS:
        changes = changes | F.is_variant_null(value)
    return F.when(changes, F.struct(F.lit(field).alias("name"), F.try_parse_json(mended).alias("value")))


def repaired(docs: DataFrame) -> DataFrame:
    """(doc_id, collection, status, mended_fields, doc, faults) for each of (doc_id, collection, doc).

    ``status`` is 'valid', 'mended' or 'rejected'. Only mended documents differ
    from what came in; their numbers keep up to 38 digits. ``faults`` are those
    that a document came with. Documents of unknown collections have no schema
    to break, so any JSON object is valid there. The session must let the last
    of a repeated field count.
    """
    changes = None
    for name, fields in COLLECTIONS.items():
        found = F.array(*[_change(F.col("before"), f, required) for f, required in fields])
        changes = (F.when if changes is None else changes.when)(F.col("collection") == name, found)
    read = docs.select("doc_id", "collection", "doc", parsed_document(F.col("doc")).alias("before"))
    checked = read.withColumn("faults", document_faults(F.col("before"), F.col("collection")))
    found = F.when(F.size("faults") > 0, F.filter(changes, lambda c: c.isNotNull()))
    changed = checked.withColumn("changes", F.coalesce(found, F.filter(changes, lambda c: F.lit(False)), F.array().cast("array<struct<name:string,value:variant>>")))

    fields = F.try_variant_get("before", "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda name, _: ~F.array_contains("changes.name", name))
    new = F.map_from_entries(F.filter("changes", lambda c: c["value"].isNotNull()))
    mended = changed.withColumn("mended", F.when(F.size("changes") > 0, F.to_json(F.map_concat(kept, new))))
    left = document_faults(F.try_parse_json("mended"), F.col("collection"))
    status = F.when(F.size("faults") == 0, "valid").when(F.col("mended").isNotNull() & (F.size(left) == 0), "mended").otherwise("rejected")
    is_mended = F.col("status") == "mended"
    return mended.withColumn("status", status).select(
        "doc_id",
        "collection",
        "status",
        F.when(is_mended, F.array_sort("changes.name")).otherwise(F.array().cast("array<string>")).alias("mended_fields"),
        F.when(is_mended, F.col("mended")).otherwise(F.col("doc")).alias("doc"),
        "faults",
    )


def repair_documents(docs: DataFrame, target: Target) -> DataFrame:
    """Write sound documents to their collections and the others, with their faults, to a quarantine table.

    Collections are folders ``documents/collection=<name>`` of JSON Lines under
    the target's location. Returns :func:`repaired` without the faults.
    """
    rows = materialize(repaired(docs), "repaired-documents")
    # Line breaks stand only between the parts of a JSON text, never inside its strings.
    lines = rows.where("status != 'rejected'").select("collection", F.regexp_replace("doc", r"[\r\n]+", " ").alias("value"))
    lines.write.partitionBy("collection").text(target.table_path("documents"))
    write_table(rows.where("status = 'rejected'").select("doc_id", "collection", "doc", "faults"), Target("parquet", target.location), QUARANTINE)
    return rows.drop("faults")
