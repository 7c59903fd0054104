"""The target's constraints, checked as Spark jobs over whole tables.

The relational target declares keys, required columns, foreign keys and
column types; a load that breaks one of them fails half way. These checks find
every violation before anything is written. Each returns rows of
(``table_name``, ``rule``, ``column_name``, ``row_key``), all strings, where
``row_key`` is the row's primary key as decimal text, composite keys joined
by ':'.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.parse import (
    INT_MAX,
    INT_MIN,
    TEXT_MAX_BYTES,
    TIMESTAMP_MAX_MICROS,
    TIMESTAMP_MIN_MICROS,
    code_points,
    parse_instant,
    utf8_bytes,
)
from feedloom.model import (
    COLLECTIONS,
    DOC_FIELD_TYPES,
    NULLABLE_DOC_FIELDS,
    SPECS,
    TableSpec,
    target_schema,
)
from feedloom.operators.relational import union_all
from feedloom.sources.raw import is_json_value

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
    ]
)


def row_key(cols: list[str] | tuple[str, ...]) -> Column:
    """Key values as text joined by ':'; null when any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _violations(df: DataFrame, table: str, checks: list[tuple[Column, str, str]], key: Column) -> DataFrame:
    """Rows of ``df`` failing any (condition, rule, column) check, one row per failure."""
    found = F.filter(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                for cond, rule, col in checks
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(key.alias("row_key"), found.alias("_found"))
        .where(F.size("_found") > 0)
        .select(F.lit(table).alias("table_name"), F.inline("_found"), "row_key")
        .select("table_name", "rule", "column_name", "row_key")
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)


def rule_columns(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> dict[str, DataFrame]:
    """The required, key and reference columns of each table: all that the checks of nulls, keys and references read.

    Store these (:func:`feedloom.session.materialize_all`) before checking tables
    that are not stored yet; otherwise each rule builds its tables again.
    """
    def needed(spec: TableSpec) -> list[str]:
        keys = {c for key in [spec.primary_key, *spec.unique_keys] for c in key} | {fk.column for fk in spec.foreign_keys}
        return [c.name for c in spec.columns if c.required or c.name in keys]

    return {name: df.select(*needed(specs[name])) for name, df in tables.items()}


def check_not_null(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Nulls in required columns (primary keys and the declared NOT NULL ones)."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        checks = [(F.col(c.name).isNull(), "not_null", c.name) for c in spec.columns if c.required]
        if checks:
            parts.append(_violations(df, name, checks, row_key(spec.primary_key)))
    return union_all(parts) if parts else _empty(next(iter(tables.values())))


def check_unique(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Key values held by more than one row, once per repeated value.

    Counting is a hash aggregation with map-side partial counts, so a value
    repeated a billion times costs one partial row per map task. Null key
    values are not compared.
    """
    parts = []
    for name, df in tables.items():
        for key in specs[name].unique_keys:
            cond = F.lit(True)
            for k in key:
                cond = cond & F.col(k).isNotNull()
            repeated = df.where(cond).groupBy(*key).count().where(F.col("count") > 1)
            parts.append(
                repeated.select(
                    F.lit(name).alias("table_name"),
                    F.lit("unique").alias("rule"),
                    F.lit(",".join(key)).alias("column_name"),
                    row_key(key).alias("row_key"),
                )
            )
    return union_all(parts)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` value has no parent row.

    The distinct referenced values are found first (a partial aggregation, so
    hot values shrink before the shuffle), anti-joined with the parent's keys,
    and only the orphan values are joined back to the child rows.
    """
    refs = child.select(column).where(F.col(column).isNotNull()).distinct()
    missing = refs.join(parent.select(F.col(parent_column).alias(column)), column, "left_anti")
    return child.join(missing, column, "left_semi")


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Rows whose non-null reference names no row of the parent table."""
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            orphans = orphan_rows(df, fk.column, tables[fk.parent], fk.parent_column)
            parts.append(
                orphans.select(
                    F.lit(name).alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit(fk.column).alias("column_name"),
                    row_key(spec.primary_key).alias("row_key"),
                )
            )
    return union_all(parts) if parts else _empty(next(iter(tables.values())))


def bound_checks(spec: TableSpec) -> list[tuple[Column, str, str]]:
    """(failing condition, rule, column) for every limited column of a table."""
    checks = []
    for c in spec.columns:
        if not c.limit:
            continue
        v = F.col(c.name)
        kind = c.limit[0]
        if kind == "varchar":
            checks.append((code_points(v) > c.limit[1], "varchar", c.name))
        elif kind == "text":
            checks.append((utf8_bytes(v) > TEXT_MAX_BYTES, "text", c.name))
        elif kind == "int":
            checks.append(((v < INT_MIN) | (v > INT_MAX), "int", c.name))
        elif kind == "unsigned":
            checks.append((v < 0, "unsigned", c.name))
        elif kind == "timestamp":
            micros = F.unix_micros(v)
            checks.append(((micros < TIMESTAMP_MIN_MICROS) | (micros > TIMESTAMP_MAX_MICROS), "timestamp", c.name))
    return checks


def check_value_bounds(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Values the target's column types cannot hold; nulls always pass.

    Run it before :func:`conform`, which would turn an overflowing integer
    into an unnoticed null.
    """
    parts = []
    for name, df in tables.items():
        spec = specs[name]
        checks = bound_checks(spec)
        if checks:
            parts.append(_violations(df, name, checks, row_key(spec.primary_key)))
    return union_all(parts)


def check_all(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS) -> DataFrame:
    """Every violation of the four relational rules.

    The row-level rules (required columns and value limits) of a table are
    evaluated in one pass over it; keys and references need their own
    aggregations and joins.
    """
    row_level = []
    for name, df in tables.items():
        spec = specs[name]
        checks = [(F.col(c.name).isNull(), "not_null", c.name) for c in spec.columns if c.required]
        checks += bound_checks(spec)
        row_level.append(_violations(df, name, checks, row_key(spec.primary_key)))
    return union_all(row_level + [check_unique(tables, specs), check_foreign_keys(tables, specs)])


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in the target's declared order and types; missing ones as typed nulls.

    A value that does not fit its type (an integer over 32 bits) becomes null.
    """
    cols = []
    for f in target_schema(spec).fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# --- documents ----------------------------------------------------------------


def _doc_field_failure(v: Column, field: str, required: bool) -> Column:
    """A (rule, column) struct when the field fails, else null."""
    x = F.try_variant_get(v, f"$.{field}", "variant")
    kind = DOC_FIELD_TYPES.get(field, "string")
    shape = F.schema_of_variant(x)
    if kind == "long":
        ok = shape == "BIGINT"
    elif kind == "int":
        ok = (shape == "BIGINT") & F.try_variant_get(x, "$", "int").isNotNull()
    elif kind == "bool":
        ok = shape == "BOOLEAN"
    elif kind == "date":
        ok = (shape == "STRING") & parse_instant(F.try_variant_get(x, "$", "string")).isNotNull()
    else:
        ok = shape == "STRING"
    if field in NULLABLE_DOC_FIELDS:
        ok = ok | F.is_variant_null(x)
    fail = F.when(
        x.isNull(),
        F.lit("missing") if required else F.lit(None).cast("string"),
    ).otherwise(F.when(~ok, F.lit("type")))
    return F.when(fail.isNotNull(), F.struct(fail.alias("rule"), F.lit(field).alias("column_name")))


def parsed_document(text: Column) -> Column:
    """The document as a variant; null where it is not exactly one JSON value."""
    return F.when(is_json_value(text), F.try_parse_json(text))


def document_faults(document: Column, collection: Column) -> Column:
    """(rule, column_name) of each way in which a parsed document breaks its collection's schema."""
    per_collection = None
    for coll, fields in COLLECTIONS.items():
        checks = F.array(*[_doc_field_failure(document, f, req) for f, req in fields])
        per_collection = (F.when if per_collection is None else per_collection.when)(collection == coll, checks)
    is_object = F.startswith(F.schema_of_variant(document), F.lit("OBJECT"))
    unparsable = F.array(F.struct(F.lit("unparsable").alias("rule"), F.lit(None).cast("string").alias("column_name")))
    nothing = F.array().cast("array<struct<rule:string,column_name:string>>")
    found = F.when(document.isNull() | ~is_object, unparsable).otherwise(F.coalesce(per_collection, nothing))
    return F.filter(found, lambda x: x.isNotNull())


def check_documents(docs: DataFrame, json_col: str = "doc", collection_col: str = "collection", key_col: str = "doc_id") -> DataFrame:
    """Documents that are not JSON objects, lack required fields or hold wrong types.

    Absent and null differ: an absent optional field passes, an explicit null
    fails its type (except ``closed_at``). Integers must fit 64 bits (``long``)
    or 32 bits (``int``); ``date`` fields are strings holding an ISO-8601
    instant. Extra fields pass. JSON is parsed once per document into a
    variant, in the task that reads it.
    """
    parsed = docs.select(
        F.col(collection_col).alias("table_name"), F.col(key_col).cast("string").alias("row_key"), parsed_document(F.col(json_col)).alias("_v")
    )
    return (
        parsed.select("table_name", "row_key", document_faults(F.col("_v"), F.col("table_name")).alias("_found"))
        .where(F.size("_found") > 0)
        .select("table_name", F.inline("_found"), "row_key")
        .select("table_name", "rule", "column_name", "row_key")
    )


def violation_counts(violations: DataFrame) -> dict[str, int]:
    """Violations per table, as a small dictionary (one number per table)."""
    return {r["table_name"]: r["n"] for r in violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
