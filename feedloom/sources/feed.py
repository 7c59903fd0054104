"""Reading the event feed.

The feed arrives either as a table of nested rows (Parquet, with a
``received_at`` arrival time) or as JSON files. JSON is always read with an
explicit schema: inference costs an extra pass and gives batch-dependent
types. JSON Lines is the default layout because Spark can split it; whole-file
documents (one object or one array per file) need ``multiline=True`` and are
read one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.convert import all_text, columns_from_text
from feedloom.functions.parse import parse_instant, parse_long
from feedloom.functions.paths import conform_value
from feedloom.model import EVENT_SCHEMA, FEED_SCHEMA

EVENT_ID = "_event_id"
EVENT_TIME = "_event_time"
BAD_RECORD = "_corrupt_record"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The delivered feed stored as a nested Parquet table, read with the feed's schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_events(
    spark: SparkSession,
    path: str | list[str],
    multiline: bool = False,
    schema: T.StructType | None = EVENT_SCHEMA,
) -> DataFrame:
    """Event documents from JSON files.

    ``multiline=False`` reads JSON Lines; ``True`` reads files holding one
    document or one top-level array of documents each. With a schema, every
    leaf is read as text and converted afterwards, so quoted numbers and
    booleans keep their values and anything unreadable becomes null. Records
    that can't be parsed are kept: their text is in ``_corrupt_record``, which
    is null for all others. ``schema=None`` infers the types
    from the data, which is slower and shape-dependent; the builders still
    work on the result because they conform it first.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is None:
        return reader.option("mode", "PERMISSIVE").json(path)
    with_bad = T.StructType([*all_text(schema).fields, T.StructField(BAD_RECORD, T.StringType())])
    text = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BAD_RECORD).schema(with_bad).json(path)
    return columns_from_text(text, schema)


def conform_feed(feed: DataFrame) -> DataFrame:
    """The feed's columns in the full feed schema, struct fields matched by name.

    Columns and fields that a batch lacks become typed nulls, so builders read
    plain columns whatever shape a batch had.
    """
    found = {f.name: f.dataType for f in feed.schema.fields}
    return feed.select(
        *[
            (conform_value(F.col(f.name), found[f.name], f.dataType) if f.name in found else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in FEED_SCHEMA.fields
        ]
    )


def with_event_keys(feed: DataFrame) -> DataFrame:
    """The conformed feed with the parsed event id and event time used by every builder.

    ``_event_id`` is the id read as a base-10 64-bit integer (else null) and
    ``_event_time`` the ``created_at`` text read as a UTC instant (else null).
    """
    return conform_feed(feed).withColumns({EVENT_ID: parse_long(F.col("id")), EVENT_TIME: parse_instant(F.col("created_at"))})
