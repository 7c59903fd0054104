"""Exporting tables: documents per row, and files split by event day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.parse import iso_utc_text, utc_date
from feedloom.model import SPECS
from feedloom.operators.relational import union_all
from feedloom.plans.checks import row_key
from feedloom.session import each, materialize, materialize_all
from feedloom.sources.targets import Target, document_options

# Tasks (and files) per day folder, so one busy day is written in parallel.
DAY_SPREAD = 8

# Tables whose event_id is a JSON string in their documents.
STRING_EVENT_ID = frozenset({"events", "payloads"})


def documents(df: DataFrame, table: str) -> DataFrame:
    """One JSON document per row: (collection, doc_key, doc).

    Null columns are left out of the document; timestamps become ISO-8601
    UTC text ending in 'Z'; ``event_id`` is a string in events and payloads.
    """
    spec = SPECS[table]
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = iso_utc_text(c)
        elif f.name == "event_id" and table in STRING_EVENT_ID:
            c = c.cast("string")
        fields.append(c.alias(f.name))
    return df.select(
        F.lit(table).alias("collection"),
        row_key(spec.primary_key).alias("doc_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("doc"),
    )


def all_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([documents(df, name) for name, df in tables.items()])


def connector_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows shaped for a document-store connector: event ids as strings."""
    if table in STRING_EVENT_ID and "event_id" in df.columns:
        return df.withColumn("event_id", F.col("event_id").cast("string"))
    return df


def export_collections(tables: Mapping[str, DataFrame], target: Target, mode: str = "append") -> DataFrame:
    """Write the tables as eight collections, one document per row.

    ``json`` targets (offline) get JSON Lines text under
    ``<location>/<collection>``, documents built by :func:`documents`. Any
    other format is a document-store connector that receives the rows with
    ``ignoreNullValues`` set, so null fields are omitted there too. Every table
    is built once and stored; collections are written from the stored tables,
    and so are the documents returned.
    """
    stored = materialize_all(tables)

    def write(name: str) -> None:
        if target.format == "json":
            documents(stored[name], name).select("doc").write.mode(mode).text(target.table_path(name))
        else:
            opts = {"ignoreNullValues": "true", **document_options(target, name)}
            connector_rows(stored[name], name).write.format(target.format).mode(mode).options(**opts).save()

    each(stored, write)
    return all_documents(stored)


def issue_threads(issues: DataFrame, repositories: DataFrame, users: DataFrame, comments: DataFrame, label_names: DataFrame) -> DataFrame:
    """One nested row per issue: repository, author, labels and the whole comment thread.

    ``label_names`` holds distinct (issue_id, name) pairs. Labels are in code-point
    order, comments by time (nulls last), then id. Names and logins are null
    where nothing is known by the id; issues without labels or comments have
    empty arrays. A thread is one value of one row, however long it is.
    """
    logins = users.select("user_id", "login")
    thread = (
        comments.where(F.col("issue_id").isNotNull())
        .join(logins, "user_id", "left")
        .groupBy("issue_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "comment_id", F.col("login").alias("user_login"), "body")
                )
            ).alias("comments")
        )
        .withColumn(
            "comments",
            F.transform("comments", lambda c: F.struct(*[c[f].alias(f) for f in ("comment_id", "user_login", "created_at", "body")])),
        )
    )
    labels = label_names.groupBy("issue_id").agg(F.array_sort(F.collect_list("name")).alias("labels"))
    return (
        issues.join(repositories.select("repo_id", F.col("name").alias("repo_name")), "repo_id", "left")
        .join(logins.withColumnRenamed("login", "author_login"), "user_id", "left")
        .join(labels, "issue_id", "left")
        .join(thread, "issue_id", "left")
        .select(
            "issue_id", "repo_name", "author_login", "title", "body", "state", "created_at",
            F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
            F.coalesce("comments", F.array().cast(thread.schema["comments"].dataType)).alias("comments"),
        )
    )


def export_issue_threads(threads: DataFrame, target: Target, collection: str = "issue_threads", mode: str = "append") -> DataFrame:
    """Write nested issue documents to a collection of their own; returns the rows written.

    ``json`` targets get JSON Lines without null fields and with ISO-8601 UTC
    times; any other format is a document-store connector that receives the rows.
    """
    stored = materialize(threads, collection)
    if target.format == "json":
        times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX", "timeZone": "UTC"}
        stored.write.mode(mode).options(ignoreNullFields="true", **times).json(target.table_path(collection))
    else:
        stored.write.format(target.format).mode(mode).options(ignoreNullValues="true", **document_options(target, collection)).save()
    return stored


def read_collections(spark: SparkSession, target: Target, names) -> DataFrame:
    """Documents of JSON-file collections, read back as (collection, doc)."""
    return union_all(
        [
            spark.read.text(target.table_path(n)).select(F.lit(n).alias("collection"), F.col("value").alias("doc"))
            for n in names
        ]
    )


def write_events_by_day(events: DataFrame, folder: str) -> None:
    """Write events as Parquet split by UTC day of ``created_at``.

    Only the days present in this batch are replaced (dynamic partition
    overwrite); a null time goes to its own folder.
    """
    (
        events.withColumn("event_date", utc_date("created_at"))
        .repartition(F.col("event_date"), F.pmod(F.xxhash64("event_id"), F.lit(DAY_SPREAD)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(folder)
    )


def rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each day folder, read back from the written files."""
    return (
        spark.read.parquet(folder)
        .groupBy(F.col("event_date").cast("date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
