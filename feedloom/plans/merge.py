"""Merging new data into tables that already exist.

Three kinds of merge live here:

- upserts of the built ``users`` and ``issues`` into the target's current
  tables (newer row wins, rows never blended);
- merges of whole batches into a file target that already holds tables, all
  of which change at once; its labels keep their ids, and names that differ
  only in case or accents are one label;
- incremental loads: the eight tables are stored together with the columns
  that rank their survivors, so a later batch merges by key and ends exactly
  where one build over all batches would.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.folding import folded
from feedloom.model import SPECS, built_schema
from feedloom.operators.dedup import keep_first, latest_first
from feedloom.operators.keys import assign_keys
from feedloom.operators.relational import lookup_keys
from feedloom.plans import entities as E
from feedloom.plans.load import QUARANTINE_TABLE, STORED_SCHEMAS, Quarantine, write_parents_first
from feedloom.session import ScratchTables, materialize
from feedloom.sources.store import TableStore

# --- upserts into the target ------------------------------------------------------


def upsert_users(known: DataFrame, built: DataFrame, loaded_at) -> DataFrame:
    """The whole new users table: feed users replace known rows entirely.

    Users seen in the feed get ``loaded_at`` (one value for the whole run);
    users only in the target keep their row, ``loaded_at`` included.
    """
    cols = [c.name for c in SPECS["users"].columns]
    fresh = built.select(*cols, F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    kept = known.join(built.select("user_id"), "user_id", "left_anti").select(*cols, F.col("loaded_at").cast("timestamp"))
    return kept.unionByName(fresh)


ISSUE_COLUMNS = [f.name for f in built_schema(SPECS["issues"]).fields]


def upsert_issues(known: DataFrame, built: DataFrame) -> DataFrame:
    """One row per issue in either table: the copy with the later ``updated_at``.

    A null ``updated_at`` counts as earliest; on a tie the built row wins. The
    two copies meet in one shuffle by issue id, where the survivor is picked
    whole.
    """
    schema = built_schema(SPECS["issues"])
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    both = known.select(*typed, F.lit(0).alias("_from_feed")).unionByName(built.select(*typed, F.lit(1).alias("_from_feed")))
    return keep_first(both, ["issue_id"], latest_first("updated_at", "_from_feed")).select(*ISSUE_COLUMNS)


# --- merging into a target -----------------------------------------------------------

# When a row was last loaded: users carry it beside their declared columns.
LOADED_AT = "loaded_at"
# Ids of comments that were deleted; they stay deleted whatever is merged later.
DELETED = "deleted_comments"
TARGET_SCHEMAS = STORED_SCHEMAS | {DELETED: T.StructType([T.StructField("comment_id", T.LongType())])} | {"users": T.StructType([*STORED_SCHEMAS["users"].fields, T.StructField(LOADED_AT, T.TimestampType())])}


def in_target_types(df: DataFrame, table: str) -> DataFrame:
    """The table's columns in the target's order and types; absent ones are null."""
    fields = TARGET_SCHEMAS[table].fields
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])


def match_labels(labels: DataFrame, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The target's ids of a batch's labels, and the labels that the target lacks.

    Names are compared without case and accents. A name that the target has
    takes its id, the smallest if several match. Of the others, each group of
    equal names gives one new label, spelled like the first of them in
    code-point order; new ids follow the largest existing one in that order.
    Returns (batch_id, label_id) and rows of the labels table.
    """
    named = materialize(labels.select(F.col("label_id").alias("batch_id"), "name", "color", "url", folded("name").alias("folded")), "batch-labels")
    known = existing.select("label_id", folded("name").alias("folded")).groupBy("folded").agg(F.min("label_id").alias("label_id"))
    lacking = named.join(known, "folded", "left_anti")
    first = lacking.groupBy("folded").agg(F.min(F.struct("name", "color", "url")).alias("label")).select("folded", "label.*")
    ids = assign_keys(first, "name", "label_id", existing=existing.select("name", "label_id")).where("is_new")
    new = materialize(first.join(ids.select("name", "label_id"), "name"), "new-labels")
    found = known.unionByName(new.select("folded", "label_id"))
    return named.join(found, "folded").select("batch_id", "label_id"), new.select("label_id", "name", "color", "url")


def replaced_by_key(existing: DataFrame, fresh: DataFrame, table: str) -> DataFrame:
    """All rows of both; where both have a key, the fresh row stays."""
    return existing.join(fresh, list(SPECS[table].primary_key), "left_anti").unionByName(fresh)


def deleted_comments(feed: DataFrame) -> DataFrame:
    """Ids of the comments that any delivery reports as deleted."""
    rows = E.keyed(feed).where(F.col("payload.action") == "deleted")
    return rows.select(F.col("payload.comment.id").alias("comment_id")).where("comment_id IS NOT NULL").distinct()


def without_deleted(tables: Mapping[str, DataFrame], deleted: DataFrame) -> dict[str, DataFrame]:
    """The tables without deleted comments; payloads keep their rows and lose the ids."""
    out = dict(tables)
    if "comments" in out:
        out["comments"] = out["comments"].join(deleted, "comment_id", "left_anti").select(*out["comments"].columns)
    if "payloads" in out:
        rows = out["payloads"]
        # Most events have no comment; only the others need comparing.
        named = rows.where("comment_id IS NOT NULL").join(deleted.withColumn("_deleted", F.lit(True)), "comment_id", "left")
        cleared = named.withColumn("comment_id", F.when(F.col("_deleted").isNull(), F.col("comment_id")))
        out["payloads"] = rows.where("comment_id IS NULL").unionByName(cleared.select(*rows.columns))
    return out


def purge_comments(store: TableStore, deleted: DataFrame) -> dict[str, DataFrame]:
    """Remove deleted comments from the store and remember them; returns the store's tables after that.

    Later merges leave these comments out, so a late or repeated delivery does not bring them back.
    """
    version = store.version()
    have = store.read(TARGET_SCHEMAS, version)
    marks = materialize(have[DELETED].unionByName(deleted).distinct(), "deleted-comments")
    after = without_deleted({n: have[n] for n in ("comments", "payloads")}, marks) | {DELETED: marks}
    return store.read(TARGET_SCHEMAS, store.publish(version, {n: [store.write(t, n)] for n, t in after.items()}))


def merge_tables(store: TableStore, tables: Mapping[str, DataFrame], loaded_at) -> dict[str, DataFrame]:
    """Merge built tables into those of a store, which change all at once; returns the store's tables after that.

    Users and issues are merged as :func:`upsert_users` and :func:`upsert_issues`
    do, other rows by key. Labels are matched by :func:`match_labels`; existing
    ones stay where they are, and only new ones are written. Merging the same
    tables again changes only when users were loaded.
    """
    version = store.version()
    have = store.read(TARGET_SCHEMAS, version)
    merged = {n: replaced_by_key(have[n], in_target_types(t, n), n) for n, t in tables.items() if n not in ("users", "issues", "labels", "issue_labels")}
    if "users" in tables:
        merged["users"] = upsert_users(have["users"], tables["users"], loaded_at)
    if "issues" in tables:
        merged["issues"] = upsert_issues(have["issues"], tables["issues"])
    if "labels" in tables:
        ids, merged["labels"] = match_labels(tables["labels"], have["labels"])
        if "issue_labels" in tables:
            pairs = tables["issue_labels"].withColumnRenamed("label_id", "batch_id")
            pairs = lookup_keys(pairs, ids, "batch_id", "label_id", salt=E.LABEL_LOOKUP_SALT).select("issue_id", "label_id")
            merged["issue_labels"] = have["issue_labels"].unionByName(pairs).distinct()
    merged = without_deleted(merged, have[DELETED])
    folders = write_parents_first(merged, lambda n: store.write(in_target_types(merged[n], n), n))
    appended = {"labels": [*version["tables"].get("labels", []), folders["labels"]]} if "labels" in folders else {}
    return store.read(TARGET_SCHEMAS, store.publish(version, {n: [f] for n, f in folders.items()} | appended))


def merge_into_target(tables: Mapping[str, DataFrame], store: TableStore, loaded_at) -> dict[str, DataFrame]:
    """Merge the rows that pass every rule into the store, and add the others to its quarantine table."""
    with ScratchTables(store.spark) as scratch:
        divided = Quarantine(tables, scratch)
        after = merge_tables(store, divided.clean, loaded_at)
        # The quarantine table holds the failing rows of the last merge, so repeating one adds none.
        version = store.version()
        store.publish(version, {QUARANTINE_TABLE: [store.write(divided.failed, QUARANTINE_TABLE)]})
    return after


# --- incremental loads ---------------------------------------------------------------

# Per table: key columns and survivor order. The stored tables keep the
# ordering columns, so merging a later batch picks the same survivor that one
# build over everything would.
MERGE_RULES = {
    "users": (["user_id"], E.user_order),
    "repositories": (["repo_id"], E.repository_order),
    "issues": (["issue_id"], E.issue_order),
    "comments": (["comment_id"], E.comment_order),
    "deliveries": (["event_id"], E.delivery_order),
    "labels": (["name"], E.label_order),
}


def survivors(feed: DataFrame) -> dict[str, DataFrame]:
    """The state of an incremental load: ranked survivors per table.

    ``issue_label_names`` holds the distinct (issue_id, name) pairs; label ids
    are assigned when the state is published.
    """
    f = E.keyed(feed)
    candidates = {
        "users": E.user_candidates(f),
        "repositories": E.repository_candidates(f),
        "issues": E.issue_snapshots(f),
        "comments": E.comment_versions(f),
        "deliveries": E.delivery_rows(f),
        "labels": E.label_candidates(f),
    }
    out = {n: keep_first(df, MERGE_RULES[n][0], MERGE_RULES[n][1]()) for n, df in candidates.items()}
    out["issue_label_names"] = E.issue_label_names(f)
    return out


def merge_survivors(stored: Mapping[str, DataFrame], batch: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge a batch's survivors into the stored ones, key by key."""
    out = {}
    for name, (keys, order) in MERGE_RULES.items():
        out[name] = keep_first(stored[name].unionByName(batch[name]), keys, order())
    out["issue_label_names"] = stored["issue_label_names"].unionByName(batch["issue_label_names"]).distinct()
    return out


def store_state(state: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the state tables under ``folder`` (concurrently) and return them read back."""
    spark = next(iter(state.values())).sparkSession

    def write(item) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")

    with ThreadPoolExecutor(max_workers=len(state) or 1) as pool:
        list(pool.map(write, state.items()))
    return load_state(spark, folder, list(state))


def load_state(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}") for n in names}


def publish(state: Mapping[str, DataFrame], existing_labels: DataFrame | None = None) -> dict[str, DataFrame]:
    """The eight tables from an incremental state.

    Label ids are assigned in name order for names without one; with
    ``existing_labels`` (label_id, name) stored ids are kept.
    """
    typed = E.as_table
    ids = assign_keys(state["labels"].select("name"), "name", "label_id", existing=existing_labels)
    labels = state["labels"].join(ids.select("name", "label_id"), "name")
    pairs = state["issue_label_names"].join(ids.select("name", "label_id"), "name")
    return {
        "users": typed(state["users"], "users"),
        "repositories": typed(state["repositories"], "repositories"),
        "labels": typed(labels, "labels"),
        "issues": typed(state["issues"], "issues"),
        "issue_labels": typed(pairs, "issue_labels"),
        "comments": typed(state["comments"], "comments"),
        "events": typed(state["deliveries"], "events"),
        "payloads": typed(state["deliveries"], "payloads"),
    }
