"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(``activity_feed.parquet``, ``raw_feed.parquet``, ``known_users.parquet``,
``known_issues.parquet``, ``label_registry.parquet``,
``collection_docs.parquet``) and returns a DataFrame. They are thin: the work
is in :mod:`feedloom.plans`, :mod:`feedloom.sources` and
:mod:`feedloom.streaming`, which take DataFrames and can be used directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.parse import parse_instant
from feedloom.model import SPECS
from feedloom.operators.keys import assign_keys
from feedloom.plans import checks as C
from feedloom.plans import classifier as CLF
from feedloom.plans import entities as E
from feedloom.plans import estimates as S
from feedloom.plans import export as X
from feedloom.plans import feed_views as V
from feedloom.plans import field_profile as P
from feedloom.plans import graph as G
from feedloom.plans import load as L
from feedloom.plans import merge as M
from feedloom.plans import reconcile as Q
from feedloom.plans import repair as D
from feedloom.plans import reports as R
from feedloom.plans import similarity as SIM
from feedloom.session import materialize, materialize_all, scratch_path, use_last_fields, use_utc
from feedloom.sources import raw as RAW
from feedloom.sources.feed import read_feed
from feedloom.sources.store import TableStore
from feedloom.streaming import feed_stream as ST
from feedloom.sources.targets import Target, as_signed_ids, read_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, table_path(data_dir, "activity_feed"))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


# --- the eight tables -------------------------------------------------------


def user_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance of a user in the feed, per role."""
    return E.user_mentions(feed_of(spark, data_dir))


def users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.users(feed_of(spark, data_dir))


def repositories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.repositories(feed_of(spark, data_dir))


def issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.issues(feed_of(spark, data_dir))


def comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.comments(feed_of(spark, data_dir))


def events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.events(feed_of(spark, data_dir))


def payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.payloads(feed_of(spark, data_dir))


def labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.labels(feed_of(spark, data_dir))


def issue_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.issue_labels(feed_of(spark, data_dir))


def issue_label_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labels each issue has carried: issue_id, label_id and name."""
    f = E.keyed(feed_of(spark, data_dir))
    lab = E.labels(f)
    return E.issue_label_names(f).join(lab.select("name", "label_id"), "name").select("issue_id", "label_id", "name")


# --- checks and loads -----------------------------------------------------------


def built_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return E.build_tables(feed_of(spark, data_dir))


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each of the eight built tables, zero for an empty one."""
    return E.table_sizes(feed_of(spark, data_dir))


def stored_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Required, key and reference columns of the eight tables, each built once and stored."""
    return materialize_all(C.rule_columns(built_tables(spark, data_dir)))


def value_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the built tables that the target's column types cannot hold."""
    return C.check_value_bounds(built_tables(spark, data_dir))


def conform_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built issues table in the target's column order and types."""
    return C.conform(E.issues(feed_of(spark, data_dir)), SPECS["issues"])


def document_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported documents lacking required fields or holding mistyped values."""
    use_last_fields(spark)
    return C.check_documents(read_input(spark, data_dir, "collection_docs"))


def repair_documents_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Whole job: mend exported documents where nothing is lost by it, and quarantine those that stay faulty."""
    use_last_fields(spark)
    return D.repair_documents(read_input(spark, data_dir, "collection_docs"), target or _scratch_target(spark, "repaired"))


def _scratch_target(spark: SparkSession, name: str) -> Target:
    return Target("parquet", scratch_path(spark, name))


def load_event_tables_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Whole job: build, validate everything, then append parents first.

    Without ``target`` the tables go to a fresh folder under the checkpoint
    folder.
    """
    return L.load(built_tables(spark, data_dir), target or _scratch_target(spark, "load"))


def refresh_event_tables_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Whole job: validate, then replace the target's eight tables."""
    return L.refresh(built_tables(spark, data_dir), target or _scratch_target(spark, "refresh"))


def load_with_quarantine_job(
    spark: SparkSession, data_dir: str, target: Target | None = None, run_id: str | None = None
) -> DataFrame:
    """Load the rows passing every rule; quarantine the rest with reasons."""
    return L.load_with_quarantine(built_tables(spark, data_dir), target or _scratch_target(spark, "quarantine"), run_id)


# --- flat views -------------------------------------------------------------------


def flatten_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's nested fields as plain columns, one row per delivery."""
    return V.flatten_envelope(feed_of(spark, data_dir))


def event_id_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct id text and the 64-bit integer it reads as."""
    return V.event_id_texts(feed_of(spark, data_dir))


def time_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time string of the feed and the UTC instant it reads as."""
    return V.time_texts(feed_of(spark, data_dir))


def issue_label_elements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per label element on each issue snapshot."""
    return V.issue_label_elements(feed_of(spark, data_dir))


# --- reports ----------------------------------------------------------------------


def repo_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repo_daily_activity(E.events(feed_of(spark, data_dir)))


def contributor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of those who joined a repository in one week are active in later weeks."""
    return R.contributor_retention(E.events(feed_of(spark, data_dir)))


def activity_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a repository had far more events than is usual for it."""
    return R.activity_anomalies(E.events(feed_of(spark, data_dir)))


def top_repositories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.top_repositories(E.events(f), E.repositories(f))


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.user_activity_summary(E.events(f), E.users(f))


def late_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.late_arrival_report(f, E.events(f))


def bot_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.bot_activity_share(E.events(f), E.users(f))


def redelivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.redelivery_report(feed_of(spark, data_dir))


def issue_time_to_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.issue_time_to_close(E.issues(feed_of(spark, data_dir)))


def repo_issue_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repo_issue_backlog(E.issues(feed_of(spark, data_dir)))


def issue_first_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.issue_first_response(E.issues(f), E.comments(f))


def comment_count_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.comment_count_drift(E.issues(f), E.comments(f))


def repo_contributor_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    return R.repo_contributor_counts(E.events(f), E.issues(f), E.comments(f))


def issue_state_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.issue_state_transitions(feed_of(spark, data_dir))


def repo_rename_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repo_rename_history(feed_of(spark, data_dir))


def user_login_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_login_history(E.user_mentions(feed_of(spark, data_dir)))


def target_drift_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.target_drift_users(read_input(spark, data_dir, "known_users"), E.users(feed_of(spark, data_dir)))


def current_issue_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_issue_labels(feed_of(spark, data_dir))


def issue_label_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.issue_label_history(feed_of(spark, data_dir))


def label_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = E.keyed(feed_of(spark, data_dir))
    lab = E.labels(f)
    return R.label_usage(lab, E.issue_labels(f, lab), R.current_issue_labels(f))


def label_color_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_color_conflicts(feed_of(spark, data_dir))


def label_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_name_collisions(E.labels(feed_of(spark, data_dir)))


def label_ids_with_registry_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Stable label ids: registry names keep theirs, new feed names follow the largest.

    The new labels are appended to the target's labels table, which by default
    starts as the registry.
    """
    store = known_target(spark, data_dir, target)
    version = store.version()
    existing = store.read(M.TARGET_SCHEMAS, version)["labels"]
    rows = E.label_rows(feed_of(spark, data_dir))
    ids = materialize(assign_keys(rows.select("name"), "name", "label_id", existing=existing.select("name", "label_id")), "label-ids")
    new = rows.join(ids.where("is_new").select("name", "label_id"), "name")
    folder = store.write(M.in_target_types(new, "labels"), "labels")
    store.publish(version, {"labels": [*version["tables"].get("labels", []), folder]})
    return ids.select("label_id", "name", "is_new")


def read_label_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's labels table with label_id as a signed 64-bit integer."""
    use_utc(spark)
    t = read_table(spark, Target("parquet", data_dir.rstrip("/")), "label_registry.parquet")
    return as_signed_ids(t.select("label_id", "name", "color", "url"), ["label_id"])


# --- estimates ----------------------------------------------------------------------


def approx_distinct_actors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_actors(feed_of(spark, data_dir))


def body_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.body_length_quantiles(E.issues(feed_of(spark, data_dir)))


# --- merges and exports ----------------------------------------------------------------


def known_target(spark: SparkSession, data_dir: str, target: Target | None = None) -> TableStore:
    """The target to merge into; one without tables starts with the known users, issues and labels."""
    store = TableStore(spark, target or _scratch_target(spark, "merge"))
    version = store.version()
    if not version["tables"]:
        known = {"users": "known_users", "issues": "known_issues", "labels": "label_registry"}
        store.publish(version, {t: [store.write(M.in_target_types(read_input(spark, data_dir, n), t), t)] for t, n in known.items()})
    return store


def run_time(loaded_at: datetime | None) -> datetime:
    return loaded_at or datetime.now(timezone.utc).replace(microsecond=0)


def upsert_users_job(spark: SparkSession, data_dir: str, loaded_at=None, target: Target | None = None) -> DataFrame:
    """Merge the feed's users into the target's users table; returns that table."""
    store = known_target(spark, data_dir, target)
    return M.merge_tables(store, {"users": E.users(feed_of(spark, data_dir))}, run_time(loaded_at))["users"]


def upsert_issues_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Merge the feed's latest snapshots into the target's issues table; returns the merged table.

    The result has 64-bit numbers, which the target's own columns may not hold.
    """
    store = known_target(spark, data_dir, target)
    issues = E.issues(feed_of(spark, data_dir))
    merged = materialize(M.upsert_issues(store.read(M.TARGET_SCHEMAS)["issues"], issues), "merged-issues")
    M.merge_tables(store, {"issues": merged}, None)
    return merged


def purge_deleted_comments_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Remove deleted comments from the target's tables; returns its comments.

    A target without comments first gets those of the feed.
    """
    store = TableStore(spark, target or _scratch_target(spark, "purge"))
    feed = E.keyed(feed_of(spark, data_dir))
    if "comments" not in store.version()["tables"]:
        M.merge_tables(store, {"comments": E.comments(feed), "payloads": E.payloads(feed)}, None)
    return M.purge_comments(store, M.deleted_comments(feed))["comments"]


def reconcile_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the document store that are missing, surplus, unreadable or differ from the tables."""
    use_last_fields(spark)
    return Q.reconcile(built_tables(spark, data_dir), read_input(spark, data_dir, "collection_docs"))


def merge_into_target_job(spark: SparkSession, data_dir: str, loaded_at=None, target: Target | None = None) -> DataFrame:
    """Whole job: merge the feed into a target that holds users, issues and labels already.

    Rows that break a rule are quarantined. Label names that differ only in case
    or accents are one label. Returns the target's labels per issue, by id and name.
    """
    store = known_target(spark, data_dir, target)
    after = M.merge_into_target(built_tables(spark, data_dir), store, run_time(loaded_at))
    return after["issue_labels"].join(after["labels"].select("label_id", "name"), "label_id").select("issue_id", "label_id", "name")


SPLIT_AT = "2026-03-16T00:00:00Z"


def incremental_merge_job(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT, folder: str | None = None) -> DataFrame:
    """Load the feed in two arrival batches and return the merged issues table.

    The first batch's ranked tables are stored, the second batch's survivors
    are merged into them by key, and the merged state is stored again; the
    issues published from it equal one build over the whole feed.
    """
    feed = feed_of(spark, data_dir)
    cut = parse_instant(F.lit(split_at))
    first = feed.where(F.col("received_at") < cut)
    second = feed.where(F.col("received_at") >= cut)
    base = folder or scratch_path(spark, "incremental")
    stored = M.store_state(M.survivors(first), f"{base}/v1")
    merged = M.store_state(M.merge_survivors(stored, M.survivors(second)), f"{base}/v2")
    return E.as_table(merged["issues"], "issues")


def export_collections_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Write the eight tables as document collections; returns the documents."""
    t = target or Target("json", scratch_path(spark, "collections"))
    return X.export_collections(built_tables(spark, data_dir), t)


def export_issue_threads_job(spark: SparkSession, data_dir: str, target: Target | None = None) -> DataFrame:
    """Write one nested document per issue with its labels and comment thread; returns the rows."""
    f = E.keyed(feed_of(spark, data_dir))
    threads = X.issue_threads(E.issues(f), E.repositories(f), E.users(f), E.comments(f), E.issue_label_names(f))
    return X.export_issue_threads(threads, target or Target("json", scratch_path(spark, "issue-threads")))


def export_events_by_day_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write events split by UTC day; report rows per day folder, read back."""
    out = folder or scratch_path(spark, "events-by-day")
    X.write_events_by_day(E.events(feed_of(spark, data_dir)), out)
    return X.rows_per_day(spark, out)


# --- received files ---------------------------------------------------------------


def stored_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The received files' nested events and bad lines, stored as two tables under ``folder``."""
    return RAW.store_documents(read_input(spark, data_dir, "raw_feed"), folder or scratch_path(spark, "received"))


def raw_events_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every event document of the received files, parsed with the event schema and stored."""
    return RAW.event_summary(stored_documents(spark, data_dir, folder)[0])


def bad_lines_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Received lines that are not valid event documents, stored with where they came from."""
    return stored_documents(spark, data_dir, folder)[1]


def load_received_files_job(spark: SparkSession, data_dir: str, target: Target | None = None, folder: str | None = None) -> DataFrame:
    """Whole job: received files to loaded tables, with bad documents and bad rows set aside."""
    events, _ = stored_documents(spark, data_dir, folder)
    return L.load_with_quarantine(E.build_tables(events), target or _scratch_target(spark, "received-load"))


def received_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the received documents, with its JSON types and the files that have it."""
    return P.profile_fields(RAW.event_documents(read_input(spark, data_dir, "raw_feed")))


def inferred_events_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Event documents read with a schema inferred from the data, flattened.

    The documents are written as JSON Lines under ``folder`` (by default a
    fresh folder under the checkpoint folder) and read back with Spark's JSON
    schema inference; every path is then read optionally, so batches whose
    documents lack whole sub-objects still give every column.
    """
    out = folder or scratch_path(spark, "inferred")
    RAW.event_documents(read_input(spark, data_dir, "raw_feed")).select("text").write.mode("overwrite").text(out)
    inferred = spark.read.option("samplingRatio", 1.0).json(out)
    return V.flatten_envelope(inferred).drop("received_at")


# --- streams -----------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or scratch_path(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def stream_events_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into stored events and payloads; return the stored events."""
    use_utc(spark)
    state, ckpt = _stream_dirs(spark, "stream-events", state_dir)
    ST.ingest_events(ST.read_feed_stream(spark, data_dir, "activity_feed.parquet"), state, ckpt)
    return ST.stored_events(spark, state)


def stream_issues_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into a stored latest-snapshot issues table; return it."""
    use_utc(spark)
    state, ckpt = _stream_dirs(spark, "stream-issues", state_dir)
    ST.ingest_issues(ST.read_feed_stream(spark, data_dir, "activity_feed.parquet"), state, ckpt)
    return ST.stored_issues(spark, state)


def stream_hourly_counts_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into per-repository hourly counts of on-time events; return them."""
    use_utc(spark)
    state, ckpt = _stream_dirs(spark, "stream-hourly", state_dir)
    ST.count_hourly(ST.read_feed_stream(spark, data_dir, "activity_feed.parquet"), state, ckpt)
    return ST.stored_hourly_counts(spark, state)


def stream_unanswered_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the feed into the deadlines of opened issues; return those that nobody else answered within 48 hours."""
    use_utc(spark)
    state, ckpt = _stream_dirs(spark, "stream-answers", state_dir)
    ST.watch_answers(ST.read_feed_stream(spark, data_dir, "activity_feed.parquet"), state, ckpt)
    return ST.unanswered_issues(spark, state)


def stream_bad_lines_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream received files into parsed events and quarantined lines; return the quarantine."""
    use_utc(spark)
    state, ckpt = _stream_dirs(spark, "stream-files", state_dir)
    ST.ingest_files(ST.read_lines_stream(spark, data_dir, "raw_feed.parquet"), state, ckpt)
    return ST.stored_table(spark, state, "quarantine", "file_name string, line_no bigint, line string")


# --- graph, similarity, learning ------------------------------------------------------


def _graph_inputs(spark: SparkSession, data_dir: str):
    f = E.keyed(feed_of(spark, data_dir))
    users = E.users(f)
    return users, G.reply_edges(users, E.issues(f), E.comments(f))


def contributor_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's community in the reply graph, named by its smallest user id."""
    users, edges = _graph_inputs(spark, data_dir)
    return G.connected_components(users, edges)


def contributor_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user in the reply graph (commenter to issue author)."""
    users, edges = _graph_inputs(spark, data_dir)
    return G.pagerank(users, edges)


def near_duplicate_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of issues whose body word sets have Jaccard similarity of at least 0.8."""
    return SIM.near_duplicates(E.issues(feed_of(spark, data_dir)))


def issue_fault_classifier_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on issues with id mod 5 != 0; score the rest from title and body alone.

    The fitted model is saved under ``model_path`` (by default a fresh
    folder under the checkpoint folder).
    """
    f = E.keyed(feed_of(spark, data_dir))
    rows = materialize(CLF.training_frame(E.issues(f), CLF.fault_flags(f)), "fault-rows")
    train_rows, test_rows = CLF.split(rows)
    model = CLF.train(train_rows, model_path or scratch_path(spark, "fault-model"))
    return CLF.score(model, test_rows.drop("label"))


def feed_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: deliveries, unusable ones and repeats."""
    return R.feed_quality(feed_of(spark, data_dir))


def issue_label_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels added and removed between consecutive snapshots of each issue."""
    return R.issue_label_changes(feed_of(spark, data_dir))


def comment_edit_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct versions of each edited or deleted comment, in order."""
    return R.comment_edit_history(feed_of(spark, data_dir))
