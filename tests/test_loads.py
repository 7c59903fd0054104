"""Loads, refreshes, merges, exports and the JSON layouts, on small made-up feeds."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from tables import data_dir, rows_of_spark
from feedloom import jobs
from feedloom.model import FEED_SCHEMA, TABLE_NAMES
from feedloom.plans import entities as E
from feedloom.plans import export as X
from feedloom.plans import load as L
from feedloom.plans import merge as M
from feedloom.sources.feed import read_events
from feedloom.sources.store import TableStore
from feedloom.sources.targets import Target


def _user(uid, login, full=True):
    base = {"id": uid, "login": login, "avatar_url": f"https://avatars.example.test/u/{uid}", "url": f"https://api.example.test/users/{login}"}
    if full:
        base.update({"html_url": f"https://example.test/{login}", "type": "User", "site_admin": False})
    return base


def _event(eid, t, issue_updated, labels, comment_id=None, state="open"):
    """A made-up issue-comment event for the tests: one repository, one issue."""
    doc = {
        "id": str(eid),
        "type": "IssueCommentEvent" if comment_id else "IssuesEvent",
        "public": True,
        "created_at": t,
        "actor": _user(7, "ana", full=False),
        "repo": {"id": 40, "name": "acme/widgets", "url": "https://api.example.test/repos/acme/widgets"},
        "payload": {
            "action": "created" if comment_id else "opened",
            "issue": {
                "id": 900,
                "number": 12,
                "title": "Widget fails when empty",
                "body": "Steps:\r\n1. open\t2. close 🙂",
                "state": state,
                "locked": False,
                "comments": 2,
                "user": _user(8, "bo"),
                "labels": [{"name": n, "color": "ededed", "url": f"https://api.example.test/repos/acme/widgets/labels/{n}"} for n in labels],
                "created_at": "2026-03-01T10:00:00Z",
                "updated_at": issue_updated,
                "closed_at": None,
            },
        },
    }
    if comment_id:
        doc["payload"]["comment"] = {
            "id": comment_id,
            "user": _user(7, "ana"),
            "body": "same here",
            "url": f"https://api.example.test/comments/{comment_id}",
            "html_url": f"https://example.test/c/{comment_id}",
            "created_at": t,
            "updated_at": t,
        }
    return doc


DOCS = [
    _event(1, "2026-03-02T10:00:00Z", "2026-03-02T10:00:00Z", ["bug", "Bug", "ui"]),
    _event(2, "2026-03-03T10:00:00+07:00", "2026-03-03T03:00:00Z", ["bug"], comment_id=55),
    _event(3, "2026-03-04T10:00:00.500Z", "2026-03-01T00:00:00Z", ["stale"], state="closed"),
]


def _feed(spark, docs=DOCS):
    rows = []
    for i, d in enumerate(docs):
        rows.append(json.dumps({**d, "received_at": f"2026-03-0{5 + i}T00:00:00Z"}))
    return spark.read.schema(FEED_SCHEMA).json(spark.sparkContext.parallelize(rows, 1))


def _stored(spark, target):
    return {n: rows_of_spark(t) for n, t in TableStore(spark, target).read(L.STORED_SCHEMAS).items()}


def test_golden_event_tables(spark):
    t = E.build_tables(_feed(spark))
    counts = {n: t[n].count() for n in TABLE_NAMES}
    assert counts == {
        "users": 2, "repositories": 1, "labels": 4, "issues": 1, "issue_labels": 4,
        "comments": 1, "events": 3, "payloads": 3,
    }
    labels = {r["name"]: r["label_id"] for r in t["labels"].collect()}
    assert labels == {"Bug": 1, "bug": 2, "stale": 3, "ui": 4}
    issue = t["issues"].first()
    # The snapshot with the latest updated_at wins, whole, with its text as given.
    assert issue["updated_at"] == datetime(2026, 3, 3, 3, 0, 0)
    assert issue["comments_count"] == 2 and issue["state"] == "open"
    user7 = t["users"].where("user_id = 7").first()
    assert user7["html_url"] == "https://example.test/ana"
    comment = t["comments"].first()
    assert comment["url"] is None and comment["issue_id"] == 900
    assert {r["event_id"] for r in t["events"].collect()} == {1, 2, 3}
    assert t["events"].where("event_id = 2").first()["created_at"] == datetime(2026, 3, 3, 3, 0, 0)


def test_json_layouts_give_identical_tables(spark, tmp_path):
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.json").write_text("\n".join(json.dumps(d) for d in DOCS) + "\n")
    arrays = tmp_path / "arrays"
    arrays.mkdir()
    (arrays / "all.json").write_text(json.dumps(DOCS, indent=2))
    single = tmp_path / "single"
    single.mkdir()
    for i, d in enumerate(DOCS):
        (single / f"{i}.json").write_text(json.dumps(d, indent=2))
    a = E.build_tables(read_events(spark, str(lines)))
    b = E.build_tables(read_events(spark, str(arrays), multiline=True))
    c = E.build_tables(read_events(spark, str(single), multiline=True))
    inferred = E.build_tables(read_events(spark, str(lines), schema=None))
    for n in TABLE_NAMES:
        assert rows_of_spark(a[n]) == rows_of_spark(b[n]) == rows_of_spark(c[n]) == rows_of_spark(inferred[n])


def test_refresh_twice_equals_once_and_empty_tables_are_emptied(spark, tmp_path):
    target = Target("parquet", str(tmp_path / "target"))
    tables = E.build_tables(_feed(spark))
    first = {r["table_name"]: r for r in L.refresh(tables, target).collect()}
    assert all(r["written"] for r in first.values())
    before = _stored(spark, target)
    L.refresh(tables, target)
    after = _stored(spark, target)
    assert before == after
    # A batch of one push event empties the issue tables.
    push = _feed(spark, [{**DOCS[0], "type": "PushEvent", "payload": {"action": None}}])
    L.refresh(E.build_tables(push), target)
    assert _stored(spark, target)["issues"] == []
    assert len(_stored(spark, target)["events"]) == 1


def test_load_writes_nothing_on_a_violation(spark, tmp_path):
    bad = _event(4, "2026-03-05T10:00:00Z", "2026-03-05T10:00:00Z", ["x" * 101])
    target = Target("parquet", str(tmp_path / "target"))
    report = {r["table_name"]: r for r in L.load(E.build_tables(_feed(spark, DOCS + [bad])), target).collect()}
    assert report["labels"]["n_violations"] == 1
    assert not any(r["written"] for r in report.values())
    assert not os.path.exists(target.table_path("users"))
    clean = {r["table_name"]: r for r in L.load(E.build_tables(_feed(spark)), target).collect()}
    assert all(r["written"] for r in clean.values())
    assert len(_stored(spark, target)["issue_labels"]) == 4


def test_quarantine_cascades_along_foreign_keys(spark, tmp_path):
    bad = _event(4, "2026-03-05T10:00:00Z", "2026-03-05T10:00:00Z", ["x" * 101])
    tables = E.build_tables(_feed(spark, DOCS + [bad]))
    report = {r["table_name"]: r for r in L.load_with_quarantine(tables, Target("parquet", str(tmp_path / "t")), "r1").collect()}
    assert report["labels"]["n_quarantined"] == 1
    # The bridge row pointing at the quarantined label follows it.
    assert report["issue_labels"]["n_quarantined"] == 1
    assert report["issues"]["n_quarantined"] == 0


def test_incremental_merge_equals_one_build(spark, tmp_path):
    feed = jobs.feed_of(spark, data_dir("sf0.001"))
    got = jobs.incremental_merge_job(spark, data_dir("sf0.001"), folder=str(tmp_path / "inc"))
    assert rows_of_spark(got) == rows_of_spark(E.issues(feed))
    first = feed.where(F.col("received_at") < F.lit("2026-03-16T00:00:00Z").cast("timestamp"))
    second = feed.where(F.col("received_at") >= F.lit("2026-03-16T00:00:00Z").cast("timestamp"))
    merged = M.merge_survivors(M.survivors(first), M.survivors(second))
    published = M.publish(merged)
    whole = E.build_tables(feed)
    for n in ("users", "repositories", "issues", "comments", "events", "payloads", "labels", "issue_labels"):
        assert rows_of_spark(published[n]) == rows_of_spark(whole[n]), n


def test_upsert_users_replaces_whole_rows(spark):
    stamp = datetime(2026, 4, 1, 0, 0, 0)
    got = jobs.upsert_users_job(spark, data_dir("sf0.001"), loaded_at=stamp)
    known = spark.read.parquet(os.path.join(data_dir("sf0.001"), "known_users.parquet"))
    built = jobs.users_job(spark, data_dir("sf0.001"))
    assert got.count() == got.select("user_id").distinct().count()
    fresh = {r["user_id"]: r for r in got.where(F.col("loaded_at") == F.lit(stamp)).collect()}
    assert set(fresh) == {r["user_id"] for r in built.collect()}
    only_known = known.join(built, "user_id", "left_anti")
    assert rows_of_spark(got.join(only_known.select("user_id"), "user_id", "left_semi")) == rows_of_spark(only_known.select(got.columns))


def test_documents_omit_nulls_and_quote_event_ids(spark, tmp_path):
    tables = E.build_tables(_feed(spark))
    docs = X.export_collections(tables, Target("json", str(tmp_path / "docs")))
    by_coll = {}
    for r in docs.collect():
        by_coll.setdefault(r["collection"], []).append(json.loads(r["doc"]))
    assert all(isinstance(d["event_id"], str) for d in by_coll["events"] + by_coll["payloads"])
    assert all("url" not in d for d in by_coll["comments"])
    issue = by_coll["issues"][0]
    assert issue["created_at"] == "2026-03-01T10:00:00Z" and "closed_at" not in issue
    event3 = next(d for d in by_coll["events"] if d["event_id"] == "3")
    assert event3["created_at"] == "2026-03-04T10:00:00.500000Z"
    written = spark.read.text(str(tmp_path / "docs" / "events")).count()
    assert written == 3


def test_events_by_day_replaces_only_present_days(spark, tmp_path):
    folder = str(tmp_path / "days")
    events = E.events(_feed(spark))
    X.write_events_by_day(events, folder)
    X.write_events_by_day(events.where("event_id = 1"), folder)
    got = {r["event_date"].isoformat(): r["n_events"] for r in X.rows_per_day(spark, folder).collect()}
    assert got == {"2026-03-02": 1, "2026-03-03": 1, "2026-03-04": 1}


def test_inferred_batches_without_issue_paths_or_label_elements(spark, tmp_path):
    push = tmp_path / "push"
    push.mkdir()
    # Made-up push events: no issue, comment or label paths anywhere.
    (push / "p.json").write_text(
        "\n".join(
            json.dumps({"id": str(i), "type": "PushEvent", "created_at": "2026-03-02T10:00:00Z",
                        "actor": {"id": i, "login": f"u{i}"}, "repo": {"id": "40", "name": "acme/widgets"},
                        "payload": {"size": 1}})
            for i in range(1, 4)
        )
    )
    full = E.build_tables(_feed(spark))
    t = E.build_tables(read_events(spark, str(push), schema=None))
    for n in TABLE_NAMES:
        assert t[n].schema == full[n].schema, n
    assert t["issues"].count() == 0 and t["labels"].count() == 0
    assert t["repositories"].first()["repo_id"] == 40
    assert t["payloads"].where("issue_id IS NULL AND comment_id IS NULL").count() == 3
    empty = tmp_path / "empty_labels"
    empty.mkdir()
    docs = [{**d, "payload": {**d["payload"], "issue": {**d["payload"]["issue"], "labels": []}}} for d in DOCS]
    (empty / "e.json").write_text("\n".join(json.dumps(d) for d in docs))
    t2 = E.build_tables(read_events(spark, str(empty), schema=None))
    assert t2["labels"].count() == 0 and t2["issue_labels"].count() == 0 and t2["issues"].count() == 1


def test_single_event_golden_case(spark):
    # A made-up comment event: the same user acts, authored the issue and wrote the comment.
    doc = _event(77, "2026-03-09T08:00:00Z", "2026-03-09T07:59:00Z", ["question", "Bug", "docs", "help wanted", "area/ui"], comment_id=501)
    doc["actor"] = _user(8, "bo", full=False)
    doc["payload"]["comment"]["user"] = _user(8, "bo")
    t = E.build_tables(_feed(spark, [doc]))
    counts = {n: t[n].count() for n in TABLE_NAMES}
    assert counts == {
        "users": 1, "repositories": 1, "labels": 5, "issues": 1, "issue_labels": 5,
        "comments": 1, "events": 1, "payloads": 1,
    }
    assert sum(counts.values()) == 16
    user = t["users"].first()
    assert user["html_url"] == "https://example.test/bo" and user["type"] == "User"
    assert [r["name"] for r in t["labels"].orderBy("label_id").collect()] == ["Bug", "area/ui", "docs", "help wanted", "question"]
    assert t["issues"].first()["comments_count"] == 2
    c = t["comments"].first()
    assert c["url"] is None and c["html_url"] is None
    assert t["events"].first()["event_id"] == 77
    p = t["payloads"].first()
    assert (p["issue_id"], p["comment_id"], p["action"]) == (900, 501, "created")
