"""The document store against the tables, and deleted comments, on small made-up feeds."""

from __future__ import annotations

import json

from tables import data_dir, rows_of_spark
from test_loads import DOCS, _event, _feed
from feedloom import jobs
from feedloom.plans import entities as E
from feedloom.plans import export as X
from feedloom.plans import merge as M
from feedloom.plans.reconcile import reconcile
from feedloom.session import use_last_fields
from feedloom.sources.store import TableStore
from feedloom.sources.targets import Target


def test_every_fault_of_the_document_store_is_named(spark):
    use_last_fields(spark)
    tables = E.build_tables(_feed(spark))
    good = {(r["collection"], r["doc_key"]): json.loads(r["doc"]) for r in X.all_documents(tables).collect()}
    issue, event = good["issues", "900"], good["events", "2"]
    assert good.pop(("labels", "4")) and good.pop(("events", "3"))
    docs = [(f"ok{i}", c, json.dumps(d, indent=1)) for i, ((c, _), d) in enumerate(good.items())]
    docs += [
        # The same instant, an added field, a null for an absent field and a whole number with a fraction are no faults.
        ("same", "issues", json.dumps({**issue, "created_at": "2026-03-01T17:00:00+07:00", "more": 1, "closed_at": None, "number": 12.0})),
        ("types", "issues", json.dumps({**issue, "number": "12", "locked": 0, "updated_at": "yesterday", "title": None})),
        ("last", "events", '{"event_id": "2", "public": false, ' + json.dumps({**event, "event_id": 2})[1:]),
        ("surplus", "users", '{"user_id": "99"}'),
        ("cut", "users", '{"user_id": 7'),
        ("array", "users", "[7]"),
        ("two", "users", "{} {}"),
        ("nokey", "issue_labels", '{"issue_id": 900}'),
        ("badkey", "users", '{"user_id": "seven"}'),
    ]
    got = reconcile(tables, spark.createDataFrame(docs, "doc_id string, collection string, doc string")).collect()
    assert {(r["doc_id"], r["collection"], r["doc_key"], r["problem"], tuple(r["differing"] or ())) for r in got} == {
        (None, "labels", "4", "missing", ()),
        (None, "events", "3", "missing", ()),
        ("types", "issues", "900", "different", ("locked", "number", "title", "updated_at")),
        ("last", "events", "2", "different", ("event_id",)),
        ("surplus", "users", "99", "surplus", ()),
        ("cut", "users", None, "unreadable", ()),
        ("array", "users", None, "unreadable", ()),
        ("two", "users", None, "unreadable", ()),
        ("nokey", "issue_labels", None, "unreadable", ()),
        ("badkey", "users", None, "unreadable", ()),
    }
    assert len(got) == 10


def test_deleted_comments_do_not_come_back(spark, tmp_path):
    gone = _event(20, "2026-03-04T10:00:00Z", "2026-03-04T10:00:00Z", ["bug"], comment_id=55)
    gone["payload"]["action"] = "deleted"
    other = _event(21, "2026-03-05T10:00:00Z", "2026-03-05T10:00:00Z", ["bug"], comment_id=56)
    store = TableStore(spark, Target("parquet", str(tmp_path)))
    feed = _feed(spark, [*DOCS, gone, other])
    M.merge_tables(store, E.build_tables(feed), None)
    after = M.purge_comments(store, M.deleted_comments(feed))
    assert [r["comment_id"] for r in after["comments"].collect()] == [56]
    late = _event(22, "2026-03-09T10:00:00Z", "2026-03-09T10:00:00Z", ["bug"], comment_id=55)
    after = M.merge_tables(store, E.build_tables(_feed(spark, [late, DOCS[1]])), None)
    assert [r["comment_id"] for r in after["comments"].collect()] == [56]
    links = {r["event_id"]: r["comment_id"] for r in after["payloads"].collect()}
    assert links == {1: None, 2: None, 3: None, 20: None, 21: 56, 22: None}
    again = M.purge_comments(store, M.deleted_comments(feed))
    assert rows_of_spark(again["payloads"]) == rows_of_spark(after["payloads"])


def test_received_files_load_the_same_in_any_order(spark, tmp_path):
    lines = jobs.read_input(spark, data_dir("sf0.001"), "raw_feed")
    want = {r["table_name"]: tuple(r)[1:] for r in jobs.load_received_files_job(spark, data_dir("sf0.001")).collect()}
    assert want["events"][0] > 0
    twice = lines.unionByName(lines.selectExpr("concat('again/', file_name) AS file_name", "line_no", "line")).orderBy("line", "file_name")
    twice.write.parquet(str(tmp_path / "raw_feed.parquet"))
    target = Target("parquet", str(tmp_path / "target"))
    assert {r["table_name"]: tuple(r)[1:] for r in jobs.load_received_files_job(spark, str(tmp_path), target).collect()} == want
