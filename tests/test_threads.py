"""Nested issue documents: made-up rows, and all comments of the sample feed."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

from tables import data_dir
from feedloom import jobs
from feedloom.plans import export
from feedloom.sources.targets import Target

AT = datetime(2026, 3, 1, 12, 30, 0, 5)


def test_threads_keep_every_comment_in_order(spark):
    issues = spark.createDataFrame(
        [(1, 10, 7, "t", "b", "open", AT), (2, 99, None, None, None, None, None)],
        "issue_id long, repo_id long, user_id long, title string, body string, state string, created_at timestamp",
    )
    repositories = spark.createDataFrame([(10, "a/b")], "repo_id long, name string")
    users = spark.createDataFrame([(7, "ann"), (8, None)], "user_id long, login string")
    comments = spark.createDataFrame(
        [(5, 1, 7, None, "undated"), (4, 1, 8, AT, "second"), (3, 1, 70, AT, "first"), (6, None, 7, AT, "no issue"), (9, 3, 7, AT, "unknown issue")],
        "comment_id long, issue_id long, user_id long, created_at timestamp, body string",
    )
    names = spark.createDataFrame([(1, "é"), (1, "b"), (1, "B")], "issue_id long, name string")
    got = {r["issue_id"]: r for r in export.issue_threads(issues, repositories, users, comments, names).collect()}
    assert [tuple(c) for c in got[1]["comments"]] == [(3, None, AT, "first"), (4, None, AT, "second"), (5, "ann", None, "undated")]
    assert tuple(got[1])[:8] == (1, "a/b", "ann", "t", "b", "open", AT, ["B", "b", "é"])
    assert tuple(got[2]) == (2, None, None, None, None, None, None, [], [])


def test_threads_are_written_as_documents(spark, scratch_dir):
    folder = data_dir("odd")
    rows = jobs.export_issue_threads_job(spark, folder, Target("json", f"{scratch_dir}/threads"))
    written = [json.loads(line) for f in Path(scratch_dir, "threads", "issue_threads").glob("*.json") for line in f.read_text("utf-8").split("\n") if line]
    assert {d["issue_id"] for d in written} == {r["issue_id"] for r in jobs.issues_job(spark, folder).collect()}
    comments = {r["comment_id"]: r["issue_id"] for r in jobs.comments_job(spark, folder).collect() if r["issue_id"] is not None}
    assert {c["comment_id"]: d["issue_id"] for d in written for c in d["comments"]} == comments
    assert rows.count() == len(written)
