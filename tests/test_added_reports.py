"""Feed health and label edits against a direct pandas computation."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pandas as pd

from tables import data_dir
from feedloom import jobs

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")


def _id(v):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", v or "")
    return int(m.group(1)) if m and -(2**63) <= int(m.group(1)) < 2**63 else None


def _time(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    try:
        return datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _feed(folder):
    df = pd.read_parquet(f"{folder}/activity_feed.parquet")
    df["eid"] = df["id"].map(_id)
    return df


def test_feed_quality_matches_direct_counts(spark):
    folder = data_dir("odd")
    df = _feed(folder)
    df["day"] = pd.to_datetime(df["received_at"], utc=True).dt.date
    df["bad_time"] = df["created_at"].map(_time).isna()
    df["no_actor"] = df["actor"].map(lambda a: a is None or a["id"] is None)
    df["no_repo"] = df["repo"].map(lambda r: r is None or r["id"] is None)
    df = df.sort_values("received_at", kind="stable")
    df["repeat"] = df["eid"].notna() & df.duplicated("eid", keep="first")
    want = {}
    for day, g in df.groupby("day"):
        want[day] = (len(g), int(g["eid"].isna().sum()), int(g["bad_time"].sum()), int(g["no_actor"].sum()), int(g["no_repo"].sum()), int(g["repeat"].sum()))
    got = {r[0]: tuple(r[1:]) for r in jobs.feed_quality_job(spark, folder).collect()}
    assert got == want


def test_label_changes_match_direct_diff(spark):
    folder = data_dir("sf0.01")
    df = _feed(folder)
    snaps = {}
    for eid, p in zip(df["eid"], df["payload"]):
        issue = p["issue"] if p is not None else None
        if eid is None or pd.isna(eid) or issue is None or issue["id"] is None:
            continue
        t = _time(issue["updated_at"])
        if t is None:
            continue
        labels = issue["labels"]
        names = tuple(sorted({x["name"] for x in labels if x["name"] is not None})) if labels is not None else ()
        key = (issue["id"], int(eid))
        snaps[key] = max(snaps.get(key, (t, names)), (t, names))
    by_issue = {}
    for (iid, eid), (t, names) in snaps.items():
        by_issue.setdefault(iid, []).append((t, eid, names))
    want = set()
    for iid, rows in by_issue.items():
        prev = ()
        for t, eid, names in sorted(rows):
            for n in set(names) - set(prev):
                want.add((iid, eid, t, n, "added"))
            for n in set(prev) - set(names):
                want.add((iid, eid, t, n, "removed"))
            prev = names
    got = {tuple(r) for r in jobs.issue_label_changes_job(spark, folder).collect()}
    assert got == want


def test_comment_versions_match_direct_grouping(spark):
    folder = data_dir("sf0.01")
    df = _feed(folder)
    groups = {}
    for created, p in zip(df["created_at"], df["payload"]):
        c = p["comment"] if p is not None else None
        if c is None or c["id"] is None:
            continue
        key = (c["id"], _time(c["updated_at"]), c["body"])
        t = _time(created)
        first, n = groups.get(key, (None, 0))
        if t is not None and (first is None or t < first):
            first = t
        groups[key] = (first, n + 1)
    by_comment = {}
    for (cid, upd, body), (first, n) in groups.items():
        by_comment.setdefault(cid, []).append((upd, first, body, n))
    want = set()
    for cid, vs in by_comment.items():
        if len(vs) < 2:
            continue
        vs.sort(key=lambda v: (v[0] is not None, v[0] or datetime.min, v[1] is None, v[1] or datetime.min, v[2] is not None, v[2] or ""))
        for i, (upd, first, body, n) in enumerate(vs, start=1):
            want.add((cid, i, upd, body, first, n))
    got = {tuple(r) for r in jobs.comment_edit_history_job(spark, folder).collect()}
    assert got == want
