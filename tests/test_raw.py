"""Received-file parsing against a direct Python reading of the same lines."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from tables import data_dir
from feedloom import jobs

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})")
INT = re.compile(r"\s*([+-]?[0-9]+)\s*")


def as_long(v):
    if v is None or isinstance(v, (bool, dict, list)):
        return None
    if isinstance(v, float):
        return None
    m = INT.fullmatch(str(v))
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**63) <= n < 2**63 else None


def as_instant(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    try:
        t = datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def is_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def expected(folder):
    lines = pd.read_parquet(f"{folder}/raw_feed.parquet").sort_values(["file_name", "line_no"])
    events, bad = [], []
    for name, g in lines.groupby("file_name"):
        rows = list(zip(g.line_no, g.line))
        texts = [(n, (t[1:] if n == 1 and t.startswith("﻿") else t)) for n, t in rows]
        nonblank = [t for _, t in texts if t.strip()]
        if nonblank and nonblank[0].lstrip().startswith("["):
            whole = "\n".join(t for _, t in texts)
            try:
                arr = json.loads(whole)
            except ValueError:
                arr = None
            if not isinstance(arr, list):
                bad.append((name, rows[0][0], rows[0][1]))
                continue
            docs = [(i + 1, d) for i, d in enumerate(arr) if isinstance(d, dict)]
        else:
            docs = []
            for (n, t), (_, raw) in zip(texts, rows):
                s = t.strip()
                if not s:
                    continue
                if is_object(s):
                    docs.append((n, json.loads(s)))
                else:
                    bad.append((name, n, raw))
        for rec, d in docs:
            events.append(
                (
                    name,
                    rec,
                    as_long(d.get("id")),
                    d.get("type") if isinstance(d.get("type"), str) else None,
                    as_instant(d.get("created_at")),
                    as_long(get(d, "actor", "id")),
                    as_long(get(d, "repo", "id")),
                    as_long(get(d, "payload", "issue", "id")),
                    as_long(get(d, "payload", "comment", "id")),
                )
            )
    return sorted(events, key=repr), sorted(bad, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_and_quarantine_match_direct_reading(spark, folder):
    d = data_dir(folder)
    want_events, want_bad = expected(d)
    got_events = sorted((tuple(r) for r in jobs.raw_events_job(spark, d).collect()), key=repr)
    got_bad = sorted((tuple(r) for r in jobs.bad_lines_job(spark, d).collect()), key=repr)
    assert got_bad == want_bad
    assert len(got_events) == len(want_events)
    assert got_events == want_events
