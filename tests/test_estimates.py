"""Approximate reports within their error bounds, label folding, inferred reads."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd

from tables import data_dir
from feedloom import jobs
from feedloom.plans import entities as E
from feedloom.functions.folding import fold_text


def test_distinct_actor_estimates_within_five_percent(spark):
    d = data_dir("sf0.1")
    feed = pd.read_parquet(f"{d}/activity_feed.parquet", columns=["actor", "repo"])
    pairs = {(r["id"], a["id"]) for a, r in zip(feed.actor, feed.repo) if a is not None and r is not None and a["id"] is not None and r["id"] is not None}
    exact = {}
    for repo, actor in pairs:
        exact[repo] = exact.get(repo, 0) + 1
    got = dict(jobs.approx_distinct_actors_job(spark, d).collect())
    assert set(got) == set(exact)
    assert all(abs(got[r] - n) <= 0.05 * n for r, n in exact.items())


def test_body_length_quantiles_within_rank_tolerance(spark):
    d = data_dir("sf0.1")
    issues = E.issues(jobs.feed_of(spark, d)).where("repo_id IS NOT NULL AND body IS NOT NULL").select("repo_id", "body")
    lengths = {}
    for r in issues.collect():
        lengths.setdefault(r["repo_id"], []).append(len(r["body"]))
    got = {r["repo_id"]: r for r in jobs.body_length_quantiles_job(spark, d).collect()}
    assert set(got) == set(lengths)
    for repo, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[repo]["n_bodies"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            t = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[repo][col]]
            assert any(abs(r - t) <= tol for r in ranks), (repo, col)


def test_label_collisions_match_direct_folding(spark):
    d = data_dir("sf0.1")
    labels = {r["name"]: r["label_id"] for r in jobs.labels_job(spark, d).collect()}
    groups = {}
    for name in labels:
        groups.setdefault(fold_text(name), []).append(name)
    want = {(f, n, labels[n]) for f, names in groups.items() if len(names) > 1 for n in names}
    got = {tuple(r) for r in jobs.label_name_collisions_job(spark, d).collect()}
    assert got == want


def test_folding_rules():
    assert fold_text("Bug") == fold_text("BUG") == "bug"
    assert fold_text("bug ") != fold_text("bug")
    composed = "café"
    decomposed = unicodedata.normalize("NFD", composed)
    assert composed != decomposed and fold_text(composed) == fold_text(decomposed) == "cafe"
    assert fold_text("Straße") == "strasse"


def test_inferred_read_matches_the_explicit_schema(spark):
    d = data_dir("odd")
    inferred = jobs.inferred_events_job(spark, d).select("event_id", "event_type", "actor_id", "repo_id", "issue_id", "comment_id")
    explicit = jobs.raw_events_job(spark, d).select("event_id", "event_type", "actor_id", "repo_id", "issue_id", "comment_id")
    assert sorted(map(tuple, inferred.collect()), key=repr) == sorted(map(tuple, explicit.collect()), key=repr)
