"""Near-duplicate pairs and the fault classifier against direct checks."""

from __future__ import annotations

import itertools
import random
import re

from tables import data_dir
from feedloom import jobs
from feedloom.plans import classifier as CLF
from feedloom.plans import entities as E
from feedloom.plans import similarity as SIM


def _words(text):
    return set(re.findall(r"[^\W_]+", text.lower()))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    bodies = []
    for _ in range(12):
        base = rng.sample(vocab, 40)
        bodies.append(" ".join(base))
        for _ in range(3):
            edited = base[:]
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocab)
            bodies.append(" ".join(edited).upper())
    bodies += [bodies[0], "too few words here", None, "Ünïcode ÄÖÜ words " * 3]
    rows = [(i, b) for i, b in enumerate(bodies, start=1)]
    issues = spark.createDataFrame(rows, "issue_id bigint, body string")
    got = {(r[0], r[1]): r[2] for r in SIM.near_duplicates(issues).collect()}
    sets = {i: _words(b) for i, b in rows if b is not None and len(_words(b)) >= 20}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got if k in want)
    assert set(got) <= set(want)
    assert len(set(got) & set(want)) >= 0.9 * len(want)


def test_texts_of_one_vocabulary_are_no_candidates_by_chance(spark):
    rng = random.Random(8)
    common = [f"common{i}" for i in range(60)]
    # About half of the words of any two texts agree, so many pairs share a bucket.
    texts = [common + [f"own{n}x{i}" for i in range(rng.randint(25, 35))] for n in range(150)]
    texts += [[*t[:-2], "edited"] for t in texts[:5]]
    sets = spark.createDataFrame([(f"{n:03}", words) for n, words in enumerate(texts)], "set_key string, words array<string>")
    similar = {(f"{n:03}", f"{150 + n:03}") for n in range(5)}
    assert set(map(tuple, SIM.candidate_pairs(sets).collect())) == similar
    # A lower threshold lets the same buckets give many pairs.
    assert len(SIM.candidate_pairs(sets, threshold=0.3).collect()) > 1000


def test_classifier_beats_the_bar_on_held_out_issues(spark):
    d = data_dir("sf0.1")
    f = E.keyed(jobs.feed_of(spark, d))
    rows = CLF.training_frame(E.issues(f), CLF.fault_flags(f))
    scored = jobs.issue_fault_classifier_job(spark, d)
    m = CLF.metrics(scored, rows)
    assert m["auc"] >= 0.70
    assert m["balanced_accuracy"] >= 0.65


def test_near_duplicates_on_the_feed_match_all_pairs(spark):
    d = data_dir("sf0.1")
    issues = E.issues(jobs.feed_of(spark, d))
    bodies = {r["issue_id"]: r["body"] for r in issues.select("issue_id", "body").collect() if r["body"] is not None}
    sets = {i: _words(b) for i, b in bodies.items()}
    sets = {i: w for i, w in sets.items() if len(w) >= 20}
    want = set()
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            want.add((a, b))
    got = {(r[0], r[1]) for r in jobs.near_duplicate_issues_job(spark, d).collect()}
    assert got <= want
    assert len(got) >= 0.9 * len(want)
