"""Graph jobs against direct computations on small graphs the tests build."""

from __future__ import annotations

import numpy as np

from feedloom.plans import graph as G


def _frames(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "user_id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    return n, e


def test_components_take_the_smallest_id_of_each_component(spark):
    # A long chain, a star, a cycle and a lone node.
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 110)]
    cycle = [(200, 201), (201, 202), (202, 200)]
    nodes = list(range(10, 41)) + list(range(100, 110)) + [200, 201, 202, 300]
    n, e = _frames(spark, nodes, chain + star + cycle)
    got = dict(G.connected_components(n, e).collect())
    want = {x: 10 for x in range(10, 41)} | {x: 100 for x in range(100, 110)} | {200: 200, 201: 200, 202: 200, 300: 300}
    assert got == want


def _pagerank_dense(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in set(edges):
        out.setdefault(s, []).append(t)
    m = np.zeros((n, n))
    for s, ts in out.items():
        for t in ts:
            m[idx[t], idx[s]] = 1.0 / len(ts)
    dangling = np.array([0.0 if v in out else 1.0 for v in nodes])
    # Solve r = (1-d)/n + d (M r + (dangling . r)/n) directly.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, r))


def test_pagerank_matches_the_linear_solution(spark):
    rng = np.random.default_rng(7)
    nodes = list(range(1, 41))
    edges = [(int(a), int(b)) for a, b in rng.integers(1, 41, size=(120, 2)) if a != b]
    edges += [(1, 2), (1, 2)]
    n, e = _frames(spark, nodes, edges)
    got = dict(G.pagerank(n, e.distinct()).collect())
    want = _pagerank_dense(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - want[v]) / want[v] < 1e-6


def test_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    from pyspark.sql import DataFrame

    plans = []
    for name in ("checkpoint", "persist"):
        keep = getattr(DataFrame, name)
        monkeypatch.setattr(DataFrame, name, lambda df, *args, keep=keep, **kw: plans.append(df) or keep(df, *args, **kw))
    store = getattr(G, "materialize", None)
    monkeypatch.setattr(G, "materialize", lambda df, name: plans.append(df) or store(df, name), raising=False)
    n, e = _frames(spark, range(1, 9), [(1, 2), (2, 3), (4, 1), (5, 6)])
    for algorithm in (G.connected_components, G.pagerank):
        plans.clear()
        algorithm(n, e)
        assert len(plans) > 3
        last = plans[-1]._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in last and "BroadcastHashJoin" not in last


def test_graph_jobs_on_the_feed_match_direct_solutions(spark):
    from tables import data_dir
    from feedloom import jobs

    d = data_dir("sf0.01")
    users, edges = jobs._graph_inputs(spark, d)
    nodes = sorted(r[0] for r in users.select("user_id").collect())
    pairs = [(r[0], r[1]) for r in edges.collect()]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    smallest = {}
    for v in nodes:
        smallest.setdefault(find(v), []).append(v)
    want = {v: min(members) for members in smallest.values() for v in members}
    assert dict(jobs.contributor_components_job(spark, d).collect()) == want
    ranks = dict(jobs.contributor_rank_job(spark, d).collect())
    exact = _pagerank_dense(nodes, pairs)
    assert all(abs(ranks[v] - exact[v]) / exact[v] < 1e-6 for v in nodes)


def test_previous_row_follows_order_across_ranges_for_a_hot_key(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from feedloom.operators.sequence import with_previous

    rng = random.Random(5)
    # One key holds most rows, so it spans several ranges; others are small.
    rows = [(1, t, rng.choice(["open", "closed", None])) for t in range(3000)]
    rows += [(k, t, rng.choice(["open", "closed"])) for k in range(2, 40) for t in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "k bigint, t bigint, s string")
    got = with_previous(df, "k", ["t"], ["s"], num_ranges=8)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "s", F.lag("s").over(w).alias("prev_s"), (F.row_number().over(w) == 1).alias("is_first"))
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.select("k", "t", "s", "prev_s", "is_first").collect()), key=key) == sorted(
        map(tuple, want.collect()), key=key
    )


def test_dense_keys_do_not_depend_on_the_number_of_ranges(spark):
    from feedloom.operators.keys import assign_keys

    names = spark.createDataFrame([(f"k{i % 997:04d}{'x' * (i % 3)}",) for i in range(5000)] + [(None,)], "name string")
    small = {r["name"]: r["label_id"] for r in assign_keys(names, "name", "label_id").collect()}
    ranged = {r["name"]: r["label_id"] for r in assign_keys(names, "name", "label_id", num_ranges=7).collect()}
    assert small == ranged
    assert sorted(small.values()) == list(range(1, len(small) + 1))
    assert [k for k, _ in sorted(small.items(), key=lambda kv: kv[1])] == sorted(small)
    existing = spark.createDataFrame([("k0001", 40), ("zzz", 41)], "name string, label_id bigint")
    more = {r["name"]: (r["label_id"], r["is_new"]) for r in assign_keys(names, "name", "label_id", existing=existing).collect()}
    assert more["k0001"] == (40, False) and more["zzz"] == (41, False)
    new_ids = sorted(v for v, is_new in more.values() if is_new)
    assert new_ids == list(range(42, 42 + len(new_ids)))


def test_salted_lookup_equals_plain_lookup_with_a_hot_key(spark):
    from feedloom.operators.relational import lookup_keys

    # One name carries most rows.
    facts = spark.createDataFrame([(i, "bug" if i % 10 else f"n{i % 7}") for i in range(3000)] + [(5000, None), (5001, "unknown")], "issue_id bigint, name string")
    dim = spark.createDataFrame([("bug", 1), ("n0", 2), ("n3", 3)], "name string, label_id bigint")
    plain = sorted(map(tuple, lookup_keys(facts, dim, "name", "label_id").collect()))
    salted = sorted(map(tuple, lookup_keys(facts, dim, "name", "label_id", salt=8).collect()))
    assert plain == salted and len(plain) == 2700 + len([i for i in range(3000) if i % 10 == 0 and i % 7 in (0, 3)])
