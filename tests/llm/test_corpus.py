"""The corpus operators on small made-up rows, against direct solutions."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import (
    byte_bpe,
    license_scan,
    line_dedup,
    neighbour_graph,
    ngram_join,
    quality_classifier,
    quality_rules,
    source_mixing,
    url_filter,
    warc_archive,
)
from feedloom.operators import relational
from feedloom.session import scratch_path

# Columns that clash with names the operators give to their own results.
DOCUMENT = "doc_id bigint, text string, lang string, source string, kept string, n_words string, id string"


def documents(spark, texts, ids=None):
    rows = [(i, t, "en", "web1", "x", "y", "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(["tea", "river", "stone", "cloud", "walks", "sees", "green", "old", "the", "a"]) + rng.choice(["", "s", "er"]) for _ in range(n))


def test_quality_rules_keep_prose_and_drop_symbols(spark):
    junk = " ".join(w + "***" for w in prose(99).split())
    docs = documents(spark, [*map(prose, range(20)), junk, None, "", "same words here " * 40, prose(1)])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(20), 24}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_text_statistics():
    assert quality_rules.text_statistics("a é #\na é #\n\n x".encode()) == (7, 7, 2, 1, 6)
    assert quality_rules.repeated_words(b"a a a a".split()) == 4
    assert quality_rules.text_statistics(b"") == (0, 0, 0, 0, 0)


def test_classifier_learns_labels_and_scores_every_text(spark):
    texts = [prose(i) if i % 2 else " ".join(w + "!!" for w in prose(i).upper().split()) for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    vectors = quality_classifier.word_vectors(docs)
    net = quality_classifier.fit(docs, labels, vectors)
    scored = docs.select("doc_id", quality_classifier.held_out().alias("h"), quality_classifier.quality_score(net, vectors).alias("s")).collect()
    held = [(r["s"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored if r["h"] and r["doc_id"] < 300]
    assert len(scored) == 302 and all(0 <= r["s"] <= 1 for r in scored)
    assert np.mean(held) > 0.95
    unlearnt = quality_classifier.fit(docs, labels.limit(0), vectors)
    assert unlearnt.probabilities(np.zeros((1, quality_classifier.DIMS)))[0] == 0.5


def test_repeated_lines_stay_in_the_last_document(spark):
    common = "This line stands in a good many of the documents here."
    texts = [f"own {i}\n {common.upper()}\t\nshort" for i in range(6)] + [None, "", f"{common}\nx\n{common}\n"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {**{i: f"own {i}\nshort" for i in range(6)}, 6: None, 7: "", 8: texts[8]}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).columns == docs.columns
    assert line_dedup.repeated_lines(documents(spark, texts[:4])).count() == 0


def brute_groups(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and t and 100 * len(s & t) >= percent * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize("part", [1000, 5])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "PART", part)
    rng = random.Random(part)
    texts = [None, "", "two words", "Two WORDS", "one"]
    for base in range(4):
        words = prose(1000 + base, 90).split()
        for copy in range(12):
            edited = list(words)
            for _ in range(copy % 5):
                edited[rng.randrange(90)] = f"edit{rng.random()}"
            texts.append(" ".join(edited[: 90 - copy % 3]))
    docs = documents(spark, texts)
    got = sorted(map(tuple, ngram_join.near_duplicates(docs, 3, 90).collect()))
    assert got == brute_groups(list(enumerate(texts)), 3, 90)


def test_no_search_holds_more_than_two_parts(spark, monkeypatch):
    search = ngram_join.search

    def bounded(sets, percent):
        assert len(sets) <= 120, f"more than two parts of about 40: {len(sets)}"
        return search(sets, percent)

    monkeypatch.setattr(ngram_join, "PART", 40)
    monkeypatch.setattr(ngram_join, "search", bounded)
    # Pages of one template with 7 % of their own are not similar enough; every page has one near copy.
    texts = []
    for copy in range(2):
        for page in range(120):
            words = [f"w{i}" for i in range(300)]
            words[100:119] = [f"p{page}x{i}" for i in range(19)]
            words[110] += f"c{copy}"
            texts.append(" ".join(words))
    got = ngram_join.near_duplicates(documents(spark, texts), 3, 90).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i % 120 for i in range(240)}


def test_outlines_keep_every_linked_pair_together():
    rng = np.random.default_rng(0)
    base = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2)) for n in (60, 500, 560)]
    sets = base + [b[: int(len(b) * 0.92)] for b in base]
    sizes, own = np.array([len(s) for s in sets]), np.ones(len(sets), bool)
    group = ngram_join.possible_groups(sizes, own, [ngram_join.outline(s).tobytes() for s in sets], 90)
    assert all(group[i] == group[i + 3] >= 0 for i in range(3))
    assert len(set(group.tolist())) == 3
    alone = ngram_join.possible_groups(sizes[:3], own[:3], [ngram_join.outline(s).tobytes() for s in base], 90)
    assert alone.tolist() == [-1, -1, -1]


def test_one_of_each_group_stays(spark):
    text = prose(1)
    docs = documents(spark, [text, text, prose(2), None, text], [3, 1, 2, 5, 1])
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5]


def test_documents_without_a_copy_are_not_moved(spark):
    # Random words made up for the test; the last ten documents repeat the first ten.
    text = F.expr("array_join(transform(sequence(0, 19), i -> hex(xxhash64(id % 70, i))), ' ')")
    docs = spark.range(0, 80, 1, 8).select(F.col("id").alias("doc_id"), text.alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.one_of_each(docs).select("doc_id", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(map(tuple, kept)) == [(i, i // 10) for i in range(70)]


@pytest.mark.parametrize("bits", [relational.MARK_BITS, 64])
def test_dropping_by_keys_is_exact_however_many_share_a_mark(spark, monkeypatch, bits):
    monkeypatch.setattr(relational, "MARK_BITS", bits)
    rows = documents(spark, ["x"] * 201, [None, *range(200)])
    keys = spark.createDataFrame([(i,) for i in range(0, 400, 3)], "key bigint")
    left = relational.drop_by_keys(rows, "doc_id", keys)
    assert left.columns == rows.columns
    assert {r["doc_id"] for r in left.collect()} == {None} | {i for i in range(200) if i % 3}
    possible, others = relational.split_by_keys(rows, "doc_id", keys.union(spark.createDataFrame([(None,)], "key bigint")))
    assert {None} | set(range(0, 200, 3)) <= {r["doc_id"] for r in possible.collect()}
    assert possible.count() + others.count() == 201


def test_mixing_moves_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["a", "x"], 100), (["a", "y"], 900), (["b", "z"], 1000)], "path array<string>, tokens bigint")
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    got = {tuple(r["path"]): r["target"] for r in source_mixing.divide_budget(leaves, 2, 1000, weights, 1).collect()}
    assert got == pytest.approx({("a", "x"): 100, ("a", "y"): 400, ("b", "z"): 500})


def test_mixture_reads_whole_epochs_and_a_prefix(spark):
    docs = documents(spark, ["one two three four five"] * 200 + [None, ""])
    half = source_mixing.mix(docs, [F.col("lang"), F.col("source")], share=0.5)
    assert half.columns == docs.columns and 100 <= half.where("text != ''").count() <= 101
    twice = source_mixing.mix(docs, [F.col("lang")], share=5.0, epochs=2).groupBy("doc_id").count()
    assert {r["count"] for r in twice.collect()} == {2} and twice.count() == 202
    assert source_mixing.mix(docs.limit(0), [F.col("lang")]).count() == 0


def test_bpe_agrees_with_the_public_encoder(spark):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(0)
    texts = [None, "", " ", "a  b \n\n c\t d ", "it's 12 o'clock!!", "x" * 3000, "é" * 99, "a  b\x1c c"]
    texts += ["".join(rng.choice("abth in.\n é你\U0001f600A1'") for _ in range(200)) for _ in range(50)]
    vocabulary = byte_bpe.read_vocabulary(path)
    ids = documents(spark, texts).select("doc_id", byte_bpe.encoded(vocabulary).alias("ids"))
    rows = ids.select("doc_id", "ids", byte_bpe.decoded(vocabulary, "ids").alias("bytes")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()
    digests = documents(spark, texts).select("doc_id", byte_bpe.round_trip(vocabulary).alias("r")).select("doc_id", "r.*")
    for r in digests.collect():
        text = texts[r["doc_id"]] or ""
        ids = known.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 8))
    x[50:70] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    found = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).collect()
    hits = 0
    for q in range(0, 400, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(400), d)) if i != q][:10]
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(want))
    assert len(found) == 40 and hits >= 36


def test_neighbours_in_groups_that_link_only_within(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "STARTS", 3)
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(12, 8)) * 100, 40, axis=0) + rng.normal(size=(480, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbour_graph.nearest(rows, F.col("vec_id") % 40 == 0, 10).collect()}
    want = {(q, int(i)) for q in range(0, 480, 40) for i in np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & want) >= 0.95 * len(want)


def test_archives_hold_every_page_and_the_index_is_in_order(spark):
    page = "<p>" + "shared " * 30
    rows = [(i, f"http://www.site{i % 3}.org/{i % 5}", page if i % 2 else f"é{i}\r\n\r\n") for i in range(40)] + [(99, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc_archive.write_archives(pages, path, F.timestamp_seconds("page_id"))
    index = warc_archive.capture_index(spark, path).orderBy("position").collect()
    assert {r["page_id"]: r["payload_bytes"] for r in index} == {i: len((h or "").encode()) for i, _, h in rows}
    assert {r["page_id"]: r["refers_to"] for r in index} == {i: 1 if h == page and i != 1 else None for i, _, h in rows}
    assert [(r["url_key"], r["captured"]) for r in index] == sorted((r["url_key"], r["captured"]) for r in index)


def test_damaged_archives_are_reported():
    data = gzip.decompress(gzip.compress(b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"))
    with pytest.raises((KeyError, ValueError)):
        warc_archive.parse_archive(data, "cut")


def test_loser_tree_merges_sorted_runs():
    runs = [sorted((f"k{(i * j) % 7}", "t", i) for i in range(j)) for j in range(6)]
    assert list(warc_archive.merge_runs(runs)) == sorted(c for run in runs for c in run)
    assert list(warc_archive.merge_runs([])) == []


def test_license_statements(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU General Public License v3", "CC BY! all rights reserved", "mit freundlichen", None]
    got = [r["r"] for r in documents(spark, texts).orderBy("doc_id").select(license_scan.scanned().alias("r")).collect()]
    assert [r["labels"] for r in got] == ["apache-2.0", "gpl,gpl-3.0", "cc-by,reserved", "", ""]
    assert (got[2]["n_base"], got[2]["first_word"], got[2]["last_word"], got[4]["first_word"]) == (2, 0, 2, None)


def test_license_wording_and_short_identifiers(spark):
    texts = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: ISC": "isc",
        "SPDX-License-Identifier: Zlib": "zlib",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "Licensed under MIT": "mit",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Permission is hereby granted, free of charge": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "bsl-1.0",
        "Redistribution and use in source and binary forms": "bsd",
        "wir kommen mit dem Zug": "",
    }
    rows = documents(spark, list(texts)).orderBy("doc_id").select("text", license_scan.scanned().alias("r")).collect()
    assert {r["text"]: r["r"]["labels"] for r in rows} == texts


def test_nested_license_detections_match_direct_comparison():
    rng = random.Random(5)
    for n in [0, 1, 5, 40] * 50:
        found = [(a := rng.randrange(30), a + rng.randrange(1, 12), rng.randrange(4), rng.choice("ab"), 0.5) for _ in range(n)]
        accepted = []
        for d in sorted(found, key=lambda d: (d[2], d[0] - d[1], d)):
            if not any(a[0] <= d[0] and d[1] <= a[1] for a in accepted):
                accepted.append(d)
        assert sorted(license_scan.outermost(found)) == sorted(accepted)


def test_license_places_match_direct_search(spark):
    rng = random.Random(6)
    words = ["cc", "by", "General", "public", "license", "all", "rights", "reserved"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(200))) for _ in range(40)]
    rows = documents(spark, texts).orderBy("doc_id").select(license_scan.scanned().alias("r")).collect()
    for text, row in zip(texts, rows):
        split, phrases = text.lower().split(), [p.split() for p in license_scan.PHRASES]
        starts = [i for p in phrases for i in range(len(split)) if split[i : i + len(p)] == p]
        assert row["r"][:4] == (len(split), len(starts), min(starts, default=None), max(starts, default=None))


def test_url_rules_and_templates(spark):
    urls = ["http://Example.com/en/1?x", "http://www.example.com/en/1", "http://a.net/fr/2", "http://a.org/x", "no scheme", None]
    urls += [f"http://b.net/fr/{i}" for i in range(30)] + ["http://b.net/FR/7"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(rows).collect()}
    assert [got[i]["verdict"] for i in range(6)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert (got[36]["rule"], got[36]["verdict"], got[5]["host"]) == (None, "block", "")


def test_url_branches_without_labels_follow_their_siblings(spark):
    rules = {"bad.net/x/fr/": "block", "bad.net/x/es/": "block", "mixed.net/fr/": "block", "mixed.net/es/": "allow"}
    urls = [f"http://bad.net/x/{lang}/{i}/a" for lang in ("fr", "es") for i in range(10)]
    urls += [f"http://mixed.net/{lang}/{i}" for lang in ("fr", "es") for i in range(20)]
    asked = ["bad.net/x/en/5/a", "bad.net/x/en/5/b", "bad.net/about", "mixed.net/en/5", "mixed.net/FR/5", "mixed.net/ES/5", "new.net/en/5", "bad.net"]
    rows = spark.createDataFrame(list(enumerate(urls + ["http://" + u for u in asked])), "page_id bigint, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(rows, rules=rules).collect()}
    found = [(got[len(urls) + i]["verdict"], got[len(urls) + i]["purity"]) for i in range(len(asked))]
    assert len(got) == len(rows.collect())
    assert found == [
        ("block", 21 / 22),
        ("allow", None),
        ("allow", None),
        ("allow", 0.5),
        ("block", 21 / 22),
        ("allow", 1 / 22),
        ("allow", None),
        ("allow", None),
    ]
