"""Mended documents and the profile of received fields; all documents are made up for the tests."""

from __future__ import annotations

import json

import pandas as pd

from tables import data_dir
from feedloom import jobs
from feedloom.plans.field_profile import places, profile_fields
from feedloom.plans.repair import QUARANTINE, repair_documents, repaired
from feedloom.session import use_last_fields
from feedloom.sources.targets import Target

USER = {"user_id": 7, "login": "ann"}
ISSUE = {"issue_id": 1, "repo_id": 2, "user_id": 3}
# Collection, document as it came, status, mended fields, and the mended document.
DOCUMENTS = {
    "sound": ("users", {**USER, "more": None}, "valid", [], None),
    "quoted": ("users", {**USER, "user_id": "7", "site_admin": "false", "more": {"user_id": "7", "x": [1, 2.5, "é\n"]}}, "mended", ["site_admin", "user_id"], {**USER, "site_admin": False, "more": {"user_id": "7", "x": [1, 2.5, "é\n"]}}),
    "digits": ("users", {**USER, "login": 12345678901234567890123, "type": -5}, "mended", ["login", "type"], {**USER, "login": "12345678901234567890123", "type": "-5"}),
    "nulls": ("issues", {**ISSUE, "title": None, "closed_at": None}, "mended", ["title"], {**ISSUE, "closed_at": None}),
    "zero": ("issues", {**ISSUE, "number": "0"}, "mended", ["number"], {**ISSUE, "number": 0}),
    "leading": ("users", {**USER, "user_id": "07"}, "rejected", [], None),
    "plus": ("users", {**USER, "user_id": "+7"}, "rejected", [], None),
    "newline": ("users", {**USER, "user_id": "7\n"}, "rejected", [], None),
    "minus zero": ("users", {**USER, "user_id": "-0"}, "rejected", [], None),
    "fraction": ("users", {**USER, "login": 12.0}, "rejected", [], None),
    "too large": ("issues", {**ISSUE, "number": "3000000000"}, "rejected", [], None),
    "partly": ("users", {"user_id": "7"}, "rejected", [], None),
    "required null": ("users", {**USER, "login": None}, "rejected", [], None),
    "boolean": ("users", {**USER, "site_admin": "True"}, "rejected", [], None),
    "date": ("issues", {**ISSUE, "created_at": 20260301}, "rejected", [], None),
    "list": ("users", [7], "rejected", [], None),
}


def _documents(spark):
    rows = [(i, c, json.dumps(d, indent=1)) for i, (c, d, *_) in DOCUMENTS.items()]
    rows += [("repeated", "users", '{"user_id": 1, "login": "ann", "user_id": "7"}'), ("cut", "users", '{"user_id": 7'), ("none", "users", None)]
    return spark.createDataFrame(rows, "doc_id string, collection string, doc string")


def test_documents_are_mended_where_nothing_is_lost(spark, tmp_path):
    use_last_fields(spark)
    docs = _documents(spark)
    came = {r["doc_id"]: r["doc"] for r in docs.collect()}
    rows = repair_documents(docs, Target("json", str(tmp_path)))
    got = {r["doc_id"]: r for r in rows.collect()}
    assert got.keys() == came.keys()
    for name, (_, _, status, fields, after) in DOCUMENTS.items():
        assert (name, got[name]["status"], got[name]["mended_fields"]) == (name, status, fields)
        if status == "mended":
            assert json.loads(got[name]["doc"]) == after
        else:
            assert got[name]["doc"] == came[name]
    assert (got["repeated"]["status"], json.loads(got["repeated"]["doc"])) == ("mended", USER)
    assert got["cut"]["status"] == got["none"]["status"] == "rejected"
    # Mended documents are valid the next time.
    assert {r["status"] for r in repaired(rows.where("status = 'mended'")).collect()} == {"valid"}

    written = spark.read.text(str(tmp_path / "documents"))
    sound = [r for r in got.values() if r["status"] != "rejected"]
    as_text = lambda collection, doc: (collection, json.dumps(json.loads(doc), sort_keys=True))
    assert sorted(as_text(r["collection"], r["value"]) for r in written.collect()) == sorted(as_text(r["collection"], r["doc"]) for r in sound)
    faults = {r["doc_id"]: {tuple(f) for f in r["faults"]} for r in spark.read.parquet(str(tmp_path / QUARANTINE)).collect()}
    assert faults.keys() == {i for i, r in got.items() if r["status"] == "rejected"}
    assert faults["partly"] == {("type", "user_id"), ("missing", "login")}
    assert faults["cut"] == faults["list"] == {("unparsable", None)}


def test_only_faulty_exported_documents_are_touched(spark):
    d = data_dir("sf0.01")
    faulty = {r["row_key"] for r in jobs.document_schema_job(spark, d).collect()}
    rows = jobs.repair_documents_job(spark, d).collect()
    assert {r["doc_id"] for r in rows if r["status"] != "valid"} == faulty
    assert len(rows) == jobs.read_input(spark, d, "collection_docs").count()


def test_places_of_a_document():
    text = '{"a": 1, "a": "x", "": {"b.c": null, " D": true}, "e": [[1, 2.0], [], {"f": 1e2}], "g": {}, "n": -0}'
    assert places(text) == {
        ("a", "string"), ("", "object"), (".b.c", "null"), (". D", "boolean"), ("e", "array"), ("e[]", "array"), ("e[]", "object"),
        ("e[][]", "integer"), ("e[][]", "decimal"), ("e[].f", "decimal"), ("g", "object"), ("n", "integer"),
    }
    assert places("{}") == set()
    deep = "[" * 900 + "]" * 900
    assert len(places('{"a": ' + deep + "}")) == 900


def test_profile_counts_documents_and_names_files(spark):
    rows = [("b", '{"x": [1, 2], "y": null}'), ("a", '{"x": [3]}'), ("c", '{"x": {"\\ud800": ' + "9" * 5000 + "}}"), ("B", "{}")]
    docs = spark.createDataFrame(rows, "file_name string, text string")
    assert {tuple(r) for r in profile_fields(docs).collect()} == {
        ("x", "array", 2, "a", "b"), ("x[]", "integer", 2, "a", "b"), ("y", "null", 1, "b", "b"), ("x", "object", 1, "c", "c"), ("x.?", "integer", 1, "c", "c"),
    }
    assert profile_fields(docs.limit(0)).collect() == []
