"""Targets that change all at once: stopped loads, reused runs, merges and matched labels."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from tables import rows_of_spark
from test_loads import DOCS, _event, _feed, _stored
from feedloom.functions.folding import fold_text
from feedloom.plans import entities as E
from feedloom.plans import load as L
from feedloom.plans import merge as M
from feedloom.session import ScratchTables
from feedloom.sources.store import TableStore
from feedloom.sources.targets import Target, read_table


class Stopped(Exception):
    pass


def stop_at(monkeypatch, table):
    write = TableStore.write

    def stopping(self, df, name):
        if name == table:
            write(self, df, name)
            raise Stopped
        return write(self, df, name)

    monkeypatch.setattr(TableStore, "write", stopping)


LATER = _event(9, "2026-03-08T10:00:00Z", "2026-03-08T10:00:00Z", ["new"], comment_id=60)
TOO_LONG = _event(4, "2026-03-05T10:00:00Z", "2026-03-05T10:00:00Z", ["x" * 101])


def test_readers_see_the_old_tables_when_a_refresh_stops(spark, tmp_path, monkeypatch):
    target = Target("parquet", str(tmp_path))
    L.refresh(E.build_tables(_feed(spark)), target)
    before = _stored(spark, target)
    with monkeypatch.context() as m:
        stop_at(m, "comments")
        with pytest.raises(Stopped):
            L.refresh(E.build_tables(_feed(spark, [LATER])), target)
    assert _stored(spark, target) == before
    L.refresh(E.build_tables(_feed(spark, [LATER])), target)
    assert [r[0] for r in _stored(spark, target)["events"]] == [9]


def test_stored_columns_have_their_declared_types(spark, tmp_path):
    target = Target("parquet", str(tmp_path))
    L.load(E.build_tables(_feed(spark)), target)
    folder = TableStore(spark, target).version()["tables"]["issues"][0]
    assert spark.read.parquet(target.table_path(folder)).schema == L.STORED_SCHEMAS["issues"]


@pytest.mark.parametrize("table", ["labels", "payloads", "quarantine"])
def test_a_stopped_load_ends_like_one_run(spark, tmp_path, monkeypatch, table):
    tables = E.build_tables(_feed(spark, [*DOCS, TOO_LONG]))
    once, twice = Target("parquet", str(tmp_path / "once")), Target("parquet", str(tmp_path / "twice"))
    L.load_with_quarantine(tables, once, "march")
    with monkeypatch.context() as m:
        stop_at(m, table)
        with pytest.raises(Stopped):
            L.load_with_quarantine(tables, twice, "march")
    assert not any(_stored(spark, twice).values())
    L.load_with_quarantine(tables, twice, "march")
    assert _stored(spark, twice) == _stored(spark, once)


def test_a_run_loads_its_input_once_and_no_other(spark, tmp_path):
    target = Target("parquet", str(tmp_path))
    first = L.load_with_quarantine(E.build_tables(_feed(spark)), target, "march").collect()
    # The same deliveries in another order and layout are the same input.
    again = E.build_tables(_feed(spark).repartition(3))
    assert L.load_with_quarantine(again, target, "march").collect() == first
    counts = dict(L.target_row_counts(spark, target).collect())
    assert counts["events"] == 3 and counts["quarantine"] == 0
    with pytest.raises(ValueError):
        L.load_with_quarantine(E.build_tables(_feed(spark, [LATER])), target, "march")
    L.load_with_quarantine(E.build_tables(_feed(spark, [LATER])), target)
    assert dict(L.target_row_counts(spark, target).collect())["events"] == 4


def test_failures_name_every_rule_and_bodies_are_shuffled_once_at_most(spark):
    bad = _event(5, "2026-03-05T10:00:00Z", "2026-03-05T10:00:00Z", ["bug"], comment_id=70)
    bad["payload"]["issue"]["id"] = 901
    bad["payload"]["issue"]["number"] = 2**40
    bad["payload"]["issue"]["state"] = "s" * 21
    tables = E.build_tables(_feed(spark, [*DOCS, bad]))
    tables["repositories"] = tables["repositories"].unionByName(tables["repositories"])
    with ScratchTables(spark) as scratch:
        divided = L.Quarantine(tables, scratch)
        failed = {(r["table_name"], r["row_key"]): r["rules"] for r in divided.failed.collect()}
        assert failed["repositories", "40"] == ["unique:repo_id"]
        assert failed["issues", "901"] == ["int:number", "varchar:state", "foreign_key:repo_id"]
        assert failed["issues", "900"] == ["foreign_key:repo_id"]
        assert failed["comments", "70"] == ["foreign_key:issue_id"]
        assert failed["payloads", "5"] == ["foreign_key:event_id", "foreign_key:issue_id", "foreign_key:comment_id"]
        assert divided.counts["repositories"] == (0, 2) and divided.counts["users"] == (2, 0)
        plan = divided.clean["issues"]._jdf.queryExecution().optimizedPlan().toString()
        assert len(re.findall("Join", plan)) == 1


def test_tables_that_cannot_be_read_are_not_empty(spark, tmp_path):
    schema = L.STORED_SCHEMAS["labels"]
    assert read_table(spark, Target("parquet", str(tmp_path)), "absent", schema).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_table(spark, Target("parquet", str(tmp_path)), "broken", schema).count()


def test_names_that_fold_alike_are_one_label(spark):
    names = ["bug", "Bug", "BÚG", "Été", "ete", "été ", "new", "Crash"]
    batch = spark.createDataFrame([(i, n, "c", None) for i, n in enumerate(names)], "label_id bigint, name string, color string, url string")
    existing = spark.createDataFrame([(7, "BUG"), (5, "bug"), (20, "crash")], "label_id bigint, name string")
    ids, new = M.match_labels(batch, existing)
    assert {names[r["batch_id"]]: r["label_id"] for r in ids.collect()} == {
        "bug": 5, "Bug": 5, "BÚG": 5, "Crash": 20, "new": 22, "ete": 21, "Été": 21, "été ": 23,
    }
    assert {(r["label_id"], r["name"]) for r in new.collect()} == {(21, "ete"), (22, "new"), (23, "été ")}
    assert fold_text("Été") == "ete"


def test_merging_again_changes_only_when_users_were_loaded(spark, tmp_path):
    store = TableStore(spark, Target("parquet", str(tmp_path)))
    known = spark.createDataFrame([(3, "BUG", None, None), (9, "unused", "fff", None)], L.STORED_SCHEMAS["labels"])
    store.publish(store.version(), {"labels": [store.write(known, "labels")]})
    tables = E.build_tables(_feed(spark, [*DOCS, TOO_LONG]))

    def merged(day):
        M.merge_into_target(tables, store, datetime(2026, 4, day))
        return {n: rows_of_spark(t) for n, t in store.read(M.TARGET_SCHEMAS).items()}

    first, second = merged(1), merged(2)
    assert {r[7] for r in second.pop("users")} == {datetime(2026, 4, 2)} and len(first.pop("users")) == 2
    assert first == second
    assert {(r[0], r[1]) for r in first["labels"]} == {(3, "BUG"), (9, "unused"), (10, "stale"), (11, "ui")}
    assert first["issue_labels"] == [(900, 10), (900, 11), (900, 3)]
    assert len(first["quarantine"]) == 2
