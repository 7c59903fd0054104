"""What Spark reads for the table builders, and documents that repeat a field."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from tables import data_dir
from feedloom import jobs
from feedloom.plans.checks import check_documents, check_foreign_keys, check_not_null, check_unique
from feedloom.session import use_last_fields


def leaves(dtype, path=""):
    if isinstance(dtype, T.ArrayType):
        return leaves(dtype.elementType, path)
    if isinstance(dtype, T.StructType):
        return {leaf for f in dtype.fields for leaf in leaves(f.dataType, f"{path}.{f.name}" if path else f.name)}
    return {path}


def fields_read(df):
    """Paths of the columns and nested fields that the scans of a plan read."""
    found, todo = set(), [df._jdf.queryExecution().sparkPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("Scan"):
            found |= leaves(T.StructType.fromJson(json.loads(node.requiredSchema().json())))
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return found


USER = {"id", "login", "avatar_url", "url", "html_url", "type", "site_admin"}
KEYS = {"id", "created_at"}


@pytest.mark.parametrize(
    "job, fields",
    [
        (jobs.events_job, KEYS | {"type", "public", "actor.id", "repo.id", "payload.action", "payload.issue.id", "payload.comment.id"}),
        (jobs.users_job, KEYS | {f"{role}.{f}" for role in ("actor", "payload.issue.user", "payload.comment.user") for f in USER}),
        (jobs.table_row_counts_job, KEYS | {"actor.id", "repo.id", *(f"payload.{f}" for f in ("issue.id", "issue.user.id", "issue.labels.name", "comment.id", "comment.user.id"))}),
        (jobs.comments_job, KEYS | {"payload.issue.id", *(f"payload.comment.{f}" for f in ("id", "user.id", "created_at", "updated_at", "body"))}),
    ],
)
def test_builders_read_only_the_fields_they_use(spark, job, fields):
    assert fields_read(job(spark, data_dir("sf0.001"))) <= fields


def test_checks_read_stored_keys_only(spark):
    tables = jobs.stored_keys(spark, data_dir("sf0.001"))
    read = set().union(*(fields_read(check(tables)) for check in (check_not_null, check_unique, check_foreign_keys)))
    assert "issue_id" in read and not read & {"body", "title", "payload.issue.id"}


def test_the_last_of_a_repeated_field_is_checked(spark):
    use_last_fields(spark)
    docs = spark.createDataFrame(
        [("a", "repositories", '{"repo_id": "x", "name": "n", "repo_id": 5}'), ("b", "repositories", '{"repo_id": 5, "name": "n", "repo_id": "x"}')],
        "doc_id string, collection string, doc string",
    )
    assert [tuple(r) for r in check_documents(docs).collect()] == [("repositories", "type", "repo_id", "b")]
