"""The table builders against their reference SQL on the sample folders."""

from __future__ import annotations

import pytest

from tables import assert_same, data_dir, duck
from feedloom import jobs
from feedloom.plans import reference_sql as R

CASES = {
    "users": (jobs.users_job, R.USERS_TABLE),
    "repositories": (jobs.repositories_job, R.REPOSITORIES_TABLE),
    "issues": (jobs.issues_job, R.ISSUES_TABLE),
    "comments": (jobs.comments_job, R.COMMENTS_TABLE),
    "events": (jobs.events_job, R.EVENTS_TABLE),
    "payloads": (jobs.payloads_job, R.PAYLOADS_TABLE),
    "labels": (jobs.labels_job, R.LABELS_TABLE),
    "issue_labels": (jobs.issue_labels_job, R.ISSUE_LABELS_TABLE),
    "issue_label_names": (jobs.issue_label_names_job, R.ISSUE_LABEL_NAMES),
    "user_mentions": (jobs.user_mentions_job, R.USER_MENTIONS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_builder_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
