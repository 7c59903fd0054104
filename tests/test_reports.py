"""Reports and flat views against their reference SQL on the sample folders."""

from __future__ import annotations

import pytest

from tables import assert_same, data_dir, duck
from feedloom import jobs
from feedloom.plans import reference_sql as R

CASES = {
    "repo_daily_activity": (jobs.repo_daily_activity_job, R.REPO_DAILY_ACTIVITY),
    "contributor_retention": (jobs.contributor_retention_job, R.CONTRIBUTOR_RETENTION),
    "repo_activity_anomalies": (jobs.activity_anomalies_job, R.ACTIVITY_ANOMALIES),
    "top_repositories": (jobs.top_repositories_job, R.TOP_REPOSITORIES),
    "user_activity_summary": (jobs.user_activity_summary_job, R.USER_ACTIVITY_SUMMARY),
    "late_arrival_report": (jobs.late_arrival_job, R.LATE_ARRIVAL_REPORT),
    "bot_activity_share": (jobs.bot_activity_job, R.BOT_ACTIVITY_SHARE),
    "redelivery_report": (jobs.redelivery_job, R.REDELIVERY_REPORT),
    "issue_time_to_close": (jobs.issue_time_to_close_job, R.ISSUE_TIME_TO_CLOSE),
    "repo_issue_backlog": (jobs.repo_issue_backlog_job, R.REPO_ISSUE_BACKLOG),
    "issue_first_response": (jobs.issue_first_response_job, R.ISSUE_FIRST_RESPONSE),
    "comment_count_drift": (jobs.comment_count_drift_job, R.COMMENT_COUNT_DRIFT),
    "repo_contributor_counts": (jobs.repo_contributor_counts_job, R.REPO_CONTRIBUTOR_COUNTS),
    "repo_rename_history": (jobs.repo_rename_history_job, R.REPO_RENAME_HISTORY),
    "user_login_history": (jobs.user_login_history_job, R.USER_LOGIN_HISTORY),
    "target_drift_users": (jobs.target_drift_users_job, R.TARGET_DRIFT_USERS),
    "current_issue_labels": (jobs.current_issue_labels_job, R.CURRENT_ISSUE_LABELS),
    "issue_label_history": (jobs.issue_label_history_job, R.ISSUE_LABEL_HISTORY),
    "label_usage": (jobs.label_usage_job, R.LABEL_USAGE),
    "label_color_conflicts": (jobs.label_color_conflicts_job, R.LABEL_COLOR_CONFLICTS),
    "flatten_event_envelope": (jobs.flatten_envelope_job, R.FLATTEN_EVENT_ENVELOPE),
    "cast_event_ids": (jobs.event_id_texts_job, R.CAST_EVENT_IDS),
    "parse_event_times": (jobs.time_texts_job, R.PARSE_EVENT_TIMES),
    "explode_issue_labels": (jobs.issue_label_elements_job, R.EXPLODE_ISSUE_LABELS),
    "upsert_issues": (jobs.upsert_issues_job, R.UPSERT_ISSUES),
    "label_ids_with_registry": (jobs.label_ids_with_registry_job, R.LABEL_IDS_WITH_REGISTRY),
    "read_label_registry": (jobs.read_label_registry_job, R.READ_LABEL_REGISTRY),
    "conform_issues": (jobs.conform_issues_job, R.CONFORM_ISSUES),
    "issue_state_transitions": (jobs.issue_state_transitions_job, R.ISSUE_STATE_TRANSITIONS),
    "feed_quality_summary": (jobs.feed_quality_job, R.FEED_QUALITY_SUMMARY),
    "comment_edit_history": (jobs.comment_edit_history_job, R.COMMENT_EDIT_HISTORY),
    "issue_label_changes": (jobs.issue_label_changes_job, R.ISSUE_LABEL_CHANGES),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


CHECKS = {
    "table_row_counts": (jobs.table_row_counts_job, R.TABLE_ROW_COUNTS),
    "check_value_bounds": (jobs.value_bounds_job, R.CHECK_VALUE_BOUNDS),
    "check_document_schema": (jobs.document_schema_job, R.CHECK_DOCUMENT_SCHEMA),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_check_matches_reference_sql(spark, folder, name):
    job, sql = CHECKS[name]
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
