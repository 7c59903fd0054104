-- one row per label element of every issue snapshot, with its 1-based position
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS event_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS event_time,
    repo.id AS repo_id, payload.issue.id AS issue_id, payload.issue.labels AS labels
  FROM activity_feed WHERE payload.issue.id IS NOT NULL
)
SELECT issue_id, event_id, event_time, repo_id, CAST(pos AS INTEGER) AS position,
       labels[pos].name AS name, labels[pos].color AS color, labels[pos].url AS url
FROM f, generate_series(1, len(labels)) AS g(pos)
WHERE labels IS NOT NULL AND len(labels) > 0
