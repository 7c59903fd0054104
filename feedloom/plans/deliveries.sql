-- one delivery per numeric event id (shared by the events and payloads tables)
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS event_id,
    "type" AS event_type, public,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS created_at,
    actor.id AS actor_id, repo.id AS repo_id, payload."action" AS "action",
    payload.issue.id AS issue_id, payload."comment".id AS comment_id
  FROM activity_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
    ORDER BY created_at DESC NULLS LAST, event_type DESC NULLS LAST, public DESC NULLS LAST, actor_id DESC NULLS LAST,
             repo_id DESC NULLS LAST, "action" DESC NULLS LAST, issue_id DESC NULLS LAST, comment_id DESC NULLS LAST) AS rn
  FROM f WHERE event_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
