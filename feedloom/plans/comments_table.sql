-- comments: one row per comment id, the latest version, linked to its issue
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ev_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time,
    payload.issue.id AS issue_id, payload."comment".id AS c_id, payload."comment"."user".id AS c_user_id,
    payload."comment".created_at AS c_created_at, payload."comment".updated_at AS c_updated_at,
    payload."comment".body AS c_body
  FROM activity_feed
), s AS (
  SELECT c_id AS comment_id, issue_id, c_user_id AS user_id, CAST(NULL AS VARCHAR) AS url, CAST(NULL AS VARCHAR) AS html_url,
         CASE WHEN regexp_matches(c_created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN timezone('UTC', TRY_CAST(c_created_at AS TIMESTAMPTZ)) END AS created_at,
         CASE WHEN regexp_matches(c_updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN timezone('UTC', TRY_CAST(c_updated_at AS TIMESTAMPTZ)) END AS updated_at,
         c_body AS body, ev_time, ev_id
  FROM f WHERE c_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id
    ORDER BY updated_at DESC NULLS LAST, ev_time DESC NULLS LAST, ev_id DESC NULLS LAST,
             issue_id DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
  FROM s
)
SELECT comment_id, issue_id, user_id, url, html_url, created_at, updated_at, body FROM ranked WHERE rn = 1
