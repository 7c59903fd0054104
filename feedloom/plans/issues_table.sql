-- issues: one row per issue id, the most recently updated snapshot kept whole
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ev_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time,
    repo.id AS repo_id, payload.issue.id AS i_id, payload.issue."user".id AS i_user_id, payload.issue.number AS i_number,
    payload.issue.title AS i_title, payload.issue.state AS i_state, payload.issue."locked" AS i_locked,
    payload.issue."comments" AS i_comments, payload.issue.created_at AS i_created_at,
    payload.issue.updated_at AS i_updated_at, payload.issue.closed_at AS i_closed_at, payload.issue.body AS i_body
  FROM activity_feed
), s AS (
  SELECT i_id AS issue_id, repo_id, i_user_id AS user_id, i_number AS number, i_title AS title,
         i_state AS state, i_locked AS "locked", i_comments AS comments_count,
         CASE WHEN regexp_matches(i_created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN timezone('UTC', TRY_CAST(i_created_at AS TIMESTAMPTZ)) END AS created_at,
         CASE WHEN regexp_matches(i_updated_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN timezone('UTC', TRY_CAST(i_updated_at AS TIMESTAMPTZ)) END AS updated_at,
         CASE WHEN regexp_matches(i_closed_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN timezone('UTC', TRY_CAST(i_closed_at AS TIMESTAMPTZ)) END AS closed_at,
         i_body AS body, ev_time, ev_id
  FROM f WHERE i_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue_id
    ORDER BY updated_at DESC NULLS LAST, ev_time DESC NULLS LAST, ev_id DESC NULLS LAST,
             repo_id DESC NULLS LAST, user_id DESC NULLS LAST, number DESC NULLS LAST, title DESC NULLS LAST,
             state DESC NULLS LAST, "locked" DESC NULLS LAST, comments_count DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
  FROM s
)
SELECT issue_id, repo_id, user_id, number, title, state, "locked", comments_count, created_at, updated_at, closed_at, body
FROM ranked WHERE rn = 1
