-- repositories: one row per repository id, name and url of its latest event
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ev_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time,
    repo.id AS repo_id, repo.name AS name, repo.url AS url
  FROM activity_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id
    ORDER BY ev_time DESC NULLS LAST, ev_id DESC NULLS LAST, name DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM f WHERE repo_id IS NOT NULL
)
SELECT repo_id, name, url FROM ranked WHERE rn = 1
