-- users: one row per user id over the three roles, fullest then latest profile kept whole
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS ev_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time,
    actor, payload
  FROM activity_feed
), m AS (
  SELECT 1 AS rr, ev_id, ev_time, actor.id AS user_id, actor.login AS login, actor.avatar_url AS avatar_url,
         actor.url AS url, actor.html_url AS html_url, actor."type" AS "type", actor.site_admin AS site_admin FROM f
  UNION ALL
  SELECT 2, ev_id, ev_time, payload.issue."user".id, payload.issue."user".login, payload.issue."user".avatar_url,
         payload.issue."user".url, payload.issue."user".html_url, payload.issue."user"."type", payload.issue."user".site_admin FROM f
  UNION ALL
  SELECT 3, ev_id, ev_time, payload."comment"."user".id, payload."comment"."user".login, payload."comment"."user".avatar_url,
         payload."comment"."user".url, payload."comment"."user".html_url, payload."comment"."user"."type",
         payload."comment"."user".site_admin FROM f
), m2 AS (
  SELECT * FROM m WHERE user_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY ((login IS NOT NULL)::INT + (avatar_url IS NOT NULL)::INT + (url IS NOT NULL)::INT
              + (html_url IS NOT NULL)::INT + ("type" IS NOT NULL)::INT + (site_admin IS NOT NULL)::INT) DESC,
             ev_time DESC NULLS LAST, ev_id DESC NULLS LAST, rr DESC,
             login DESC NULLS LAST, avatar_url DESC NULLS LAST, url DESC NULLS LAST,
             html_url DESC NULLS LAST, "type" DESC NULLS LAST, site_admin DESC NULLS LAST) AS rn
  FROM m2
)
SELECT user_id, login, avatar_url, url, html_url, "type", site_admin FROM ranked WHERE rn = 1
