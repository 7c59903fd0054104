"""Reference SQL for DuckDB stating what the table builders return.

Each statement reads the input tables as views named after them
(``activity_feed`` and so on) and restates a builder from its definition in
plain SQL: flat columns, window ranking and joins, with no Spark code shared.
Tests compare the Spark result with DuckDB's result of these statements.
"""

from __future__ import annotations

from pathlib import Path


def read_sql(name: str) -> str:
    """The statement stored beside this module as ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


USERS_TABLE = read_sql("users_table")
REPOSITORIES_TABLE = read_sql("repositories_table")
ISSUES_TABLE = read_sql("issues_table")
COMMENTS_TABLE = read_sql("comments_table")
DELIVERIES = read_sql("deliveries")
LABEL_ELEMENTS = read_sql("label_elements")

EVENTS_TABLE = f"SELECT event_id, event_type, public, created_at, actor_id, repo_id FROM (\n{DELIVERIES}\n)"
PAYLOADS_TABLE = f'SELECT event_id, "action", issue_id, comment_id FROM (\n{DELIVERIES}\n)'

LABELS_TABLE = f"""
WITH el AS (
{LABEL_ELEMENTS}
), kept AS (
  SELECT name, color, url, row_number() OVER (PARTITION BY name
    ORDER BY event_time DESC NULLS LAST, event_id DESC NULLS LAST, color DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM el WHERE name IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS label_id, name, color, url FROM kept WHERE rn = 1
"""

ISSUE_LABELS_TABLE = f"""
WITH el AS (
{LABEL_ELEMENTS}
), lab AS (
{LABELS_TABLE}
)
SELECT DISTINCT el.issue_id, lab.label_id FROM el JOIN lab ON el.name = lab.name
"""

ISSUE_LABEL_NAMES = f"""
WITH el AS (
{LABEL_ELEMENTS}
), lab AS (
{LABELS_TABLE}
)
SELECT DISTINCT el.issue_id, lab.label_id, lab.name FROM el JOIN lab ON el.name = lab.name
"""

USER_MENTIONS = """
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS event_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS event_time,
    actor, payload
  FROM activity_feed
), m AS (
  SELECT 'actor' AS role, event_id, event_time, actor.id AS user_id, actor.login AS login, actor.avatar_url AS avatar_url,
         actor.url AS url, actor.html_url AS html_url, actor."type" AS "type", actor.site_admin AS site_admin FROM f
  UNION ALL
  SELECT 'issue', event_id, event_time, payload.issue."user".id, payload.issue."user".login, payload.issue."user".avatar_url,
         payload.issue."user".url, payload.issue."user".html_url, payload.issue."user"."type", payload.issue."user".site_admin FROM f
  UNION ALL
  SELECT 'comment', event_id, event_time, payload."comment"."user".id, payload."comment"."user".login,
         payload."comment"."user".avatar_url, payload."comment"."user".url, payload."comment"."user".html_url,
         payload."comment"."user"."type", payload."comment"."user".site_admin FROM f
)
SELECT * FROM m WHERE user_id IS NOT NULL
"""


# --- reports over the built tables -------------------------------------------------

# Parsed event id and time of every delivery, beside the raw columns.
KEYED_FEED = """
SELECT *,
  TRY_CAST(NULLIF(regexp_extract(id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS ev_id,
  CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
       THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time
FROM activity_feed
"""

REPO_DAILY_ACTIVITY = f"""
WITH ev AS ({EVENTS_TABLE})
SELECT repo_id, CAST(created_at AS DATE) AS event_date, event_type, COUNT(*) AS n_events
FROM ev WHERE repo_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
"""

CONTRIBUTOR_RETENTION = f"""
WITH e AS (
  SELECT DISTINCT repo_id, actor_id, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM ({EVENTS_TABLE}) WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL),
joined AS (SELECT repo_id, actor_id, min(week) AS cohort_week FROM e GROUP BY ALL),
sizes AS (SELECT repo_id, cohort_week, count(*) AS n_members FROM joined GROUP BY ALL)
SELECT repo_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, n_members,
  count(*) AS n_active, count(*) / n_members AS share
FROM e JOIN joined USING (repo_id, actor_id) JOIN sizes USING (repo_id, cohort_week)
GROUP BY repo_id, cohort_week, week, n_members
"""

ACTIVITY_ANOMALIES = f"""
WITH e AS (
  SELECT repo_id, CAST(created_at AS DATE) AS event_date
  FROM ({EVENTS_TABLE}) WHERE repo_id IS NOT NULL AND created_at IS NOT NULL),
spans AS (SELECT repo_id, min(event_date) AS first_date, max(event_date) AS last_date FROM e GROUP BY repo_id),
counts AS (
  SELECT s.repo_id, d.event_date, count(e.repo_id) AS n_events
  FROM spans s JOIN (SELECT DISTINCT event_date FROM e) d ON d.event_date BETWEEN s.first_date AND s.last_date
  LEFT JOIN e ON e.repo_id = s.repo_id AND e.event_date = d.event_date
  GROUP BY s.repo_id, d.event_date),
levels AS (SELECT repo_id, CAST(median(n_events) AS DOUBLE) AS usual_level FROM counts GROUP BY repo_id)
SELECT repo_id, event_date, n_events, usual_level, (n_events - usual_level) / sqrt(greatest(usual_level, 1)) AS score
FROM counts JOIN levels USING (repo_id) WHERE (n_events - usual_level) / sqrt(greatest(usual_level, 1)) >= 5
"""

TOP_REPOSITORIES = f"""
WITH ev AS ({EVENTS_TABLE}), repos AS ({REPOSITORIES_TABLE}),
c AS (
  SELECT event_type, repo_id, COUNT(*) AS n_events FROM ev
  WHERE event_type IS NOT NULL AND repo_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY n_events DESC, repo_id ASC) AS rank FROM c
)
SELECT r.event_type, CAST(r.rank AS INTEGER) AS rank, r.repo_id, repos.name AS repo_name, r.n_events
FROM r LEFT JOIN repos USING (repo_id) WHERE r.rank <= 10
"""

USER_ACTIVITY_SUMMARY = f"""
WITH ev AS ({EVENTS_TABLE}), u AS ({USERS_TABLE})
SELECT ev.actor_id AS user_id, u.login, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE event_type = 'IssuesEvent') AS n_issue_events,
       COUNT(*) FILTER (WHERE event_type = 'IssueCommentEvent') AS n_comment_events,
       COUNT(DISTINCT ev.repo_id) AS n_repos, MIN(created_at) AS first_event_at, MAX(created_at) AS last_event_at
FROM ev LEFT JOIN u ON u.user_id = ev.actor_id
WHERE ev.actor_id IS NOT NULL
GROUP BY ev.actor_id, u.login
"""

LATE_ARRIVAL_REPORT = f"""
WITH ev AS ({EVENTS_TABLE}), f AS ({KEYED_FEED}),
firsts AS (SELECT ev_id AS event_id, MIN(received_at) AS first_received FROM f WHERE ev_id IS NOT NULL GROUP BY 1),
d AS (
  SELECT CAST(ev.created_at AS DATE) AS event_date,
         CAST(floor((epoch_us(timezone('UTC', firsts.first_received)) - epoch_us(ev.created_at)) / 1000000.0) AS BIGINT) AS delay
  FROM ev JOIN firsts USING (event_id) WHERE ev.created_at IS NOT NULL
)
SELECT event_date, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE delay > 3600) AS n_late, MAX(delay) AS max_delay_seconds
FROM d GROUP BY 1
"""

BOT_ACTIVITY_SHARE = f"""
WITH ev AS ({EVENTS_TABLE}), u AS ({USERS_TABLE}),
bots AS (SELECT user_id FROM u WHERE "type" = 'Bot'),
d AS (
  SELECT CAST(created_at AS DATE) AS event_date, (actor_id IN (SELECT user_id FROM bots)) AS is_bot
  FROM ev WHERE created_at IS NOT NULL
)
SELECT event_date, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE is_bot) AS n_bot_events,
       (COUNT(*) FILTER (WHERE is_bot))::DOUBLE / COUNT(*) AS bot_share
FROM d GROUP BY 1
"""

REDELIVERY_REPORT = f"""
WITH f AS ({KEYED_FEED})
SELECT ev_id AS event_id, COUNT(*) AS n_deliveries,
       COUNT(DISTINCT to_json(struct_pack(id := id, "type" := "type", public := public, created_at := created_at,
                                          actor := actor, repo := repo, payload := payload))) AS n_versions,
       timezone('UTC', MIN(received_at)) AS first_received, timezone('UTC', MAX(received_at)) AS last_received
FROM f WHERE ev_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

ISSUE_TIME_TO_CLOSE = f"""
WITH i AS ({ISSUES_TABLE}),
c AS (
  SELECT repo_id, (epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 AS hours FROM i
  WHERE repo_id IS NOT NULL AND created_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= created_at
    AND lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) = 'closed'
)
SELECT repo_id, COUNT(*) AS n_closed, AVG(hours) AS avg_hours, MAX(hours) AS max_hours FROM c GROUP BY 1
"""

REPO_ISSUE_BACKLOG = f"""
WITH i AS ({ISSUES_TABLE}),
s AS (SELECT repo_id, created_at, lower(regexp_replace(state, '^\\s+|\\s+$', '', 'g')) AS st FROM i WHERE repo_id IS NOT NULL)
SELECT repo_id,
       COUNT(*) FILTER (WHERE st = 'open') AS n_open,
       COUNT(*) FILTER (WHERE st = 'closed') AS n_closed,
       COUNT(*) FILTER (WHERE st IS NULL OR st NOT IN ('open', 'closed')) AS n_other,
       MIN(created_at) FILTER (WHERE st = 'open') AS oldest_open_created_at
FROM s GROUP BY 1
"""

ISSUE_FIRST_RESPONSE = f"""
WITH i AS ({ISSUES_TABLE}), c AS ({COMMENTS_TABLE}),
r AS (
  SELECT i.issue_id, i.repo_id, i.created_at AS opened, MIN(c.created_at) AS first_response_at
  FROM i JOIN c ON c.issue_id = i.issue_id
  WHERE i.created_at IS NOT NULL AND i.user_id IS NOT NULL AND c.created_at IS NOT NULL
    AND c.user_id IS NOT NULL AND c.user_id <> i.user_id
  GROUP BY i.issue_id, i.repo_id, i.created_at
)
SELECT issue_id, repo_id, first_response_at,
       (epoch_us(first_response_at) - epoch_us(opened)) / 3600000000.0 AS hours_to_first_response
FROM r
"""

COMMENT_COUNT_DRIFT = f"""
WITH i AS ({ISSUES_TABLE}), c AS ({COMMENTS_TABLE}),
l AS (SELECT issue_id, COUNT(*) AS loaded FROM c WHERE issue_id IS NOT NULL GROUP BY 1),
j AS (SELECT i.issue_id, i.comments_count AS reported, COALESCE(l.loaded, 0) AS loaded FROM i LEFT JOIN l USING (issue_id))
SELECT issue_id, reported, loaded, reported - loaded AS difference FROM j
WHERE reported IS NULL OR reported <> loaded
"""

REPO_CONTRIBUTOR_COUNTS = f"""
WITH ev AS ({EVENTS_TABLE}), i AS ({ISSUES_TABLE}), c AS ({COMMENTS_TABLE}),
repos AS (SELECT repo_id FROM ev WHERE repo_id IS NOT NULL UNION SELECT repo_id FROM i WHERE repo_id IS NOT NULL),
a AS (SELECT repo_id, COUNT(DISTINCT actor_id) AS n FROM ev GROUP BY 1),
au AS (SELECT repo_id, COUNT(DISTINCT user_id) AS n FROM i GROUP BY 1),
cm AS (SELECT i.repo_id, COUNT(DISTINCT c.user_id) AS n FROM c JOIN i ON c.issue_id = i.issue_id GROUP BY 1)
SELECT repos.repo_id, COALESCE(a.n, 0) AS n_actors, COALESCE(au.n, 0) AS n_issue_authors, COALESCE(cm.n, 0) AS n_commenters
FROM repos LEFT JOIN a USING (repo_id) LEFT JOIN au USING (repo_id) LEFT JOIN cm USING (repo_id)
"""

REPO_RENAME_HISTORY = f"""
WITH f AS ({KEYED_FEED}),
n AS (
  SELECT repo.id AS repo_id, repo.name AS name, MIN(ev_time) AS first_seen, MAX(ev_time) AS last_seen, COUNT(*) AS n_rows
  FROM f WHERE repo.id IS NOT NULL AND repo.name IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM n WHERE repo_id IN (SELECT repo_id FROM n GROUP BY 1 HAVING COUNT(*) >= 2)
"""

USER_LOGIN_HISTORY = f"""
WITH m AS ({USER_MENTIONS}),
n AS (
  SELECT user_id, login, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen, COUNT(*) AS n_mentions
  FROM m WHERE login IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM n WHERE user_id IN (SELECT user_id FROM n GROUP BY 1 HAVING COUNT(*) >= 2)
"""

TARGET_DRIFT_USERS = f"""
WITH b AS ({USERS_TABLE}),
j AS (
  SELECT k.user_id, k.login AS old_login, b.login AS new_login,
         list_filter([
           CASE WHEN k.login IS DISTINCT FROM b.login THEN 'login' END,
           CASE WHEN k.avatar_url IS DISTINCT FROM b.avatar_url THEN 'avatar_url' END,
           CASE WHEN k.url IS DISTINCT FROM b.url THEN 'url' END,
           CASE WHEN k.html_url IS DISTINCT FROM b.html_url THEN 'html_url' END,
           CASE WHEN k."type" IS DISTINCT FROM b."type" THEN 'type' END,
           CASE WHEN k.site_admin IS DISTINCT FROM b.site_admin THEN 'site_admin' END], lambda x: x IS NOT NULL) AS changed
  FROM known_users k JOIN b USING (user_id)
)
SELECT user_id, changed, old_login, new_login FROM j WHERE len(changed) > 0
"""

LATEST_SNAPSHOT_LABELS = """
WITH f AS (
  SELECT
    TRY_CAST(NULLIF(regexp_extract(id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS ev_id,
    CASE WHEN regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) END AS ev_time,
    repo.id AS repo_id, payload.issue.id AS issue_id, payload.issue."user".id AS user_id, payload.issue.number AS number,
    payload.issue.title AS title, payload.issue.state AS state, payload.issue."locked" AS "locked",
    payload.issue."comments" AS comments_count, payload.issue.body AS body, payload.issue.labels AS labels,
    payload.issue.created_at AS c_raw, payload.issue.updated_at AS u_raw, payload.issue.closed_at AS x_raw
  FROM activity_feed
), s AS (
  SELECT *,
    CASE WHEN regexp_matches(c_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(c_raw AS TIMESTAMPTZ)) END AS created_at,
    CASE WHEN regexp_matches(u_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(u_raw AS TIMESTAMPTZ)) END AS updated_at,
    CASE WHEN regexp_matches(x_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
         THEN timezone('UTC', TRY_CAST(x_raw AS TIMESTAMPTZ)) END AS closed_at
  FROM f WHERE issue_id IS NOT NULL
), r AS (
  SELECT *, rank() OVER (PARTITION BY issue_id
    ORDER BY updated_at DESC NULLS LAST, ev_time DESC NULLS LAST, ev_id DESC NULLS LAST,
             repo_id DESC NULLS LAST, user_id DESC NULLS LAST, number DESC NULLS LAST, title DESC NULLS LAST,
             state DESC NULLS LAST, "locked" DESC NULLS LAST, comments_count DESC NULLS LAST,
             created_at DESC NULLS LAST, closed_at DESC NULLS LAST, body DESC NULLS LAST) AS rk
  FROM s
)
SELECT DISTINCT issue_id, labels[pos].name AS name
FROM r, generate_series(1, len(labels)) AS g(pos)
WHERE rk = 1 AND labels IS NOT NULL AND len(labels) > 0 AND labels[pos].name IS NOT NULL
"""

CURRENT_ISSUE_LABELS = LATEST_SNAPSHOT_LABELS

ISSUE_LABEL_HISTORY = f"""
WITH el AS ({LABEL_ELEMENTS}), now AS ({LATEST_SNAPSHOT_LABELS}),
h AS (
  SELECT issue_id, name, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen, COUNT(DISTINCT event_id) AS n_snapshots
  FROM el WHERE name IS NOT NULL GROUP BY 1, 2
)
SELECT h.*, (now.issue_id IS NOT NULL) AS in_latest FROM h LEFT JOIN now USING (issue_id, name)
"""

LABEL_USAGE = f"""
WITH lab AS ({LABELS_TABLE}), il AS ({ISSUE_LABELS_TABLE}), now AS ({LATEST_SNAPSHOT_LABELS}),
e AS (SELECT label_id, COUNT(DISTINCT issue_id) AS n FROM il GROUP BY 1),
n AS (SELECT name, COUNT(DISTINCT issue_id) AS n FROM now GROUP BY 1)
SELECT lab.label_id, lab.name, COALESCE(e.n, 0) AS n_ever, COALESCE(n.n, 0) AS n_now
FROM lab LEFT JOIN e USING (label_id) LEFT JOIN n USING (name)
"""

LABEL_COLOR_CONFLICTS = f"""
WITH el AS ({LABEL_ELEMENTS})
SELECT name, COUNT(DISTINCT color) AS n_colors, list_sort(list_distinct(list(color))) AS colors,
       COUNT(DISTINCT repo_id) AS n_repos
FROM el WHERE name IS NOT NULL AND color IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT color) >= 2
"""

FLATTEN_EVENT_ENVELOPE = f"""
WITH f AS ({KEYED_FEED})
SELECT ev_id AS event_id, "type" AS event_type, public, ev_time AS event_time, actor.id AS actor_id,
       actor.login AS actor_login, repo.id AS repo_id, repo.name AS repo_name, payload."action" AS "action",
       payload.issue.id AS issue_id, payload."comment".id AS comment_id, timezone('UTC', received_at) AS received_at
FROM f
"""

CAST_EVENT_IDS = """
SELECT id AS id_text, TRY_CAST(NULLIF(regexp_extract(id, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS event_id
FROM (SELECT DISTINCT id FROM activity_feed WHERE id IS NOT NULL)
"""

PARSE_EVENT_TIMES = """
WITH t AS (
  SELECT created_at AS s FROM activity_feed
  UNION SELECT payload.issue.created_at FROM activity_feed
  UNION SELECT payload.issue.updated_at FROM activity_feed
  UNION SELECT payload.issue.closed_at FROM activity_feed
  UNION SELECT payload."comment".created_at FROM activity_feed
  UNION SELECT payload."comment".updated_at FROM activity_feed
)
SELECT s AS time_text,
  CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$')
       THEN timezone('UTC', TRY_CAST(s AS TIMESTAMPTZ)) END AS parsed
FROM t WHERE s IS NOT NULL
"""

EXPLODE_ISSUE_LABELS = f"SELECT issue_id, event_id, position, name, color, url FROM ({LABEL_ELEMENTS})"

UPSERT_ISSUES = f"""
WITH b AS ({ISSUES_TABLE}),
u AS (
  SELECT issue_id, repo_id, user_id, CAST(number AS BIGINT) AS number, title, state, "locked",
         CAST(comments_count AS BIGINT) AS comments_count, timezone('UTC', created_at) AS created_at,
         timezone('UTC', updated_at) AS updated_at, timezone('UTC', closed_at) AS closed_at, body, 0 AS src
  FROM known_issues
  UNION ALL SELECT *, 1 FROM b
), r AS (
  SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY updated_at DESC NULLS LAST, src DESC) AS rn FROM u
)
SELECT issue_id, repo_id, user_id, number, title, state, "locked", comments_count, created_at, updated_at, closed_at, body
FROM r WHERE rn = 1
"""

LABEL_IDS_WITH_REGISTRY = f"""
WITH lab AS ({LABELS_TABLE}),
new AS (SELECT name FROM lab WHERE name NOT IN (SELECT name FROM label_registry)),
m AS (SELECT COALESCE(MAX(label_id), 0) AS top FROM label_registry)
SELECT label_id, name, false AS is_new FROM label_registry
UNION ALL
SELECT m.top + row_number() OVER (ORDER BY name), name, true FROM new, m
"""

READ_LABEL_REGISTRY = "SELECT CAST(label_id AS BIGINT) AS label_id, name, color, url FROM label_registry"

CONFORM_ISSUES = f"""
SELECT issue_id, repo_id, user_id,
       CASE WHEN number BETWEEN -2147483648 AND 2147483647 THEN CAST(number AS INTEGER) END AS number,
       title, state, "locked",
       CASE WHEN comments_count BETWEEN -2147483648 AND 2147483647 THEN CAST(comments_count AS INTEGER) END AS comments_count,
       created_at, updated_at, closed_at, body
FROM ({ISSUES_TABLE})
"""

APPROX_BODY_LENGTH_COUNTS = f"""
SELECT repo_id, COUNT(*) AS n_bodies FROM ({ISSUES_TABLE}) WHERE repo_id IS NOT NULL AND body IS NOT NULL GROUP BY 1
"""


# --- checks ------------------------------------------------------------------------------

TABLE_ROW_COUNTS = f"""
SELECT 'users' AS table_name, COUNT(*) AS n_rows FROM ({USERS_TABLE})
UNION ALL SELECT 'repositories', COUNT(*) FROM ({REPOSITORIES_TABLE})
UNION ALL SELECT 'labels', COUNT(*) FROM ({LABELS_TABLE})
UNION ALL SELECT 'issues', COUNT(*) FROM ({ISSUES_TABLE})
UNION ALL SELECT 'issue_labels', COUNT(*) FROM ({ISSUE_LABELS_TABLE})
UNION ALL SELECT 'comments', COUNT(*) FROM ({COMMENTS_TABLE})
UNION ALL SELECT 'events', COUNT(*) FROM ({EVENTS_TABLE})
UNION ALL SELECT 'payloads', COUNT(*) FROM ({PAYLOADS_TABLE})
"""

_TS_OUT = "({c} < TIMESTAMP '1970-01-01 00:00:01' OR {c} > TIMESTAMP '2038-01-19 03:14:07')"


def _bounds(table: str, sql: str, key: str, checks: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, CAST({key} AS VARCHAR) AS row_key "
        f"FROM t_{table} WHERE {cond}"
        for rule, col, cond in checks
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_VALUE_BOUNDS = (
    "WITH "
    + ", ".join(
        f"t_{n} AS ({q})"
        for n, q in [
            ("users", USERS_TABLE),
            ("repositories", REPOSITORIES_TABLE),
            ("labels", LABELS_TABLE),
            ("issues", ISSUES_TABLE),
            ("issue_labels", ISSUE_LABELS_TABLE),
            ("comments", COMMENTS_TABLE),
            ("events", EVENTS_TABLE),
            ("payloads", PAYLOADS_TABLE),
        ]
    )
    + "\n"
    + "\nUNION ALL\n".join(
        [
            _bounds(
                "users",
                USERS_TABLE,
                "user_id",
                [
                    ("varchar", "login", "length(login) > 100"),
                    ("text", "avatar_url", "strlen(avatar_url) > 65535"),
                    ("text", "url", "strlen(url) > 65535"),
                    ("text", "html_url", "strlen(html_url) > 65535"),
                    ("varchar", "type", 'length("type") > 50'),
                ],
            ),
            _bounds(
                "repositories",
                REPOSITORIES_TABLE,
                "repo_id",
                [("varchar", "name", "length(name) > 255"), ("text", "url", "strlen(url) > 65535")],
            ),
            _bounds(
                "labels",
                LABELS_TABLE,
                "label_id",
                [
                    ("varchar", "name", "length(name) > 100"),
                    ("varchar", "color", "length(color) > 20"),
                    ("text", "url", "strlen(url) > 65535"),
                ],
            ),
            _bounds(
                "issues",
                ISSUES_TABLE,
                "issue_id",
                [
                    ("int", "number", "number NOT BETWEEN -2147483648 AND 2147483647"),
                    ("text", "title", "strlen(title) > 65535"),
                    ("varchar", "state", "length(state) > 20"),
                    ("int", "comments_count", "comments_count NOT BETWEEN -2147483648 AND 2147483647"),
                    ("timestamp", "created_at", _TS_OUT.format(c="created_at")),
                    ("timestamp", "updated_at", _TS_OUT.format(c="updated_at")),
                    ("timestamp", "closed_at", _TS_OUT.format(c="closed_at")),
                    ("text", "body", "strlen(body) > 65535"),
                ],
            ),
            _bounds("issue_labels", ISSUE_LABELS_TABLE, "issue_id || ':' || label_id", [("unsigned", "label_id", "label_id < 0")]),
            _bounds(
                "comments",
                COMMENTS_TABLE,
                "comment_id",
                [
                    ("text", "url", "strlen(url) > 65535"),
                    ("text", "html_url", "strlen(html_url) > 65535"),
                    ("timestamp", "created_at", _TS_OUT.format(c="created_at")),
                    ("timestamp", "updated_at", _TS_OUT.format(c="updated_at")),
                    ("text", "body", "strlen(body) > 65535"),
                ],
            ),
            _bounds(
                "events",
                EVENTS_TABLE,
                "event_id",
                [("varchar", "event_type", "length(event_type) > 50"), ("timestamp", "created_at", _TS_OUT.format(c="created_at"))],
            ),
            _bounds("payloads", PAYLOADS_TABLE, "event_id", [("varchar", "action", 'length("action") > 50')]),
        ]
    )
)

# Per collection: (field, required, kind) as the document validators declare them.
_DOC_FIELDS = {
    "users": [("user_id", 1, "long"), ("login", 1, "string"), ("avatar_url", 0, "string"), ("url", 0, "string"),
              ("html_url", 0, "string"), ("type", 0, "string"), ("site_admin", 0, "bool")],
    "repositories": [("repo_id", 1, "long"), ("name", 1, "string"), ("url", 0, "string")],
    "events": [("event_id", 1, "string"), ("actor_id", 1, "long"), ("repo_id", 1, "long"), ("event_type", 0, "string"),
               ("public", 0, "bool"), ("created_at", 0, "date")],
    "issues": [("issue_id", 1, "long"), ("repo_id", 1, "long"), ("user_id", 1, "long"), ("number", 0, "int"),
               ("title", 0, "string"), ("state", 0, "string"), ("locked", 0, "bool"), ("comments_count", 0, "int"),
               ("created_at", 0, "date"), ("updated_at", 0, "date"), ("closed_at", 0, "date"), ("body", 0, "string")],
    "labels": [("name", 1, "string"), ("label_id", 0, "long"), ("color", 0, "string"), ("url", 0, "string")],
    "issue_labels": [("issue_id", 1, "long"), ("label_id", 1, "long")],
    "comments": [("comment_id", 1, "long"), ("issue_id", 1, "long"), ("user_id", 1, "long"), ("url", 0, "string"),
                 ("html_url", 0, "string"), ("created_at", 0, "date"), ("updated_at", 0, "date"), ("body", 0, "string")],
    "payloads": [("event_id", 1, "string"), ("action", 0, "string")],
}

_ISO_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"


def _doc_ok(field: str, kind: str) -> str:
    t = f"json_type(doc, '$.\"{field}\"')"
    if kind == "long":
        ok = f"{t} = 'BIGINT' OR ({t} = 'UBIGINT' AND TRY_CAST(json_extract_string(doc, '$.\"{field}\"') AS BIGINT) IS NOT NULL)"
    elif kind == "int":
        ok = f"{t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(doc, '$.\"{field}\"') AS INTEGER) IS NOT NULL"
    elif kind == "bool":
        ok = f"{t} = 'BOOLEAN'"
    elif kind == "date":
        v = f"json_extract_string(doc, '$.\"{field}\"')"
        ok = f"{t} = 'VARCHAR' AND regexp_matches({v}, {_ISO_RE}) AND TRY_CAST({v} AS TIMESTAMPTZ) IS NOT NULL"
    else:
        ok = f"{t} = 'VARCHAR'"
    if field == "closed_at":
        ok = f"({ok}) OR {t} = 'NULL'"
    return ok


def _doc_checks() -> str:
    parts = []
    for coll, fields in _DOC_FIELDS.items():
        for field, required, kind in fields:
            t = f"json_type(doc, '$.\"{field}\"')"
            missing = f"SELECT '{coll}', 'missing', '{field}', doc_id FROM good WHERE collection = '{coll}' AND {t} IS NULL"
            wrong = f"SELECT '{coll}', 'type', '{field}', doc_id FROM good WHERE collection = '{coll}' AND {t} IS NOT NULL AND NOT ({_doc_ok(field, kind)})"
            if required:
                parts.append(missing)
            parts.append(wrong)
    return "\nUNION ALL\n".join(parts)


CHECK_DOCUMENT_SCHEMA = f"""
WITH checked AS (
  SELECT doc_id, collection, CASE WHEN json_valid(doc) THEN doc END AS doc FROM collection_docs
), good AS (
  SELECT * FROM checked WHERE json_type(doc) = 'OBJECT'
)
SELECT collection AS table_name, 'unparsable' AS rule, CAST(NULL AS VARCHAR) AS column_name, doc_id AS row_key
FROM checked WHERE doc IS NULL OR json_type(doc) <> 'OBJECT'
UNION ALL
{_doc_checks()}
"""

ISSUE_STATE_TRANSITIONS = f"""
WITH f AS ({KEYED_FEED}),
s AS (
  SELECT payload.issue.id AS issue_id, ev_id AS event_id,
    CASE WHEN regexp_matches(payload.issue.updated_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
         THEN timezone('UTC', TRY_CAST(payload.issue.updated_at AS TIMESTAMPTZ)) END AS changed_at,
    lower(regexp_replace(payload.issue.state, '^\\s+|\\s+$', '', 'g')) AS state
  FROM f
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_id, event_id ORDER BY changed_at DESC NULLS LAST, state DESC NULLS LAST) AS rn
    FROM s WHERE issue_id IS NOT NULL AND event_id IS NOT NULL AND changed_at IS NOT NULL
  ) WHERE rn = 1
), q AS (
  SELECT *, lag(state) OVER (PARTITION BY issue_id ORDER BY changed_at, event_id) AS prev,
         row_number() OVER (PARTITION BY issue_id ORDER BY changed_at, event_id) AS pos
  FROM one
)
SELECT issue_id, event_id, changed_at, state FROM q WHERE pos = 1 OR prev IS DISTINCT FROM state
"""

FEED_QUALITY_SUMMARY = f"""
WITH f AS ({KEYED_FEED}),
r AS (
  SELECT *, CASE WHEN ev_id IS NOT NULL
                 THEN row_number() OVER (PARTITION BY ev_id ORDER BY received_at) > 1 ELSE false END AS is_repeat
  FROM f
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date, COUNT(*) AS n_deliveries,
       COUNT(*) FILTER (WHERE ev_id IS NULL) AS n_bad_id,
       COUNT(*) FILTER (WHERE ev_time IS NULL) AS n_bad_time,
       COUNT(*) FILTER (WHERE actor.id IS NULL) AS n_no_actor,
       COUNT(*) FILTER (WHERE repo.id IS NULL) AS n_no_repo,
       COUNT(*) FILTER (WHERE is_repeat) AS n_repeats
FROM r GROUP BY 1
"""

COMMENT_EDIT_HISTORY = f"""
WITH f AS ({KEYED_FEED}),
c AS (
  SELECT payload."comment".id AS comment_id,
    CASE WHEN regexp_matches(payload."comment".updated_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
         THEN timezone('UTC', TRY_CAST(payload."comment".updated_at AS TIMESTAMPTZ)) END AS updated_at,
    payload."comment".body AS body, ev_time
  FROM f
), v AS (
  SELECT comment_id, updated_at, body, MIN(ev_time) AS first_seen, COUNT(*) AS n_deliveries
  FROM c WHERE comment_id IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY comment_id ORDER BY updated_at ASC NULLS FIRST,
                                    first_seen ASC NULLS LAST, body ASC NULLS FIRST) AS INTEGER) AS version,
         COUNT(*) OVER (PARTITION BY comment_id) AS n_versions
  FROM v
)
SELECT comment_id, version, updated_at, body, first_seen, n_deliveries FROM n WHERE n_versions >= 2
"""

ISSUE_LABEL_CHANGES = f"""
WITH f AS ({KEYED_FEED}),
s AS (
  SELECT payload.issue.id AS issue_id, ev_id AS event_id,
    CASE WHEN regexp_matches(payload.issue.updated_at, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
         THEN timezone('UTC', TRY_CAST(payload.issue.updated_at AS TIMESTAMPTZ)) END AS changed_at,
    COALESCE(list_sort(list_distinct(list_filter(list_transform(payload.issue.labels, lambda x: x.name), lambda y: y IS NOT NULL))),
             CAST([] AS VARCHAR[])) AS names
  FROM f
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_id, event_id ORDER BY changed_at DESC NULLS LAST, names DESC NULLS LAST) AS rn
    FROM s WHERE issue_id IS NOT NULL AND event_id IS NOT NULL AND changed_at IS NOT NULL
  ) WHERE rn = 1
), q AS (
  SELECT *, COALESCE(lag(names) OVER (PARTITION BY issue_id ORDER BY changed_at, event_id), CAST([] AS VARCHAR[])) AS prev
  FROM one
)
SELECT issue_id, event_id, changed_at, unnest(list_filter(names, lambda n: NOT list_contains(prev, n))) AS name, 'added' AS change FROM q
UNION ALL
SELECT issue_id, event_id, changed_at, unnest(list_filter(prev, lambda n: NOT list_contains(names, n))) AS name, 'removed' AS change FROM q
"""
