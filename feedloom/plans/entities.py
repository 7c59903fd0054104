"""Builders of the eight target tables from the event feed.

Every builder takes the delivered feed (nested rows, with or without the
parsed event keys) and returns one table with a fixed, typed schema, also
when the batch has no rows or lacks whole sub-objects. Whenever a key occurs
more than once (snapshots of one issue, redeliveries of one event), a single
whole row survives by a total order, so the result never depends on input
order or partitioning and never blends columns of different rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.parse import parse_instant
from feedloom.model import LABEL, SPECS, TABLE_NAMES, USER, built_schema
from feedloom.operators.dedup import keep_first, latest_first
from feedloom.operators.keys import assign_keys
from feedloom.operators.relational import lookup_keys
from feedloom.sources.feed import EVENT_ID, EVENT_TIME, with_event_keys

# Rank of each role when one user's mentions tie: comment author first.
ROLE_RANK = {"comment": 3, "issue": 2, "actor": 1}
LABELS_TYPE = T.ArrayType(LABEL)
PROFILE_FIELDS = ("login", "avatar_url", "url", "html_url", "type", "site_admin")


def keyed(feed: DataFrame) -> DataFrame:
    """The feed with parsed event id and time, added once."""
    if EVENT_ID in feed.columns and EVENT_TIME in feed.columns:
        return feed
    return with_event_keys(feed)


def as_table(df: DataFrame, table: str) -> DataFrame:
    """The columns of ``table`` from ``df``, in order and with the built types."""
    schema = built_schema(SPECS[table])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def user_mentions(feed: DataFrame) -> DataFrame:
    """Every appearance of a user: as actor, issue author or comment author.

    One row per mention (repeated deliveries repeat it), with the profile
    fields exactly as that appearance shows them. All three roles come from
    a single scan through one generator.
    """
    f = keyed(feed)

    def role(name: str, path: str):
        return F.struct(
            F.lit(name).alias("role"),
            *[F.col(f"{path}.{fld.name}").alias(fld.name) for fld in USER.fields],
        )

    mentions = f.select(
        F.col(EVENT_ID).alias("event_id"),
        F.col(EVENT_TIME).alias("event_time"),
        F.inline(
            F.array(
                role("actor", "actor"),
                role("issue", "payload.issue.user"),
                role("comment", "payload.comment.user"),
            )
        ),
    )
    return mentions.where(F.col("id").isNotNull()).select(
        "role",
        "event_id",
        "event_time",
        F.col("id").alias("user_id"),
        *PROFILE_FIELDS,
    )


def user_candidates(feed: DataFrame) -> DataFrame:
    """Mentions with the columns that rank them: filled profile fields and role."""
    m = user_mentions(feed)
    filled = sum(F.col(c).isNotNull().cast("int") for c in PROFILE_FIELDS)
    rank = F.lit(ROLE_RANK["actor"])
    for name in ("issue", "comment"):
        rank = F.when(F.col("role") == name, ROLE_RANK[name]).otherwise(rank)
    return m.withColumns({"_filled": filled, "_role_rank": rank})


def user_order():
    """Survivor order among mentions of one user: fullest, latest, then by role."""
    return latest_first("_filled", "event_time", "event_id", "_role_rank", *PROFILE_FIELDS)


def users(feed: DataFrame) -> DataFrame:
    """One row per user id, keeping the fullest, then latest, profile whole."""
    return as_table(keep_first(user_candidates(feed), ["user_id"], user_order()), "users")


def repository_candidates(feed: DataFrame) -> DataFrame:
    """Repository id, name and URL of every delivery, with its event id and time."""
    f = keyed(feed)
    return f.select(
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("name"),
        F.col("repo.url").alias("url"),
        EVENT_TIME,
        EVENT_ID,
    ).where(F.col("repo_id").isNotNull())


def repository_order():
    return latest_first(EVENT_TIME, EVENT_ID, "name", "url")


def repositories(feed: DataFrame) -> DataFrame:
    """One row per repository id with the name and URL of its latest event."""
    return as_table(keep_first(repository_candidates(feed), ["repo_id"], repository_order()), "repositories")


def issue_snapshots(feed: DataFrame, with_labels: bool = False) -> DataFrame:
    """One row per delivery that carries an issue, with its columns parsed.

    Keeps the event id and time beside the issue columns; they order the
    snapshots of one issue. ``with_labels`` adds the snapshot's label array
    as ``labels``.
    """
    f = keyed(feed)
    p = "payload.issue"
    extra = [F.col(f"{p}.labels").alias("labels")] if with_labels else []
    return f.select(
        F.col(f"{p}.id").alias("issue_id"),
        F.col("repo.id").alias("repo_id"),
        F.col(f"{p}.user.id").alias("user_id"),
        F.col(f"{p}.number").alias("number"),
        F.col(f"{p}.title").alias("title"),
        F.col(f"{p}.state").alias("state"),
        F.col(f"{p}.locked").alias("locked"),
        F.col(f"{p}.comments").alias("comments_count"),
        parse_instant(F.col(f"{p}.created_at")).alias("created_at"),
        parse_instant(F.col(f"{p}.updated_at")).alias("updated_at"),
        parse_instant(F.col(f"{p}.closed_at")).alias("closed_at"),
        F.col(f"{p}.body").alias("body"),
        F.col(EVENT_TIME),
        F.col(EVENT_ID),
        *extra,
    ).where(F.col("issue_id").isNotNull())


ISSUE_ORDER_REST = ("repo_id", "user_id", "number", "title", "state", "locked", "comments_count", "created_at", "closed_at", "body")


def issue_order():
    """Survivor order among snapshots of one issue."""
    return latest_first("updated_at", EVENT_TIME, EVENT_ID, *ISSUE_ORDER_REST)


def issues(feed: DataFrame) -> DataFrame:
    """One row per issue id: the most recently updated snapshot, kept whole."""
    return as_table(keep_first(issue_snapshots(feed), ["issue_id"], issue_order()), "issues")


def comment_versions(feed: DataFrame, include_urls: bool = False) -> DataFrame:
    """One row per delivery that carries a comment, linked to its issue.

    ``url`` and ``html_url`` stay null unless ``include_urls`` is set, matching
    the established load, which never filled them.
    """
    f = keyed(feed)
    p = "payload.comment"
    url = F.col(f"{p}.url") if include_urls else F.lit(None).cast("string")
    html = F.col(f"{p}.html_url") if include_urls else F.lit(None).cast("string")
    return f.select(
        F.col(f"{p}.id").alias("comment_id"),
        F.col("payload.issue.id").alias("issue_id"),
        F.col(f"{p}.user.id").alias("user_id"),
        url.alias("url"),
        html.alias("html_url"),
        parse_instant(F.col(f"{p}.created_at")).alias("created_at"),
        parse_instant(F.col(f"{p}.updated_at")).alias("updated_at"),
        F.col(f"{p}.body").alias("body"),
        F.col(EVENT_TIME),
        F.col(EVENT_ID),
    ).where(F.col("comment_id").isNotNull())


def comment_order():
    return latest_first("updated_at", EVENT_TIME, EVENT_ID, "issue_id", "user_id", "url", "html_url", "created_at", "body")


def comments(feed: DataFrame, include_urls: bool = False) -> DataFrame:
    """One row per comment id: the latest version, linked to its issue."""
    rows = comment_versions(feed, include_urls)
    return as_table(keep_first(rows, ["comment_id"], comment_order()), "comments")


DELIVERY_ORDER = ("event_type", "public", "actor_id", "repo_id", "action", "issue_id", "comment_id")


def delivery_rows(feed: DataFrame) -> DataFrame:
    """Envelope and payload links of each delivery with a numeric event id."""
    f = keyed(feed)
    return f.select(
        F.col(EVENT_ID).alias("event_id"),
        F.col("type").alias("event_type"),
        F.col("public").alias("public"),
        F.col(EVENT_TIME).alias("created_at"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.id").alias("repo_id"),
        F.col("payload.action").alias("action"),
        F.col("payload.issue.id").alias("issue_id"),
        F.col("payload.comment.id").alias("comment_id"),
    ).where(F.col("event_id").isNotNull())


def delivery_order():
    return latest_first("created_at", *DELIVERY_ORDER)


def deliveries(feed: DataFrame) -> DataFrame:
    """One delivery per event id, chosen once for both events and payloads."""
    return keep_first(delivery_rows(feed), ["event_id"], delivery_order())


def events(feed: DataFrame) -> DataFrame:
    """One envelope row per numeric event id; redeliveries add nothing."""
    return as_table(deliveries(feed), "events")


def payloads(feed: DataFrame) -> DataFrame:
    """One row per numeric event id with its action, issue and comment ids."""
    return as_table(deliveries(feed), "payloads")


def label_elements(feed: DataFrame) -> DataFrame:
    """One row per label element on an issue snapshot, with its 1-based position.

    Null and empty arrays give nothing; elements with null names are kept here.
    """
    f = keyed(feed)
    labels = F.col("payload.issue.labels")
    rows = f.select(
        F.col("payload.issue.id").alias("issue_id"),
        F.col(EVENT_ID).alias("event_id"),
        F.col(EVENT_TIME).alias("event_time"),
        F.col("repo.id").alias("repo_id"),
        labels.alias("labels"),
    ).where(F.col("issue_id").isNotNull())
    out = rows.select(
        "issue_id", "event_id", "event_time", "repo_id", F.posexplode("labels").alias("position", "label")
    )
    return out.select(
        "issue_id",
        "event_id",
        "event_time",
        "repo_id",
        (F.col("position") + 1).cast("int").alias("position"),
        *[F.col(f"label.{fld.name}").alias(fld.name) for fld in LABEL.fields],
    )


def label_candidates(feed: DataFrame) -> DataFrame:
    """Label elements with a name, with the event time and id that rank them."""
    return label_elements(feed).where(F.col("name").isNotNull()).select("name", "color", "url", "event_time", "event_id")


def label_order():
    return latest_first("event_time", "event_id", "color", "url")


def label_rows(feed: DataFrame) -> DataFrame:
    """One row per distinct label name with the element kept for it."""
    return keep_first(label_candidates(feed), ["name"], label_order()).select("name", "color", "url")


def labels(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct exact label name, ids 1..n in code-point order of name.

    Names are compared exactly: case, white space and Unicode form count.
    With ``existing`` (label_id, name) the known names keep their ids and new
    names are numbered after the largest one.
    """
    kept = label_rows(feed)
    ids = assign_keys(kept.select("name"), "name", "label_id", existing=existing)
    return as_table(kept.join(ids.select("name", "label_id"), "name"), "labels")


def issue_label_names(feed: DataFrame) -> DataFrame:
    """Distinct (issue_id, name) pairs over all snapshots of every issue."""
    return label_elements(feed).where(F.col("name").isNotNull()).select("issue_id", "name").distinct()


# Copies of the labels table in the bridge's name lookup: a name carried by a
# large share of issues is joined in this many tasks.
LABEL_LOOKUP_SALT = 16


def issue_labels(feed: DataFrame, keyed_labels: DataFrame | None = None) -> DataFrame:
    """Every label an issue carried in any snapshot, by label id.

    The name lookup is salted, so a label on a large share of all issues is
    spread over several tasks.
    """
    lab = keyed_labels if keyed_labels is not None else labels(feed)
    pairs = lookup_keys(issue_label_names(feed), lab, "name", "label_id", salt=LABEL_LOOKUP_SALT)
    return as_table(pairs, "issue_labels")


def row_keys(feed: DataFrame) -> DataFrame:
    """(table_name, id, name): the key of every row of the tables, once for each time the feed names it.

    Labels are keyed by name and the bridge by issue id and name. Payloads have
    the keys of events and are left out.
    """
    f = keyed(feed)

    def key(table: str, id: Column, name: Column) -> Column:
        return F.struct(F.lit(table).alias("table_name"), id.cast("bigint").alias("id"), name.cast("string").alias("name"))

    ids = {
        "users": ["actor.id", "payload.issue.user.id", "payload.comment.user.id"],
        "repositories": ["repo.id"],
        "issues": ["payload.issue.id"],
        "comments": ["payload.comment.id"],
        "events": [EVENT_ID],
    }
    issue = F.col("payload.issue.id")
    names = F.coalesce(F.when(issue.isNotNull(), F.filter("payload.issue.labels.name", lambda n: n.isNotNull())), F.array().cast("array<string>"))
    keys = F.concat(
        F.array(*[key(table, F.col(path), F.lit(None)) for table, paths in ids.items() for path in paths]),
        F.transform(names, lambda n: key("labels", F.lit(None), n)),
        F.transform(names, lambda n: key("issue_labels", issue, n)),
    )
    return f.select(F.inline(keys)).where(F.col("id").isNotNull() | F.col("name").isNotNull())


def table_sizes(feed: DataFrame) -> DataFrame:
    """(table_name, n_rows) of the eight tables, counted by their keys in one scan that reads no texts."""
    distinct = row_keys(feed).distinct()
    counts = [
        F.struct(F.lit(t).alias("table_name"), F.count_if(F.col("table_name") == ("events" if t == "payloads" else t)).alias("n_rows"))
        for t in TABLE_NAMES
    ]
    return distinct.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def build_tables(feed: DataFrame, include_urls: bool = False) -> dict[str, DataFrame]:
    """All eight tables, in load order, sharing one parsed feed and one label numbering."""
    f = keyed(feed)
    lab = labels(f)
    tables = {
        "users": users(f),
        "repositories": repositories(f),
        "labels": lab,
        "issues": issues(f),
        "issue_labels": issue_labels(f, lab),
        "comments": comments(f, include_urls),
        "events": events(f),
        "payloads": payloads(f),
    }
    assert tuple(tables) == TABLE_NAMES
    return tables
