"""Reports over the feed and the built tables.

Activity per repository and day, top repositories, user summaries, issue
life cycles, delivery quality (redeliveries, late arrivals), drift between
the target and the feed, and label usage. All are aggregations and joins in
Spark; per-key work is bounded (partial aggregation before every shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.folding import folded
from feedloom.functions.parse import clean_state, hours_between, parse_instant, utc_date
from feedloom.operators.dedup import keep_first, latest_first
from feedloom.operators.sequence import with_previous
from feedloom.plans import entities as E
from feedloom.sources.feed import EVENT_ID, EVENT_TIME


# --- events ---------------------------------------------------------------------


def repo_daily_activity(events: DataFrame) -> DataFrame:
    """Events per repository, UTC day and event type (null type is its own group)."""
    return (
        events.where(F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("repo_id", utc_date("created_at").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def contributor_retention(events: DataFrame) -> DataFrame:
    """Per repository and joining week, how many of those who joined are active in later weeks.

    Weeks begin on Monday, 00:00 UTC. An actor joins with their earliest event
    in the repository; its type doesn't matter. Actors are reduced to their
    distinct weeks before they are grouped, so busy ones cost no more than others.
    """
    week = F.trunc(utc_date("created_at"), "week")
    active = (
        events.where(F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("repo_id", "actor_id")
        .agg(F.collect_set(week).alias("weeks"))
        .select("repo_id", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("repo_id", "cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_active"))
    joined = F.max(F.when(F.col("weeks_later") == 0, F.col("n_active"))).over(Window.partitionBy("repo_id", "cohort_week"))
    return counts.withColumn("n_members", joined).select(
        "repo_id", "cohort_week", "weeks_later", "n_members", "n_active", (F.col("n_active") / F.col("n_members")).alias("share")
    )


def activity_anomalies(events: DataFrame, least_score: float = 5.0) -> DataFrame:
    """Days on which a repository had far more events than is usual for it.

    The usual level is the median of a repository's daily counts from its first
    day to its last. Days on which only others had events count as 0; days
    without any event at all are left out, as they tell of a gap in the feed.
    The score is the excess over the usual level in units of its square root
    (at least 1). Days without events are not made into rows: they stand first
    among the sorted counts, so their number is enough to find the median.
    """
    days = (
        events.where(F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("repo_id", utc_date("created_at").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    # One row per calendar day, so the ordered window stays small.
    numbers = days.select("event_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("event_date")))
    counts = F.array_sort(F.collect_list(F.struct("n_events", "event_date")))
    per_repo = (
        days.join(numbers, "event_date")
        .groupBy("repo_id")
        .agg(counts.alias("counts"), (F.max("day") - F.min("day") + 1).alias("n_days"))
        .withColumn("n_empty", F.col("n_days") - F.size("counts"))
    )

    def nth(place: Column) -> Column:
        return F.coalesce(F.get(F.col("counts.n_events"), (place - F.col("n_empty") - 1).cast("int")), F.lit(0))

    usual = (nth(F.floor((F.col("n_days") + 1) / 2)) + nth(F.floor((F.col("n_days") + 2) / 2))) / 2
    score = (F.col("n_events") - F.col("usual_level")) / F.sqrt(F.greatest("usual_level", F.lit(1.0)))
    return (
        per_repo.select("repo_id", usual.alias("usual_level"), F.inline("counts"))
        .select("repo_id", "event_date", "n_events", "usual_level", score.alias("score"))
        .where(F.col("score") >= least_score)
    )


def top_repositories(events: DataFrame, repositories: DataFrame, k: int = 10) -> DataFrame:
    """Per event type, the k repositories with the most events, with current names.

    Ties go to the smaller repo_id. The per-type ranking keeps at most k rows
    per type in each task before the shuffle.
    """
    counts = (
        events.where(F.col("event_type").isNotNull() & F.col("repo_id").isNotNull())
        .groupBy("event_type", "repo_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    w = Window.partitionBy("event_type").orderBy(F.col("n_events").desc(), F.col("repo_id").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = repositories.select("repo_id", F.col("name").alias("repo_name"))
    return top.join(names, "repo_id", "left").select(
        "event_type", F.col("rank").cast("int").alias("rank"), "repo_id", "repo_name", "n_events"
    )


def user_activity_summary(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per acting user: events by kind, repositories touched, first and last activity."""
    per_user = (
        events.where(F.col("actor_id").isNotNull())
        .groupBy(F.col("actor_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count(F.when(F.col("event_type") == "IssuesEvent", 1)).alias("n_issue_events"),
            F.count(F.when(F.col("event_type") == "IssueCommentEvent", 1)).alias("n_comment_events"),
            F.countDistinct("repo_id").alias("n_repos"),
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
        )
    )
    return per_user.join(users.select("user_id", "login"), "user_id", "left").select(
        "user_id", "login", "n_events", "n_issue_events", "n_comment_events", "n_repos", "first_event_at", "last_event_at"
    )


def late_arrival_report(feed: DataFrame, events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: events, those first received over an hour late, worst delay."""
    f = E.keyed(feed)
    first_seen = (
        f.where(F.col(EVENT_ID).isNotNull())
        .groupBy(F.col(EVENT_ID).alias("event_id"))
        .agg(F.min("received_at").alias("first_received"))
    )
    delays = (
        events.where(F.col("created_at").isNotNull())
        .join(first_seen, "event_id")
        .select(
            utc_date("created_at").alias("event_date"),
            F.floor((F.unix_micros("first_received") - F.unix_micros("created_at")) / 1_000_000).alias("delay"),
        )
    )
    return delays.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("delay") > late_seconds, 1)).alias("n_late"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    )


def bot_activity_share(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per UTC day: events, events by bot accounts (user type exactly 'Bot') and the share."""
    bots = users.where(F.col("type") == "Bot").select(F.col("user_id").alias("actor_id"), F.lit(True).alias("_bot"))
    daily = (
        events.where(F.col("created_at").isNotNull())
        .join(bots, "actor_id", "left")
        .groupBy(utc_date("created_at").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("_bot"), 1)).alias("n_bot_events"))
    )
    return daily.withColumn("bot_share", F.col("n_bot_events") / F.col("n_events"))


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Event ids delivered more than once: deliveries, distinct versions, first and last arrival.

    Versions compare every column except ``received_at``; identical rows are
    separate deliveries of one version. Each delivery's content is reduced to
    a SHA-256 digest of its JSON text before the shuffle, so a version costs
    32 bytes there rather than the whole event.
    """
    f = E.keyed(feed)
    content = F.struct(*[F.col(c) for c in feed.columns if c not in ("received_at", EVENT_ID, EVENT_TIME)])
    digest = F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)
    return (
        f.where(F.col(EVENT_ID).isNotNull())
        .select(F.col(EVENT_ID).alias("event_id"), digest.alias("_version"), "received_at")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.countDistinct("_version").alias("n_versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_deliveries") > 1)
    )


# --- issues ---------------------------------------------------------------------


def issue_time_to_close(issues: DataFrame) -> DataFrame:
    """Per repository: closed issues and how many hours they stayed open."""
    closed = issues.where(
        F.col("repo_id").isNotNull()
        & F.col("created_at").isNotNull()
        & F.col("closed_at").isNotNull()
        & (F.col("closed_at") >= F.col("created_at"))
        & (clean_state("state") == "closed")
    ).withColumn("_hours", hours_between("closed_at", "created_at"))
    return closed.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_closed"), F.avg("_hours").alias("avg_hours"), F.max("_hours").alias("max_hours")
    )


def repo_issue_backlog(issues: DataFrame) -> DataFrame:
    """Per repository: open, closed and other issues, and the oldest open one."""
    s = clean_state("state")
    return (
        issues.where(F.col("repo_id").isNotNull())
        .withColumn("_s", s)
        .groupBy("repo_id")
        .agg(
            F.count(F.when(F.col("_s") == "open", 1)).alias("n_open"),
            F.count(F.when(F.col("_s") == "closed", 1)).alias("n_closed"),
            F.count(F.when(F.col("_s").isNull() | ~F.col("_s").isin("open", "closed"), 1)).alias("n_other"),
            F.min(F.when(F.col("_s") == "open", F.col("created_at"))).alias("oldest_open_created_at"),
        )
    )


def issue_first_response(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """How soon each issue got its first comment from someone other than its author."""
    i = issues.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull()).select(
        "issue_id", "repo_id", F.col("user_id").alias("_author"), F.col("created_at").alias("_opened")
    )
    c = comments.where(
        F.col("issue_id").isNotNull() & F.col("created_at").isNotNull() & F.col("user_id").isNotNull()
    ).select("issue_id", F.col("user_id").alias("_commenter"), F.col("created_at").alias("_at"))
    first = (
        c.join(i, "issue_id")
        .where(F.col("_commenter") != F.col("_author"))
        .groupBy("issue_id", "repo_id", "_opened")
        .agg(F.min("_at").alias("first_response_at"))
    )
    return first.select(
        "issue_id", "repo_id", "first_response_at", hours_between("first_response_at", "_opened").alias("hours_to_first_response")
    )


def comment_count_drift(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues whose reported comment count differs from the comments loaded for them."""
    loaded = comments.where(F.col("issue_id").isNotNull()).groupBy("issue_id").agg(F.count(F.lit(1)).alias("loaded"))
    joined = issues.select("issue_id", F.col("comments_count").alias("reported")).join(loaded, "issue_id", "left")
    out = joined.select(
        "issue_id", "reported", F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("loaded")
    ).withColumn("difference", F.col("reported") - F.col("loaded"))
    return out.where(F.col("reported").isNull() | (F.col("reported") != F.col("loaded")))


def repo_contributor_counts(events: DataFrame, issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per repository: distinct actors, issue authors and commenters on its issues."""
    actors = events.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(F.countDistinct("actor_id").alias("n_actors"))
    authors = issues.where(F.col("repo_id").isNotNull()).groupBy("repo_id").agg(
        F.countDistinct("user_id").alias("n_issue_authors")
    )
    issue_repo = issues.where(F.col("repo_id").isNotNull()).select("issue_id", "repo_id")
    commenters = (
        comments.where(F.col("issue_id").isNotNull())
        .select("issue_id", "user_id")
        .join(issue_repo, "issue_id")
        .groupBy("repo_id")
        .agg(F.countDistinct("user_id").alias("n_commenters"))
    )
    out = actors.join(authors, "repo_id", "full").join(commenters, "repo_id", "left")
    return out.select(
        "repo_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_actors", "n_issue_authors", "n_commenters")],
    )


def issue_state_transitions(feed: DataFrame) -> DataFrame:
    """Each issue's first snapshot and every later change of its state.

    A snapshot is one (issue_id, event_id) with a parsable ``updated_at``;
    repeated deliveries are one snapshot. Snapshots are ordered by
    ``updated_at`` then event id; the state is trimmed and lower-cased, and a
    null state differs from any text. The order is followed without sending
    all snapshots of one issue to one task (see
    :func:`feedloom.operators.sequence.with_previous`).
    """
    f = E.keyed(feed)
    snaps = f.select(
        F.col("payload.issue.id").alias("issue_id"),
        F.col(EVENT_ID).alias("event_id"),
        parse_instant(F.col("payload.issue.updated_at")).alias("changed_at"),
        clean_state(F.col("payload.issue.state")).alias("state"),
    ).where(F.col("issue_id").isNotNull() & F.col("event_id").isNotNull() & F.col("changed_at").isNotNull())
    one = keep_first(snaps, ["issue_id", "event_id"], latest_first("changed_at", "state"))
    seq = with_previous(one, "issue_id", ["changed_at", "event_id"], ["state"])
    changed = F.col("is_first") | ~F.col("prev_state").eqNullSafe(F.col("state"))
    return seq.where(changed).select("issue_id", "event_id", "changed_at", "state")


# --- users and repositories -------------------------------------------------------


def repo_rename_history(feed: DataFrame) -> DataFrame:
    """Names of each repository that has gone by more than one, with when each was seen."""
    f = E.keyed(feed)
    named = f.select(
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("name"),
        F.col(EVENT_TIME).alias("t"),
    ).where(F.col("repo_id").isNotNull() & F.col("name").isNotNull())
    per_name = named.groupBy("repo_id", "name").agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"), F.count(F.lit(1)).alias("n_rows")
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("repo_id"))
    return per_name.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


def user_login_history(mentions: DataFrame) -> DataFrame:
    """Logins of each account that has used more than one, with when each was seen."""
    per_login = (
        mentions.where(F.col("user_id").isNotNull() & F.col("login").isNotNull())
        .groupBy("user_id", "login")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count(F.lit(1)).alias("n_mentions"),
        )
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return per_login.withColumn("_n", n).where(F.col("_n") >= 2).drop("_n")


PROFILE_COLUMNS = ("login", "avatar_url", "url", "html_url", "type", "site_admin")


def target_drift_users(known: DataFrame, built: DataFrame) -> DataFrame:
    """Users in both the target and the feed whose profile columns differ, naming them."""
    k = known.select("user_id", *[F.col(c).alias(f"old_{c}") for c in PROFILE_COLUMNS])
    b = built.select("user_id", *[F.col(c).alias(f"new_{c}") for c in PROFILE_COLUMNS])
    both = k.join(b, "user_id")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in PROFILE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        both.select("user_id", changed.alias("changed"), "old_login", "new_login")
        .where(F.size("changed") > 0)
    )


# --- labels -------------------------------------------------------------------------


def current_issue_labels(feed: DataFrame) -> DataFrame:
    """Labels each issue carries in its latest snapshot (exact names).

    The latest snapshot is the one the issues table keeps; snapshots tied on
    every ordering column all count, their label arrays combined.
    """
    snaps = E.issue_snapshots(feed, with_labels=True)
    w = Window.partitionBy("issue_id").orderBy(*E.issue_order())
    latest = snaps.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
    return (
        latest.select("issue_id", F.explode("labels.name").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


def issue_label_history(feed: DataFrame) -> DataFrame:
    """When each label was first and last seen on each issue, and whether it is still there."""
    el = E.label_elements(feed).where(F.col("name").isNotNull())
    hist = el.groupBy("issue_id", "name").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("event_id").alias("n_snapshots"),
    )
    now = current_issue_labels(feed).withColumn("in_latest", F.lit(True))
    return hist.join(now, ["issue_id", "name"], "left").select(
        "issue_id", "name", "first_seen", "last_seen", "n_snapshots", F.coalesce("in_latest", F.lit(False)).alias("in_latest")
    )


def label_usage(labels: DataFrame, issue_labels: DataFrame, current: DataFrame) -> DataFrame:
    """Per label: issues that ever carried it and issues whose latest snapshot does."""
    ever = issue_labels.groupBy("label_id").agg(F.countDistinct("issue_id").alias("n_ever"))
    now = current.groupBy("name").agg(F.countDistinct("issue_id").alias("n_now"))
    return (
        labels.select("label_id", "name")
        .join(ever, "label_id", "left")
        .join(now, "name", "left")
        .select(
            "label_id",
            "name",
            F.coalesce("n_ever", F.lit(0)).cast("bigint").alias("n_ever"),
            F.coalesce("n_now", F.lit(0)).cast("bigint").alias("n_now"),
        )
    )


def label_color_conflicts(feed: DataFrame) -> DataFrame:
    """Label names seen with more than one exact color, and in how many repositories."""
    el = E.label_elements(feed).where(F.col("name").isNotNull() & F.col("color").isNotNull())
    return (
        el.groupBy("name")
        .agg(
            F.countDistinct("color").alias("n_colors"),
            F.array_sort(F.collect_set("color")).alias("colors"),
            F.countDistinct("repo_id").alias("n_repos"),
        )
        .where(F.col("n_colors") >= 2)
    )


def label_name_collisions(labels: DataFrame) -> DataFrame:
    """Exact label names that a case- and accent-insensitive target would merge."""
    f = labels.select("name", "label_id", folded("name").alias("folded"))
    n = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return f.withColumn("_n", n).where(F.col("_n") >= 2).select("folded", "name", "label_id")


# --- feed health and label edits -----------------------------------------------------


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per UTC arrival day: deliveries, and how many were unusable or repeated.

    ``n_bad_id`` have no numeric event id, ``n_bad_time`` no readable event
    time, ``n_no_actor`` / ``n_no_repo`` lack the actor or repository id, and
    ``n_repeats`` are deliveries of an event id that had already arrived
    (identical copies at the same instant count after the first).
    """
    f = E.keyed(feed)
    keyed_rows = f.where(F.col(EVENT_ID).isNotNull())
    order = Window.partitionBy(EVENT_ID).orderBy("received_at")
    repeats = keyed_rows.withColumn("_repeat", F.row_number().over(order) > 1)
    rows = repeats.unionByName(f.where(F.col(EVENT_ID).isNull()).withColumn("_repeat", F.lit(False)))
    actor = F.col("actor.id")
    repo = F.col("repo.id")
    return rows.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col(EVENT_ID).isNull(), 1)).alias("n_bad_id"),
        F.count(F.when(F.col(EVENT_TIME).isNull(), 1)).alias("n_bad_time"),
        F.count(F.when(actor.isNull(), 1)).alias("n_no_actor"),
        F.count(F.when(repo.isNull(), 1)).alias("n_no_repo"),
        F.count(F.when(F.col("_repeat"), 1)).alias("n_repeats"),
    )


def issue_label_changes(feed: DataFrame) -> DataFrame:
    """Labels added to or removed from each issue between consecutive snapshots.

    Snapshots are distinct (issue_id, event_id) with a readable
    ``updated_at``, ordered by it and then by event id; the first snapshot
    of an issue reports its labels as added. Names compare exactly.
    """
    snaps = E.issue_snapshots(feed, with_labels=True).where(
        F.col(EVENT_ID).isNotNull() & F.col("updated_at").isNotNull()
    )
    names = F.array_sort(F.array_distinct(F.filter(F.col("labels.name"), lambda x: x.isNotNull())))
    s = snaps.select(
        "issue_id",
        F.col(EVENT_ID).alias("event_id"),
        F.col("updated_at").alias("changed_at"),
        F.coalesce(names, F.array().cast("array<string>")).alias("names"),
    )
    one = keep_first(s, ["issue_id", "event_id"], latest_first("changed_at", "names"))
    seq = with_previous(one, "issue_id", ["changed_at", "event_id"], ["names"])
    prev = F.coalesce(F.col("prev_names"), F.array().cast("array<string>"))
    added = seq.select("issue_id", "event_id", "changed_at", F.explode(F.array_except("names", prev)).alias("name"), F.lit("added").alias("change"))
    removed = seq.select(
        "issue_id", "event_id", "changed_at", F.explode(F.array_except(prev, "names")).alias("name"), F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def comment_edit_history(feed: DataFrame) -> DataFrame:
    """The distinct versions of every comment that was edited or deleted.

    A version is a distinct (updated_at, body) among the deliveries carrying
    the comment. Output, for comments with two or more versions, one row per
    version: ``version`` (1-based, by updated_at with unreadable times first,
    then first sighting, then body), ``updated_at``, ``body``, ``first_seen``
    (earliest event time showing it) and ``n_deliveries``.
    """
    rows = E.comment_versions(feed).select("comment_id", "updated_at", "body", F.col(EVENT_TIME).alias("t"))
    versions = rows.groupBy("comment_id", "updated_at", "body").agg(
        F.min("t").alias("first_seen"), F.count(F.lit(1)).alias("n_deliveries")
    )
    order = Window.partitionBy("comment_id").orderBy(
        F.col("updated_at").asc_nulls_first(), F.col("first_seen").asc_nulls_last(), F.col("body").asc_nulls_first()
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("comment_id"))
    return (
        versions.withColumn("version", F.row_number().over(order).cast("int"))
        .withColumn("_n", n)
        .where(F.col("_n") >= 2)
        .select("comment_id", "version", "updated_at", "body", "first_seen", "n_deliveries")
    )
