"""Flat views of the delivered feed: envelopes, parsed ids and times, label elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parse import parse_instant, parse_long
from feedloom.plans import entities as E
from feedloom.sources.feed import EVENT_ID, EVENT_TIME, conform_feed

TIME_PATHS = (
    "created_at",
    "payload.issue.created_at",
    "payload.issue.updated_at",
    "payload.issue.closed_at",
    "payload.comment.created_at",
    "payload.comment.updated_at",
)


def flatten_envelope(feed: DataFrame) -> DataFrame:
    """One row per delivery with its nested fields as plain columns.

    A null struct anywhere on a path gives null; strings are copied as given.
    """
    f = E.keyed(feed)
    return f.select(
        F.col(EVENT_ID).alias("event_id"),
        F.col("type").alias("event_type"),
        "public",
        F.col(EVENT_TIME).alias("event_time"),
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("payload.action").alias("action"),
        F.col("payload.issue.id").alias("issue_id"),
        F.col("payload.comment.id").alias("comment_id"),
        "received_at",
    )


def event_id_texts(feed: DataFrame) -> DataFrame:
    """Each distinct non-null id text and the 64-bit integer it reads as (else null)."""
    return (
        conform_feed(feed).select(F.col("id").alias("id_text"))
        .where(F.col("id_text").isNotNull())
        .distinct()
        .select("id_text", parse_long("id_text").alias("event_id"))
    )


def time_texts(feed: DataFrame) -> DataFrame:
    """Each distinct non-null time string of the feed and the UTC instant it reads as."""
    texts = F.array(*[F.col(p) for p in TIME_PATHS])
    return (
        conform_feed(feed).select(F.explode(texts).alias("time_text"))
        .where(F.col("time_text").isNotNull())
        .distinct()
        .select("time_text", parse_instant("time_text").alias("parsed"))
    )


def issue_label_elements(feed: DataFrame) -> DataFrame:
    """One row per label element of every issue snapshot (repeats included)."""
    return E.label_elements(feed).select("issue_id", "event_id", "position", "name", "color", "url")
