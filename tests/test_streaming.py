"""Streaming jobs end exactly where the batch builders do, across batches and restarts."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tables import data_dir, rows_of_spark
from feedloom import jobs
from feedloom.plans import entities as E


def _split_feed(spark, folder, out, parts):
    """Write the feed as ``parts`` files in arrival order, one per slice."""
    feed = spark.read.parquet(os.path.join(folder, "activity_feed.parquet"))
    ordered = feed.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part-{i:02d}")
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"{os.path.basename(p)}.parquet")
                if not os.path.exists(dst):
                    with open(os.path.join(p, name), "rb") as src, open(dst, "wb") as out:
                        out.write(src.read())


def test_hourly_counts_match_direct_count(spark, tmp_path):
    folder = data_dir("odd")
    got = rows_of_spark(jobs.stream_hourly_counts_job(spark, folder, str(tmp_path / "h")))
    f = E.keyed(spark.read.parquet(os.path.join(folder, "activity_feed.parquet")))
    on_time = f.where(
        F.col("repo.id").isNotNull()
        & F.col("_event_id").isNotNull()
        & F.col("_event_time").isNotNull()
        & (F.col("received_at") <= F.col("_event_time") + F.expr("INTERVAL 6 HOURS"))
    )
    want = rows_of_spark(
        on_time.groupBy(F.col("repo.id").alias("repo_id"), F.window("_event_time", "1 hour").start.alias("window_start"))
        .agg(F.countDistinct("_event_id").alias("n_events"))
    )
    assert got == want


def _unanswered(feed):
    """Opened issues without an answer in 48 hours, found issue by issue."""
    rows = E.keyed(feed).selectExpr(
        "payload.issue.id AS issue", "payload.action AS action", "_event_time AS at", "payload.issue.user.id AS author", "payload.comment.user.id AS writer"
    )
    opened, answers = {}, {}
    for r in rows.where("issue IS NOT NULL AND at IS NOT NULL").collect():
        if r["action"] == "opened":
            opened[r["issue"]] = min(r["at"], opened.get(r["issue"], r["at"]))
        if r["action"] == "created" and None not in (r["author"], r["writer"]) and r["author"] != r["writer"]:
            answers.setdefault(r["issue"], []).append(r["at"])
    latest = feed.agg(F.max("received_at")).first()[0]
    out = []
    for issue, at in opened.items():
        due, given = at + timedelta(hours=48), answers.get(issue, [])
        if due <= latest and not any(at <= a <= due for a in given):
            out.append((issue, at, due, min((a for a in given if a > due), default=None)))
    return sorted(out)
