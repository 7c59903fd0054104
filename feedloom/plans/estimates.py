"""Approximate aggregates: distinct actors and body-length quantiles per repository.

Both are single-pass sketches merged across tasks (HyperLogLog and the
Greenwald-Khanna quantile summary), so a hot repository costs one small
sketch per task rather than a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parse import code_points
from feedloom.sources.feed import conform_feed

# Size of the distinct-count sketch as a power of two; small counts are near exact.
SKETCH_SIZE = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_actors(feed: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per repository, an estimate of its distinct actor ids."""
    rows = conform_feed(feed).select(F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id")).where(F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull())
    return rows.groupBy("repo_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", sketch_size)).cast("double").alias("approx_actors"))


def body_length_quantiles(issues: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per repository, the median, 90th and 99th percentile body length in code points."""
    rows = issues.where(F.col("repo_id").isNotNull() & F.col("body").isNotNull()).select(
        "repo_id", code_points("body").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("repo_id")
        .agg(F.count(F.lit(1)).alias("n_bodies"), q.alias("_q"))
        .select(
            "repo_id",
            "n_bodies",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )
