"""Near-duplicate issues: pairs whose body word sets are nearly the same.

Similarity is the Jaccard index of the sets of distinct lower-cased words
(maximal runs of letters and digits). Candidates come from MinHash
locality-sensitive hashing, computed with built-in expressions: each body
gets ``bands * rows`` minimum hashes, each band of ``rows`` values is one
bucket key, and bodies sharing a bucket key in any band become candidates.
Texts of one vocabulary share buckets by chance, in numbers that grow with the
square of the table. So each bucket entry carries an outline of its word set,
and pairs whose outlines rule out the threshold are dropped inside the join.
Every remaining candidate is verified with its exact similarity, so no returned
pair is below the threshold. With 20 bands of 5 rows, a pair at similarity
0.8 becomes a candidate with probability 1 - (1 - 0.8^5)^20 > 0.999.

Identical word sets are collapsed first and expanded at the end, so a
body copied many times costs one signature, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
BANDS = 20
ROWS = 5
MIN_WORDS = 20
THRESHOLD = 0.8
# An outline is a bitmap in so many 64-bit integers (a power of two); it tells sets of up to several hundred words apart.
OUTLINE = 8


def word_sets(issues: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(issue_id, words): distinct lower-cased words of each body with enough of them."""
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.col("body")), F.lit(WORD), 0)))
    return (
        issues.where(F.col("body").isNotNull())
        .select("issue_id", words.alias("words"))
        .where(F.size("words") >= min_words)
    )


def _seeded_hash(seed: int):
    # A one-argument function: transform() passes the element index to
    # functions that take two.
    return lambda w: F.xxhash64(F.lit(seed), w)


def _signature(words, bands: int, rows: int):
    """``bands * rows`` MinHash values: the smallest seeded hash over the words."""
    return F.array(*[F.array_min(F.transform(words, _seeded_hash(i))) for i in range(bands * rows)])


def _outline(hashes: str) -> list[Column]:
    """Bitmap of the hashes in an array column, as ``OUTLINE`` integers."""
    bit = "shiftleft(1L, cast(h & 63 AS int))"
    part = f"shiftright(h, 6) & {OUTLINE - 1}"
    return [F.expr(f"aggregate({hashes}, 0L, (bits, h) -> bits | if(({part}) = {i}, {bit}, 0L))").alias(f"o{i}") for i in range(OUTLINE)]


def _most_similar(a: str, b: str) -> Column:
    """The highest similarity that two entries' sizes and outlines allow.

    A bit that only one outline has stands for at least one word that only its set has.
    """

    def shared(x: str, y: str) -> Column:
        alone = [F.bit_count(F.col(f"{x}.o{i}").bitwiseAND(F.bitwise_not(F.col(f"{y}.o{i}")))) for i in range(OUTLINE)]
        return F.col(f"{x}.size") - sum(alone[1:], alone[0])

    most = F.least(shared(a, b), shared(b, a))
    return most / (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def candidate_pairs(sets: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key_a < key_b) of sets (set_key, words) that share a bucket and may reach the threshold."""
    hashed = sets.select("set_key", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    sig = hashed.select("set_key", F.size("words").alias("size"), *_outline("hashes"), _signature(F.col("words"), bands, rows).alias("sig"))
    buckets = sig.select(
        *[c for c in sig.columns if c != "sig"],
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    met = buckets.alias("a").join(buckets.alias("b"), ["band", "bucket"]).where(F.col("a.set_key") < F.col("b.set_key"))
    possible = met.where(_most_similar("a", "b") >= threshold)
    return possible.select(F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b")).distinct()


def near_duplicates(
    issues: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Pairs (issue_id_a < issue_id_b) with exact word-set similarity at least ``threshold``."""
    ws = word_sets(issues, min_words).withColumn("set_key", F.sha2(F.array_join("words", " "), 256))
    # One representative per distinct word set.
    sets = ws.groupBy("set_key").agg(F.first("words").alias("words"))
    candidates = candidate_pairs(sets, threshold, bands, rows)
    wa = sets.select(F.col("set_key").alias("key_a"), F.col("words").alias("wa"))
    wb = sets.select(F.col("set_key").alias("key_b"), F.col("words").alias("wb"))
    sim = (
        candidates.join(wa, "key_a")
        .join(wb, "key_b")
        .select(
            "key_a",
            "key_b",
            (F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    members = ws.select("issue_id", "set_key")
    across = (
        sim.join(members.select(F.col("set_key").alias("key_a"), F.col("issue_id").alias("x")), "key_a")
        .join(members.select(F.col("set_key").alias("key_b"), F.col("issue_id").alias("y")), "key_b")
        .select("x", "y", "similarity")
    )
    # Copies of one word set are pairs at similarity 1.
    within = (
        members.select(F.col("set_key"), F.col("issue_id").alias("x"))
        .join(members.select("set_key", F.col("issue_id").alias("y")), "set_key")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("issue_id_a"), F.greatest("x", "y").alias("issue_id_b"), F.col("similarity").cast("double")
    )
