"""Line dedup: drop lines that many documents repeat.

A line's key is the line without ASCII white space at its ends, A-Z in lower
case. Keys of at least ``min_chars`` characters found in at least ``min_docs``
documents lose all their lines except in the document with the largest id that
holds one; there they all stay. Shorter lines are never dropped. Keys are
compared by 64-bit hash.

Each row counts as a document; rows that share an id keep or lose a line
together. A null text is one empty line. Documents without an id never are the
one that keeps a line, unless no document with an id holds it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import materialize

WHITE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE)), ascii_uppercase, ascii_lowercase)


def _long_keys(text: Column, min_chars: int) -> Column:
    """Hashes of the text's distinct keys that are long enough."""
    # A line shorter than the limit can't have a key that reaches it.
    long_lines = F.filter(_lines(text), lambda line: F.length(line) >= min_chars)
    keys = F.filter(F.transform(long_lines, _key), lambda key: F.length(key) >= min_chars)
    return F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))


def repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """(id, drop): for each document that loses lines, the hashes of their keys."""
    held = docs.select(F.col("doc_id").alias("id"), F.explode(_long_keys(F.col("text"), min_chars)).alias("key"))
    common = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last")).where(F.col("n") >= min_docs)
    # Stored, its size is known: Spark sends it to all executors only if it is small.
    common = materialize(common.select("key", "last"), "common-lines")
    lost = held.join(common, "key").where(~F.col("id").eqNullSafe(F.col("last")))
    return materialize(lost.groupBy("id").agg(F.collect_set("key").alias("drop")), "lost-lines")


def without_lines(docs: DataFrame, drops: DataFrame, min_chars: int = 40) -> DataFrame:
    """(doc, n_lines, n_dropped): ``docs``' columns as a struct, its text without the
    lines in ``drops``, and how many lines it had and lost. The others keep their order."""
    held = docs.select(F.struct(*docs.columns).alias("doc"))
    # A merge join moves each text once, however many documents lose lines.
    joined = held.join(drops.hint("merge"), F.col("doc.doc_id").eqNullSafe(F.col("id")), "left")

    def stays(line: Column) -> Column:
        return (F.length(_key(line)) < min_chars) | ~F.array_contains("drop", F.xxhash64(_key(line)))

    lines = _lines(F.col("doc.text"))
    n_lines = F.size(lines).cast("bigint").alias("n_lines")
    left = joined.select("doc", n_lines, F.when(F.col("drop").isNotNull(), F.filter(lines, stays)).alias("left"))
    text = F.coalesce(F.array_join("left", "\n"), F.col("doc.text"))
    dropped = F.when(F.col("left").isNotNull(), F.col("n_lines") - F.size("left")).otherwise(F.lit(0).cast("bigint"))
    return left.select(F.col("doc").withField("text", text).alias("doc"), "n_lines", dropped.alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """The documents without the repeated lines, columns unchanged."""
    return without_lines(docs, repeated_lines(docs, min_docs, min_chars), min_chars).select("doc.*")
