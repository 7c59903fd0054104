"""WARC archives of web pages, and one index over all their captures.

Pages are written as WARC 1.1 files by Spark's own writer, so that a task which
is run again leaves no half-written archive. Of pages with equal payloads of at
least ``MIN_SHARED`` bytes, the one with the smallest id is stored in full and
the others are revisits that refer to it; rows that repeat that id are stored
in full too.

Reading parses each archive record by record and checks the payloads' digests.
Each archive gives a run of captures sorted by URL key (host labels from the
right, then the rest) and time. The runs are divided into key ranges, and in
each range a loser tree merges them, so that the ranges together list every
URL's captures in order of time. Ranges also divide the captures of a single URL.

A null payload is an empty one; a null URL has an empty key; a null id or time
sorts first.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import materialize

MIN_SHARED = 100
RECORDS_PER_FILE = 2000
END = "\r\n\r\n"
CAPTURE = (
    "url_key string, captured string, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, archive string, archive_offset bigint"
)


def write_archives(pages: DataFrame, path: str, captured: Column, page_id: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record per page as gzip-compressed archives under ``path``."""
    html = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).alias("url"), html.alias("html"), captured.alias("time"))
    size = F.octet_length("html")
    digest = F.sha2(F.col("html").cast("binary"), 256)
    shared = pages.where(size >= MIN_SHARED).groupBy(digest.alias("same")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    shared = materialize(shared.where("n > 1").select("same", "first"), "shared-payloads")

    rows = pages.withColumn("digest", digest).join(shared, F.col("digest") == F.col("same"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    id_text = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    # Line ends would break the header.
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), id_text("id"),
        F.lit("\r\nWARC-Date: "), F.coalesce(F.date_format(F.col("time"), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), address,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), id_text("first"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(END), F.col("block"),
    )
    records = rows.withColumn("block", block).select(header.alias("value"))
    records.write.options(lineSep=END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """``http://www.example.com/a`` as ``com,example,www)/a``, so that a site's pages sort together."""
    host, slash, rest = re.sub(r"^[^/?#]*://", "", url).partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest if url else ""


def parse_archive(data: bytes, name: str) -> list[tuple]:
    """The captures of one uncompressed archive, in its order; raises on damaged records."""
    captures, at = [], 0
    page = lambda value: int(m[1]) if value and (m := re.fullmatch(r"<urn:page:(-?\d+)>", value)) else None
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        header = dict(line.split(": ", 1) for line in data[at : body - 4].decode().split("\r\n")[1:])
        end = body + int(header["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        http = dict(line.split(": ", 1) for line in data[body : start - 4].decode().split("\r\n")[1:])
        size, digest = int(http["Content-Length"]), header["WARC-Payload-Digest"].removeprefix("sha256:")
        if header["WARC-Type"] == "response":
            payload = data[start:end]
            size = len(payload)
            if hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{name}: the payload at {at} does not have its digest")
        url = header["WARC-Target-URI"]
        captures.append((url_key(url), header["WARC-Date"], page(header["WARC-Record-ID"]), url, header["WARC-Type"], page(header.get("WARC-Refers-To")), size, digest, name, at))
        at = end + 4
    return captures


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every archive's captures as a sorted run: the archive is the run, ``place`` the order in it."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                run = sorted(parse_archive(gzip.decompress(content), name), key=_order)
                out = pd.DataFrame(run, columns=columns)
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"}).assign(place=range(len(run)))

    columns = [c.split()[0] for c in CAPTURE.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInPandas(parse, CAPTURE + ", place bigint")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there, so that after a capture is
    taken only the path from its run to the root is played again.
    """
    k = len(runs)
    ended = (1,)
    heads = [((0, _order(run[0]), i) if run else ended) for i, run in enumerate(runs)]
    at = [0] * k
    losers = [-1] * max(k, 1)

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
        return winner

    winner = play(1) if k else -1
    while k and heads[winner] != ended:
        yield runs[winner][at[winner]]
        at[winner] += 1
        left = at[winner] < len(runs[winner])
        heads[winner] = (0, _order(runs[winner][at[winner]]), winner) if left else ended
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in order of URL key, time and id; ``position`` rises in that order."""
    runs = materialize(read_captures(spark, path), "capture-runs")
    ranges = runs.repartitionByRange("url_key", "captured", "page_id").sortWithinPartitions("archive", "place")
    columns = [c.split()[0] for c in CAPTURE.split(", ")]

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[str, list[tuple]] = {}
        for frame in frames:
            frame = frame.astype({"page_id": object, "refers_to": object})
            for row in frame.where(frame.notna(), None).itertuples(index=False, name=None):
                slices.setdefault(row[8], []).append(row)
        merged = pd.DataFrame(merge_runs(list(slices.values())), columns=columns)
        yield merged.astype({"page_id": "Int64", "refers_to": "Int64"})

    return ranges.select(*columns).mapInPandas(merge, CAPTURE).withColumn("position", F.monotonically_increasing_id())
