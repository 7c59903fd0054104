"""Texts as bytes, words and token hashes.

Words are runs of anything but ASCII white space, which is how ``bytes.split``
divides UTF-8 text. All helpers take the UTF-8 bytes of a text.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A token is a run of letters and digits, or a run of other visible characters.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x00-\x20]+")


def utf8(column: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as an empty one."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python about a megabyte at a time.

    Spark copies what is left of a batch each time the worker takes some of it,
    so the cost of a batch grows with the square of its size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 20))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def token_hashes(text: bytes) -> np.ndarray:
    """One 32-bit hash per token of the text, in order."""
    tokens = TOKEN.findall(text)
    return np.fromiter(map(crc32, tokens), np.int64, len(tokens))
