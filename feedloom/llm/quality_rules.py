"""Quality rules: simple text statistics, then likeness to trusted text.

A document fails the base rules when it has fewer than 50 words, or when more
than half of its words stand in three-word windows that the text repeats. The
others are judged by hashed n-grams: token unigrams and bigrams are counted in
two multinomials, one over trusted documents and one over the whole corpus, and
a document is kept when the mean log-likelihood ratio of its n-grams reaches a
threshold. Every document is judged by the same threshold; nothing is sampled.

Trusted documents are those of at least 50 words that carry no markup symbols
or runs of punctuation, repeat no line and are mostly lower case. Where there
are none, the ratio is 0 for all, and the base rules alone decide. Null and
empty texts have no words and so fail the base rules.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.partials import sum_tables
from feedloom.llm.text import token_hashes, utf8

SYMBOLS = b"#*$%&|<>"
BUCKETS = 1 << 14
WIDTH = 64
MIN_WORDS = 50
# The mean log ratio of ordinary prose lies near 0, that of text full of
# n-grams which trusted documents lack far below.
THRESHOLD = -0.25

PUNCTUATION_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2}")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words), bool)
    starts = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        covered[shift : shift + len(starts)] |= starts
    return int(covered.sum())


def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def ngram_buckets(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of each token and of each pair of neighbouring tokens."""
    h = token_hashes(text)
    pairs = (h[:-1] * 0x9E3779B1 + h[1:]) >> 7
    return np.concatenate((h, pairs)) % buckets


def is_trusted(text: bytes) -> bool:
    """Plain prose: long enough, no symbols or punctuation runs, no repeated line, mostly lower case."""
    if len(text.translate(None, SYMBOLS)) < len(text) or PUNCTUATION_RUN.search(text):
        return False
    lines = [line for line in text.split(b"\n") if line.strip()]
    if len(set(lines)) < len(lines) or len(text.split()) < MIN_WORDS:
        return False
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return capitals * 5 < len(text)


def log_ratios(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in trusted text to its share in all text."""

    def count(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        trusted, raw = np.zeros(buckets), np.zeros(buckets)
        for frame in frames:
            for value in frame["text"]:
                n = np.bincount(ngram_buckets(value, buckets), minlength=buckets)
                raw += n
                if is_trusted(value):
                    trusted += n
        return np.concatenate((trusted, raw)).reshape(-1, WIDTH)

    total = sum_tables(docs.select(utf8(text).alias("text")), count, 2 * buckets // WIDTH, WIDTH).reshape(2, buckets)
    if not total[0].any():
        return np.zeros(buckets, np.float32)
    share = (total + 1) / (total.sum(axis=1, keepdims=True) + buckets)
    return np.log(share[0] / share[1]).astype(np.float32)


def judged(ratios: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> Column:
    """Struct of the text's statistics, its mean log ratio and both verdicts."""
    buckets = len(ratios)

    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            stats = text_statistics(value)
            n_words, n_repeat = stats[0], stats[-1]
            failed = n_words < MIN_WORDS or 100 * n_repeat > 50 * n_words
            grams = ngram_buckets(value, buckets)
            ratio = float(ratios[grams].mean()) if len(grams) else 0.0
            rows.append((*stats, failed, not failed and ratio >= threshold, ratio))
        return pd.DataFrame(rows, columns=names)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"]
    judge.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    schema = ", ".join(f"{c} {t}" for c, t in zip(names, ["bigint"] * 5 + ["boolean"] * 2 + ["double"]))
    return F.pandas_udf(judge, schema)(utf8(text))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return docs.where(judged(log_ratios(docs))["kept"])
