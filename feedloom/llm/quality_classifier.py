"""Quality classifier: random-indexing word vectors, pooled, and a two-layer network.

Every token has a fixed sparse vector of +1 and -1, drawn from its hash. A
token's word vector is the sum of the fixed vectors of its neighbours over the
whole corpus (tokens share a table of hashed rows, so its size is fixed). A
document is the mean of its tokens' vectors. A network with one hidden layer is
fitted on a bounded sample of labelled documents, and a temperature fitted on
labelled rows kept out of training makes its outputs probabilities.

Null and empty texts have the zero vector and get its score. Without labels of
both classes every text scores the smoothed share of good labels. Labels that
are null, or that contradict each other for one document, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.partials import sum_tables
from feedloom.llm.text import token_hashes, utf8

ROWS = 8192
DIMS = 32
NONZERO = 4
# Most labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit-length context vectors of the hashed token rows, from all documents."""

    def build(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        table = np.zeros(ROWS * DIMS)

        def add(hashes: list[np.ndarray]) -> None:
            h = np.concatenate(hashes)
            doc = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
            near = np.flatnonzero(doc[1:] == doc[:-1])
            for word, other in ((near, near + 1), (near + 1, near)):
                row, fixed = h[word] % ROWS * DIMS, h[other] // ROWS
                for k in range(NONZERO):
                    bits = fixed * (2 * k + 1) * 0x9E3779B1 >> 16
                    np.add(table, np.bincount(row + bits % DIMS, (bits >> 8 & 1) * 2.0 - 1, ROWS * DIMS), out=table)

        for frame in frames:
            held, size = [], 0
            for value in frame["text"]:
                held.append(token_hashes(value))
                size += len(held[-1])
                if size > 500_000:
                    add(held)
                    held, size = [], 0
            if held:
                add(held)
        return table.reshape(ROWS, DIMS)

    table = sum_tables(docs.select(utf8(text).alias("text")), build, ROWS, DIMS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vector(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean of the vectors of the text's tokens; zero for a text without tokens."""
    counts = np.bincount(token_hashes(text) % ROWS)
    used = np.flatnonzero(counts)
    return counts[used] @ vectors[used] / max(counts.sum(), 1)


@dataclass
class Network:
    """Weights of the fitted network, its input scaling and its temperature."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    bias: float
    temperature: float = 1.0

    def activations(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.spread @ self.hidden + self.hidden_bias)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.activations(x) @ self.out + self.bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def constant_network(dims: int, share: float) -> Network:
    return Network(np.zeros(dims), np.ones(dims), np.zeros((dims, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))


def log_loss(p: np.ndarray, y: np.ndarray) -> float:
    return float(-np.mean(y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> Network:
    """Adam on the log loss over four fifths of the rows; temperature on the last fifth."""
    if len(y) < 20 or y.min() == y.max():
        return constant_network(x.shape[1], (y.sum() + 1) / (len(y) + 2))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, rest = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(
        x[rest].mean(axis=0), x[rest].std(axis=0) + 1e-6,
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), 0.0,
    )
    scaled = (x - net.centre) / net.spread
    weights = [net.hidden, net.hidden_bias, net.out, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(rest)
        for i in range(0, len(rest), 256):
            rows = rest[i : i + 256]
            a = np.tanh(scaled[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(a @ weights[2] + weights[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - a * a)
            slopes = [scaled[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), a.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, m, v, g in zip(weights, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.bias = float(weights[3][0])
    losses = {}
    for t in np.geomspace(0.25, 8, 41):
        net.temperature = float(t)
        losses[net.temperature] = log_loss(net.probabilities(x[held]), y[held])
    net.temperature = min(losses, key=losses.get)
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from: crc32 of the id's text divides by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, training_rows: int = TRAINING_ROWS) -> Network:
    """Fit on at most ``training_rows`` labelled documents, those whose ids hash lowest."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
        .select("doc_id", F.col("low").cast("double").alias("good"))
    )

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"good": frame["good"], "v": [document_vector(t, vectors).tolist() for t in frame["text"]]})

    # The sample's size is bounded above, so it may go to every executor.
    rows = (
        docs.select("doc_id", utf8("text").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("good", "text")
        .mapInPandas(pool, "good double, v array<double>")
        .collect()
    )
    if not rows:
        return constant_network(DIMS, 0.5)
    rows.sort()
    return fit_network(np.array([r["v"] for r in rows]), np.array([r["good"] for r in rows]))


def quality_score(net: Network, vectors: np.ndarray, text: str = "text") -> Column:
    """Probability that the text is good."""

    def score(texts: pd.Series) -> pd.Series:
        x = np.array([document_vector(t, vectors) for t in texts]).reshape(-1, DIMS)
        return pd.Series(net.probabilities(x))

    score.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(score, "double")(utf8(text))
