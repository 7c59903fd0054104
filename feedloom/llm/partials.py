"""Sums of fixed-size numpy tables that tasks build over their share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_tables(df: DataFrame, build: Callable[[Iterator[pd.DataFrame]], np.ndarray], rows: int, width: int) -> np.ndarray:
    """Add up the ``rows`` x ``width`` tables that ``build`` makes of each partition of ``df``.

    Spark adds the rows by number; only the one summed table, whose size does
    not depend on the data, reaches the driver.
    """
    names = [f"c{i}" for i in range(width)]

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = build(frames)
        kept = np.flatnonzero(table.any(axis=1))
        out = pd.DataFrame(table[kept].astype(float), columns=names)
        out.insert(0, "n", kept)
        yield out

    schema = "n bigint, " + ", ".join(f"{c} double" for c in names)
    sums = df.mapInPandas(partial, schema).groupBy("n").agg(*[F.sum(c).alias(c) for c in names])
    total = np.zeros((rows, width))
    for row in sums.collect():
        total[row[0]] = row[1:]
    return total


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``key`` put together so that no group is divided, of about ``rows`` rows each."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= rows:
            joined = pd.concat(held, ignore_index=True)
            last = int((joined[key] == joined[key].iloc[-1]).argmax())
            if last:
                yield joined.iloc[:last]
            held = [joined.iloc[last:]]
    if held and sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
