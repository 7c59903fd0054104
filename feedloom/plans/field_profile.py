"""Which fields received documents hold, with which JSON types and in which files.

Formats change without notice: a number becomes a quoted one, an object a list,
a field gets a new name. The profile has one row per place and type, so any of
these shows as a new row, with the first and last file that has it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places that a task adds up before it passes them on; documents that use ids as field names have no end of them.
HELD_PLACES = 100_000

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null"}


def places(text: str) -> set[tuple[str, str]]:
    """Each (path, JSON type) in a document, itself left out.

    Paths join field names with '.', and '[]' stands for the elements of an
    array. A number is an integer when written without fraction or exponent. Of
    a repeated field the last value counts.
    """
    # Only the kind of a number matters, and very long ones are slow to read.
    document = json.loads(text, strict=False, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    found, open_ = set(), [(None, document)]
    while open_:
        path, value = open_.pop()
        if isinstance(value, dict):
            inner = [(name if path is None else f"{path}.{name}", v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        open_ += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def profile_fields(documents: DataFrame) -> DataFrame:
    """(path, json_type, n_docs, first_file, last_file) over JSON objects with ``file_name`` and ``text``.

    Tasks add up their own documents first, so what is shuffled grows with the
    number of places, not of documents. No documents give no rows.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], list] = {}

        def rows() -> pd.DataFrame:
            # Half a surrogate pair can be escaped in JSON but not stored as text.
            return pd.DataFrame(
                [(path.encode("utf-8", "replace").decode(), kind, *counted) for (path, kind), counted in held.items()],
                columns=["path", "json_type", "n_docs", "first_file", "last_file"],
            )

        for frame in frames:
            for file, text in zip(frame["file_name"], frame["text"]):
                for place in places(text):
                    n, first, last = held.get(place, (0, file, file))
                    held[place] = [n + 1, min(first, file), max(last, file)]
                if len(held) >= HELD_PLACES:
                    yield rows()
                    held.clear()
        yield rows()

    counted = documents.select("file_name", "text").mapInPandas(count, "path string, json_type string, n_docs bigint, first_file string, last_file string")
    return counted.groupBy("path", "json_type").agg(
        F.sum("n_docs").alias("n_docs"), F.min("first_file").alias("first_file"), F.max("last_file").alias("last_file")
    )
