"""Tables in a folder that change together.

Every write goes to a new folder of its own. Which folders make up the tables
is said by a small version file, written last, so readers see the tables either
all before a load or all after it, also when a load stops in the middle. Older
versions stay readable until someone deletes their folders.

A store has one writer at a time. When two publish the same version number, the
second fails and its data stays unused.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom.sources.targets import Target

VERSIONS, RUNS = "_versions", "_runs"


class TableStore:
    """The tables under a file target's location."""

    def __init__(self, spark: SparkSession, target: Target):
        if not target.is_files:
            raise ValueError("only file targets can change all tables at once")
        self.spark, self.target = spark, target

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.target.table_path(name))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, fs = self._path(folder)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def _write_file(self, name: str, text: str) -> None:
        """Write a small file under another name first, so that it never exists in part."""
        path, fs = self._path(name)
        draft, _ = self._path(f"{name.rpartition('/')[0]}/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(text.encode())
        out.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"{path.toString()} has been written by another load")

    def _read_file(self, name: str) -> str:
        return self.spark.read.text(self.target.table_path(name), wholetext=True).first()[0]

    def version(self) -> dict:
        """The current version: its ``number``, the folders of each of its ``tables``, and the finished ``runs``."""
        numbers = [n for n in self._names(VERSIONS) if n.endswith(".json")]
        if not numbers:
            return {"number": 0, "tables": {}, "runs": {}}
        return json.loads(self._read_file(f"{VERSIONS}/{max(numbers)}"))

    def read(self, schemas: Mapping[str, T.StructType], version: dict | None = None) -> dict[str, DataFrame]:
        """Tables of one version, each with the given schema; those never written are empty."""
        tables = (version or self.version())["tables"]
        reader = self.spark.read.format(self.target.format).options(**self.target.options)
        return {
            name: reader.schema(schema).load([self.target.table_path(f) for f in tables[name]])
            if tables.get(name)
            else self.spark.createDataFrame([], schema)
            for name, schema in schemas.items()
        }

    def write(self, df: DataFrame, table: str) -> str:
        """Write rows to a new folder of the table and return its name; readers don't see it yet."""
        folder = f"{table}/{uuid.uuid4().hex}"
        df.write.format(self.target.format).options(**self.target.options).save(self.target.table_path(folder))
        return folder

    def publish(self, before: dict, tables: Mapping[str, Iterable[str]], run: Mapping[str, dict] | None = None) -> dict:
        """Make the folders in ``tables`` the tables' contents; tables not named stay as they were ``before``."""
        after = {
            "number": before["number"] + 1,
            "tables": before["tables"] | {name: list(folders) for name, folders in tables.items()},
            "runs": before["runs"] | dict(run or {}),
        }
        self._write_file(f"{VERSIONS}/{after['number']:012d}.json", json.dumps(after))
        return after

    def mark_written(self, run: str, table: str, folder: str) -> None:
        """Remember that a run has written this table, so that it need not do so again."""
        self._write_file(f"{RUNS}/{run}/{table}", folder)

    def written(self, run: str) -> dict[str, str]:
        """The tables that an unfinished run has written, with their folders."""
        return {t: self._read_file(f"{RUNS}/{run}/{t}") for t in self._names(f"{RUNS}/{run}") if not t.startswith(".")}
