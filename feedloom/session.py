"""Session settings the jobs rely on, and where they keep intermediate data.

Intermediate tables (checkpoints, staged targets) live under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage that
every executor can reach. The jobs never invent a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Times in the tables are UTC instants; show and format them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_last_fields(spark: SparkSession) -> None:
    """Of a field that a JSON object repeats, the last value counts; without this, such documents can't be read as variants."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    Raises when neither the SparkContext nor ``spark.checkpoint.dir`` names one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "(for example on HDFS or object storage) before running the jobs."
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/feedloom/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage (later jobs and a lost executor never recompute the
    plan behind it) and keeps column pruning and filter pushdown for readers.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def each(names, work) -> dict:
    """``work(name)`` for every name, submitted together so that small tables share the cluster."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=len(names) or 1) as pool:
        futures = {n: pool.submit(work, n) for n in names}
        return {n: f.result() for n, f in futures.items()}


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table computed once, stored by :func:`materialize` and read back."""
    return each(tables, lambda n: materialize(tables[n], f"table-{n}"))


class ScratchTables:
    """Intermediate tables written during one job, removed when it ends.

    Use as a context manager; :meth:`materialize` writes a table under the
    checkpoint folder and records its path, and leaving the block deletes
    exactly the recorded folders (nothing that was not written here).
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(self.spark, name)
        self.paths.append(path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths.clear()
