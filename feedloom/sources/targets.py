"""Stores the tables load into, and the readers and writers for them.

A :class:`Target` is a Spark data source plus its options, so relational
(JDBC), document (a document-store connector, or JSON files offline) and file
(Parquet) stores share one load path. File targets keep each table in its own
folder under ``location``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_FORMATS = frozenset({"parquet", "orc", "json", "csv"})


@dataclass(frozen=True)
class Target:
    """Where tables are stored.

    ``format`` is a Spark source name: ``parquet`` (or another file format),
    ``jdbc`` or a document-store connector such as ``mongodb``. ``location`` is
    a folder for file formats and the connection URL or URI otherwise.
    ``options`` go to the reader and writer (credentials, ``batchsize``,
    ``numPartitions``, ``database`` ...).
    """

    format: str
    location: str
    options: dict = field(default_factory=dict)

    @property
    def is_files(self) -> bool:
        return self.format in FILE_FORMATS

    def table_path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"


def jdbc_options(target: Target, table: str) -> dict:
    opts = {"url": target.location, "dbtable": table}
    opts.update(target.options)
    return opts


def document_options(target: Target, collection: str) -> dict:
    """Options for a document-store connector: connection URI and collection."""
    opts = {"connection.uri": target.location, "collection": collection}
    opts.update(target.options)
    return opts


def write_table(df: DataFrame, target: Target, table: str, mode: str = "append") -> None:
    """Write rows to one table of the target in the given save mode.

    Each task writes its own partition: files through the file committer
    (a failed job leaves no committed files), JDBC in batches of
    ``batchsize`` rows over at most ``numPartitions`` connections.
    """
    writer = df.write.mode(mode)
    if target.is_files:
        writer.format(target.format).options(**target.options).save(target.table_path(table))
    elif target.format == "jdbc":
        writer.format("jdbc").options(**jdbc_options(target, table)).save()
    else:
        writer.format(target.format).options(**document_options(target, table)).save()


def read_table(
    spark: SparkSession,
    target: Target,
    table: str,
    schema: T.StructType | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one table of the target.

    For JDBC, ``partition_column`` with bounds and ``num_partitions`` reads the
    table in parallel id ranges, one query per range; when the bounds are not
    given they are fetched first with a single min/max query. File tables are
    split by the file source itself. A missing file table reads as empty when
    ``schema`` is given.
    """
    if target.is_files:
        reader = spark.read.format(target.format).options(**target.options)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(target.table_path(table))
        except AnalysisException as e:
            if schema is None or e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
    if target.format == "jdbc":
        opts = jdbc_options(target, table)
        if partition_column and num_partitions:
            if lower_bound is None or upper_bound is None:
                bounds = (
                    spark.read.format("jdbc")
                    .options(**{k: v for k, v in opts.items() if k != "dbtable"})
                    .option(
                        "query",
                        f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
                    )
                    .load()
                    .first()
                )
                lower_bound = int(bounds["lo"] or 0)
                upper_bound = int(bounds["hi"] or 0) + 1
            opts.update(
                partitionColumn=partition_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=str(num_partitions),
            )
        df = spark.read.format("jdbc").options(**opts).load()
        return df
    return spark.read.format(target.format).options(**document_options(target, table)).load()


def as_signed_ids(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Generated ids as signed 64-bit integers.

    Unsigned 64-bit columns arrive from JDBC as ``DECIMAL(20,0)``; ids never
    exceed the signed range, so the cast is exact.
    """
    return df.withColumns({c: F.col(c).cast("bigint") for c in id_cols})
