"""Loading the eight tables into a target: validated appends, refreshes,
quarantining loads and loads that resume after a stop.

All validation runs before the first write, as Spark jobs over the whole
tables, so a bad batch never leaves a half-loaded target. In file targets all
tables change at once (:mod:`feedloom.sources.store`); databases are written
table by table, parents first. Every column is stored in its declared type.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.model import SPECS, TABLE_NAMES, TableSpec, target_schema
from feedloom.operators.relational import row_counts, union_all
from feedloom.plans.checks import bound_checks, check_all, conform, row_key, violation_counts
from feedloom.session import ScratchTables, each
from feedloom.sources.store import TableStore
from feedloom.sources.targets import Target, write_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_violations", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("rules", T.ArrayType(T.StringType())),
    ]
)

QUARANTINE_TABLE = "quarantine"
STORED_SCHEMAS = {name: target_schema(spec) for name, spec in SPECS.items()} | {QUARANTINE_TABLE: QUARANTINE_SCHEMA}

# Tasks that share the rows of one key value when its failures are looked up.
KEY_SPREAD = 16


def materialize_tables(tables: Mapping[str, DataFrame], scratch: ScratchTables) -> dict[str, DataFrame]:
    """Each table computed once and stored in the checkpoint folder.

    Checks and writes then read the stored tables, so the feed is scanned
    once per table however many rules run, and an executor lost during the
    load never sends Spark back to the feed.
    """
    return each(tables, lambda n: scratch.materialize(tables[n], f"table-{n}"))


def table_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count of every table, from one Spark job."""
    return {r["table_name"]: r["n_rows"] for r in row_counts(tables).collect()}


def _report(spark: SparkSession, counts: dict, bad: dict, written: dict) -> DataFrame:
    rows = [
        (SPECS[n].step, n, int(counts.get(n, 0)), int(bad.get(n, 0)), bool(written.get(n, False))) for n in TABLE_NAMES
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def dependency_levels(names, specs: Mapping[str, TableSpec] = SPECS) -> list[list[str]]:
    """Tables grouped so every table comes after all tables it references."""
    level: dict[str, int] = {}
    for name in TABLE_NAMES:
        if name in names:
            parents = [fk.parent for fk in specs[name].foreign_keys if fk.parent in names]
            level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[n for n in TABLE_NAMES if level.get(n) == i] for i in range(max(level.values(), default=-1) + 1)]


def write_parents_first(names, write) -> dict:
    """Call ``write(name)`` for each table, a level of the foreign-key DAG at a time.

    A table starts only after every table it references has finished; the
    tables of one level are written concurrently.
    """
    out = {}
    for group in dependency_levels(set(names)):
        out |= each(group, write)
    return out


def _write(tables: Mapping[str, DataFrame], target: Target, replace: bool) -> None:
    """Append the tables to the target, or replace its contents."""
    spark = next(iter(tables.values())).sparkSession
    rows = {n: conform(t, SPECS[n]) for n, t in tables.items()}
    if target.is_files:
        store = TableStore(spark, target)
        before = store.version()
        folders = write_parents_first(rows, lambda n: store.write(rows[n], n))
        kept = {} if replace else before["tables"]
        store.publish(before, {n: [*kept.get(n, []), f] for n, f in folders.items()})
    elif replace:
        emptied = Target(target.format, target.location, {**target.options, "truncate": "true"})
        for name, df in rows.items():
            write_table(df, emptied, name, "overwrite")
    else:
        write_parents_first(rows, lambda n: write_table(rows[n], target, n, "append"))


def _validated(tables: Mapping[str, DataFrame], target: Target, replace: bool) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    with ScratchTables(spark) as scratch:
        kept = materialize_tables(tables, scratch)
        counts = table_counts(kept)
        bad = violation_counts(check_all(kept))
        todo = [n for n in TABLE_NAMES if n in kept and (replace or counts[n])] if not sum(bad.values()) else []
        if todo:
            _write({n: kept[n] for n in todo}, target, replace)
    return _report(spark, counts, bad, dict.fromkeys(todo, True))


def load(tables: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Validate all constraints, then append every non-empty table, parents first.

    Nothing is written if any rule fails. Returns one row per table: ``step``,
    ``table_name``, ``n_rows``, ``n_violations``, ``written``.
    """
    return _validated(tables, target, replace=False)


def refresh(tables: Mapping[str, DataFrame], target: Target) -> DataFrame:
    """Replace the target's eight tables with these, so a rerun changes nothing.

    Validates first and leaves the target untouched on any violation.
    Otherwise every table is replaced, empty ones included, which end with no
    rows. Readers of a file target see all old tables until all new ones are
    there. JDBC targets are truncated (``truncate=true`` keeps the declared
    schema), which requires the store to allow it under its foreign keys.
    """
    return _validated(tables, target, replace=True)


# --- quarantine -----------------------------------------------------------------


def _holding(rows: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that hold one of the values; rows of a frequent value are spread over several tasks."""
    spread = rows.withColumn("_part", F.pmod("_row", F.lit(KEY_SPREAD)))
    copies = values.withColumn("_part", F.explode(F.expr(f"sequence(0L, {KEY_SPREAD - 1}L)")))
    return spread.join(copies, [*columns, "_part"], "left_semi")


def _not_null(columns) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def failing_rows(table: DataFrame, spec: TableSpec, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """(_row, row_key, rules) of each row of a numbered table that breaks a rule.

    ``parent_keys`` holds, for each parent table, the keys of its rows that
    break none. Only keys are compared; long columns are read where they are
    stored and never shuffled.
    """
    key = row_key(spec.primary_key).alias("row_key")
    own = [(F.col(c.name).isNull(), f"not_null:{c.name}") for c in spec.columns if c.required]
    own += [(cond, f"{rule}:{column}") for cond, rule, column in bound_checks(spec)]
    broken = F.filter(F.array(*[F.when(cond, F.struct(F.lit(i).alias("place"), F.lit(rule).alias("rule"))) for i, (cond, rule) in enumerate(own)]), lambda x: x.isNotNull())
    failures = [table.select("_row", key, F.explode(broken).alias("failure"))]

    def fail(rows: DataFrame, rule: str) -> None:
        failure = F.struct(F.lit(len(own) + len(failures)).alias("place"), F.lit(rule).alias("rule"))
        failures.append(rows.select("_row", key, failure.alias("failure")))

    for columns in map(list, spec.unique_keys):
        repeated = table.where(_not_null(columns)).groupBy(*columns).count().where("count > 1").select(*columns)
        fail(_holding(table.select("_row", *{*spec.primary_key, *columns}), repeated, columns), f"unique:{','.join(columns)}")
    for fk in spec.foreign_keys:
        if fk.parent in parent_keys:
            named = table.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
            parents = parent_keys[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            missing = named.join(parents, fk.column, "left_anti")
            fail(_holding(table.select("_row", *{*spec.primary_key, fk.column}), missing, [fk.column]), f"foreign_key:{fk.column}")
    rules = F.transform(F.array_sort(F.collect_list("failure")), lambda f: f["rule"])
    return union_all(failures).groupBy("_row").agg(F.first("row_key").alias("row_key"), rules.alias("rules"))


class Quarantine:
    """Tables divided into rows that pass every rule and rows that don't.

    Rules are ``not_null:<col>``, ``<limit>:<col>``, ``unique:<cols>`` (for every
    row that holds a repeated key) and ``foreign_key:<col>`` (for a reference to a
    row that is absent or fails itself). Failures spread along the foreign keys
    over small tables of keys, parents before children; the rows themselves are
    compared with the failures once, when they are written.

    ``clean`` holds the tables without failing rows, ``failed`` the quarantine
    rows (table_name, row_key, rules), ``counts`` (loaded, quarantined) per table.
    """

    def __init__(self, tables: Mapping[str, DataFrame], scratch: ScratchTables, specs: Mapping[str, TableSpec] = SPECS):
        numbered = {n: t.withColumn("_row", F.monotonically_increasing_id()) for n, t in tables.items()}
        self.stored = materialize_tables(numbered, scratch)
        failed: dict[str, DataFrame] = {}
        keys: dict[str, DataFrame] = {}

        def divide(name: str) -> None:
            found = failing_rows(self.stored[name], specs[name], dict(keys))
            failed[name] = scratch.materialize(found, f"failed-{name}")

        for group in dependency_levels(set(tables), specs):
            each(group, divide)
            for name in group:
                columns = self.stored[name].select("_row", *specs[name].primary_key)
                keys[name] = columns.join(failed[name].select("_row"), "_row", "left_anti").drop("_row")
        self.clean = {n: t.join(failed[n].select("_row"), "_row", "left_anti").drop("_row") for n, t in self.stored.items()}
        self.failed = union_all([failed[n].select(F.lit(n).alias("table_name"), "row_key", "rules") for n in tables])
        total, bad = table_counts(self.stored), table_counts(failed)
        self.counts = {n: (total[n] - bad[n], bad[n]) for n in TABLE_NAMES if n in tables}

    def digest(self) -> str:
        """A digest of all rows of all tables that depends neither on their order nor on how they are stored."""
        sums = union_all(
            [
                t.drop("_row").select(F.xxhash64(*[c for c in t.columns if c != "_row"]).cast("decimal(38,0)").alias("h"))
                .agg(F.count("h").alias("n"), F.sum("h").alias("h")).withColumn("name", F.lit(n))
                for n, t in self.stored.items()
            ]
        ).collect()
        return hashlib.sha256(repr(sorted((r["name"], r["n"], str(r["h"])) for r in sums)).encode()).hexdigest()


def load_with_quarantine(
    tables: Mapping[str, DataFrame],
    target: Target,
    run_id: str | None = None,
    specs: Mapping[str, TableSpec] = SPECS,
    store: TableStore | None = None,
) -> DataFrame:
    """Load the rows that pass every rule; set every failing row aside with its reasons.

    Clean rows are appended to the eight tables, parents first, and failing ones
    to the ``quarantine`` table; all become visible together. After a stop,
    calling this again with the same input writes only the tables that are still
    missing and ends like one uninterrupted run. A finished run is not loaded
    again; using its ``run_id`` for other input is an error. Without a
    ``run_id``, the input's digest names the run. Returns ``table_name``,
    ``n_loaded``, ``n_quarantined``.
    """
    spark = next(iter(tables.values())).sparkSession
    store = store or TableStore(spark, target)
    with ScratchTables(spark) as scratch:
        divided = Quarantine(tables, scratch, specs)
        digest = divided.digest()
        run, before = run_id or digest, store.version()
        if run in before["runs"]:
            if before["runs"][run]["input"] != digest:
                raise ValueError(f"run {run!r} has already loaded other input")
        else:
            progress = hashlib.sha256(f"{run}:{digest}".encode()).hexdigest()
            written = store.written(progress)
            rows = {n: conform(t, specs[n]) for n, t in divided.clean.items()} | {QUARANTINE_TABLE: divided.failed}

            def write(name: str) -> str:
                if name in written:
                    return written[name]
                folder = store.write(rows[name], name)
                store.mark_written(progress, name, folder)
                return folder

            folders = write_parents_first(divided.clean, write) | {QUARANTINE_TABLE: write(QUARANTINE_TABLE)}
            added = {n: [*before["tables"].get(n, []), f] for n, f in folders.items()}
            store.publish(before, added, {run: {"input": digest}})
    counts = [(n, *c) for n, c in divided.counts.items()]
    return spark.createDataFrame(counts, "table_name string, n_loaded bigint, n_quarantined bigint")


def target_row_counts(spark: SparkSession, target: Target) -> DataFrame:
    """Rows now in each table of a file target and in its quarantine table."""
    return row_counts(TableStore(spark, target).read(STORED_SCHEMAS))
