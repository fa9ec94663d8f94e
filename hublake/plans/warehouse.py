"""Storage layout of a shipment warehouse and its committed views.

Tables written by this library live under ``root`` as Parquet folders:

* ``shipment_fact/``        fact rows, partitioned by ``load_batch_id``;
* ``shipment_quarantine/``  quarantined lines, partitioned by ``load_batch_id``;
* ``dq_runs/``              one data-quality row per loaded file and run;
* ``load_ledger/``          one row per loaded file: the commit record;
* ``id_stems/``            beginnings of the ids of each batch (``plans.id_stems``);
* ``file_versions/``        which run's rows of a file count, after a replacement;
* ``runs/<run>/``           per-run staging (classified lines).

Every written row carries the ``load_run_id`` of the run that wrote it, and
the ledger row for a file is appended last. A row is *committed* when its
(source file, run) pair is in the ledger. Readers use the committed views,
so output of a run that stopped before its ledger append is invisible, never
blocks its own reload and never needs deleting; ``uncommitted_runs`` lists it
for clean-up by an operator.

Stored rows can be replaced, a file at a time (``replace_files``): its new rows are
written under a new run, and one append to ``file_versions`` then makes that run's
rows of the file the ones that count, in all tables it names at once. Files that
nothing replaces keep their rows as they lie. Old rows stay on disk, out of sight.

With ``id_index`` set (a catalog table built by ``plans.id_index``), the
load checks new ids against that bucketed index instead of the fact.

A warehouse may also have ``base`` tables: read-only tables kept elsewhere
(for example loaded by an older system). Their rows are committed when
their source file is in the base ledger.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from hublake.operators.audit import committed_shipments
from hublake.operators.enrich import batch_id
from hublake.plans.id_index import committed_ids
from hublake.plans.id_stems import batches_that_may_hold
from hublake.schemas import (
    DQ_RUN_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, LEDGER_SCHEMA, QUARANTINE_SCHEMA, RUN_COL)
from hublake.sources.tables import StoredTables


# Monthly volume and cost of each run, written before the run commits.
MONTHLY_DELTA = "monthly_volume_delta"


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(RUN_COL, T.StringType())])


STORED_SCHEMAS = {
    "shipment_fact": _with_run(FACT_SCHEMA),
    "shipment_quarantine": T.StructType(
        list(_with_run(QUARANTINE_SCHEMA).fields)
        + [T.StructField("load_batch_id", T.StringType())]),
    "dq_runs": _with_run(DQ_RUN_SCHEMA),
    "load_ledger": _with_run(LEDGER_SCHEMA),
}


# Column that names a row's file, by table.
FILE_COLUMNS = {"shipment_fact": "source_file", "shipment_quarantine": "source_file",
                "dq_runs": "source_file", "load_ledger": "file_name"}
PARTITIONED = {"shipment_fact", "shipment_quarantine"}

VERSION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "file_key", RUN_COL)])


# End of the ids of runs that replace files; a version commits them, not the ledger.
REPLACING = "-replacing"


def new_run_id() -> str:
    """Unique id of one run; later runs have greater ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def file_key(name: str | Column) -> Column:
    """A file name as versions list it; rows without a file share one key."""
    return F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit(""))


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    base: StoredTables | None = None
    carrier_dim_path: str | None = None
    warehouse_dim_path: str | None = None
    id_index: str | None = None
    id_index_buckets: int = 256

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def run_path(self, run_id: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/runs/{run_id}/{name}"

    # -- raw reads ------------------------------------------------------------
    def read_written(self, table: str) -> DataFrame:
        """Rows this library wrote to ``table`` (empty before the first write)."""
        schema = STORED_SCHEMAS[table]
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _ledger_written(self) -> DataFrame:
        """Ledger rows that loads appended."""
        return self.read_written("load_ledger").filter(~F.col(RUN_COL).endswith(REPLACING))

    def versions(self, table: str) -> DataFrame | None:
        """The run whose rows count for each replaced file of ``table``: file_key, load_run_id."""
        try:
            stored = self.spark.read.schema(VERSION_SCHEMA).parquet(self.path("file_versions"))
        except AnalysisException:
            return None
        latest = stored.filter(F.col("table_name") == table).groupBy("file_key").agg(F.max(RUN_COL).alias(RUN_COL))
        loads = self._ledger_written().select(file_key("file_name").alias("_file"), F.col(RUN_COL).alias("_load"))
        later = (F.col("file_key") == F.col("_file")) & (F.col("_load") > F.col(RUN_COL))
        return latest.join(loads, later, "left_anti")  # a load after the replacement counts again

    def _current(self, table: str, own: DataFrame, base: DataFrame | None) -> DataFrame:
        """``own`` and ``base`` rows with replaced files reduced to the rows that replaced them."""
        columns = [f.name for f in STORED_SCHEMAS[table].fields if f.name != RUN_COL]
        versions = self.versions(table)
        if versions is not None:
            key = file_key(FILE_COLUMNS[table])
            replaced = versions.select("file_key")
            own = own.withColumn("file_key", key).join(replaced, "file_key", "left_anti").unionByName(
                self.read_written(table).withColumn("file_key", key).join(versions, ["file_key", RUN_COL], "left_semi"))
            if base is not None:
                base = base.withColumn("file_key", key).join(replaced, "file_key", "left_anti")
        if base is None:
            return own.select(*columns)
        if "load_batch_id" in columns and "load_batch_id" not in base.columns:
            base = base.withColumn("load_batch_id", batch_id(F.col("source_file")))
        return base.select(*columns).unionByName(own.select(*columns))

    def committed_written(self, table: str, file_col: str = "source_file") -> DataFrame:
        """Rows this library wrote to ``table`` whose (file, run) the ledger commits."""
        keys = self._ledger_written().select(
            F.col("file_name").alias(file_col), F.col(RUN_COL))
        return self.read_written(table).join(keys.distinct(), [file_col, RUN_COL], "left_semi")

    # -- committed views ------------------------------------------------------
    def ledger(self) -> DataFrame:
        return self._current("load_ledger", self._ledger_written(), self.base and self.base.ledger)

    def fact(self, batches: list[str] | None = None) -> DataFrame:
        """Committed fact rows, base and written.

        With ``batches``, other written batches may be left out. After a replacement of
        stored rows they never are.
        """
        if self.versions("shipment_fact") is not None:
            return committed_shipments(self.fact_with_unfinished(), self.ledger())
        own = self.committed_written("shipment_fact").select(*FACT_COLUMNS)
        if batches is not None:
            own = own.filter(F.col("load_batch_id").isin(batches))
        if self.base is None:
            return own
        return committed_shipments(self.base.fact, self.base.ledger).unionByName(own)

    def stored_ids(self, wanted: DataFrame | None = None) -> DataFrame:
        """(shipment_id, source_file) of committed fact rows, from the id index if set.

        With ``wanted`` (shipment_id), written batches that can hold none of them are not read.
        """
        if self.id_index and self.versions("shipment_fact") is None:
            return committed_ids(self, self.id_index)
        batches = None if wanted is None else batches_that_may_hold(wanted, self)
        return self.fact(batches).select("shipment_id", "source_file")

    def fact_with_unfinished(self) -> DataFrame:
        """Every stored fact row, but those of runs that a later one made up for.

        A file that a stopped run left half written counts with its last run's rows, and a
        committed file with those that the ledger commits.
        """
        written = self.read_written("shipment_fact")
        ledger = self._ledger_written().select(F.col("file_name").alias("source_file"), RUN_COL)
        last = (written.select("source_file", RUN_COL).distinct()
                .join(ledger.select("source_file"), "source_file", "left_anti")
                .groupBy("source_file").agg(F.max(RUN_COL).alias(RUN_COL)))
        own = written.join(ledger.unionByName(last), ["source_file", RUN_COL], "left_semi")
        base = self.base and self.base.fact
        if base is not None:  # loading a file makes up for what an older run left of it
            base = base.withColumn("_key", file_key("source_file")).join(
                ledger.select(F.col("source_file").alias("_key")), "_key", "left_anti")
        return self._current("shipment_fact", own, base).select(*FACT_COLUMNS)

    def dq_runs(self) -> DataFrame:
        cols = [f.name for f in DQ_RUN_SCHEMA.fields]
        return self._current("dq_runs", self.committed_written("dq_runs"), self.base and self.base.dq_runs).select(*cols)

    def dq_runs_any(self) -> DataFrame:
        """All dq rows ever written (run ids are never reused, committed or not)."""
        cols = [f.name for f in DQ_RUN_SCHEMA.fields]
        own = self.read_written("dq_runs").select(*cols)
        return own if self.base is None else self.base.dq_runs.select(*cols).unionByName(own)

    def quarantine(self) -> DataFrame:
        cols = [f.name for f in QUARANTINE_SCHEMA.fields]
        base = self.base and self.base.quarantine
        if base is not None:
            names = self.base.ledger.select(F.col("file_name").alias("source_file"))
            base = base.join(names, "source_file", "left_semi")
        return self._current("shipment_quarantine", self.committed_written("shipment_quarantine"), base).select(*cols)

    def carrier_dim(self) -> DataFrame:
        if self.carrier_dim_path:
            return self.spark.read.parquet(self.carrier_dim_path)
        return self.base.carrier_dim

    def warehouse_dim(self) -> DataFrame:
        if self.warehouse_dim_path:
            return self.spark.read.parquet(self.warehouse_dim_path)
        return self.base.warehouse_dim

    def uncommitted_runs(self) -> DataFrame:
        """(load_run_id, load_batch_id, rows) of fact output no ledger row commits."""
        keys = self._ledger_written().select(
            F.col("file_name").alias("source_file"), F.col(RUN_COL))
        versions = self.versions("shipment_fact")
        if versions is not None:
            keys = keys.unionByName(versions.withColumnRenamed("file_key", "source_file"))
        return (self.read_written("shipment_fact")
                .join(keys, ["source_file", RUN_COL], "left_anti")
                .groupBy(RUN_COL, "load_batch_id").agg(F.count(F.lit(1)).alias("rows")))

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the committed tables to ``spark.sql`` as temporary views."""
        views = {
            "shipment_fact": self.fact(),
            "load_ledger": self.ledger(),
            "dq_runs": self.dq_runs(),
            "shipment_quarantine": self.quarantine(),
            "carrier_dim": self.carrier_dim(),
            "warehouse_dim": self.warehouse_dim(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + name for name in views]

    # -- appends ---------------------------------------------------------------
    def append(self, table: str, rows: DataFrame, partition_by: str | None = None) -> None:
        schema = STORED_SCHEMAS[table]
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if partition_by:
            # Cluster rows by partition value so each batch lands in few files;
            # adaptive execution still splits a batch that is too large for
            # one task and merges small ones.
            out = out.hint("rebalance", partition_by)
        writer = out.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(table))

    def replace_files(self, files: DataFrame, tables: dict[str, DataFrame]) -> None:
        """Make ``tables`` (name to rows) all that these tables hold of ``files`` (file_key).

        The rows are written first. A single small file then switches readers over, so a
        stop at any point leaves either the old rows or the new ones, in all tables.
        """
        run_id = new_run_id() + REPLACING
        for table, rows in tables.items():
            self.append(table, rows.withColumn(RUN_COL, F.lit(run_id)),
                        partition_by="load_batch_id" if table in PARTITIONED else None)
        names = F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name")
        (files.select("file_key").distinct().select(names, "file_key", F.lit(run_id).alias(RUN_COL))
         .coalesce(1).write.mode("append").parquet(self.path("file_versions")))
