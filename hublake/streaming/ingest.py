"""Incremental ingest: the landing manifest as a file stream, loaded batch by batch.

Each arriving manifest row names one landing file (file_name, header,
landed_at, size_bytes). A Structured Streaming query reads the manifest
folder with a checkpoint and hands every micro-batch to the batch load
(``plans.load.load_shipments``) through ``foreachBatch``:

* the stream's checkpoint records which manifest files were handed over, so
  a restart resumes where it stopped;
* the load skips files already in the ledger and commits by appending the
  ledger last, so a micro-batch replayed after a stop loads nothing twice;
* an id repeated across new files loads from the file that arrived first
  (landed_at, then file_name);
* there is no watermark: a late file is simply loaded when it arrives;
* each micro-batch asks for the lines of its own files only. Kept by file
  (``sources.tables.store_lines_by_file``), every line is read once.

Every load, batch or stream, appends its run's monthly volume and cost
(a handful of rows), tagged with the run id. The base fact's committed
monthly summary is written once, when the stream first starts. The live
monthly report adds the committed deltas to that summary, so it reads a few
rows per month whatever the size of the fact, and never counts a run whose
ledger append did not happen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from hublake.operators import audit, reports
from hublake.operators import files as files_op
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import MONTHLY_DELTA, RUN_COL, Warehouse
from hublake.schemas import FACT_COLUMNS, LANDING_FILE_SCHEMA
from hublake.sources.landing_csv import file_name_of_path, landing_from_file_list
from hublake.sources.tables import LandingSource

MONTHLY_BASE = "monthly_volume_base"


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def process_arrivals(batch: DataFrame, lines: DataFrame, warehouse: Warehouse,
                     run_time: dt.datetime, arrival_order: bool = True) -> None:
    """Load the files of one micro-batch."""
    load_shipments(LandingSource(files=batch, lines=lines), warehouse, run_time,
                   arrival_order=arrival_order)


def ensure_base_summary(warehouse: Warehouse) -> None:
    """Write the monthly summary of the committed base fact once, if not yet written."""
    if warehouse.base is None or _written_summary(warehouse, MONTHLY_BASE) is not None:
        return
    # One file, so it is there whole or not at all; a stopped write's folder may be left.
    reports.monthly_summary(committed_base_fact(warehouse)).coalesce(1).write.mode("append") \
        .parquet(warehouse.path(MONTHLY_BASE))


def start_ingest_stream(spark: SparkSession, manifest_folder: str, lines: DataFrame,
                        warehouse: Warehouse, checkpoint: str,
                        available_now: bool = True,
                        clock: Callable[[], dt.datetime] = _utc_now,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream over ``manifest_folder`` (Parquet manifest files)."""
    ensure_base_summary(warehouse)
    reader = spark.readStream.schema(LANDING_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(manifest_folder)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        names = [r.file_name for r in batch.select("file_name").collect()]
        process_arrivals(batch, lines.filter(F.col("source_file").isin(names)), warehouse, clock())

    writer = (arrivals.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def start_folder_ingest_stream(spark: SparkSession, landing_folder: str,
                               warehouse: Warehouse, checkpoint: str,
                               available_now: bool = True,
                               clock: Callable[[], dt.datetime] = _utc_now,
                               max_files_per_trigger: int | None = None,
                               arrival_order: bool = True) -> StreamingQuery:
    """Start the ingest stream directly over a folder of landing CSV files.

    New files are picked up with the ``binaryFile`` stream selecting only
    path, time and size (no content is read); each micro-batch reads its
    files' headers and lines with the CSV landing reader and runs the load. Files that
    arrive in the order of their names can go without ``arrival_order``: of files that
    share an id in one micro-batch, the first by name then loads it.
    """
    ensure_base_summary(warehouse)
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.load(landing_folder).select("path", "modificationTime", "length")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        listing = batch.select(
            "path",
            file_name_of_path(F.col("path")).alias("file_name"),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
            F.col("length").alias("size_bytes"))
        landing = landing_from_file_list(spark, listing,
                                         name_filter=files_op.is_shipment_file(F.col("file_name")))
        process_arrivals(landing.files, landing.lines, warehouse, clock(), arrival_order)

    writer = (arrivals.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def streamed_fact(warehouse: Warehouse) -> DataFrame:
    """Fact rows appended by committed stream runs."""
    return warehouse.committed_written("shipment_fact").select(*FACT_COLUMNS)


def streaming_dq_rows(warehouse: Warehouse) -> DataFrame:
    """dq rows appended by committed stream runs (one per accepted file)."""
    return warehouse.committed_written("dq_runs", "source_file").select(
        "source_file", "rows_read", "rows_loaded", "rows_quarantined", "rows_rejected",
        "rows_autocorrected")


def _written_summary(warehouse: Warehouse, table: str) -> DataFrame | None:
    """A stored monthly summary, or None before its first write."""
    try:
        return warehouse.spark.read.parquet(warehouse.path(table))
    except AnalysisException:
        return None


def live_monthly_volume(warehouse: Warehouse) -> DataFrame:
    """monthly_summary over the committed base fact plus every committed run, batch or stream."""
    if warehouse.versions("shipment_fact") is not None:  # some stored rows were replaced
        return reports.monthly_summary(warehouse.fact())
    base = _written_summary(warehouse, MONTHLY_BASE)
    if base is None and warehouse.base is not None:
        base = reports.monthly_summary(committed_base_fact(warehouse))
    runs = _written_summary(warehouse, MONTHLY_DELTA)
    if runs is not None:
        committed = warehouse.read_written("load_ledger").select(RUN_COL)
        runs = runs.join(committed, RUN_COL, "left_semi").drop(RUN_COL)
    parts = [part for part in (base, runs) if part is not None]
    if not parts:
        return reports.monthly_summary(warehouse.fact())
    return (reduce(DataFrame.unionByName, parts).groupBy("shipment_month")
            .agg(F.sum("current_month_volume").cast("bigint").alias("current_month_volume"),
                 F.sum("current_month_cost").cast(reports.SUM_TYPE).alias("current_month_cost")))


def committed_base_fact(warehouse: Warehouse) -> DataFrame:
    """Base fact rows committed by the base ledger (the report's starting point)."""
    return audit.committed_shipments(warehouse.base.fact, warehouse.base.ledger)
