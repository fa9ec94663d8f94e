"""The idempotent shipment load: classify, enrich and append, with audit outputs.

Order of work for one run:

1. Skip files already in the ledger; reject files whose header lacks a
   required column (no audit rows for them).
2. Flag every line of the accepted files by the per-file rules and stage the
   result as a Parquet table of the run; then stage the small per-id table
   of cross-file conflicts (no larger than the run's candidate ids). The lines
   are joined with it once and written by outcome, so each output reads only
   its own lines, and a lost executor recomputes from staged files rather than
   from the landing scan.
3. Append fact rows (by batch), quarantined lines, and one dq row per file.
4. Append the ledger rows last: this is the commit. Until it happens none of
   the run's rows are visible through the warehouse's committed views, so a
   stop anywhere before it leaves the warehouse as it was, and a rerun
   (or a replayed stream batch) simply loads the files again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.functions.ordering import with_sequence
from hublake.operators import audit, enrich, files, quality, reports
from hublake.plans import id_index, id_stems
from hublake.plans.warehouse import MONTHLY_DELTA, RUN_COL, Warehouse, new_run_id
from hublake.sources.tables import MALFORMED, LandingSource

# Columns of a classified line kept in the run's staging table.
_STAGED = ["shipment_id", "order_id", "customer_id", "shipment_date", "warehouse",
           "origin_city", "destination_city", "carrier", "vehicle_type", "weight_kg",
           "distance_km", "shipping_cost", "status", "currency_code", "exception_flag",
           "source_file", "line_no", MALFORMED, "outcome", "reason", "conflict_file"]

STEPS = ("stage", "fact", "quarantine", "summary", "ids", "ledger")


class LoadStopped(RuntimeError):
    """Raised by a load told to stop after a step (used for recovery drills)."""


@dataclass
class LoadResult:
    run_id: str
    warehouse: Warehouse
    summary: DataFrame          # dq rows of this run
    ledger_rows: DataFrame      # ledger rows of this run
    rejected_files: DataFrame   # files rejected for a missing column

    @property
    def fact_rows(self) -> DataFrame:
        """Rows this run appended to the fact; its folders are listed only when asked for."""
        return _fact_rows_of(self.warehouse, self.run_id)


def load_shipments(landing: LandingSource, warehouse: Warehouse, run_time: dt.datetime,
                   arrival_order: bool = False, as_of: bool = False,
                   rates: dict | None = None, stop_after: str | None = None) -> LoadResult:
    """Load every new, complete landing file once.

    ``arrival_order`` resolves an id repeated across new files in favour of
    the file that landed first instead of the smallest name (the streaming
    ingest uses it). ``as_of`` picks dimension versions valid on the ship
    date instead of each entity's first version. ``stop_after`` names a step
    after which the run stops with ``LoadStopped``, to rehearse recovery.
    """
    spark = warehouse.spark
    run_id = new_run_id()
    run_col = F.lit(run_id).alias(RUN_COL)

    pending = files.pending_files_detail(landing.files, None, warehouse.ledger())
    accepted = files.accepted_files(pending)
    rejected = files.reject_incomplete_files(pending)
    scanned = quality.scan_lines_detail(landing.lines, accepted)
    whole = scanned.filter(F.col(MALFORMED).isNull())
    flagged = quality.flag_lines(whole, warehouse.warehouse_dim(), warehouse.carrier_dim())
    flagged_path = warehouse.run_path(run_id, "flagged_lines")
    flagged = flagged.drop("kept_line_no", "warehouse_known", "carrier_known")
    flagged.write.mode("errorifexists").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    staged = quality.resolve_outcomes(flagged, warehouse.stored_ids, arrival_order).select(*_STAGED)
    if MALFORMED in landing.lines.columns:
        staged = staged.unionByName(quality.malformed_lines(scanned).select(*_STAGED))
    outcomes_path = warehouse.run_path(run_id, "outcomes")
    staged.write.partitionBy("outcome").parquet(outcomes_path)
    staged = spark.read.schema(staged.schema).parquet(outcomes_path)
    # The accepted file list is tiny; pin it with the staged lines so every
    # output below refers to the same set of files.
    accepted_path = warehouse.run_path(run_id, "accepted_files")
    accepted.select("file_name", "header", "landed_at").write.parquet(accepted_path)
    accepted = spark.read.parquet(accepted_path)
    _maybe_stop(stop_after, "stage")

    fact = enrich.fact_rows(staged.filter(F.col("outcome") == quality.LOADED),
                            warehouse.warehouse_dim(), warehouse.carrier_dim(),
                            rates=rates, as_of=as_of)
    warehouse.append("shipment_fact", fact.select("*", run_col), partition_by="load_batch_id")
    _maybe_stop(stop_after, "fact")

    quarantined = audit.quarantine_rows(staged, accepted, run_time).select(
        "*", enrich.batch_id(F.col("source_file")).alias("load_batch_id"), run_col)
    warehouse.append("shipment_quarantine", quarantined, partition_by="load_batch_id")
    _maybe_stop(stop_after, "quarantine")

    counts = audit.dq_counts(staged, accepted)
    top = warehouse.dq_runs_any().agg(F.max("run_id")).first()[0] or 0
    summary = with_sequence(audit.dq_summary(counts, run_time), [F.col("source_file")],
                            "run_id", start=top + 1)
    warehouse.append("dq_runs", summary.select("*", run_col))
    _maybe_stop(stop_after, "summary")

    # Both summaries read a few columns of the staged lines, which lie in few files; the
    # fact has a folder for each batch.
    id_stems.append_stems(fact, warehouse)
    if warehouse.id_index:
        id_index.append_ids(_fact_rows_of(warehouse, run_id), run_id, warehouse.id_index,
                            warehouse.id_index_buckets)
    _maybe_stop(stop_after, "ids")
    # A few rows per run, from which the live monthly report is added up.
    (reports.monthly_summary(fact).withColumn(RUN_COL, F.lit(run_id))
     .write.mode("append").parquet(warehouse.path(MONTHLY_DELTA)))

    # The ledger rows come from this run's dq rows as written, so the staged
    # lines are not counted a second time.
    run_summary = (warehouse.read_written("dq_runs").filter(F.col(RUN_COL) == run_id)
                   .drop(RUN_COL))
    ledger = audit.ledger_rows(run_summary, run_time)
    warehouse.append("load_ledger", ledger.select("*", run_col))

    return LoadResult(
        run_id=run_id,
        warehouse=warehouse,
        summary=run_summary,
        ledger_rows=warehouse.read_written("load_ledger")
        .filter(F.col(RUN_COL) == run_id).drop(RUN_COL),
        rejected_files=rejected,
    )


def _fact_rows_of(warehouse: Warehouse, run_id: str) -> DataFrame:
    return warehouse.read_written("shipment_fact").filter(F.col(RUN_COL) == run_id).drop(RUN_COL)


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; expected one of {STEPS}")
    if stop_after == step:
        raise LoadStopped(f"load stopped after step {step!r}")
