"""File-level gating: which landing files a run considers, skips or rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hublake.functions.ordering import with_sequence
from hublake.schemas import REQUIRED_COLUMNS, SHIPMENT_FILE_PREFIX, SHIPMENT_FILE_SUFFIX


def is_shipment_file(name_col) -> F.Column:
    """Case-sensitive name test: 'shipments_' prefix and '.csv' suffix."""
    return name_col.startswith(SHIPMENT_FILE_PREFIX) & name_col.endswith(SHIPMENT_FILE_SUFFIX)


def shipment_files(files: DataFrame) -> DataFrame:
    """Landing files that look like shipment files (master files and strays are out)."""
    return files.filter(is_shipment_file(F.col("file_name")))


def discover_landing_files(files: DataFrame) -> DataFrame:
    """Shipment files in binary name order, with their 1-based position ``seq``."""
    found = shipment_files(files).select("file_name", "landed_at")
    return with_sequence(found, [F.col("file_name")], "seq").select(
        "file_name", "landed_at", F.col("seq").cast("int").alias("seq"))


def missing_required(header) -> F.Column:
    """Required column names absent from a header array, in the required order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def pending_files_detail(files: DataFrame, lines: DataFrame | None, ledger: DataFrame) -> DataFrame:
    """Shipment files not yet in the ledger, with header checks and line counts.

    Columns: file_name, header, landed_at, missing, accepted and, when
    ``lines`` is given, rows. Line counts are aggregated per file before the
    join, so the (large) line table is reduced map-side and only one row per
    file meets the file list.
    """
    pending = (shipment_files(files)
               .join(ledger.select("file_name"), "file_name", "left_anti"))
    missing = missing_required(F.col("header"))
    cols = ["file_name", "header", "landed_at", missing.alias("missing"),
            (F.size(missing) == 0).alias("accepted")]
    if lines is None:
        return pending.select(*cols)
    counts = lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"))
    return (pending.join(counts, "file_name", "left")
            .select(*cols, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def pending_files(files: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per pending shipment file: file_name, missing, accepted, rows."""
    return pending_files_detail(files, lines, ledger).select(
        "file_name", "missing", "accepted", "rows")


def reject_incomplete_files(pending: DataFrame) -> DataFrame:
    """Pending files rejected whole for a missing required column."""
    return pending.filter(~F.col("accepted")).select("file_name", "missing")


def accepted_files(pending: DataFrame) -> DataFrame:
    """Pending files that pass the header check."""
    return pending.filter(F.col("accepted"))


def landing_delays(files: DataFrame) -> DataFrame:
    """Shipment files with a date in their name: that day, arrival and whole days late."""
    stamp = F.regexp_extract(F.col("file_name"), r"^shipments_([0-9]{4}_[0-9]{2}_[0-9]{2})", 1)
    day = F.try_to_date(F.nullif(stamp, F.lit("")), "yyyy_MM_dd")
    dated = shipment_files(files).select("file_name", day.alias("file_day"), "landed_at")
    return (dated.where(F.col("file_day").isNotNull())
            .withColumn("delay_days", F.datediff(F.to_date("landed_at"), F.col("file_day"))))
