"""Reading the named tables a job works on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``.

    A table is either ``<folder>/<name>.parquet`` (one file or a folder of
    parts) or a plain folder ``<folder>/<name>``.
    """
    base = folder.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except Exception as first:  # the plain-folder layout is the fallback
        try:
            return spark.read.parquet(f"{base}/{name}")
        except Exception:
            raise first


# Text of a line that has more fields than its file's header; null for all others.
MALFORMED = "malformed"


@dataclass(frozen=True)
class LandingSource:
    """The landing folder as one run sees it.

    ``files``: one row per file (file_name, header, landed_at, size_bytes).
    ``lines``: one row per data line, all values as text, aligned by column
    name, plus ``source_file`` and 1-based ``line_no``. It may have ``malformed``.
    """

    files: DataFrame
    lines: DataFrame


def landing_from_tables(spark: SparkSession, folder: str) -> LandingSource:
    """Landing source kept as two tables: ``landing_files`` and ``shipment_landing``."""
    return LandingSource(files=read_table(spark, folder, "landing_files"),
                         lines=read_table(spark, folder, "shipment_landing"))


def store_lines_by_file(lines: DataFrame, path: str) -> DataFrame:
    """Write landing lines to ``path``, a folder for each file, and read them back.

    A load or a micro-batch then opens only the folders of its own files.
    """
    lines.hint("rebalance", "source_file").write.partitionBy("source_file").parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path).select(*lines.columns)


@dataclass(frozen=True)
class StoredTables:
    """The warehouse tables a load or a report reads."""

    fact: DataFrame
    ledger: DataFrame
    dq_runs: DataFrame
    carrier_dim: DataFrame
    warehouse_dim: DataFrame
    quarantine: DataFrame | None = None


def stored_from_tables(spark: SparkSession, folder: str, with_quarantine: bool = False) -> StoredTables:
    return StoredTables(
        quarantine=read_table(spark, folder, "shipment_quarantine") if with_quarantine else None,
        fact=read_table(spark, folder, "shipment_fact"),
        ledger=read_table(spark, folder, "load_ledger"),
        dq_runs=read_table(spark, folder, "dq_runs"),
        carrier_dim=read_table(spark, folder, "carrier_dim"),
        warehouse_dim=read_table(spark, folder, "warehouse_dim"),
    )
