"""Writing merged dimensions and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from hublake.operators import dimensions
from hublake.schemas import DATE_DIM_SCHEMA


def write_merged_dimension(merged: DataFrame, path: str) -> DataFrame:
    """Write a merged dimension as a new table version at ``path`` and read it back.

    The merge reads the current version, so the result goes to a fresh path
    rather than over the table being read; callers switch readers to it.
    """
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.parquet(path)


def _report_incomplete(changes: DataFrame, required: list[str], path: str) -> None:
    """Write the change rows left out for missing values beside the dimension."""
    (dimensions.incomplete_changes(changes, required)
     .write.mode("errorifexists").parquet(f"{path.rstrip('/')}_changes_left_out"))


def merge_carrier_changes(carrier_dim: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    _report_incomplete(changes, dimensions.CARRIER_REQUIRED, path)
    return write_merged_dimension(dimensions.apply_carrier_changes(carrier_dim, changes), path)


def merge_warehouse_changes(warehouse_dim: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    _report_incomplete(changes, dimensions.WAREHOUSE_REQUIRED, path)
    return write_merged_dimension(dimensions.apply_warehouse_changes(warehouse_dim, changes), path)


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(DATE_DIM_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], DATE_DIM_SCHEMA)


def extend_calendar(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Append the calendar days the fact needs and the table lacks; return the calendar.

    Present rows are left alone, so running it twice changes nothing.
    """
    existing = read_calendar(spark, path)
    missing = dimensions.build_date_dimension(fact, existing)
    missing.write.mode("append").parquet(path)
    return read_calendar(spark, path)
