"""Loads read only the stored batches that may hold their ids, and streams only the lines of their files."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import Warehouse
from hublake.session import scratch_folder
from hublake.sources.tables import (
    LandingSource, landing_from_tables, store_lines_by_file, stored_from_tables)

from conftest import rows_of_spark

RUN = dt.datetime(2027, 1, 1, 6, 0, 0)


def _partition_filters(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return " ".join(re.findall(r"PartitionFilters: (.*)", out.getvalue()))


@pytest.fixture(scope="module")
def loaded(spark, small):
    warehouse = Warehouse(spark, scratch_folder(spark, "test-pruned"), base=stored_from_tables(spark, small))
    load_shipments(landing_from_tables(spark, small), warehouse, RUN)
    return warehouse


def test_ids_of_an_earlier_run_are_found(spark, loaded, small):
    """A file that comes again under a new name loads nothing: all its ids are stored."""
    landing = landing_from_tables(spark, small)
    name = loaded.read_written("load_ledger").filter("row_count > 1 and file_name not like '%far%'").first().file_name
    again = LandingSource(
        files=landing.files.filter(F.col("file_name") == name).withColumn("file_name", F.lit("shipments_again.csv")),
        lines=landing.lines.filter(F.col("source_file") == name).withColumn("source_file", F.lit("shipments_again.csv")))
    result = load_shipments(again, loaded, RUN)
    assert result.fact_rows.count() == 0 and result.summary.first().rows_quarantined > 1


def test_lines_kept_by_file_are_pruned(spark, small):
    lines = spark.read.parquet(f"{small}/shipment_landing.parquet")
    stored = store_lines_by_file(lines, scratch_folder(spark, "test-lines"))
    name = lines.first().source_file
    mine = stored.filter(F.col("source_file").isin([name]))
    assert "source_file" in _partition_filters(mine)
    assert rows_of_spark(mine) == rows_of_spark(lines.filter(F.col("source_file") == name))


def test_a_load_does_not_read_back_the_fact_it_wrote(spark, small, monkeypatch):
    warehouse = Warehouse(spark, scratch_folder(spark, "test-read-back"), base=stored_from_tables(spark, small))
    read, read_written = [], Warehouse.read_written
    monkeypatch.setattr(Warehouse, "read_written", lambda self, table: read.append(table) or read_written(self, table))
    result = load_shipments(landing_from_tables(spark, small), warehouse, RUN)
    assert read.count("shipment_fact") == 1  # the search for stored ids, before the write
    loaded = result.summary.agg(F.sum("rows_loaded")).first()[0]
    assert result.fact_rows.count() == loaded > 0
    monthly = spark.read.parquet(warehouse.path("monthly_volume_delta"))
    assert monthly.agg(F.sum("current_month_volume")).first()[0] == loaded
