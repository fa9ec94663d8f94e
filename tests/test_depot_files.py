"""Folders of real CSV files: any file name, quoted line breaks, malformed lines, and the stream over them.

The files written here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from hublake import jobs
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import Warehouse
from hublake.schemas import LANDING_COLUMNS, MISSING_VALUE_TOKENS, REQUIRED_COLUMNS
from hublake.session import scratch_folder
from hublake.sources.landing_csv import landing_from_csv_folder
from hublake.sources.tables import stored_from_tables
from hublake.sources.text_files import write_text_files
from hublake.streaming import ingest

NAMES = ["shipments_plain.csv", "shipments_p+q.csv", "shipments_x y.csv", "shipments_a b%20+c.csv"]


def _by_csv_module(name: str, content: str | None) -> list[tuple]:
    """What Python's own CSV reader makes of a file."""
    records = [r for r in csv.reader(io.StringIO((content or "").removeprefix("﻿"), newline="")) if r]
    header, out = records[0] if records else [], []
    for number, record in enumerate(records[1:], 1):
        extra = len(record) > len(header)
        values = dict(zip(header, record)) if not extra else {}
        out.append((name, number, *[None if values.get(c) in MISSING_VALUE_TOKENS else values.get(c)
                                    for c in LANDING_COLUMNS], extra))
    return out


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_depot_files_read_as_the_csv_module_reads_them(spark, small, split):
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = sorted(map(tuple, jobs.read_landing_folder(spark, small).collect()), key=lambda r: r[:2])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    files = spark.read.parquet(f"{small}/landing_csv.parquet").collect()
    assert got == sorted((r for f in files for r in _by_csv_module(f.file_name, f.content)), key=lambda r: r[:2])


def test_every_file_name_loads_in_batch_and_as_a_stream(spark, small):
    stored = stored_from_tables(spark, small)
    names = [stored.warehouse_dim.first().warehouse_name, stored.carrier_dim.first().carrier_name]

    def line(shipment_id: str) -> str:
        return f'{shipment_id},2026-07-05,{names[0]},{names[1]},C1,"Old\nTown",Van,1,2,Delivered'

    header = ",".join(REQUIRED_COLUMNS)
    texts = [(n, f"{header}\n{line(f'T{i}')}\n{line(f'U{i}')},one field more\n") for i, n in enumerate(NAMES)]
    folder = scratch_folder(spark, "test-names")
    assert write_text_files(spark.createDataFrame(texts, "file_name string, content string"), folder) == len(NAMES)

    batch = Warehouse(spark, scratch_folder(spark, "test-batch"), base=stored)
    load_shipments(landing_from_csv_folder(spark, folder), batch, dt.datetime(2027, 1, 1))
    stream = Warehouse(spark, scratch_folder(spark, "test-stream"), base=stored)
    for _ in range(2):  # a second run finds nothing to do
        ingest.start_folder_ingest_stream(spark, folder, stream, stream.path("checkpoint"),
                                          max_files_per_trigger=3).awaitTermination()
    for wh in (batch, stream):
        own = wh.committed_written("shipment_fact")
        assert sorted((r.source_file, r.shipment_id, r.destination_code) for r in own.collect()) == sorted(
            (n, f"T{i}", "Old\nTown") for i, n in enumerate(NAMES))
        aside = wh.quarantine().collect()
        assert {r.reason for r in aside} == {"malformed_line"} and len(aside) == len(NAMES)
        assert all(r.raw_row.endswith(",one field more") for r in aside)
        assert {r.row_count for r in wh.ledger().filter(F.col("file_name").isin(NAMES)).collect()} == {1}


def test_numbers_and_dates_end_where_their_text_ends(spark):
    from hublake.functions.dates import parse_ship_timestamp
    from hublake.functions.text import is_plain_decimal

    row = spark.createDataFrame([("5\n", "2026-07-05\n", "2026-07-05 10:11:12\n")], "n string, d string, t string").select(
        is_plain_decimal(F.col("n")), parse_ship_timestamp(F.col("d")), parse_ship_timestamp(F.col("t"))).first()
    assert tuple(row) == (False, None, None)
