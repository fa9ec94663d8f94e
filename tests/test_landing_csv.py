"""The CSV landing reader: headers differ per file, lines keep file order across splits.

The files are written by the test itself with made-up shipment lines.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hublake.operators import files, quality
from hublake.sources.landing_csv import landing_from_csv_folder


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_headers_by_name_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="hublake-csv-")
    _write(folder, "shipments_2026_07_01.csv",
           "shipment_id,customer_id,weight_kg,extra\nS1,NA,1.5,x\nS2,CUST2, 2.0,y\n")
    _write(folder, "shipments_2026_07_02.csv",
           "weight_kg,shipment_id,currency_code\n3.0,S3, INR\n,S4,\n")
    _write(folder, "carrier_master.csv", "carrier_id,carrier_name\nC1,DHL\n")
    src = landing_from_csv_folder(spark, folder)
    headers = {r["file_name"]: list(r["header"]) for r in src.files.collect()}
    assert headers["shipments_2026_07_02.csv"] == ["weight_kg", "shipment_id", "currency_code"]
    assert "carrier_master.csv" in headers
    scanned = quality.scan_landing_csv(src.lines, src.files.filter(
        files.is_shipment_file(F.col("file_name"))))
    got = {(r["source_file"], r["line_no"]): (r["shipment_id"], r["customer_id"], r["weight_kg"],
                                             r["currency_code"]) for r in scanned.collect()}
    assert got[("shipments_2026_07_01.csv", 1)] == ("S1", None, "1.5", None)
    assert got[("shipments_2026_07_01.csv", 2)] == ("S2", "CUST2", " 2.0", None)
    assert got[("shipments_2026_07_02.csv", 1)] == ("S3", None, "3.0", " INR")
    assert got[("shipments_2026_07_02.csv", 2)] == ("S4", None, None, None)


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="hublake-csv-split-")
    lines = ["shipment_id,customer_id"] + [f"S{i % 997},C{i}" for i in range(1, 20001)]
    _write(folder, "shipments_2026_07_03.csv", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        src = landing_from_csv_folder(spark, folder)
        rows = src.lines.select("line_no", "shipment_id", "customer_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 20000
    for r in rows:
        assert r["customer_id"] == f"C{r['line_no']}"
    # Repeats of an id spread over several splits keep the earliest line.
    dedup = quality.mark_duplicates(src.lines)
    kept = {r["shipment_id"]: r["kept_line_no"] for r in
            dedup.filter(~F.col("is_duplicate")).collect()}
    assert kept["S5"] == 5 and kept["S0"] == 997


def test_byte_order_mark_and_windows_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="hublake-csv-bom-")
    with open(os.path.join(folder, "shipments_2026_07_04.csv"), "wb") as fh:
        fh.write("\ufeffshipment_id,customer_id\r\nS1,C1\r\nS2,\r\n".encode("utf-8"))
    src = landing_from_csv_folder(spark, folder)
    assert list(src.files.first()["header"]) == ["shipment_id", "customer_id"]
    got = {r["line_no"]: (r["shipment_id"], r["customer_id"]) for r in src.lines.collect()}
    assert got == {1: ("S1", "C1"), 2: ("S2", None)}


def test_given_landing_round_trips_through_csv_files(spark, small):
    """Write the small landing tables as real CSV files and read them back."""
    import csv as csv_module
    import datetime as dt

    from hublake.plans.load import load_shipments
    from hublake.plans.warehouse import Warehouse
    from hublake.schemas import LANDING_COLUMNS
    from hublake.session import scratch_folder
    from hublake.sources.tables import landing_from_tables, stored_from_tables

    tables = landing_from_tables(spark, small)
    folder = tempfile.mkdtemp(prefix="hublake-csv-given-")
    by_file = {}
    for r in tables.lines.collect():
        by_file.setdefault(r["source_file"], []).append(r)
    for f in tables.files.collect():
        header = list(f["header"])
        with open(os.path.join(folder, f["file_name"]), "w", newline="", encoding="utf-8") as fh:
            writer = csv_module.writer(fh, lineterminator="\n")
            writer.writerow(header)
            for r in sorted(by_file.get(f["file_name"], []), key=lambda r: r["line_no"]):
                writer.writerow(["" if h not in LANDING_COLUMNS or r[h] is None else r[h]
                                 for h in header])
    from_csv = landing_from_csv_folder(spark, folder)
    cols = LANDING_COLUMNS + ["source_file", "line_no"]
    # Lines of the files the loader considers; stray names are never read.
    considered = files.is_shipment_file(F.col("source_file"))
    got = from_csv.lines.select(*cols).filter(considered)
    want = tables.lines.select(*cols).filter(considered)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r[0] for r in from_csv.files.select("file_name").collect()} == \
        {r[0] for r in tables.files.select("file_name").collect()}

    run = dt.datetime(2027, 1, 1, 6, 0, 0)
    a = load_shipments(tables, Warehouse(spark, scratch_folder(spark, "t-a"),
                                         base=stored_from_tables(spark, small)), run)
    b = load_shipments(from_csv, Warehouse(spark, scratch_folder(spark, "t-b"),
                                           base=stored_from_tables(spark, small)), run)
    assert a.fact_rows.exceptAll(b.fact_rows).count() == 0
    assert b.fact_rows.exceptAll(a.fact_rows).count() == 0
    assert a.summary.drop("run_id").exceptAll(b.summary.drop("run_id")).count() == 0
