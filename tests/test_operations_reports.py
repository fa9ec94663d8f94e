"""Expected rows, worked out by hand, of reports on service, quarantine and stopped runs."""

from __future__ import annotations

import datetime as dt

from hublake.operators import audit, reports
from hublake.sources.landing_csv import landing_from_csv_folder

JULY, AUGUST = dt.date(2026, 7, 1), dt.date(2026, 8, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_on_time_rate_rounds_half_up_and_merges_versions(spark):
    day = dt.date(2026, 7, 9)
    rows = [(1, day, False)] + [(2, day, True)] * 799 + [(3, None, False), (9, day, False), (None, day, False)]
    fact = spark.createDataFrame(rows, "carrier_key int, date_key date, exception_flag boolean")
    dim = spark.createDataFrame([(1, "Swift"), (2, "Swift"), (3, "Slow")], "carrier_key int, carrier_name string")
    assert _rows(reports.carrier_on_time_rate(fact, dim)) == [
        ("Slow", None, 1, 1, 100.0), ("Swift", JULY, 800, 1, 0.13)]


def test_quarantine_counts_every_stored_row(spark):
    at = dt.datetime(2026, 8, 31, 23, 59)
    table = spark.createDataFrame([("bad", at), ("bad", at), ("Bad", at), (None, None)],
                                  "reason string, quarantined_at timestamp_ntz")
    assert _rows(reports.quarantine_by_reason_month(table)) == [
        ("Bad", AUGUST, 1), ("bad", AUGUST, 2), (None, None, 1)]


def test_only_the_last_run_of_a_listed_file_is_committed(spark):
    writes = spark.createDataFrame(
        [(1, "a.csv", "b1"), (1, "a.csv", "b0"), (2, "a.csv", "b1"), (2, "gone.csv", None), (3, "gone.csv", "b2")],
        "load_run long, source_file string, load_batch_id string")
    ledger = spark.createDataFrame([("a.csv",)], "file_name string")
    assert _rows(audit.uncommitted_runs(writes, ledger)) == [
        (1, "a.csv", "b0", 2), (2, "gone.csv", None, 1), (3, "gone.csv", "b2", 1)]


def test_loaded_files_are_not_opened_and_quoted_text_stays_whole(spark, tmp_path):
    (tmp_path / "shipments_old.csv").write_text("shipment_id,status\nOLD,x\n")
    (tmp_path / "shipments_new.csv").write_text('shipment_id,status\nN1,"say ""hi"",\nthere"\nN2,ok\n')
    loaded = spark.createDataFrame([("shipments_old.csv",)], "file_name string")
    landing = landing_from_csv_folder(spark, str(tmp_path), loaded=loaded)
    assert [r.file_name for r in landing.files.collect()] == ["shipments_new.csv"]
    assert not any("old" in path for path in landing.lines.inputFiles())
    assert _rows(landing.lines.select("line_no", "shipment_id", "status")) == [
        (1, "N1", 'say "hi",\nthere'), (2, "N2", "ok")]
