"""Hand-built edge cases of the rules, money, dates, dimensions and reports.

All rows here are made up for the tests: a tiny landing folder, five carriers
and five warehouses with invented names, and a few fact rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hublake.operators import dimensions, enrich, files, quality, reports
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import STORED_SCHEMAS, Warehouse
from hublake.schemas import (
    CARRIER_DIM_SCHEMA, FACT_SCHEMA, LANDING_COLUMNS, LANDING_FILE_SCHEMA, LANDING_LINE_SCHEMA,
    WAREHOUSE_DIM_SCHEMA)
from hublake.session import scratch_folder
from hublake.sources.tables import LandingSource, StoredTables
from hublake.streaming import ingest

D = dt.date
RUN = dt.datetime(2027, 1, 1, 6, 0, 0)
FULL_HEADER = LANDING_COLUMNS[:13]


def carriers(spark):
    rows = [(1, "C001", "DHL", "Premium", D(2026, 7, 1), None, True),
            (2, "C002", "FedEx", "Premium", D(2026, 7, 1), None, True),
            (3, "C003", "Blue Dart", "Standard", D(2026, 7, 1), D(2026, 7, 7), False),
            (4, "C004", "Delhivery", "Economy", D(2026, 7, 1), None, True),
            (5, "C005", "Ecom Express", "Economy", D(2026, 7, 1), None, True),
            (6, "C003", "Blue Dart", "Premium", D(2026, 7, 8), None, True)]
    return spark.createDataFrame(rows, CARRIER_DIM_SCHEMA)


def warehouses(spark):
    rows = [(1, "W001", "Delhi_WH01", "North", D(2026, 7, 1), None, True),
            (2, "W002", "Mumbai_WH02", "West", D(2026, 7, 1), D(2026, 7, 9), False),
            (3, "W003", "Bengaluru_WH03", "South", D(2026, 7, 1), None, True),
            (6, "W002", "Mumbai_WH02_New", "West", D(2026, 7, 10), None, True)]
    return spark.createDataFrame(rows, WAREHOUSE_DIM_SCHEMA)


def line(file, no, sid, **kw):
    base = dict(shipment_id=sid, order_id="ORD1", customer_id="CUST1001",
                shipment_date="2026-07-05", warehouse="Delhi_WH01", origin_city="Delhi",
                destination_city="Pune", carrier="DHL", vehicle_type="Van", weight_kg="2.50",
                distance_km="100", shipping_cost="1000.00", status="Delivered",
                currency_code=None, exception_flag=None)
    base.update(kw)
    return tuple(base[c] for c in LANDING_COLUMNS) + (file, no)


def landing(spark, lines, headers):
    files_rows = [(name, header, dt.datetime(2026, 7, 20, 8, i), 100)
                  for i, (name, header) in enumerate(headers.items())]
    return LandingSource(files=spark.createDataFrame(files_rows, LANDING_FILE_SCHEMA),
                         lines=spark.createDataFrame(lines, LANDING_LINE_SCHEMA))


def empty_tables(spark, fact_rows=(), ledger_rows=()):
    def empty(table):
        schema = STORED_SCHEMAS[table]
        return spark.createDataFrame([], schema).drop("load_run_id")
    fact = spark.createDataFrame(list(fact_rows), FACT_SCHEMA) if fact_rows else empty("shipment_fact")
    ledger = (spark.createDataFrame(list(ledger_rows), "file_name string, processed_at timestamp_ntz, row_count bigint")
              if ledger_rows else empty("load_ledger"))
    return StoredTables(fact=fact, ledger=ledger, dq_runs=empty("dq_runs"),
                        carrier_dim=carriers(spark), warehouse_dim=warehouses(spark))


def classify(spark, src, stored):
    pending = files.pending_files_detail(src.files, None, stored.ledger)
    scanned = quality.scan_lines_detail(src.lines, files.accepted_files(pending))
    committed = stored.fact.join(stored.ledger.select(F.col("file_name").alias("source_file")),
                                 "source_file", "left_semi")
    out = quality.classify_lines(scanned, stored.warehouse_dim, stored.carrier_dim, committed)
    return {(r["source_file"], r["line_no"]): r["outcome"] for r in out.collect()}


def test_rule_order_and_value_checks(spark):
    a, b = "shipments_2026_07_05.csv", "shipments_2026_07_06.csv"
    rows = [
        line(a, 1, "S1", customer_id=None),              # first copy has no customer
        line(a, 2, "S1"),                                # valid second copy: autocorrected
        line(a, 3, "S2", customer_id="NA"),              # token -> missing customer
        line(a, 4, "S3", weight_kg="-4.00", carrier="Nobody"),  # rejected, not quarantined
        line(a, 5, "S4", weight_kg="0"),
        line(a, 6, "S5", weight_kg="-0.001"),
        line(a, 7, "S6", weight_kg=None),
        line(a, 8, "S7", weight_kg="NaN"),
        line(a, 9, "S8", weight_kg="12,5"),
        line(a, 10, "S9", carrier="dhl"),
        line(a, 11, "S10", carrier=None),
        line(a, 12, "S11", shipment_date="2026-13-45"),
        line(a, 13, "S12", shipment_date="31/10/2026"),
        line(a, 14, "S13", currency_code="INRR"),
        line(a, 15, None),
        line(a, 16, "S14", shipping_cost="1,250.00"),
        line(a, 17, "S15", shipping_cost=None, shipment_date=None),  # still loads
        line(a, 18, "S16", customer_id=" "),             # a blank is a value
        line(a, 19, "S17", shipment_date="2026-02-29 10:00:00"),
        line(a, 20, "S18", shipment_date="2026-07-05 23:59:60"),
        line(b, 1, "S4"),                                # same id as an earlier file
        line(b, 2, "S19", shipment_id="X" * 31),
    ]
    src = landing(spark, rows, {a: FULL_HEADER, b: FULL_HEADER})
    got = classify(spark, src, empty_tables(spark))
    want = {1: "rejected", 2: "autocorrected", 3: "rejected", 4: "rejected", 5: "loaded",
            6: "rejected", 7: "rejected", 8: "rejected", 9: "rejected", 10: "quarantined",
            11: "quarantined", 12: "quarantined", 13: "quarantined", 14: "quarantined",
            15: "quarantined", 16: "quarantined", 17: "loaded", 18: "loaded",
            19: "quarantined", 20: "quarantined"}
    for no, outcome in want.items():
        assert got[(a, no)] == outcome, (no, got[(a, no)])
    assert got[(b, 1)] == "quarantined"
    assert got[(b, 2)] == "quarantined"


def test_money_rounding_and_rates(spark):
    f = "shipments_2026_07_05.csv"
    rows = [line(f, 1, "A", currency_code=None), line(f, 2, "B", currency_code="usd"),
            line(f, 3, "C", currency_code="EUR"), line(f, 4, "D", currency_code="GBP"),
            line(f, 5, "E", currency_code="eur", shipping_cost="0.45"),
            line(f, 6, "F", currency_code=" INR")]
    src = landing(spark, rows, {f: FULL_HEADER + ["currency_code"]})
    usd = {r["line_no"]: (r["currency_code"], r["rate"], r["freight_cost_usd"])
           for r in enrich.usd_lines(quality.scan_landing_csv(src.lines, src.files)).collect()}
    assert usd[1] == ("INR", 85, Decimal("12.71"))
    assert usd[2] == ("USD", 1, Decimal("1080.00"))
    assert usd[3] == ("EUR", 98, Decimal("11.02"))
    assert usd[4] == ("GBP", 85, Decimal("12.71"))
    assert usd[5] == ("EUR", 98, Decimal("0.01"))
    assert usd[6] == (" INR", 85, Decimal("12.71"))
    sur = {r["line_no"]: r["surcharged_cost"]
           for r in enrich.surcharge_lines(quality.scan_landing_csv(src.lines, src.files)).collect()}
    assert sur[5] == Decimal("0.49") and sur[1] == Decimal("1080.00")


def test_flags_and_lineage(spark):
    f = "shipments_2026_07_05.csv.csv"
    rows = [line(f, i, f"S{i}", status=s) for i, s in
            enumerate([None, "delivered", "In Transit", "Delivered ", "Delivered"], start=1)]
    src = landing(spark, rows, {f: FULL_HEADER})
    flags = {r["line_no"]: r["exception_flag"]
             for r in enrich.exception_flag_lines(src.lines).collect()}
    assert flags == {1: True, 2: True, 3: True, 4: True, 5: False}
    lineage = enrich.add_lineage(src.files).first()
    assert lineage["load_batch_id"] == "shipments_2026_07_05"


def test_empty_files_repairs_and_skips(spark):
    good, empty, broken, loaded = ("shipments_2026_07_05.csv", "shipments_2026_07_06.csv",
                                   "shipments_2026_07_07.csv", "shipments_2026_07_04.csv")
    no_customer = [c for c in FULL_HEADER if c != "customer_id"]
    rows = [line(good, 1, "G1", customer_id=None), line(broken, 1, "B1"),
            line(loaded, 1, "L1")]
    src = landing(spark, rows, {good: FULL_HEADER, empty: FULL_HEADER, broken: no_customer,
                                loaded: FULL_HEADER,
                                "Shipments_2026_07_08.csv": FULL_HEADER,
                                "shipments_2026_07_09.csv.tmp": FULL_HEADER})
    stored = empty_tables(spark, ledger_rows=[(loaded, RUN, 1)])
    wh = Warehouse(spark, scratch_folder(spark, "test-edge"), base=stored)
    result = load_shipments(src, wh, RUN)
    summary = {r["source_file"]: (r["rows_read"], r["rows_loaded"]) for r in result.summary.collect()}
    assert summary == {good: (1, 0), empty: (0, 0)}
    assert {r["file_name"] for r in result.rejected_files.collect()} == {broken}
    assert {r["file_name"]: r["row_count"] for r in result.ledger_rows.collect()} == {good: 0, empty: 0}

    # The rejected file is repaired under the same name: the next run loads it.
    repaired = landing(spark, rows, {good: FULL_HEADER, empty: FULL_HEADER, broken: FULL_HEADER,
                                     loaded: FULL_HEADER})
    again = load_shipments(repaired, wh, RUN)
    assert [r["source_file"] for r in again.fact_rows.collect()] == [broken]


def test_ids_stored_in_unfinished_batches_do_not_block(spark):
    f = "shipments_2026_07_05.csv"
    stored_row = ("S1", 1, 1, D(2026, 7, 1), "CUST1", "Pune", "Van", Decimal("1.00"),
                  Decimal("10.00"), "INR", Decimal("0.13"), False, dt.datetime(2026, 7, 1),
                  f, "shipments_2026_07_05")
    other_row = ("S2",) + stored_row[1:13] + ("shipments_2026_07_01.csv", "shipments_2026_07_01")
    stored = empty_tables(spark, fact_rows=[stored_row, other_row],
                          ledger_rows=[("shipments_2026_07_01.csv", RUN, 1)])
    src = landing(spark, [line(f, 1, "S1"), line(f, 2, "S2")], {f: FULL_HEADER})
    got = classify(spark, src, stored)
    assert got[(f, 1)] == "loaded"        # its stored copy belongs to an unfinished batch
    assert got[(f, 2)] == "quarantined"   # stored under a committed file


def test_as_of_lookup_and_renames(spark):
    f = "shipments_2026_07_09.csv"
    rows = [line(f, 1, "A", warehouse="Mumbai_WH02", shipment_date="2026-07-09"),
            line(f, 2, "B", warehouse="Mumbai_WH02", shipment_date="2026-07-10"),
            line(f, 3, "C", warehouse="Mumbai_WH02_New", shipment_date="2026-07-10",
                 carrier="Blue Dart"),
            line(f, 4, "D", warehouse="Mumbai_WH02", shipment_date=None)]
    src = landing(spark, rows, {f: FULL_HEADER})
    dated = src.lines.withColumn("date_key", F.to_date(F.col("shipment_date")))
    as_of = {r["line_no"]: (r["warehouse_key"], r["carrier_key"]) for r in
             enrich.lookup_dimension_as_of(dated, warehouses(spark), carriers(spark)).collect()}
    assert as_of[1][0] == 2 and as_of[2][0] == 6 and as_of[3] == (6, 6)
    assert as_of[4] == (None, None)
    first = {r["line_no"]: r["warehouse_key"] for r in
             enrich.lookup_surrogate_keys(src.lines, warehouses(spark), carriers(spark)).collect()}
    assert first == {1: 2, 2: 2, 3: 2, 4: 2}


def test_dimension_changes_replay_and_slot_in(spark):
    changes = spark.createDataFrame(
        [("C003", "Blue Dart", "Premium", D(2026, 7, 8), True, "u1.csv", 1),   # replay
         ("C001", "DHL", "Express", D(2026, 7, 11), True, "u1.csv", 2),
         ("C001", "DHL", "Express+", D(2026, 7, 11), False, "u2.csv", 1),       # later file wins
         ("C001", "DHL", "Standard", D(2026, 6, 1), True, "u2.csv", 2),         # before all
         ("C009", "New Carrier", "Economy", D(2026, 7, 15), True, "u2.csv", 3),
         ("C009", "New Carrier", "Economy", D(2026, 7, 15), True, "u2.csv", 3)],
        "carrier_id string, carrier_name string, service_tier string, valid_from date, "
        "is_current boolean, source_file string, line_no int")
    merged = dimensions.apply_carrier_changes(carriers(spark), changes)
    rows = {r["carrier_key"]: r for r in merged.collect()}
    assert len(rows) == 9
    assert rows[7]["carrier_id"] == "C001" and rows[7]["valid_from"] == D(2026, 6, 1)
    assert rows[7]["valid_to"] == D(2026, 6, 30)
    assert rows[8]["service_tier"] == "Express+" and rows[8]["is_current"]
    assert rows[1]["valid_to"] == D(2026, 7, 10) and not rows[1]["is_current"]
    assert rows[9]["carrier_id"] == "C009"
    again = dimensions.apply_carrier_changes(merged, changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    problems = dimensions.dimension_history_problems(merged, "carrier", "carrier_id",
                                                     "carrier_key")
    assert problems.count() == 0


def test_history_problems_detected(spark):
    dim = spark.createDataFrame(
        [(1, "W1", "A", "N", D(2026, 1, 1), D(2026, 1, 31), False),
         (2, "W1", "A", "N", D(2026, 1, 20), D(2026, 2, 28), False),   # overlaps 1, gap to 3
         (3, "W1", "A", "N", D(2026, 3, 5), None, False),              # open but not current
         (4, "W2", "B", "S", D(2026, 1, 10), D(2026, 1, 5), True)],    # reversed, flag wrong
        WAREHOUSE_DIM_SCHEMA)
    got = {(r["version_key"], r["problem"]) for r in
           dimensions.dimension_history_problems(dim, "warehouse", "warehouse_id",
                                                 "warehouse_key").collect()}
    assert got == {(1, "overlap"), (2, "gap"), (3, "flag"), (4, "range"), (4, "flag")}


def _fact(spark, rows):
    full = [(f"S{i}", 1, 1, d, "C", "X", "Van", Decimal("1.00"), Decimal("1.00"), "INR",
             cost, flag, None, "f.csv", "f") for i, (d, cost, flag) in enumerate(rows)]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_growth_skips_empty_months(spark):
    rows = ([(D(2026, 1, 5), Decimal("1.00"), False)] * 100
            + [(D(2026, 3, 5), Decimal("1.00"), False)] * 150
            + [(None, None, False)] * 3)
    got = {r["shipment_month"]: (r["previous_month_volume"], r["volume_growth_percentage"])
           for r in reports.month_over_month_growth(_fact(spark, rows)).collect()}
    assert got[D(2026, 1, 1)] == (None, None)
    assert got[D(2026, 3, 1)] == (100, 50.0)
    assert got[None] == (150, -98.0)


def test_exception_rate_and_null_costs(spark):
    rows = [(D(2026, 7, 1), Decimal("2.00"), i == 0) for i in range(800)] + \
           [(D(2026, 7, 2), None, False)]
    fact = _fact(spark, rows)
    rate = reports.exception_rate_by_warehouse(fact, warehouses(spark)).first()
    assert rate["total_shipments"] == 801 and rate["exception_count"] == 1
    assert rate["exception_rate_percentage"] == pytest.approx(0.12)
    only_800 = reports.exception_rate_by_carrier(_fact(spark, rows[:800]), carriers(spark)).first()
    assert only_800["exception_rate_percentage"] == pytest.approx(0.13)
    monthly = reports.monthly_summary(fact).first()
    assert monthly["current_month_volume"] == 801
    assert monthly["current_month_cost"] == Decimal("1600.00")


def test_numbers_too_large_for_the_fact_are_quarantined(spark):
    name = "shipments_2026_07_05.csv"
    src = landing(spark, [
        line(name, 1, "A", weight_kg="99999999.99", shipping_cost="9259259259.25"),
        line(name, 2, "B", weight_kg="100000000"),
        line(name, 3, "C", shipping_cost="99999999999.00"),
        line(name, 4, "D", shipping_cost="9999999999.00"),  # too large only with the surcharge
        line(name, 5, "E", shipping_cost=None)], {name: FULL_HEADER})
    wh = Warehouse(spark, scratch_folder(spark, "large"), base=empty_tables(spark))
    loaded = {r["shipment_id"]: r for r in load_shipments(src, wh, RUN).fact_rows.collect()}
    assert sorted(loaded) == ["A", "E"]
    assert loaded["A"]["weight_kg"] == Decimal("99999999.99")
    assert loaded["A"]["freight_cost_usd"] is not None
    assert {r["shipment_id"]: r["reason"] for r in wh.quarantine().collect()} == {
        "B": "weight_too_large", "C": "shipping_cost_too_large", "D": "shipping_cost_too_large"}


def test_live_monthly_report_counts_batch_loads(spark):
    wh = Warehouse(spark, scratch_folder(spark, "live"), base=empty_tables(spark))
    july, august = "shipments_2026_07_05.csv", "shipments_2026_08_05.csv"
    load_shipments(landing(spark, [line(july, 1, "A")], {july: FULL_HEADER}), wh, RUN)
    src = landing(spark, [line(august, 1, "B", shipment_date="2026-08-05")], {august: FULL_HEADER})
    ingest.process_arrivals(src.files, src.lines, wh, RUN)
    live = sorted(map(tuple, ingest.live_monthly_volume(wh).collect()))
    assert live == sorted(map(tuple, reports.monthly_summary(wh.fact()).collect()))
    assert [row[0] for row in live] == [D(2026, 7, 1), D(2026, 8, 1)]
