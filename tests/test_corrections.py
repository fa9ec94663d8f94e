"""Corrections of stored data: second runs find nothing, stops change nothing, untouched files stay.

Hand-made shipments, quarantined lines and edits below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from hublake.operators import dimensions
from hublake.plans import star_schema
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import Warehouse
from hublake.schemas import (
    CARRIER_DIM_SCHEMA, DQ_RUN_SCHEMA, FACT_SCHEMA, LANDING_COLUMNS, LEDGER_SCHEMA,
    QUARANTINE_SCHEMA, WAREHOUSE_DIM_SCHEMA)
from hublake.session import scratch_folder
from hublake.sources.tables import StoredTables

DAY = dt.date(2026, 7, 5)
AT = dt.datetime(2026, 7, 6)
A, B = "shipments_2026_07_05.csv", "shipments_2026_07_06.csv"


def _fact_row(shipment_id, file, **changes):
    row = {"shipment_id": shipment_id, "warehouse_key": 1, "carrier_key": 1, "date_key": DAY, "customer_id": "C1",
           "destination_code": "Town", "service_level": "Van", "weight_kg": 1, "freight_cost_local": 85,
           "currency_code": "INR", "freight_cost_usd": 1.08, "exception_flag": False,
           "ship_timestamp": dt.datetime(2026, 7, 5), "source_file": file, "load_batch_id": file[:-4]} | changes
    return tuple(None if row[f.name] is None else Decimal(str(row[f.name]))
                 if "decimal" in f.dataType.simpleString() else row[f.name] for f in FACT_SCHEMA)


def _line(shipment_id, **changes):
    return {c: None for c in LANDING_COLUMNS} | {
        "shipment_id": shipment_id, "customer_id": "C1", "shipment_date": "2026-07-05", "warehouse": "W",
        "carrier": "K", "destination_city": "Town", "vehicle_type": "Van", "weight_kg": "1.00",
        "shipping_cost": "85", "status": "Delivered"} | changes


@pytest.fixture
def stored(spark):
    """Two loaded files, one unfinished one, and dimensions whose second version starts on 5 July."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    first, second = dt.date(2026, 1, 1), DAY
    until = DAY - dt.timedelta(days=1)
    return StoredTables(
        fact=table([_fact_row("S1", A), _fact_row("S2", A, date_key=until), _fact_row("S3", B, date_key=until),
                    _fact_row("S4", "unfinished.csv"), _fact_row("S5", B, date_key=None),
                    _fact_row("S6", B, date_key=dt.date(2025, 1, 1), warehouse_key=9)], FACT_SCHEMA),
        ledger=table([(A, AT, 2), (B, AT, 3)], LEDGER_SCHEMA),
        dq_runs=table([(1, A, AT, 5, 2, 3, 0, 0), (2, B, AT, 3, 3, 0, 0, 0)], DQ_RUN_SCHEMA),
        carrier_dim=table([(1, "C1", "K", "Gold", first, None, True)], CARRIER_DIM_SCHEMA),
        warehouse_dim=table([(1, "W1", "W", "North", first, until, False), (2, "W1", "W", "South", second, None, True)],
                            WAREHOUSE_DIM_SCHEMA),
        quarantine=table([
            ("Q1", "unknown_warehouse", json.dumps(_line("Q1")), A, AT),
            ("Q1", "unknown_warehouse", json.dumps(_line("Q1", customer_id="C2")), A, AT - dt.timedelta(days=1)),
            ("Q2", "unknown_warehouse", json.dumps(_line("Q2", warehouse="nowhere")), A, AT),
            ("S3", "x", json.dumps(_line("S3")), B, AT), ("Q3", "x", "not a line", A, AT), (None, "x", None, A, AT),
            ("Q4", "x", json.dumps(_line("Q4")), "unfinished.csv", AT)], QUARANTINE_SCHEMA))


def _warehouse(spark, stored) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "test-corrections"), base=stored)


def test_star_schema_shows_committed_rows_and_can_be_published_again(spark, stored):
    wh = _warehouse(spark, stored)
    star_schema.publish(wh, "test_star")
    first = sorted(map(tuple, star_schema.contents(spark, "test_star").collect()))
    rows = {r[0]: r[3] for r in first if r[0] != "dim_date"}
    assert rows == {"dim_carrier": 1, "dim_warehouse": 2, "dim_currency": 2, "fact_shipment": 5,
                    "shipment_quarantine": 6, "dq_run_summary": 2, "processed_files": 2}
    assert [r[1] for r in sorted(first, key=lambda r: r[2]) if r[0] == "fact_shipment"] == [f.name for f in FACT_SCHEMA]
    star_schema.publish(wh, "test_star")
    assert sorted(map(tuple, star_schema.contents(spark, "test_star").collect())) == first
    assert spark.sql("select currency_name from test_star.dim_currency where currency_code = 'INR'").first()[0] == "Indian Rupee"


def test_incomplete_carrier_changes_are_reported(spark):
    changes = spark.createDataFrame(
        [("C1", None, "Gold", DAY, True, "m.csv", 1), ("C2", "K", "Gold", DAY, True, "m.csv", 2)],
        "carrier_id string, carrier_name string, service_tier string, valid_from date, is_current boolean, "
        "source_file string, line_no int")
    dim = spark.createDataFrame([], CARRIER_DIM_SCHEMA)
    assert [r.carrier_id for r in dimensions.apply_carrier_changes(dim, changes).collect()] == ["C2"]
    left = dimensions.incomplete_changes(changes, dimensions.CARRIER_REQUIRED).collect()
    assert [(r.line_no, r.missing) for r in left] == [(1, ["carrier_name"])]
