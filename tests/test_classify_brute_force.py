"""Line outcomes against a plain-Python classifier on random landing data.

Everything here is made up for the test: small id pools (so ids repeat
within and across files), missing-value tokens, unknown or mis-cased names,
bad dates and costs, stored ids in committed and unfinished files.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from hublake.operators import files, quality
from hublake.schemas import (
    CARRIER_DIM_SCHEMA, LANDING_COLUMNS, LANDING_FILE_SCHEMA, LANDING_LINE_SCHEMA,
    MISSING_VALUE_TOKENS, REQUIRED_COLUMNS, WAREHOUSE_DIM_SCHEMA)

WAREHOUSES = ["Alpha_WH1", "Beta_WH2"]
CARRIERS = ["Swift", "Ox Cart"]
PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
DATE = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$")


def pick(rng, options):
    return rng.choice(options)


def make_case(seed):
    rng = random.Random(seed)
    names = [f"shipments_2026_07_0{i}.csv" for i in range(1, 7)] + ["Shipments_2026_07_09.csv"]
    headers = {}
    for name in names:
        header = LANDING_COLUMNS[:13] + (["currency_code"] if rng.random() < 0.5 else [])
        if rng.random() < 0.15:
            header = [c for c in header if c != pick(rng, REQUIRED_COLUMNS)]
        headers[name] = header
    ids = [f"S{i}" for i in range(12)] + [None, "NA", "X" * 31]
    lines = []
    for name in names:
        for no in range(1, rng.randint(0, 40) + 1):
            row = {
                "shipment_id": pick(rng, ids),
                "customer_id": pick(rng, ["C1", "C2", None, "NA", "null", " ", "C" * 21]),
                "shipment_date": pick(rng, ["2026-07-05", "2026-07-05 10:11:12", "2026-13-01",
                                            "05/07/2026", None, "2026-02-30"]),
                "warehouse": pick(rng, WAREHOUSES + ["alpha_wh1", None, "Gamma"]),
                "carrier": pick(rng, CARRIERS + ["swift", None]),
                "destination_city": pick(rng, ["Pune", "D" * 21, None]),
                "vehicle_type": pick(rng, ["Van", "Truck"]),
                "weight_kg": pick(rng, ["1.5", "0", "-0.001", "-2", "NaN", "x", None, "12,5"]),
                "shipping_cost": pick(rng, ["100.00", "0.45", "free", None, "1,250.00"]),
                "status": pick(rng, ["Delivered", "In Transit", None]),
                "currency_code": pick(rng, [None, "usd", "INRR", " INR"]),
            }
            values = [row.get(c) if c in headers[name] else None for c in LANDING_COLUMNS]
            lines.append(tuple(values) + (name, no))
    ledger = ["shipments_2026_07_01.csv"] if rng.random() < 0.5 else []
    stored = {f"S{i}": pick(rng, ["shipments_2026_06_30.csv", "shipments_2026_07_02.csv"])
              for i in rng.sample(range(12), 3)}
    return headers, lines, ledger, stored


def brute_force(headers, lines, ledger, stored, committed_files):
    pending = [n for n in headers if n.startswith("shipments_") and n.endswith(".csv")
               and n not in ledger]
    accepted = {n for n in pending if all(c in headers[n] for c in REQUIRED_COLUMNS)}
    rows = []
    for line in lines:
        if line[-2] in accepted:
            vals = dict(zip(LANDING_COLUMNS, line[:15]))
            for c in LANDING_COLUMNS:
                if vals[c] in MISSING_VALUE_TOKENS:
                    vals[c] = None
            rows.append((line[-2], line[-1], vals))
    first_line = {}
    for f, no, v in rows:
        key = (f, v["shipment_id"])
        first_line[key] = min(first_line.get(key, no), no)

    def valid_date(text):
        m = DATE.match(text)
        if not m:
            return False
        parts = [int(x) if x else 0 for x in m.group(1, 2, 3, 5, 6, 7)]
        try:
            dt.datetime(*parts)
        except ValueError:
            return False
        return True

    flags = {}
    for f, no, v in rows:
        w = v["weight_kg"]
        currency = (v["currency_code"] or "INR").upper()
        if no > first_line[(f, v["shipment_id"])]:
            flags[(f, no)] = "autocorrected"
        elif v["customer_id"] is None:
            flags[(f, no)] = "rejected"
        elif w is None or not PLAIN.match(w) or (w.startswith("-") and re.search("[1-9]", w)):
            flags[(f, no)] = "rejected"
        elif v["warehouse"] not in WAREHOUSES or v["carrier"] not in CARRIERS:
            flags[(f, no)] = "quarantined"
        elif (v["shipment_id"] is None or len(v["shipment_id"]) > 30
              or len(v["customer_id"]) > 20 or len(v["destination_city"] or "") > 20
              or len(v["vehicle_type"] or "") > 20 or len(currency) > 3
              or (v["shipment_date"] is not None and not valid_date(v["shipment_date"]))
              or (v["shipping_cost"] is not None and not PLAIN.match(v["shipping_cost"]))):
            flags[(f, no)] = "quarantined"
        else:
            flags[(f, no)] = "candidate"
    first_file = {}
    for f, no, v in rows:
        if flags[(f, no)] == "candidate":
            sid = v["shipment_id"]
            first_file[sid] = min(first_file.get(sid, f), f)
    out = {}
    for f, no, v in rows:
        outcome = flags[(f, no)]
        if outcome == "candidate":
            sid = v["shipment_id"]
            taken = (sid in stored and stored[sid] in committed_files) or first_file[sid] != f
            outcome = "quarantined" if taken else "loaded"
        out[(f, no)] = outcome
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_outcomes_match_brute_force(spark, seed):
    headers, lines, ledger, stored = make_case(seed)
    committed_files = set(ledger) | {"shipments_2026_06_30.csv"}
    file_rows = [(n, h, dt.datetime(2026, 7, 20, 1, i), 1) for i, (n, h) in enumerate(headers.items())]
    files_df = spark.createDataFrame(file_rows, LANDING_FILE_SCHEMA)
    lines_df = spark.createDataFrame(lines, LANDING_LINE_SCHEMA)
    ledger_df = spark.createDataFrame([(n,) for n in committed_files], "file_name string")
    fact = spark.createDataFrame(list(stored.items()), "shipment_id string, source_file string")
    committed = fact.join(ledger_df.withColumnRenamed("file_name", "source_file"),
                          "source_file", "left_semi")
    wh = spark.createDataFrame([(i + 1, f"W{i}", n, "North", dt.date(2026, 1, 1), None, True)
                                for i, n in enumerate(WAREHOUSES)], WAREHOUSE_DIM_SCHEMA)
    car = spark.createDataFrame([(i + 1, f"C{i}", n, "Premium", dt.date(2026, 1, 1), None, True)
                                 for i, n in enumerate(CARRIERS)], CARRIER_DIM_SCHEMA)
    pending = files.pending_files_detail(files_df, None,
                                         spark.createDataFrame([(n,) for n in ledger],
                                                               "file_name string"))
    scanned = quality.scan_lines_detail(lines_df, files.accepted_files(pending))
    got = {(r["source_file"], r["line_no"]): r["outcome"] for r in
           quality.classify_lines(scanned, wh, car, committed).collect()}
    want = brute_force(headers, lines, ledger, stored, committed_files)
    assert got == want
    assert len(want) > 20
