"""Master-data CSV files feed the dimension merge; committed tables answer SQL.

The master rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hublake.operators import dimensions
from hublake.sources.master_csv import read_carrier_changes, read_warehouse_changes


def test_master_changes_from_csv_merge(spark):
    folder = tempfile.mkdtemp(prefix="hublake-master-")
    with open(os.path.join(folder, "carrier_master.csv"), "w") as fh:
        fh.write("carrier_id,carrier_name,service_tier,valid_from,is_current\n"
                 "C001,DHL,Premium,2026-07-01,True\nC003,Blue Dart,Standard,2026-07-01,True\n")
    with open(os.path.join(folder, "carrier_master_update.csv"), "w") as fh:
        fh.write("carrier_id,carrier_name,service_tier,valid_from,is_current\n"
                 "C003,Blue Dart,Premium,2026-07-08,True\n")
    with open(os.path.join(folder, "warehouse_master.csv"), "w") as fh:
        fh.write("warehouse_id,warehouse_name,region,valid_from,is_current\n")
    changes = read_carrier_changes(spark, folder)
    rows = {(r["source_file"], r["line_no"]): r for r in changes.collect()}
    assert set(rows) == {("carrier_master.csv", 1), ("carrier_master.csv", 2),
                         ("carrier_master_update.csv", 1)}
    assert rows[("carrier_master_update.csv", 1)]["valid_from"] == dt.date(2026, 7, 8)

    empty = spark.createDataFrame([], "carrier_key int, carrier_id string, carrier_name string, "
                                      "service_tier string, valid_from date, valid_to date, "
                                      "is_current boolean")
    merged = {r["carrier_key"]: r for r in
              dimensions.apply_carrier_changes(empty, changes).collect()}
    assert [merged[k]["carrier_id"] for k in sorted(merged)] == ["C001", "C003", "C003"]
    assert merged[2]["valid_to"] == dt.date(2026, 7, 7) and merged[3]["is_current"]


def test_quoted_names_are_read_whole(spark, tmp_path):
    # Made up for the test: a doubled quote, a comma and a line break inside quotes.
    (tmp_path / "warehouse_master_1.csv").write_text(
        "warehouse_id,warehouse_name,region,valid_from,is_current\n"
        'W1,"The ""Old"" Dock, East\nGate 2",North,2026-01-05,true\n'
        "W2,Plain,South,2026-01-06,true\n")
    rows = read_warehouse_changes(spark, str(tmp_path)).orderBy("warehouse_id").collect()
    assert [r.warehouse_name for r in rows] == ['The "Old" Dock, East\nGate 2', "Plain"]
