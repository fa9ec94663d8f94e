"""The command line: generate a feed, load it, print a report (in-process)."""

from __future__ import annotations

import os
import shutil
import tempfile

from hublake.__main__ import main


def test_feed_load_report(spark, small, capsys):
    root = tempfile.mkdtemp(prefix="hublake-cli-")
    dims = os.path.join(root, "dims")
    for table in ("carrier_dim", "warehouse_dim"):
        os.makedirs(os.path.join(dims, table))
        shutil.copy(f"{small}/{table}.parquet", os.path.join(dims, table, "part-0.parquet"))
    landing = os.path.join(root, "landing")
    warehouse = os.path.join(root, "warehouse")
    main(["generate-feed", "--dims", dims, "--out", landing, "--days", "6", "--lines", "30"])
    assert len([n for n in os.listdir(landing) if n.endswith(".csv")]) == 6
    main(["load", "--landing", landing, "--warehouse", warehouse, "--dims", dims])
    out = capsys.readouterr().out
    assert "shipments_2026_07_05.csv" in out  # rejected for its missing customer_id column
    main(["report", "monthly_summary", "--warehouse", warehouse, "--dims", dims])
    out = capsys.readouterr().out
    # Day 1: 30 (its 10 repeats autocorrected); day 2: 10 (20 without customer);
    # days 3, 4 and 6: 30 each; day 5 rejected whole.
    assert "2026-07-01" in out and "|130 " in out
