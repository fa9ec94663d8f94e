"""quarantine_rows against a brute-force rebuild from the scanned lines and headers."""

from __future__ import annotations

import json

import pytest

from hublake import jobs
from hublake.schemas import LANDING_COLUMNS

from conftest import scale_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_rows_rebuilt_by_hand(spark, scale):
    folder = scale_folder(scale)
    classified = jobs._classified(spark, folder)
    quarantined = [r for r in classified.collect() if r["outcome"] == "quarantined"]
    headers = {r["file_name"]: list(r["header"]) for r in
               spark.read.parquet(f"{folder}/landing_files.parquet").collect()}
    want = []
    for r in quarantined:
        names = []
        for h in headers[r["source_file"]]:
            if h in LANDING_COLUMNS and h not in names:
                names.append(h)
        want.append((r["source_file"], r["shipment_id"], r["reason"],
                     tuple((h, r[h]) for h in names)))
    got = []
    for r in jobs.quarantine_rows(spark, folder).collect():
        parsed = json.loads(r["raw_row"])
        got.append((r["source_file"], r["shipment_id"], r["reason"], tuple(parsed.items())))
        assert r["quarantined_at"] == jobs.DEFAULT_RUN_TIME
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)
    assert len(got) > 0
