"""The shipment forecast: held-out accuracy, and no look at later rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hublake import jobs
from hublake.operators.forecast import SETTLED_AFTER, forecast_warehouse_volume
from hublake.sources.tables import read_table


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    committed, dim = jobs.committed_shipments(spark, sf001), read_table(spark, sf001, "warehouse_dim")
    ids = {r.warehouse_key: r.warehouse_id for r in dim.collect()}
    rows = [(ids[r.warehouse_key], r.date_key) for r in committed.select("warehouse_key", "date_key").dropna().collect()
            if r.warehouse_key in ids]
    actual = Counter(rows)
    first = max(day for _, day in rows) - dt.timedelta(days=SETTLED_AFTER)
    found = jobs.forecast_warehouse_volume(spark, sf001).collect()
    assert len(found) == 28 * len({w for w, day in rows if day < first})
    error = naive = 0.0
    for r in found:
        assert r.expected_shipments >= 0 and 0 <= (r.ship_date - first).days < 28
        last_week = r.ship_date - dt.timedelta(days=7 * ((r.ship_date - first).days // 7 + 1))
        true = actual[r.warehouse_id, r.ship_date]
        error += (r.expected_shipments - true) ** 2
        naive += (actual[r.warehouse_id, last_week] - true) ** 2
    assert error <= 0.8 * naive
    earlier = committed.filter(committed.date_key < first)
    assert sorted(found) == sorted(forecast_warehouse_volume(earlier, dim, first).collect())


def test_young_warehouses_and_empty_facts(spark, sf001):
    dim = spark.createDataFrame([(1, "W1"), (2, "W2")], "warehouse_key int, warehouse_id string")
    monday = dt.date(2026, 8, 3)
    fact = spark.createDataFrame([(1, monday)] * 4 + [(2, monday + dt.timedelta(days=7)), (9, monday), (1, None)],
                                 "warehouse_key int, date_key date")
    found = forecast_warehouse_volume(fact, dim, monday + dt.timedelta(days=7), 8).collect()
    assert {(r.ship_date.day, r.expected_shipments) for r in found if r.expected_shipments} == {(10, 4.0), (17, 4.0)}
    assert {r.warehouse_id for r in found} == {"W1"} and len(found) == 8
    assert forecast_warehouse_volume(fact.limit(0), dim).count() == 0
