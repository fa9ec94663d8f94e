"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import datetime as dt

from hublake import jobs
from hublake.plans.load import load_shipments
from hublake.plans.warehouse import Warehouse
from hublake.session import scratch_folder
from hublake.sources.tables import landing_from_tables, stored_from_tables

from conftest import rows_of_spark


def _with_partitions(spark, n, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_classification_independent_of_partitions(spark, odd):
    few = _with_partitions(spark, 2, lambda: rows_of_spark(jobs.classify_rows(spark, odd)))
    many = _with_partitions(spark, 23, lambda: rows_of_spark(jobs.classify_rows(spark, odd)))
    assert few == many


def test_load_independent_of_partitions(spark, small):
    def run():
        wh = Warehouse(spark, scratch_folder(spark, "test-partitions"),
                       base=stored_from_tables(spark, small))
        result = load_shipments(landing_from_tables(spark, small), wh,
                                dt.datetime(2027, 1, 1, 6, 0, 0))
        return rows_of_spark(result.fact_rows), rows_of_spark(
            result.summary.drop("run_id"))

    assert _with_partitions(spark, 2, run) == _with_partitions(spark, 23, run)


def test_discovery_sequence_independent_of_partitions(spark, sf001):
    few = _with_partitions(spark, 1, lambda: rows_of_spark(jobs.discover_landing_files(spark, sf001)))
    many = _with_partitions(spark, 31, lambda: rows_of_spark(jobs.discover_landing_files(spark, sf001)))
    assert few == many
