"""Jobs that write: load, resume, stream, dimension merges and calendar.

Each is compared with its DuckDB SQL restatement; the load's laws (a second
run changes nothing, a stopped run then a rerun equals a clean run, stream
restarts neither lose nor repeat files) are checked on fresh warehouses.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hublake import jobs
from hublake.operators import dimensions_sql, quality_sql
from hublake.plans.load import LoadStopped, load_shipments
from hublake.plans.warehouse import Warehouse
from hublake.session import scratch_folder
from hublake.sources.tables import landing_from_tables, store_lines_by_file, stored_from_tables
from hublake.streaming import ingest

from conftest import assert_same_rows, duck, rows_of_spark, scale_folder

RUN_TIME = dt.datetime(2027, 1, 1, 6, 0, 0)

WRITE_CASES = [
    ("load_shipments", quality_sql.LOAD_SHIPMENTS_SQL),
    ("resume_interrupted_load", quality_sql.RESUME_INTERRUPTED_LOAD_SQL),
    ("incremental_ingest_stream", quality_sql.INCREMENTAL_INGEST_STREAM_SQL),
    ("streaming_dq_summary", quality_sql.STREAMING_DQ_SUMMARY_SQL),
    ("streaming_monthly_volume", quality_sql.STREAMING_MONTHLY_VOLUME_SQL),
    ("apply_carrier_changes", dimensions_sql.APPLY_CARRIER_CHANGES_SQL),
    ("apply_warehouse_changes", dimensions_sql.APPLY_WAREHOUSE_CHANGES_SQL),
    ("build_date_dimension", dimensions_sql.BUILD_DATE_DIMENSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", WRITE_CASES, ids=[c[0] for c in WRITE_CASES])
def test_writing_job_matches_sql(spark, name, sql, scale):
    folder = scale_folder(scale)
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql)


def _fresh(spark, folder):
    return Warehouse(spark, scratch_folder(spark, "test-load"),
                     base=stored_from_tables(spark, folder))


def test_second_run_loads_nothing(spark, small):
    wh = _fresh(spark, small)
    landing = landing_from_tables(spark, small)
    first = load_shipments(landing, wh, RUN_TIME)
    assert first.fact_rows.count() > 0
    before = rows_of_spark(wh.fact())
    second = load_shipments(landing, wh, RUN_TIME)
    assert second.fact_rows.count() == 0
    assert second.ledger_rows.count() == 0
    assert rows_of_spark(wh.fact()) == before


@pytest.mark.parametrize("step", ["stage", "fact", "quarantine", "summary"])
def test_stop_then_rerun_equals_clean_run(spark, small, step):
    landing = landing_from_tables(spark, small)
    clean = _fresh(spark, small)
    load_shipments(landing, clean, RUN_TIME)

    drill = _fresh(spark, small)
    with pytest.raises(LoadStopped):
        load_shipments(landing, drill, RUN_TIME, stop_after=step)
    load_shipments(landing, drill, RUN_TIME)

    assert rows_of_spark(drill.fact()) == rows_of_spark(clean.fact())
    ledger = drill.ledger().groupBy("file_name").count()
    assert ledger.filter(F.col("count") > 1).count() == 0
    summary = drill.dq_runs().groupBy("source_file").count()
    assert summary.filter(F.col("count") > 1).count() == 0
    assert drill.uncommitted_runs().count() >= (0 if step == "stage" else 1)


def test_counters_add_up(spark, small):
    wh = _fresh(spark, small)
    result = load_shipments(landing_from_tables(spark, small), wh, RUN_TIME)
    bad = result.summary.filter(
        F.col("rows_read") != F.col("rows_loaded") + F.col("rows_quarantined")
        + F.col("rows_rejected") + F.col("rows_autocorrected"))
    assert bad.count() == 0
    loaded = result.summary.agg(F.sum("rows_loaded")).first()[0]
    assert loaded == result.fact_rows.count()


def test_stream_restart_loads_each_file_once(spark, small):
    """Deliver the manifest in two parts with a stop in between."""
    tables = stored_from_tables(spark, small)
    files = spark.read.parquet(f"{small}/landing_files.parquet")
    lines = spark.read.parquet(f"{small}/shipment_landing.parquet")
    wh = Warehouse(spark, scratch_folder(spark, "test-stream"), base=tables)
    manifest = wh.path("manifest")
    checkpoint = wh.path("checkpoint")
    cut = files.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    files.filter(F.col("landed_at") <= cut).write.parquet(manifest + "/part1")

    def run():
        q = ingest.start_ingest_stream(spark, manifest + "/*", lines, wh, checkpoint,
                                       clock=lambda: RUN_TIME)
        q.awaitTermination()
        assert q.exception() is None

    run()
    first_files = ingest.streaming_dq_rows(wh).count()
    files.filter(F.col("landed_at") > cut).write.parquet(manifest + "/part2")
    run()
    run()
    dq = ingest.streaming_dq_rows(wh)
    assert dq.count() == dq.select("source_file").distinct().count()
    assert dq.count() >= first_files
    ids = ingest.streamed_fact(wh).groupBy("shipment_id").count()
    assert ids.filter(F.col("count") > 1).count() == 0


def test_stream_in_arrival_order_matches_sql(spark, sf001):
    """Three manifest parts, delivered in arrival order, one micro-batch each."""
    import time

    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    wh = Warehouse(spark, scratch_folder(spark, "test-stream-order"),
                   base=stored_from_tables(spark, sf001))
    lines = store_lines_by_file(spark.read.parquet(f"{sf001}/shipment_landing.parquet"), wh.path("lines"))
    manifest = wh.path("manifest")
    q1, q2 = files.agg(F.percentile_approx("landed_at", [0.33, 0.66])).first()[0]
    parts = [files.filter(F.col("landed_at") <= q1),
             files.filter((F.col("landed_at") > q1) & (F.col("landed_at") <= q2)),
             files.filter(F.col("landed_at") > q2)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{manifest}/part{i}")
        time.sleep(1.1)
    query = ingest.start_ingest_stream(spark, f"{manifest}/*", lines, wh,
                                       wh.path("checkpoint"), clock=lambda: RUN_TIME,
                                       max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None
    runs = wh.read_written("load_ledger").select("load_run_id").distinct().count()
    assert runs == 3
    assert_same_rows(ingest.streamed_fact(wh), duck(sf001),
                     quality_sql.INCREMENTAL_INGEST_STREAM_SQL)
    assert_same_rows(ingest.live_monthly_volume(wh),
                     duck(sf001), quality_sql.STREAMING_MONTHLY_VOLUME_SQL)


def test_committed_views_answer_sql(spark, small):
    wh = _fresh(spark, small)
    load_shipments(landing_from_tables(spark, small), wh, RUN_TIME)
    wh.register_views(prefix="t_")
    via_sql = spark.sql(
        "SELECT count(*) FROM t_shipment_fact f JOIN t_warehouse_dim w "
        "ON f.warehouse_key = w.warehouse_key").first()[0]
    direct = wh.fact().join(wh.warehouse_dim(), "warehouse_key").count()
    assert via_sql == direct > 0
    ledger_files = spark.sql("SELECT count(DISTINCT file_name) FROM t_load_ledger").first()[0]
    assert ledger_files == wh.ledger().count()


def test_report_set_and_catalog_tables(spark, small):
    from hublake.plans.reports import create_catalog_tables, run_reports

    wh = _fresh(spark, small)
    result = load_shipments(landing_from_tables(spark, small), wh, RUN_TIME)
    reports = run_reports(wh)
    assert reports["monthly_summary"].agg(F.sum("current_month_volume")).first()[0] == \
        wh.fact().count()
    assert reports["dq_history"].count() == wh.dq_runs().count()
    tables = create_catalog_tables(wh, "hublake_test")
    assert "hublake_test.shipment_fact" in tables
    stored = spark.sql("SELECT count(*) FROM hublake_test.shipment_fact").first()[0]
    assert stored == result.fact_rows.count()


def test_stream_batch_stopped_mid_load_then_restarted(spark, small, monkeypatch):
    """The first micro-batch stops after its fact write; the restart must still load it all."""
    files = spark.read.parquet(f"{small}/landing_files.parquet")
    lines = spark.read.parquet(f"{small}/shipment_landing.parquet")
    wh = Warehouse(spark, scratch_folder(spark, "test-stream-crash"),
                   base=stored_from_tables(spark, small))
    manifest = wh.path("manifest")
    files.write.parquet(manifest)
    real_load = ingest.load_shipments
    calls = {"n": 0}

    def stop_first(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            kwargs["stop_after"] = "fact"
        return real_load(*args, **kwargs)

    monkeypatch.setattr(ingest, "load_shipments", stop_first)
    first = ingest.start_ingest_stream(spark, manifest, lines, wh, wh.path("checkpoint"),
                                       clock=lambda: RUN_TIME)
    with pytest.raises(Exception):
        first.awaitTermination()
    assert ingest.streamed_fact(wh).count() == 0
    assert wh.uncommitted_runs().count() > 0

    again = ingest.start_ingest_stream(spark, manifest, lines, wh, wh.path("checkpoint"),
                                       clock=lambda: RUN_TIME)
    again.awaitTermination()
    assert again.exception() is None
    assert_same_rows(ingest.streamed_fact(wh), duck(small),
                     quality_sql.INCREMENTAL_INGEST_STREAM_SQL)
    assert_same_rows(ingest.live_monthly_volume(wh), duck(small),
                     quality_sql.STREAMING_MONTHLY_VOLUME_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimension_merge_laws_on_given_changes(spark, scale):
    from hublake.operators import dimensions

    folder = scale_folder(scale)
    for dim_name, changes_name, id_col, key_col, merge in [
        ("carrier_dim", "carrier_changes", "carrier_id", "carrier_key",
         dimensions.apply_carrier_changes),
        ("warehouse_dim", "warehouse_changes", "warehouse_id", "warehouse_key",
         dimensions.apply_warehouse_changes),
    ]:
        dim = spark.read.parquet(f"{folder}/{dim_name}.parquet")
        changes = spark.read.parquet(f"{folder}/{changes_name}.parquet")
        merged = merge(dim, changes).checkpoint()
        assert dimensions.dimension_history_problems(merged, "d", id_col, key_col).count() == 0
        again = merge(merged, changes)
        assert rows_of_spark(again) == rows_of_spark(merged)
        assert merged.select(key_col).distinct().count() == merged.count()
