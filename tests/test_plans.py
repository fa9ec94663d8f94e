"""Physical plan shape: broadcast dimension joins, pruned scans, no Python in the rules."""

from __future__ import annotations

import contextlib
import io

from hublake import jobs
from hublake.operators import quality


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_broadcast_dimensions_and_prune_fact(spark, sf001):
    text = plan_text(jobs.warehouse_monthly_volume(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    fact_schema = [line for line in text.splitlines()
                   if "ReadSchema" in line and "freight_cost_usd" in line]
    assert fact_schema, text
    # Only the three columns the report needs are read from the fact.
    assert "customer_id" not in fact_schema[0]
    assert "ship_timestamp" not in fact_schema[0]


def test_committed_view_pushes_nothing_but_needed_columns(spark, sf001):
    text = plan_text(jobs.unfinished_batches(spark, sf001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert any("source_file" in s and "load_batch_id" in s and "customer_id" not in s
               for s in scans), text


def test_rules_stay_in_the_jvm(spark, sf001):
    text = plan_text(jobs.classify_rows(spark, sf001))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text
    assert "PythonUDF" not in text


def test_landing_scan_prunes_to_used_columns(spark, sf001):
    text = plan_text(jobs.derive_exception_flag(spark, sf001))
    landing = [line for line in text.splitlines()
               if "ReadSchema" in line and "line_no" in line]
    assert landing and "weight_kg" not in landing[0], text


def test_stored_id_check_does_not_shuffle_the_fact(spark, sf001):
    from hublake.operators import audit, files, quality
    from hublake.session import write_once
    from hublake.sources.tables import landing_from_tables, stored_from_tables

    src = landing_from_tables(spark, sf001)
    stored = stored_from_tables(spark, sf001)
    pending = files.pending_files_detail(src.files, None, stored.ledger)
    flagged = quality.flag_lines(quality.scan_lines_detail(src.lines, files.accepted_files(pending)),
                                 stored.warehouse_dim, stored.carrier_dim).checkpoint()
    committed = audit.committed_shipments(stored.fact, stored.ledger)
    ids = write_once(flagged.filter("is_candidate").select("shipment_id").distinct(), "test-ids")
    text = plan_text(quality.stored_files(ids, committed))
    assert "shipment_fact.parquet" in text
    # The fact is filtered by broadcast semi-joins; no shuffle sits on its side.
    assert "BroadcastHashJoin LeftSemi" in text
    assert "SortMergeJoin LeftSemi" not in text


def test_outcomes_do_not_depend_on_broadcasts(spark, sf001):
    def outcomes():
        return sorted(map(repr, jobs.classify_rows(spark, sf001).collect()))

    expected = outcomes()
    previous = {k: spark.conf.get(k, None) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in previous:
            spark.conf.set(k, "-1")
        assert outcomes() == expected
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_few_repeated_ids_shuffle_no_full_lines(spark, sf001):
    from hublake.operators import files, quality
    from hublake.sources.tables import landing_from_tables, stored_from_tables

    src = landing_from_tables(spark, sf001)
    pending = files.pending_files_detail(src.files, None, stored_from_tables(spark, sf001).ledger)
    scanned = quality.scan_lines_detail(src.lines, files.accepted_files(pending))
    text = plan_text(quality.mark_duplicates(scanned))
    assert sum("ReadSchema" in line and "weight_kg" in line for line in text.splitlines()) == 1
    assert "SortMergeJoin" not in text


def test_few_conflicts_leave_the_lines_unshuffled(spark):
    lines = spark.createDataFrame(
        [("a.csv", 1, "S1", True), ("a.csv", 2, "S1", True), ("b.csv", 1, "S1", True),
         ("b.csv", 2, "S2", True), ("b.csv", 3, "S3", True)],
        "source_file string, line_no int, shipment_id string, is_candidate boolean"
    ).selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS _landed_at")
    stored = spark.createDataFrame([("S3", "old.csv"), ("S9", "old.csv")], "shipment_id string, source_file string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the ids were too large for the planner's own choice
    try:
        marked = quality.mark_duplicates(lines)
        conflicts = quality.mark_id_conflicts(marked.filter("NOT is_duplicate"), stored)
        for df in (marked, conflicts):
            text = plan_text(df)
            assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text, text
        found = {(r.source_file, r.line_no): r.conflict_file for r in conflicts.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert found == {("a.csv", 1): None, ("b.csv", 1): "a.csv", ("b.csv", 2): None, ("b.csv", 3): "old.csv"}
