"""Audit outputs of a load and consistency checks over the stored warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.operators.quality import AUTOCORRECTED, LOADED, QUARANTINED, REJECTED
from hublake.schemas import FACT_COLUMNS, FACT_TEXT_LIMITS, LANDING_COLUMNS
from hublake.session import write_once
from hublake.sources.tables import MALFORMED


def run_time_literal(run_time: dt.datetime) -> Column:
    """The run's clock reading as a timestamp_ntz literal.

    Built from text so neither the Python process's nor the session's time
    zone can shift the wall-clock value.
    """
    text = run_time.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    return F.lit(text).cast("timestamp_ntz")


def dq_counts(classified: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted file: lines read, loaded, quarantined, rejected, autocorrected.

    Counts are reduced per file map-side, then attached to the file list so
    a header-only file still gets a row of zeros.
    """
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("outcome") == LOADED).alias("rows_loaded"),
        F.count_if(F.col("outcome") == QUARANTINED).alias("rows_quarantined"),
        F.count_if(F.col("outcome") == REJECTED).alias("rows_rejected"),
        F.count_if(F.col("outcome") == AUTOCORRECTED).alias("rows_autocorrected"))
    files = accepted.select(F.col("file_name").alias("source_file"))
    counters = ["rows_read", "rows_loaded", "rows_quarantined", "rows_rejected",
                "rows_autocorrected"]
    return files.join(per_file, "source_file", "left").select(
        "source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counters])


def dq_summary(counts: DataFrame, run_time: dt.datetime) -> DataFrame:
    return counts.select("source_file", run_time_literal(run_time).alias("run_timestamp"),
                         "rows_read", "rows_loaded", "rows_quarantined", "rows_rejected",
                         "rows_autocorrected")


def ledger_rows(counts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Ledger rows marking each accepted file as loaded; row_count = lines loaded."""
    return counts.select(F.col("source_file").alias("file_name"),
                         run_time_literal(run_time).alias("processed_at"),
                         F.col("rows_loaded").cast("bigint").alias("row_count"))


def raw_row_json(header: Column) -> Column:
    """JSON object of a line's values, one member per landing column of its header.

    Members are named and ordered as in the header; values are the text after
    missing-token nulling, and null values are written as JSON null.
    """
    values = F.create_map(*[x for c in LANDING_COLUMNS for x in (F.lit(c), F.col(c))])
    known = F.array(*[F.lit(c) for c in LANDING_COLUMNS])
    names = F.array_distinct(F.filter(header, lambda h: F.array_contains(known, h)))
    return F.to_json(F.map_from_arrays(names, F.transform(names, lambda h: F.element_at(values, h))))


def quarantine_rows(classified: DataFrame, accepted: DataFrame,
                    run_time: dt.datetime) -> DataFrame:
    """Quarantined lines with their reason and raw values as JSON; malformed ones as their text.

    The header of each line's file comes from the accepted-file list (one
    row per file), joined to the quarantined lines only.
    """
    headers = accepted.select(F.col("file_name").alias("source_file"),
                              F.col("header").alias("_header"))
    return (classified.filter(F.col("outcome") == QUARANTINED)
            .join(headers, "source_file", "left")
            .select("shipment_id", "reason",
                    F.coalesce(F.col(MALFORMED), raw_row_json(F.col("_header"))).alias("raw_row"),
                    "source_file", run_time_literal(run_time).alias("quarantined_at")))


# -- checks over the stored warehouse ----------------------------------------

def committed_shipments(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows of batches recorded in the ledger (semi-join: ledger repeats add nothing)."""
    names = ledger.select(F.col("file_name").alias("source_file"))
    return fact.join(names, "source_file", "left_semi").select(*FACT_COLUMNS)


def unfinished_batches(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batches in the fact whose file is absent from the ledger (null file counts once).

    The fact is reduced to one row per source_file map-side before it meets
    the ledger.
    """
    per_file = fact.groupBy("source_file").agg(
        F.min("load_batch_id").alias("load_batch_id"),
        F.count(F.lit(1)).alias("fact_rows"))
    names = ledger.select(F.col("file_name").alias("_name")).where(F.col("_name").isNotNull())
    return (per_file.join(names, F.col("source_file") == F.col("_name"), "left_anti")
            .select("source_file", "load_batch_id", F.col("fact_rows").cast("bigint")))


def reconcile_loads(ledger: DataFrame, dq_runs: DataFrame, fact: DataFrame) -> DataFrame:
    """Per ledger row: do the ledger count, the dq summary and the fact agree?"""
    adds_up = (F.col("rows_read") == F.col("rows_loaded") + F.col("rows_quarantined")
               + F.col("rows_rejected") + F.col("rows_autocorrected"))
    runs = dq_runs.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("summary_runs"),
        F.sum("rows_loaded").alias("summary_loaded"),
        F.bool_and(F.coalesce(adds_up, F.lit(False))).alias("_adds_up"))
    facts = fact.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    out = (ledger.select("file_name", F.col("row_count").alias("ledger_rows"))
           .join(runs, "file_name", "left").join(facts, "file_name", "left"))
    summary_runs = F.coalesce(F.col("summary_runs"), F.lit(0)).cast("bigint")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    counters_add_up = F.coalesce(F.col("_adds_up"), F.lit(True))
    consistent = F.coalesce(
        (summary_runs == 1) & (F.col("ledger_rows") == F.col("summary_loaded"))
        & (F.col("summary_loaded") == fact_rows) & counters_add_up, F.lit(False))
    return out.select("file_name", F.col("ledger_rows").cast("bigint"),
                      summary_runs.alias("summary_runs"),
                      F.col("summary_loaded").cast("bigint").alias("summary_loaded"),
                      fact_rows.alias("fact_rows"), counters_add_up.alias("counters_add_up"),
                      consistent.alias("consistent"))


def conform_to_schema(fact: DataFrame) -> DataFrame:
    """One row per (fact row, violated rule): nulls, repeated ids, over-long text.

    Repeated ids are found by a map-side reduced count per id and written once.
    The planner then knows their size in bytes: while it is small, they are
    broadcast to the fact scan and the fact itself is never shuffled.
    """
    repeated = write_once(fact.where(F.col("shipment_id").isNotNull())
                          .groupBy(F.col("shipment_id").alias("_rid"))
                          .agg(F.count(F.lit(1)).alias("_copies"))
                          .where(F.col("_copies") > 1), "repeated-ids")
    checked = fact.join(repeated, F.col("shipment_id") == F.col("_rid"), "left")
    rules = [F.when(F.col("shipment_id").isNull(), F.lit("id_null")),
             F.when(F.col("_copies").isNotNull(), F.lit("id_repeated")),
             F.when(F.col("exception_flag").isNull(), F.lit("flag_null"))]
    rules += [F.when(F.char_length(F.col(c)) > limit, F.lit(f"too_long:{c}"))
              for c, limit in FACT_TEXT_LIMITS.items()]
    return (checked.select("shipment_id", "source_file",
                           F.explode(F.filter(F.array(*rules), lambda r: r.isNotNull())).alias("rule")))


def check_foreign_keys(fact: DataFrame, warehouse_dim: DataFrame, carrier_dim: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Fact rows whose non-null warehouse, carrier or date key matches nothing.

    One scan of the fact joins all three key tables; a row gives one result row
    for each key that is missing.
    """
    checked, missing = fact, []
    for key, table, text in (
            ("warehouse_key", warehouse_dim, F.col("warehouse_key").cast("string")),
            ("carrier_key", carrier_dim, F.col("carrier_key").cast("string")),
            ("date_key", calendar, F.date_format("date_key", "yyyy-MM-dd"))):
        known = table.select(F.col(key).alias(f"_{key}")).distinct()
        checked = checked.join(known, F.col(key) == F.col(f"_{key}"), "left")
        missing.append(F.when(F.col(key).isNotNull() & F.col(f"_{key}").isNull(),
                              F.struct(F.lit(key).alias("key_column"), text.alias("key_value"))))
    return (checked.select("shipment_id", F.explode(F.array_compact(F.array(*missing))).alias("_missing"))
            .select("shipment_id", "_missing.key_column", "_missing.key_value"))


def uncommitted_runs(writes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows per run and file that the ledger never committed.

    Runs are numbered in time order and never write a file that is in the ledger,
    so only a listed file's last run counts.
    """
    parts = writes.groupBy("load_run", "source_file").agg(
        F.min("load_batch_id").alias("load_batch_id"), F.count(F.lit(1)).alias("fact_rows"))
    last = parts.groupBy("source_file").agg(F.max("load_run").alias("load_run"))
    committed = last.join(ledger.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    return (parts.join(committed, ["source_file", "load_run"], "left_anti")
            .select("load_run", "source_file", "load_batch_id", "fact_rows"))
