"""Line-level data-quality rules of the load, applied in a fixed order.

Every line of an accepted file gets exactly one outcome, by the first rule it
fails:

1. ``autocorrected``  a later line repeating a shipment_id within its file;
2. ``rejected``       no customer id, or a weight that is missing, not a
                      plain number, or negative;
3. ``quarantined``    unknown warehouse or carrier name, a value the fact
                      cannot hold (over-long text, bad date or cost, no id),
                      or an id that is already stored or loads from an
                      earlier file;
4. ``loaded``         everything else.

The rules are stages that add flag columns, so a job needing only the first
rules never reads the dimensions or the fact. Repeated-id detection is a
pre-aggregation (min line per id) joined back, not a window: a hot id group
is reduced map-side, and no single task has to hold one group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hublake.functions.dates import parse_ship_timestamp
from hublake.functions.money import apply_fuel_surcharge, cost_as_decimal
from hublake.functions.text import (
    char_length, is_plain_decimal, null_missing_tokens, plain_decimal_is_negative)
from hublake.operators.enrich import normalize_currency
from hublake.schemas import FACT_SCHEMA, LANDING_COLUMNS
from hublake.session import broadcast_if_few, write_once
from hublake.sources.tables import MALFORMED

AUTOCORRECTED = "autocorrected"
REJECTED = "rejected"
QUARANTINED = "quarantined"
LOADED = "loaded"

LINE_KEY = ["source_file", "line_no"]


def scan_lines_detail(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Lines of accepted files with tokens nulled, plus the file's arrival time.

    ``accepted`` holds one row per accepted file (file_name, landed_at, ...);
    it is small next to the lines, and adaptive execution turns the join
    into a broadcast once its measured size allows. The file's header is not
    carried on every line: only quarantined lines need it, and they get it
    back from the file list.
    """
    files = accepted.select(F.col("file_name").alias("source_file"),
                            F.col("landed_at").alias("_landed_at"))
    malformed = F.col(MALFORMED) if MALFORMED in lines.columns else F.lit(None).cast("string").alias(MALFORMED)
    return lines.join(files, "source_file", "inner").select(
        *[null_missing_tokens(F.col(c)).alias(c) for c in LANDING_COLUMNS],
        "source_file", "line_no", malformed, "_landed_at")


def scan_landing_csv(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Lines of accepted pending files, aligned by name, missing tokens as null."""
    return scan_lines_detail(lines, accepted).select(*LANDING_COLUMNS, *LINE_KEY)


def mark_duplicates(scanned: DataFrame) -> DataFrame:
    """Add ``kept_line_no`` (first line of the id in its file) and ``is_duplicate``.

    Null ids of one file form a single group (null-safe join key). Only ids that
    repeat are written and joined back; while they are few, they are broadcast and no
    full line is shuffled.
    """
    repeated = write_once(
        scanned.groupBy(F.col("source_file").alias("_d_file"), F.col("shipment_id").alias("_d_id"))
        .agg(F.min("line_no").alias("_first_line"), F.max("line_no").alias("_last_line"))
        .filter(F.col("_first_line") < F.col("_last_line")).drop("_last_line"), "repeated-ids")
    cond = ((F.col("source_file") == F.col("_d_file"))
            & F.col("shipment_id").eqNullSafe(F.col("_d_id")))
    return (scanned.join(broadcast_if_few(repeated), cond, "left")
            .withColumn("kept_line_no", F.coalesce("_first_line", "line_no"))
            .drop("_d_file", "_d_id", "_first_line")
            .withColumn("is_duplicate", F.col("line_no") > F.col("kept_line_no")))


def weight_problem(weight: Column) -> Column:
    """True when the weight is missing, not a plain number, or below zero."""
    return (weight.isNull() | ~is_plain_decimal(weight)
            | plain_decimal_is_negative(weight))


def mark_rejections(df: DataFrame) -> DataFrame:
    """Add ``missing_customer`` and ``bad_weight`` (each only for lines still in play)."""
    alive = ~F.col("is_duplicate")
    missing_customer = alive & F.col("customer_id").isNull()
    return (df.withColumn("missing_customer", missing_customer)
            .withColumn("bad_weight", alive & ~missing_customer
                        & F.coalesce(weight_problem(F.col("weight_kg")), F.lit(True))))


def known_names(dim: DataFrame, name_col: str) -> DataFrame:
    """Distinct names carried by any version of a dimension."""
    return dim.select(F.col(name_col).alias("_name")).where(F.col("_name").isNotNull()).distinct()


def mark_known_names(df: DataFrame, warehouse_dim: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Add ``warehouse_known`` / ``carrier_known``.

    Names compare exactly against every version's name, current or not;
    null is unknown. The name lists hold one row per distinct name, so the
    planner broadcasts them after checking their size.
    """
    wh = known_names(warehouse_dim, "warehouse_name").select(
        F.col("_name").alias("_wh_name"), F.lit(True).alias("_wh_known"))
    car = known_names(carrier_dim, "carrier_name").select(
        F.col("_name").alias("_car_name"), F.lit(True).alias("_car_known"))
    out = (df.join(wh, F.col("warehouse") == F.col("_wh_name"), "left")
           .join(car, F.col("carrier") == F.col("_car_name"), "left"))
    return (out.withColumn("warehouse_known", F.col("_wh_known").isNotNull())
            .withColumn("carrier_known", F.col("_car_known").isNotNull())
            .drop("_wh_name", "_wh_known", "_car_name", "_car_known"))


def mark_master_data(df: DataFrame, warehouse_dim: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Add ``bad_warehouse`` / ``bad_carrier`` for lines passing the first three rules."""
    alive = ~F.col("is_duplicate") & ~F.col("missing_customer") & ~F.col("bad_weight")
    out = mark_known_names(df, warehouse_dim, carrier_dim)
    return (out.withColumn("bad_warehouse", alive & ~F.col("warehouse_known"))
            .withColumn("bad_carrier", alive & ~F.col("carrier_known")))


def value_problem() -> Column:
    """Name of the first value check a line fails, or null.

    These are the values the fact cannot hold: a missing or over-long id,
    over-long customer, destination or vehicle text, a currency code longer
    than three letters, a ship date or cost that is present but unreadable, and a
    weight or cost with too many digits, the fuel surcharge included.
    """
    date_text = F.col("shipment_date")
    cost_text = F.col("shipping_cost")
    checks = [
        (F.col("shipment_id").isNull(), "missing_shipment_id"),
        (char_length(F.col("shipment_id")) > 30, "shipment_id_too_long"),
        (char_length(F.col("customer_id")) > 20, "customer_id_too_long"),
        (char_length(F.col("destination_city")) > 20, "destination_too_long"),
        (char_length(F.col("vehicle_type")) > 20, "vehicle_type_too_long"),
        (char_length(normalize_currency(F.col("currency_code"))) > 3, "currency_code_too_long"),
        (date_text.isNotNull() & parse_ship_timestamp(date_text).isNull(), "bad_shipment_date"),
        (cost_text.isNotNull() & ~F.coalesce(is_plain_decimal(cost_text), F.lit(False)),
         "bad_shipping_cost"),
        (cost_text.isNotNull() & apply_fuel_surcharge(cost_as_decimal(cost_text)).isNull(),
         "shipping_cost_too_large"),
        (F.col("weight_kg").try_cast(FACT_SCHEMA["weight_kg"].dataType).isNull(), "weight_too_large"),
    ]
    expr = None
    for cond, name in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def mark_value_checks(df: DataFrame) -> DataFrame:
    """Add ``value_problem`` and ``is_candidate`` (would load unless its id conflicts)."""
    alive = (~F.col("is_duplicate") & ~F.col("missing_customer") & ~F.col("bad_weight")
             & ~F.col("bad_warehouse") & ~F.col("bad_carrier"))
    return (df.withColumn("value_problem", F.when(alive, value_problem()))
            .withColumn("is_candidate", alive & F.col("value_problem").isNull()))


def stored_files(ids: DataFrame, committed_fact: DataFrame) -> DataFrame:
    """The stored file of each of ``ids`` (shipment_id) that a committed fact row holds.

    While ``ids`` is small, the planner broadcasts it to the fact scan, so the fact is
    filtered where it is read and not shuffled.
    """
    return (committed_fact.select("shipment_id", F.col("source_file").alias("_stored_file"))
            .join(ids, "shipment_id", "left_semi")
            .groupBy("shipment_id").agg(F.min("_stored_file").alias("_stored_file")))


def id_conflict_table(df: DataFrame, committed_fact: DataFrame | Callable[[DataFrame], DataFrame],
                      arrival_order: bool = False) -> DataFrame:
    """Candidate ids that are stored already or that several files carry.

    ``committed_fact`` is any frame with the committed (shipment_id,
    source_file) pairs: the fact itself or the bucketed id index. It may also be a
    function that takes the candidate ids and returns the pairs worth searching. Returns
    shipment_id, _stored_file and, for an id that several files carry, _first_file (the
    first of them).

    The candidate ids are only counted, which takes no sorting; files are compared for
    the few that come more than once. These tables are written to the shared scratch
    folder, so their size is known when each join is picked.
    """
    cand = df.filter(F.col("is_candidate")).select("shipment_id", "source_file", "_landed_at")
    rank = (F.struct(F.col("_landed_at"), F.col("source_file")) if arrival_order
            else F.struct(F.col("source_file")))
    counted = write_once(cand.groupBy("shipment_id").agg(F.count(F.lit(1)).alias("_lines")),
                         "candidate-ids")
    several = write_once(counted.filter(F.col("_lines") > 1).select("shipment_id"), "several-lines")
    shared = (cand.join(broadcast_if_few(several), "shipment_id", "left_semi")
              .groupBy("shipment_id")
              .agg(F.min(rank).getField("source_file").alias("_first_file"),
                   (F.min("source_file") != F.max("source_file")).alias("_shared"))
              .filter("_shared"))
    ids = counted.select("shipment_id")
    stored = stored_files(ids, committed_fact(ids) if callable(committed_fact) else committed_fact)
    return write_once(shared.join(stored, "shipment_id", "full_outer")
                      .select("shipment_id", "_stored_file", "_first_file"), "id-conflicts")


def apply_id_conflicts(df: DataFrame, table: DataFrame) -> DataFrame:
    """Add ``stored_conflict`` and ``conflict_file`` from a per-id conflict table."""
    # Other lines match nothing that counts; a key of their own spreads those without an id.
    key = F.coalesce(F.when(F.col("is_candidate"), F.col("shipment_id")),
                     F.concat_ws(":", "source_file", "line_no"))
    out = df.join(broadcast_if_few(table).withColumnRenamed("shipment_id", "_conflict_id"),
                  key == F.col("_conflict_id"), "left")
    earlier = F.col("_first_file") != F.col("source_file")
    conflict = F.when(F.col("is_candidate"),
                      F.coalesce(F.col("_stored_file"), F.when(earlier, F.col("_first_file"))))
    return (out.withColumn("stored_conflict",
                           F.col("is_candidate") & F.col("_stored_file").isNotNull())
            .withColumn("conflict_file", conflict)
            .drop("_conflict_id", "_stored_file", "_first_file"))


def mark_id_conflicts(df: DataFrame, committed_fact: DataFrame | Callable[[DataFrame], DataFrame],
                      arrival_order: bool = False) -> DataFrame:
    """Add ``conflict_file`` for candidates whose id is already taken.

    An id is taken when a committed fact row holds it (the stored file is
    reported), or else when a candidate of an earlier pending file carries it
    (the earliest such file is reported). Earlier means smaller file name, or
    with ``arrival_order`` earlier (landed_at, file_name).
    """
    return apply_id_conflicts(df, id_conflict_table(df, committed_fact, arrival_order))


def assign_outcome(df: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``reason`` from the flag columns, first failing rule wins."""
    outcome = (F.when(F.col("is_duplicate"), F.lit(AUTOCORRECTED))
               .when(F.col("missing_customer") | F.col("bad_weight"), F.lit(REJECTED))
               .when(F.col("bad_warehouse") | F.col("bad_carrier"), F.lit(QUARANTINED))
               .when(F.col("value_problem").isNotNull(), F.lit(QUARANTINED))
               .when(F.col("conflict_file").isNotNull(), F.lit(QUARANTINED))
               .otherwise(F.lit(LOADED)))
    reason = (F.when(F.col("is_duplicate"), F.lit("duplicate_shipment_id_in_file"))
              .when(F.col("missing_customer"), F.lit("missing_customer_id"))
              .when(F.col("bad_weight"), F.lit("missing_or_negative_weight"))
              .when(F.col("bad_warehouse") & F.col("bad_carrier"),
                    F.lit("unknown_warehouse_and_carrier"))
              .when(F.col("bad_warehouse"), F.lit("unknown_warehouse"))
              .when(F.col("bad_carrier"), F.lit("unknown_carrier"))
              .when(F.col("value_problem").isNotNull(), F.col("value_problem"))
              .when(F.col("stored_conflict"), F.lit("shipment_id_already_loaded"))
              .when(F.col("conflict_file").isNotNull(), F.lit("shipment_id_in_earlier_file")))
    return df.withColumn("outcome", outcome).withColumn("reason", reason)


def flag_lines(scanned_detail: DataFrame, warehouse_dim: DataFrame,
               carrier_dim: DataFrame) -> DataFrame:
    """Every rule that looks at one file at a time: dedup, rejections, names, values."""
    df = mark_duplicates(scanned_detail)
    df = mark_rejections(df)
    df = mark_master_data(df, warehouse_dim, carrier_dim)
    return mark_value_checks(df)


def resolve_outcomes(flagged: DataFrame, committed_fact: DataFrame | Callable[[DataFrame], DataFrame],
                     arrival_order: bool = False) -> DataFrame:
    """Cross-file id conflicts, then the outcome and reason of each flagged line."""
    return assign_outcome(mark_id_conflicts(flagged, committed_fact, arrival_order))


def malformed_lines(scanned_detail: DataFrame) -> DataFrame:
    """Lines with more fields than their header: quarantined, and part of no other rule."""
    return (scanned_detail.filter(F.col(MALFORMED).isNotNull())
            .select("*", F.lit(QUARANTINED).alias("outcome"), F.lit("malformed_line").alias("reason"),
                    F.lit(None).cast("string").alias("conflict_file")))


def classify_lines(scanned_detail: DataFrame, warehouse_dim: DataFrame,
                   carrier_dim: DataFrame, committed_fact: DataFrame,
                   arrival_order: bool = False) -> DataFrame:
    """All rules in order; one row per scanned line with every flag, outcome and reason."""
    return resolve_outcomes(flag_lines(scanned_detail, warehouse_dim, carrier_dim),
                            committed_fact, arrival_order)


# -- single-rule views --------------------------------------------------------

def dedup_shipments(scanned_detail: DataFrame) -> DataFrame:
    """Lines removed as repeats of an id earlier in the same file."""
    return (mark_duplicates(scanned_detail).filter(F.col("is_duplicate"))
            .select(*LINE_KEY, "shipment_id", "kept_line_no"))


def reject_missing_customer(scanned_detail: DataFrame) -> DataFrame:
    """Lines surviving dedup that have no customer id."""
    return (mark_rejections(mark_duplicates(scanned_detail))
            .filter(F.col("missing_customer")).select(*LINE_KEY, "shipment_id"))


def reject_negative_weight(scanned_detail: DataFrame) -> DataFrame:
    """Lines surviving dedup and the customer check whose weight is unusable or negative."""
    return (mark_rejections(mark_duplicates(scanned_detail))
            .filter(F.col("bad_weight")).select(*LINE_KEY, "shipment_id", "weight_kg"))


def validate_master_data(scanned_detail: DataFrame, warehouse_dim: DataFrame,
                         carrier_dim: DataFrame) -> DataFrame:
    """Lines passing the first three rules whose warehouse or carrier is unknown."""
    df = mark_master_data(mark_rejections(mark_duplicates(scanned_detail)),
                          warehouse_dim, carrier_dim)
    return (df.filter(F.col("bad_warehouse") | F.col("bad_carrier"))
            .select(*LINE_KEY, "shipment_id", "warehouse", "carrier",
                    "bad_warehouse", "bad_carrier"))


def check_primary_key(classified: DataFrame) -> DataFrame:
    """Candidates whose id is already stored or loads from an earlier file."""
    return (classified.filter(F.col("conflict_file").isNotNull())
            .select(*LINE_KEY, "shipment_id", "conflict_file"))


def classify_rows(classified: DataFrame) -> DataFrame:
    """Outcome and reason per line."""
    return classified.select(*LINE_KEY, "shipment_id", "outcome", "reason")
