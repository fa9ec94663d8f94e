"""Versioned (type 2) dimensions and the calendar dimension.

Dimension tables hold one row per entity version, so their windows
(partitioned by natural id) stay small; nothing here touches the fact except
the calendar's min/max date scan, which is a map-side reduced aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hublake.functions.dates import calendar_columns
from hublake.functions.ordering import with_sequence

# Calendar span the warehouse always covers: the first month of operation.
CALENDAR_START = dt.date(2026, 7, 1)
CALENDAR_END = dt.date(2026, 7, 31)

# Columns a change row needs. A warehouse may go without a name or region for a while.
CARRIER_REQUIRED = ["carrier_id", "carrier_name", "service_tier", "valid_from"]
WAREHOUSE_REQUIRED = ["warehouse_id", "valid_from"]


def apply_dimension_changes(dim: DataFrame, changes: DataFrame, id_col: str,
                            key_col: str, attr_cols: list[str],
                            required: list[str]) -> DataFrame:
    """Merge master change rows into a versioned dimension.

    * A change without a value in one of the ``required`` columns cannot
      form a version and is left out (``incomplete_changes`` lists those).
    * A change whose (id, valid_from) already exists is ignored, whatever its
      other values, so replaying changes adds nothing.
    * Among the remaining rows for one (id, valid_from) the greatest
      (source_file, line_no) wins; exact repeats count once.
    * Stored versions keep key and attributes; new versions get keys above
      the stored maximum, numbered by (valid_from, id).
    * Per id, versions ordered by valid_from end the day before the next
      starts; the last is open and current. Incoming is_current is ignored.
    """
    stored_keys = dim.select(F.col(id_col).alias("_sid"), F.col("valid_from").alias("_sfrom")).distinct()
    usable = changes.dropna(subset=required)
    fresh = usable.join(
        stored_keys,
        (F.col(id_col) == F.col("_sid")) & (F.col("valid_from") == F.col("_sfrom")),
        "left_anti")
    winners = (fresh.groupBy(id_col, "valid_from")
               .agg(F.max(F.struct("source_file", "line_no", *attr_cols)).alias("_w"))
               .select(id_col, "valid_from", *[F.col(f"_w.{c}").alias(c) for c in attr_cols]))
    top = dim.agg(F.max(key_col)).first()[0]
    numbered = with_sequence(winners, [F.col("valid_from"), F.col(id_col)], key_col,
                             start=(top or 0) + 1)
    versions = (dim.select(key_col, id_col, *attr_cols, "valid_from")
                .unionByName(numbered.select(F.col(key_col).cast("int").alias(key_col),
                                             id_col, *attr_cols, "valid_from")))
    by_id = Window.partitionBy(id_col).orderBy("valid_from", key_col)
    valid_to = F.date_sub(F.lead("valid_from").over(by_id), 1)
    return (versions.withColumn("valid_to", valid_to)
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(key_col, id_col, *attr_cols, "valid_from", "valid_to", "is_current"))


def incomplete_changes(changes: DataFrame, required: list[str]) -> DataFrame:
    """Change rows that lack a value every version needs, with the names of the ``missing`` columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return changes.withColumn("missing", missing).filter(F.size("missing") > 0)


def apply_carrier_changes(carrier_dim: DataFrame, carrier_changes: DataFrame) -> DataFrame:
    return apply_dimension_changes(carrier_dim, carrier_changes, "carrier_id", "carrier_key",
                                   ["carrier_name", "service_tier"], CARRIER_REQUIRED)


def apply_warehouse_changes(warehouse_dim: DataFrame, warehouse_changes: DataFrame) -> DataFrame:
    return apply_dimension_changes(warehouse_dim, warehouse_changes, "warehouse_id",
                                   "warehouse_key", ["warehouse_name", "region"], WAREHOUSE_REQUIRED)


def dimension_history_problems(dim: DataFrame, dimension: str, id_col: str,
                               key_col: str) -> DataFrame:
    """Versions that break the history: overlap, gap, wrong current flag, reversed range."""
    by_id = Window.partitionBy(id_col).orderBy("valid_from", key_col)
    nxt = F.lead("valid_from").over(by_id)
    checked = dim.select(id_col, key_col, "valid_from", "valid_to", "is_current",
                         nxt.alias("_next"))
    has_next = F.col("_next").isNotNull()
    problems = F.array(
        F.when(has_next & (F.col("valid_to").isNull() | (F.col("_next") <= F.col("valid_to"))),
               F.lit("overlap")),
        F.when(has_next & F.col("valid_to").isNotNull()
               & (F.col("_next") > F.date_add(F.col("valid_to"), 1)), F.lit("gap")),
        F.when(~F.col("is_current").eqNullSafe(F.col("valid_to").isNull()), F.lit("flag")),
        F.when(F.col("valid_to") < F.col("valid_from"), F.lit("range")))
    return checked.select(
        F.lit(dimension).alias("dimension"), F.col(id_col).alias("natural_id"),
        F.col(key_col).cast("int").alias("version_key"),
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def validate_dimension_history(carrier_dim: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    return (dimension_history_problems(carrier_dim, "carrier", "carrier_id", "carrier_key")
            .unionByName(dimension_history_problems(warehouse_dim, "warehouse",
                                                    "warehouse_id", "warehouse_key")))


def calendar_days(fact: DataFrame, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """Every day from min(start, earliest fact date) to max(end, latest fact date).

    The bounds are one aggregated row; the days are generated from it, so the
    output is bounded by the calendar span, not by the fact.
    """
    bounds = fact.agg(F.min("date_key").alias("_lo"), F.max("date_key").alias("_hi"))
    lo = F.least(F.lit(start), F.coalesce(F.col("_lo"), F.lit(start)))
    hi = F.greatest(F.lit(end), F.coalesce(F.col("_hi"), F.lit(end)))
    return bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date_key"))


def date_dimension_rows(days: DataFrame) -> DataFrame:
    cols = calendar_columns(F.col("date_key"))
    return days.select("date_key", *[cols[c].alias(c) for c in
                                     ["year", "month", "day", "month_name", "day_of_week",
                                      "is_weekend"]])


def build_date_dimension(fact: DataFrame, existing: DataFrame | None = None,
                         start: dt.date = CALENDAR_START,
                         end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar rows to add: days of the span not yet in ``existing``."""
    days = calendar_days(fact, start, end)
    if existing is not None:
        days = days.join(existing.select("date_key"), "date_key", "left_anti")
    return date_dimension_rows(days)
