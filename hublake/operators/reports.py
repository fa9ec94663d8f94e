"""Reports over the shipment fact and its dimensions.

Each report joins the fact to a dimension on its surrogate key (any
version, current or not) and aggregates. Dimensions hold one row per entity
version, so the planner broadcasts them after checking their size; the fact
is only scanned, never shuffled for the join, and aggregates are reduced
map-side before the single shuffle on the grouping keys. Money sums stay in
exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hublake.functions.dates import month_start

SUM_TYPE = "decimal(22,2)"


def _cost_sum() -> Column:
    return F.sum("freight_cost_usd").cast(SUM_TYPE).alias("total_freight_cost_usd")


def _rate(count: Column, total: Column) -> Column:
    """100 x count / total rounded half-up to 2 places, as a double."""
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.round(exact, 2).cast("double")


def _with_dim(fact: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return fact.join(dim.select(key, *cols), key, "inner")


def warehouse_monthly_volume(fact: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Shipments and USD cost per warehouse name and ship month."""
    joined = _with_dim(fact, warehouse_dim, "warehouse_key", ["warehouse_name"])
    return (joined.groupBy("warehouse_name", month_start(F.col("date_key")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum())
            .orderBy(F.asc_nulls_last("month"), F.desc("total_shipments"), F.asc("warehouse_name")))


def top_carriers(fact: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Shipments and USD cost per carrier name, busiest first; no limit."""
    joined = _with_dim(fact, carrier_dim, "carrier_key", ["carrier_name"])
    return (joined.groupBy("carrier_name")
            .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum())
            .orderBy(F.desc("total_shipments"), F.asc("carrier_name")))


def _exception_counts(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("total_shipments"),
                       F.count_if(F.col("exception_flag")).alias("exception_count"))


def exception_rate_by_warehouse(fact: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Exception count and rate in percent per warehouse name."""
    joined = _with_dim(fact, warehouse_dim, "warehouse_key", ["warehouse_name"])
    counts = _exception_counts(joined.groupBy("warehouse_name"))
    return counts.withColumn("exception_rate_percentage",
                             _rate(F.col("exception_count"), F.col("total_shipments")))


def exception_rate_by_carrier(fact: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Exception count and rate in percent per carrier name."""
    joined = _with_dim(fact, carrier_dim, "carrier_key", ["carrier_name"])
    counts = _exception_counts(joined.groupBy("carrier_name"))
    return counts.withColumn("exception_rate_percentage",
                             _rate(F.col("exception_count"), F.col("total_shipments")))


def carrier_on_time_rate(fact: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Delivered shipments and their share in percent per carrier name and ship month."""
    joined = _with_dim(fact, carrier_dim, "carrier_key", ["carrier_name"])
    counts = (joined.groupBy("carrier_name", month_start(F.col("date_key")).alias("month"))
              .agg(F.count(F.lit(1)).alias("total_shipments"),
                   F.count_if(~F.col("exception_flag")).alias("delivered_count")))
    return counts.withColumn("on_time_percentage",
                             _rate(F.col("delivered_count"), F.col("total_shipments")))


def quarantine_by_reason_month(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per reason and month in which they were set aside."""
    return (quarantine.groupBy("reason", month_start(F.col("quarantined_at")).alias("load_month"))
            .agg(F.count(F.lit(1)).alias("quarantined_lines")))


def exception_rate_by_warehouse_month(fact: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Exception count and rate per warehouse name and ship month."""
    joined = _with_dim(fact, warehouse_dim, "warehouse_key", ["warehouse_name"])
    counts = _exception_counts(
        joined.groupBy("warehouse_name", month_start(F.col("date_key")).alias("month")))
    return counts.withColumn("exception_rate_percentage",
                             _rate(F.col("exception_count"), F.col("total_shipments")))


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Volume and USD cost per ship month over the whole fact (no join)."""
    return (fact.groupBy(month_start(F.col("date_key")).alias("shipment_month"))
            .agg(F.count(F.lit(1)).alias("current_month_volume"),
                 F.sum("freight_cost_usd").cast(SUM_TYPE).alias("current_month_cost")))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Volume change in percent against the previous month that has data.

    The window runs over the monthly summary, one row per month, so its
    single ordered partition is bounded by the calendar, not by the data.
    """
    monthly = monthly_summary(fact).select("shipment_month", "current_month_volume")
    order = Window.orderBy(F.asc_nulls_last("shipment_month"))
    prev = F.lag("current_month_volume").over(order)
    growth = (F.col("current_month_volume") - F.col("previous_month_volume")).cast("decimal(20,0)") \
        * F.lit(100) / F.nullif(F.col("previous_month_volume"), F.lit(0)).cast("decimal(20,0)")
    return (monthly.withColumn("previous_month_volume", prev)
            .withColumn("volume_growth_percentage", F.round(growth, 2).cast("double")))


def dq_history(dq_runs: DataFrame) -> DataFrame:
    """Per-file data-quality counters of past loads, newest run first."""
    return (dq_runs.select("source_file", "rows_read", "rows_loaded", "rows_quarantined",
                           "rows_rejected", "rows_autocorrected", "run_timestamp")
            .orderBy(F.desc_nulls_first("run_timestamp")))


def dq_monthly_trend(dq_runs: DataFrame) -> DataFrame:
    """Counters summed per month of load run, with the share of lines lost."""
    sums = (dq_runs.groupBy(month_start(F.to_date("run_timestamp")).alias("run_month"))
            .agg(F.count(F.lit(1)).alias("files"),
                 *[F.sum(c).cast("bigint").alias(c) for c in
                   ["rows_read", "rows_loaded", "rows_quarantined", "rows_rejected",
                    "rows_autocorrected"]]))
    lost = F.coalesce(F.col("rows_rejected"), F.lit(0)) + F.coalesce(F.col("rows_quarantined"), F.lit(0))
    share = (lost.cast("decimal(20,0)") * F.lit(100)
             / F.nullif(F.col("rows_read"), F.lit(0)).cast("decimal(20,0)"))
    return sums.withColumn("loss_percentage", F.round(share, 2).cast("double"))


def warehouse_monthly_volume_current_names(fact: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Monthly shipments and USD cost per warehouse id, labelled with its current name."""
    joined = _with_dim(fact, warehouse_dim, "warehouse_key", ["warehouse_id"])
    per_id = (joined.groupBy("warehouse_id", month_start(F.col("date_key")).alias("month"))
              .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum()))
    # Current version first, then the latest valid_from; one row per id.
    label = (warehouse_dim.groupBy("warehouse_id")
             .agg(F.max(F.struct(F.coalesce(F.col("is_current"), F.lit(False)),
                                 F.col("valid_from"), F.col("warehouse_key"),
                                 F.col("warehouse_name"))).alias("_v"))
             .select("warehouse_id", F.col("_v.warehouse_name").alias("warehouse_name")))
    return per_id.join(label, "warehouse_id", "left").select(
        "warehouse_id", "warehouse_name", "month", "total_shipments", "total_freight_cost_usd")


def carrier_tier_monthly_volume(fact: DataFrame, carrier_dim: DataFrame) -> DataFrame:
    """Monthly shipments and USD cost per carrier service tier of the referenced version."""
    joined = _with_dim(fact, carrier_dim, "carrier_key", ["service_tier"])
    return (joined.groupBy("service_tier", month_start(F.col("date_key")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum()))


def region_monthly_volume(fact: DataFrame, warehouse_dim: DataFrame) -> DataFrame:
    """Monthly shipments and USD cost per warehouse region of the referenced version."""
    joined = _with_dim(fact, warehouse_dim, "warehouse_key", ["region"])
    return (joined.groupBy("region", month_start(F.col("date_key")).alias("month"))
            .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum()))


def rule_breakdown(classified: DataFrame) -> DataFrame:
    """Lines per outcome and reason over the run's accepted files: which rule bites most."""
    return (classified.groupBy("outcome", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("source_file").alias("files")))


def top_customers(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with most shipments, their USD cost and share of all shipments.

    Per-customer counts are reduced map-side; the top k are taken per
    partition and merged, so no task holds the whole customer list. The
    total is one aggregated number.
    """
    total = fact.agg(F.count(F.lit(1))).first()[0] or 0
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_shipments"), _cost_sum()))
    share = F.round(F.col("total_shipments").cast("decimal(20,0)") * F.lit(100)
                    / F.lit(max(total, 1)).cast("decimal(20,0)"), 2).cast("double")
    return (per_customer.orderBy(F.desc("total_shipments"), F.asc_nulls_last("customer_id"))
            .limit(k).withColumn("share_percentage", share))
