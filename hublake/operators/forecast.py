"""Forecast of daily shipments per warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Days forecast, and days before the latest shipment from which late lines are complete.
FORECAST_DAYS = 28
SETTLED_AFTER = 72
# Weeks of history that a weekday's mean covers.
WEEKS = 6


def forecast_warehouse_volume(committed: DataFrame, warehouse_dim: DataFrame, first_day: dt.date | None = None,
                              days: int = FORECAST_DAYS) -> DataFrame:
    """Expected shipments per warehouse and day, from ``first_day`` on.

    Each day takes the warehouse's mean for its weekday over the last six weeks before
    ``first_day``, or over those since its first shipment if it is younger. Later rows
    have no influence. By default the first day lies 72 days before the latest shipment,
    so that the forecast can be held against settled days.
    """
    if first_day is None:
        latest = committed.agg(F.max("date_key")).first()[0]
        first_day = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=SETTLED_AFTER)
    first = F.lit(first_day)
    ids = warehouse_dim.select("warehouse_key", "warehouse_id")
    past = committed.select("warehouse_key", "date_key").filter(F.col("date_key") < first).join(ids, "warehouse_key")
    recent = F.col("date_key") >= F.date_sub(first, 7 * WEEKS)
    # One row per warehouse, reduced before the shuffle.
    totals = past.groupBy("warehouse_id").agg(
        F.min("date_key").alias("_since"),
        F.array(*[F.count_if(recent & (F.weekday("date_key") == d)) for d in range(7)]).alias("_by_weekday"))
    weeks = F.least(F.lit(WEEKS), F.ceil(F.datediff(first, F.col("_since")) / 7))
    ahead = F.explode(F.sequence(first, F.date_add(first, days - 1), F.expr("INTERVAL 1 DAY")))
    return (totals.select("warehouse_id", "_by_weekday", weeks.alias("_weeks"), ahead.alias("ship_date"))
            .select("warehouse_id", "ship_date",
                    (F.get("_by_weekday", F.weekday("ship_date")) / F.col("_weeks")).alias("expected_shipments")))
