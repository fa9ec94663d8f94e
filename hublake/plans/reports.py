"""All reports over one warehouse, by name, and catalog tables over its folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hublake.operators import reports
from hublake.plans.warehouse import STORED_SCHEMAS, Warehouse


def run_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every report over the warehouse's committed tables, keyed by name (lazy DataFrames)."""
    fact = warehouse.fact()
    wh = warehouse.warehouse_dim()
    car = warehouse.carrier_dim()
    dq = warehouse.dq_runs()
    return {
        "warehouse_monthly_volume": reports.warehouse_monthly_volume(fact, wh),
        "top_carriers": reports.top_carriers(fact, car),
        "exception_rate_by_warehouse": reports.exception_rate_by_warehouse(fact, wh),
        "month_over_month_growth": reports.month_over_month_growth(fact),
        "dq_history": reports.dq_history(dq),
        "monthly_summary": reports.monthly_summary(fact),
        "warehouse_monthly_volume_current_names":
            reports.warehouse_monthly_volume_current_names(fact, wh),
        "carrier_tier_monthly_volume": reports.carrier_tier_monthly_volume(fact, car),
        "region_monthly_volume": reports.region_monthly_volume(fact, wh),
        "exception_rate_by_carrier": reports.exception_rate_by_carrier(fact, car),
        "exception_rate_by_warehouse_month": reports.exception_rate_by_warehouse_month(fact, wh),
        "dq_monthly_trend": reports.dq_monthly_trend(dq),
    }


def create_catalog_tables(warehouse: Warehouse, database: str) -> list[str]:
    """Create the database and external Parquet tables over the warehouse folders if absent.

    The tables hold every written row (with ``load_run_id``); readers that
    must see committed rows only use ``Warehouse.register_views``.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    created = []
    partitioned = {"shipment_fact", "shipment_quarantine"}
    for name, schema in STORED_SCHEMAS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partition = " PARTITIONED BY (load_batch_id)" if name in partitioned else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
                  f"{partition} LOCATION '{warehouse.path(name)}'")
        if partition:
            spark.sql(f"MSCK REPAIR TABLE {database}.{name}")
        created.append(f"{database}.{name}")
    return created
