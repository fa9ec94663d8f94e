"""The warehouse as catalog tables for SQL users: a star schema of committed rows.

Every publication writes the tables' rows to a folder of its own and then points the
catalog at it. So a table is never seen half written, a repeated publication adds
nothing twice, and rows of unfinished batches never show.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublake.operators.dimensions import build_date_dimension
from hublake.plans.warehouse import Warehouse, new_run_id

CURRENCIES = [("INR", "Indian Rupee"), ("USD", "US Dollar")]
TABLES = ["dim_carrier", "dim_warehouse", "dim_date", "dim_currency", "fact_shipment",
          "shipment_quarantine", "dq_run_summary", "processed_files"]


def star_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rows of every table, by name. The calendar spans all stored shipments, committed or not."""
    return {
        "dim_carrier": warehouse.carrier_dim(),
        "dim_warehouse": warehouse.warehouse_dim(),
        "dim_date": build_date_dimension(warehouse.fact_with_unfinished()),
        "dim_currency": warehouse.spark.createDataFrame(CURRENCIES, "currency_code string, currency_name string"),
        "fact_shipment": warehouse.fact(),
        "shipment_quarantine": warehouse.quarantine(),
        "dq_run_summary": warehouse.dq_runs(),
        "processed_files": warehouse.ledger(),
    }


def publish(warehouse: Warehouse, namespace: str) -> None:
    """Create the namespace and its tables where absent, and fill them with the present rows."""
    spark = warehouse.spark
    folder = warehouse.run_path(new_run_id(), "star_schema")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{warehouse.path('star_schema')}'")
    for name, rows in star_tables(warehouse).items():
        table, path = f"{namespace}.{name}", f"{folder}/{name}"
        rows.write.parquet(path)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet", schema=rows.schema)


def contents(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table and column: its position, the table's rows and those with a value."""
    def counted(name: str) -> DataFrame:
        rows = spark.table(f"{namespace}.{name}")
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                     F.count(c).alias("filled_rows")) for i, c in enumerate(rows.columns, 1)])
        return (rows.agg(F.count(F.lit(1)).alias("total_rows"), columns.alias("_columns"))
                .select("total_rows", F.explode("_columns").alias("_c"))
                .select(F.lit(name).alias("table_name"), "_c.column_name", "_c.position", "total_rows", "_c.filled_rows"))
    return reduce(DataFrame.unionByName, [counted(t) for t in TABLES])
