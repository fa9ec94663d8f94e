"""Column lists, limits and typed schemas of the landing feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a landing file may carry, in the order the feed writes them.
LANDING_COLUMNS = [
    "shipment_id", "order_id", "customer_id", "shipment_date", "warehouse",
    "origin_city", "destination_city", "carrier", "vehicle_type", "weight_kg",
    "distance_km", "shipping_cost", "status", "currency_code", "exception_flag",
]

# A file whose header lacks any of these is rejected whole, in this order.
REQUIRED_COLUMNS = [
    "shipment_id", "shipment_date", "warehouse", "carrier", "customer_id",
    "destination_city", "vehicle_type", "weight_kg", "shipping_cost", "status",
]

# Text values that the loader reads as missing (the pandas CSV defaults).
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Landing file names the loader considers: prefix and suffix, case-sensitive.
SHIPMENT_FILE_PREFIX = "shipments_"
SHIPMENT_FILE_SUFFIX = ".csv"

# Column that tags every row the load writes with the run that wrote it.
RUN_COL = "load_run_id"

# Character limits of the fact's text columns.
FACT_TEXT_LIMITS = {
    "shipment_id": 30,
    "customer_id": 20,
    "destination_code": 20,
    "service_level": 20,
    "currency_code": 3,
    "source_file": 200,
    "load_batch_id": 50,
}

LANDING_LINE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("line_no", T.IntegerType())])

LANDING_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("warehouse_key", T.IntegerType()),
    T.StructField("carrier_key", T.IntegerType()),
    T.StructField("date_key", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("destination_code", T.StringType()),
    T.StructField("service_level", T.StringType()),
    T.StructField("weight_kg", T.DecimalType(10, 2)),
    T.StructField("freight_cost_local", T.DecimalType(12, 2)),
    T.StructField("currency_code", T.StringType()),
    T.StructField("freight_cost_usd", T.DecimalType(12, 2)),
    T.StructField("exception_flag", T.BooleanType()),
    T.StructField("ship_timestamp", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("load_batch_id", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
])

DQ_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_quarantined", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_autocorrected", T.LongType()),
])
DQ_COUNTERS = ["rows_read", "rows_loaded", "rows_quarantined", "rows_rejected",
               "rows_autocorrected"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("raw_row", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("quarantined_at", T.TimestampNTZType()),
])

CARRIER_DIM_SCHEMA = T.StructType([
    T.StructField("carrier_key", T.IntegerType()),
    T.StructField("carrier_id", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("service_tier", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

WAREHOUSE_DIM_SCHEMA = T.StructType([
    T.StructField("warehouse_key", T.IntegerType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

DATE_DIM_SCHEMA = T.StructType([
    T.StructField("date_key", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])
