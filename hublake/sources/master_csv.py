"""Reading master-data CSV files (carrier and warehouse snapshots and changes).

The files share one fixed layout per entity, so they are read with a typed
schema in one scan; each row keeps its file name and 1-based line number,
which the dimension merge uses to pick the latest of conflicting changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hublake.sources.landing_csv import number_lines

CARRIER_MASTER_SCHEMA = T.StructType([
    T.StructField("carrier_id", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("service_tier", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])

WAREHOUSE_MASTER_SCHEMA = T.StructType([
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("is_current", T.BooleanType()),
])


def read_master_csv(spark: SparkSession, folder: str, pattern: str,
                    schema: T.StructType) -> DataFrame:
    """Rows of the master files in ``folder`` whose names match ``pattern`` (a glob)."""
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("escape", '"').option("multiLine", True)
           .option("pathGlobFilter", pattern).csv(folder))
    rows = raw.select("*", F.col("_metadata.file_name").alias("source_file"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_row"))
    return number_lines(rows)


def read_carrier_changes(spark: SparkSession, folder: str,
                         pattern: str = "carrier_master*.csv") -> DataFrame:
    return read_master_csv(spark, folder, pattern, CARRIER_MASTER_SCHEMA)


def read_warehouse_changes(spark: SparkSession, folder: str,
                           pattern: str = "warehouse_master*.csv") -> DataFrame:
    return read_master_csv(spark, folder, pattern, WAREHOUSE_MASTER_SCHEMA)
