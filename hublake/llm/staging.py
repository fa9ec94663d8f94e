"""Staged tables and running totals shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hublake.session import scratch_folder


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach: lineage
    ends here, and a lost executor costs no recomputation of what came before. Staged
    texts take most of a job's disk, so they are compressed with Zstandard.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, key: str, part: str, order: list[str],
                       value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    Rows are ordered by ``part``, then ``order``. Only the rows of one
    (key, part) are ever sorted together; the sums of whole parts carry the total
    across them. So a key that holds most rows is no larger a task than others,
    as long as its parts are small.
    """
    valued = df.withColumn("_value", value)
    sums = valued.groupBy(key, part).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(key, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (valued.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(offsets, [key, part])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_value", "_inside", "_before"))
