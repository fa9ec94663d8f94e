"""Dense 1..n numbering in a global order without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-sorted across partitions, pinned with a
reliable checkpoint (so the partition layout cannot change between the two
uses below, even after an executor loss), and numbered as the row's offset
inside its partition plus the sizes of all earlier partitions. Only one row
per partition is ever gathered, and that table is broadcast: its size is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hublake.session import ensure_checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_sequence(df: DataFrame, order: list[Column | str], name: str = "seq",
                  start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties in any order)."""
    ensure_checkpoint_dir(df.sparkSession)
    pinned = (df.orderBy(*order)
              .withColumn("_seq_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_seq_id"), _ROW_BITS)
    pos = F.col("_seq_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    pinned = pinned.withColumn("_seq_part", part).withColumn("_seq_pos", pos)
    sizes = pinned.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    earlier = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_seq_part",
        F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (pinned.join(F.broadcast(offsets), "_seq_part")
            .withColumn(name, (F.col("_seq_offset") + F.col("_seq_pos") + start_col))
            .drop("_seq_id", "_seq_part", "_seq_pos", "_seq_offset"))


def with_running_total(df: DataFrame, key: str, part: str, order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the same ``key``.

    Rows are ordered by ``part``, then ``order``. Only rows of one part are sorted
    together; sums of whole parts, one row each, carry the total across them.
    """
    valued = df.withColumn("_value", value)
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (valued.groupBy(key, part).agg(F.sum("_value").alias("_sum"))
               .select(key, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy(key, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (valued.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(offsets, [key, part])
            .withColumn(name, F.col("_offset") + F.col("_inside"))
            .drop("_value", "_inside", "_offset"))
