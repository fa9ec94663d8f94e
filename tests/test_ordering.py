"""Global 1..n numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import functions as F

from hublake.functions.ordering import with_sequence


def test_sequence_follows_order_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select(
        (F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    numbered = with_sequence(df, [F.col("k")], "seq", start=1)
    rows = numbered.select("k", "seq").collect()
    assert sorted(r["seq"] for r in rows) == list(range(1, 5001))
    assert all(r["seq"] == r["k"] + 1 for r in rows)


def test_sequence_with_ties_and_offset(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(30)], "g int").repartition(7)
    rows = with_sequence(df, [F.col("g")], "n", start=101).collect()
    assert sorted(r["n"] for r in rows) == list(range(101, 131))
    by_group = {}
    for r in rows:
        by_group.setdefault(r["g"], []).append(r["n"])
    assert max(by_group[0]) < min(by_group[1]) and max(by_group[1]) < min(by_group[2])


def test_sequence_of_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert with_sequence(df, [F.col("k")]).count() == 0
