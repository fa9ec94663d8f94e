"""Surcharge and conversion agree with exact integer-cent arithmetic on random amounts."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hublake.functions.money import apply_fuel_surcharge, convert_to_usd, cost_as_decimal

RATES = [1, 85, 98]


def expected(cents: int, rate: int) -> tuple[Decimal, Decimal]:
    surcharged = (108 * cents + 50) // 100
    usd = (2 * surcharged + rate) // (2 * rate)
    return Decimal(surcharged) / 100, Decimal(usd) / 100


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=9_000_000_000), min_size=200, max_size=400))
def test_money_matches_integer_cents(spark, cents_list):
    cents_list = cents_list + [0, 1, 45, 46, 999, 100000, 5103, 4999]
    rows = [(f"{c // 100}.{c % 100:02d}", r) for c in cents_list for r in RATES]
    df = spark.createDataFrame(rows, "cost string, rate int")
    cost = cost_as_decimal(F.col("cost"))
    out = df.select("cost", "rate", apply_fuel_surcharge(cost).alias("s"),
                    convert_to_usd(apply_fuel_surcharge(cost), F.col("rate")).alias("usd"))
    for r in out.collect():
        whole, frac = r["cost"].split(".")
        cents = int(whole) * 100 + int(frac)
        assert (r["s"], r["usd"]) == expected(cents, r["rate"]), r
