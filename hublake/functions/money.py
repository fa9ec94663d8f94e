"""Freight money: fuel surcharge and conversion to US dollars, in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange rates used to convert local freight cost to US dollars (local
# units per dollar), and the rate for any code not listed.
DEFAULT_RATES = {"INR": 85, "USD": 1, "EUR": 98}
FALLBACK_CURRENCY = "INR"

# Fuel surcharge added to the shipping cost, as a fraction.
FUEL_SURCHARGE = "0.08"

COST_TYPE = "decimal(12,2)"


def cost_as_decimal(text: Column) -> Column:
    """Shipping cost text to decimal(12,2), rounding half-up; null if it does not fit."""
    return text.try_cast(COST_TYPE)


def apply_fuel_surcharge(cost: Column, surcharge: str = FUEL_SURCHARGE) -> Column:
    """cost x (1 + surcharge), rounded half-up to cents, computed in decimals."""
    factor = F.lit(1).cast("decimal(10,4)") + F.lit(surcharge).cast("decimal(10,4)")
    return F.round(cost * factor, 2).try_cast(COST_TYPE)


def rate_for(currency: Column, rates: dict | None = None,
             fallback: str = FALLBACK_CURRENCY) -> Column:
    """Rate of a normalized currency code; unknown codes take the fallback's rate."""
    rates = rates or DEFAULT_RATES
    pairs = []
    for code, value in rates.items():
        pairs += [F.lit(code), F.lit(value)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, currency), F.lit(rates[fallback]))


def convert_to_usd(surcharged: Column, rate: Column) -> Column:
    """surcharged / rate, rounded half-up to cents.

    Decimal division keeps at least 13 fraction digits here, far more than
    needed for integer rates, so the single rounding to cents is exact.
    """
    return F.round(surcharged / rate, 2).try_cast(COST_TYPE)
