"""Enrichment of accepted lines: currency, money, dates, flags, keys and lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hublake.functions.dates import parse_ship_timestamp, ship_date_parsed
from hublake.functions.money import (
    DEFAULT_RATES, FALLBACK_CURRENCY, FUEL_SURCHARGE, apply_fuel_surcharge,
    convert_to_usd, cost_as_decimal, rate_for)
from hublake.functions.text import is_plain_decimal
from hublake.schemas import FACT_COLUMNS

LINE_KEY = ["source_file", "line_no"]
DELIVERED = "Delivered"
DEFAULT_CURRENCY = "INR"


def normalize_currency(code: Column) -> Column:
    """Null (or an absent column) becomes INR; letters upper-cased; spaces kept."""
    return F.upper(F.coalesce(code, F.lit(DEFAULT_CURRENCY)))


def exception_flag(status: Column) -> Column:
    """False only for the exact status 'Delivered'; null and every other text is true."""
    return ~status.eqNullSafe(F.lit(DELIVERED))


def batch_id(file_name: Column) -> Column:
    """Load batch id: the file name with every '.csv' removed (case-sensitive)."""
    return F.replace(file_name, F.lit(".csv"), F.lit(""))


# -- per-line derived columns -------------------------------------------------

def derive_ship_dates(scanned: DataFrame) -> DataFrame:
    ts = parse_ship_timestamp(F.col("shipment_date"))
    return scanned.select(*LINE_KEY, ts.alias("ship_timestamp"),
                          F.to_date(ts).alias("date_key"),
                          ship_date_parsed(F.col("shipment_date"), ts).alias("parsed"))


def normalize_currency_lines(scanned: DataFrame) -> DataFrame:
    return scanned.select(*LINE_KEY, normalize_currency(F.col("currency_code")).alias("currency_code"))


def surcharge_lines(scanned: DataFrame, surcharge: str = FUEL_SURCHARGE) -> DataFrame:
    """Lines with a plain-number cost: the cost and its surcharged value."""
    cost = cost_as_decimal(F.col("shipping_cost"))
    return (scanned.filter(F.coalesce(is_plain_decimal(F.col("shipping_cost")), F.lit(False)))
            .select(*LINE_KEY, cost.alias("shipping_cost"),
                    apply_fuel_surcharge(cost, surcharge).alias("surcharged_cost")))


def usd_lines(scanned: DataFrame, rates: dict | None = None,
              surcharge: str = FUEL_SURCHARGE) -> DataFrame:
    """Lines with a plain-number cost, converted to US dollars after surcharge."""
    cost = cost_as_decimal(F.col("shipping_cost"))
    code = normalize_currency(F.col("currency_code"))
    rate = rate_for(code, rates or DEFAULT_RATES, FALLBACK_CURRENCY)
    return (scanned.filter(F.coalesce(is_plain_decimal(F.col("shipping_cost")), F.lit(False)))
            .select(*LINE_KEY, code.alias("currency_code"), rate.cast("int").alias("rate"),
                    convert_to_usd(apply_fuel_surcharge(cost, surcharge), rate)
                    .alias("freight_cost_usd")))


def exception_flag_lines(scanned: DataFrame) -> DataFrame:
    return scanned.select(*LINE_KEY, "status", exception_flag(F.col("status")).alias("exception_flag"))


def add_lineage(accepted: DataFrame) -> DataFrame:
    """source_file and load_batch_id per accepted file."""
    return accepted.select(F.col("file_name").alias("source_file"),
                           batch_id(F.col("file_name")).alias("load_batch_id"))


# -- dimension key lookups ----------------------------------------------------

def name_to_earliest_key(dim: DataFrame, id_col: str, name_col: str, key_col: str) -> DataFrame:
    """Map each name to the key of its entity's earliest version.

    The name resolves to the smallest natural id among versions carrying it,
    then to that id's version with the smallest valid_from (ties: smaller
    key). Old and new names of a renamed entity map to the same key. The
    result has one row per distinct name: bounded by the dimension's size.
    """
    name_to_id = dim.groupBy(F.col(name_col).alias("_name")).agg(F.min(id_col).alias("_id"))
    earliest = dim.groupBy(F.col(id_col).alias("_id")).agg(
        F.min(F.struct(F.col("valid_from"), F.col(key_col))).alias("_v"))
    return (name_to_id.join(earliest, "_id")
            .select("_name", F.col("_v").getField(key_col).alias("_key")))


def lookup_surrogate_keys(lines: DataFrame, warehouse_dim: DataFrame,
                          carrier_dim: DataFrame) -> DataFrame:
    """Add warehouse_key and carrier_key from names, using each entity's earliest version."""
    wh = name_to_earliest_key(warehouse_dim, "warehouse_id", "warehouse_name", "warehouse_key")
    car = name_to_earliest_key(carrier_dim, "carrier_id", "carrier_name", "carrier_key")
    wh = wh.select(F.col("_name").alias("_wh_name"), F.col("_key").alias("warehouse_key"))
    car = car.select(F.col("_name").alias("_car_name"), F.col("_key").alias("carrier_key"))
    return (lines.join(wh, F.col("warehouse") == F.col("_wh_name"), "left")
            .join(car, F.col("carrier") == F.col("_car_name"), "left")
            .drop("_wh_name", "_car_name"))


def effective_ranges(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Versions with an inclusive [valid_from, end] that cannot overlap.

    ``end`` is valid_to, cut back to the day before the next version of the
    same id, so even an overlapping dimension yields at most one version per
    day and a lookup never duplicates a line. The window runs over the
    dimension only, which holds one row per entity version.
    """
    nxt = Window.partitionBy(id_col).orderBy("valid_from", key_col)
    next_from = F.lead("valid_from").over(nxt)
    end = F.when(next_from.isNull(), F.col("valid_to")).otherwise(
        F.least(F.coalesce(F.col("valid_to"), F.date_sub(next_from, 1)), F.date_sub(next_from, 1)))
    return dim.select(F.col(id_col).alias("_id"), F.col(key_col).alias("_key"),
                      F.col("valid_from").alias("_from"), end.alias("_to"))


def lookup_dimension_as_of(lines: DataFrame, warehouse_dim: DataFrame,
                           carrier_dim: DataFrame) -> DataFrame:
    """Add warehouse_key and carrier_key of the versions valid on each line's date_key.

    Lines need ``warehouse``, ``carrier`` and ``date_key``. A null date, or a
    date outside every version of the id, gives a null key.
    """
    out = lines
    for prefix, dim, id_col, name_col, key_col, text_col in [
        ("_wh", warehouse_dim, "warehouse_id", "warehouse_name", "warehouse_key", "warehouse"),
        ("_car", carrier_dim, "carrier_id", "carrier_name", "carrier_key", "carrier"),
    ]:
        name_to_id = dim.groupBy(F.col(name_col).alias(f"{prefix}_name")).agg(
            F.min(id_col).alias(f"{prefix}_id"))
        ranges = effective_ranges(dim, id_col, key_col).select(
            F.col("_id").alias(f"{prefix}_rid"), F.col("_key").alias(key_col),
            F.col("_from").alias(f"{prefix}_from"), F.col("_to").alias(f"{prefix}_to"))
        out = out.join(name_to_id, F.col(text_col) == F.col(f"{prefix}_name"), "left")
        cond = ((F.col(f"{prefix}_id") == F.col(f"{prefix}_rid"))
                & (F.col("date_key") >= F.col(f"{prefix}_from"))
                & (F.col(f"{prefix}_to").isNull() | (F.col("date_key") <= F.col(f"{prefix}_to"))))
        out = (out.join(ranges, cond, "left")
               .drop(f"{prefix}_name", f"{prefix}_id", f"{prefix}_rid",
                     f"{prefix}_from", f"{prefix}_to"))
    return out


# -- fact rows ----------------------------------------------------------------

def fact_rows(loaded: DataFrame, warehouse_dim: DataFrame, carrier_dim: DataFrame,
              rates: dict | None = None, surcharge: str = FUEL_SURCHARGE,
              as_of: bool = False) -> DataFrame:
    """Fact rows from lines marked 'loaded'.

    Text is kept exactly; weight and local cost are rounded half-up to cents;
    the USD cost includes the surcharge, the local cost does not; any incoming
    exception flag is ignored.
    """
    ts = parse_ship_timestamp(F.col("shipment_date"))
    code = normalize_currency(F.col("currency_code"))
    cost = cost_as_decimal(F.col("shipping_cost"))
    rate = rate_for(code, rates or DEFAULT_RATES, FALLBACK_CURRENCY)
    prepared = loaded.select(
        "shipment_id", "warehouse", "carrier",
        F.to_date(ts).alias("date_key"),
        "customer_id",
        F.col("destination_city").alias("destination_code"),
        F.col("vehicle_type").alias("service_level"),
        F.col("weight_kg").try_cast("decimal(10,2)").alias("weight_kg"),
        cost.alias("freight_cost_local"),
        code.alias("currency_code"),
        convert_to_usd(apply_fuel_surcharge(cost, surcharge), rate).alias("freight_cost_usd"),
        exception_flag(F.col("status")).alias("exception_flag"),
        ts.alias("ship_timestamp"),
        "source_file",
        batch_id(F.col("source_file")).alias("load_batch_id"),
    )
    keyed = (lookup_dimension_as_of(prepared, warehouse_dim, carrier_dim) if as_of
             else lookup_surrogate_keys(prepared, warehouse_dim, carrier_dim))
    return keyed.select(*FACT_COLUMNS)
