"""Staging: typed, name-cleaned copies of the three feeds.

Each function maps one raw feed to its staged form with built-in
expressions only, so the whole step is a single narrow projection and
filter that runs inside whole-stage code generation, and the filter on the
raw measure reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.functions import clean_name, parse_iso_date, round_half_even_int, to_exact
from cropmart.operators.common import run_stamp


def _finite(name: str) -> Column:
    """The column with NaN read as missing."""
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def typed_prices(raw: DataFrame) -> DataFrame:
    """Price feed with cleaned names, parsed dates and exact prices; no filter."""
    return raw.select(
        clean_name("product").alias("product_name"),
        clean_name("region").alias("region_name"),
        parse_iso_date("date").alias("date"),
        to_exact(_finite("price")).alias("avg_price"),
        F.col("received_at"),
    )


def typed_weather(raw: DataFrame) -> DataFrame:
    """Weather feed with cleaned region, parsed dates and exact measures; no filter."""
    return raw.select(
        clean_name("region").alias("region_name"),
        parse_iso_date("date").alias("date"),
        to_exact(_finite("temperature")).alias("temperature"),
        to_exact(_finite("rainfall")).alias("rainfall"),
        F.col("received_at"),
    )


def typed_production(raw: DataFrame) -> DataFrame:
    """Harvest feed with cleaned names, parsed dates and whole tonnes; no filter."""
    return raw.select(
        clean_name("product").alias("product_name"),
        clean_name("region").alias("region_name"),
        parse_iso_date("date").alias("date"),
        round_half_even_int(_finite("quantity")).alias("quantity"),
        F.col("received_at"),
    )


def stage_prices(raw: DataFrame, as_of: Column | _dt.datetime | None = None,
                 keep_arrival: bool = False) -> DataFrame:
    """Staged prices: rows with a price above 0, names cleaned, price exact.

    Repeats, NULL or unknown names and out-of-period dates stay; only a
    missing, zero or negative price drops the row.
    """
    kept = raw.where(F.col("price") > 0).where(~F.isnan("price"))
    staged = typed_prices(kept)
    cols = ["product_name", "region_name", "date", "avg_price"]
    if keep_arrival:
        return staged.select(*cols, "received_at")
    return staged.select(*cols, run_stamp(as_of).alias("extracted_at"))


def stage_weather(raw: DataFrame, as_of: Column | _dt.datetime | None = None,
                  keep_arrival: bool = False) -> DataFrame:
    """Staged weather: readings that have a temperature.

    NULL or negative rainfall, sensor errors and repeats stay.
    """
    kept = raw.where(F.col("temperature").isNotNull()).where(~F.isnan("temperature"))
    staged = typed_weather(kept)
    cols = ["region_name", "date", "temperature", "rainfall"]
    if keep_arrival:
        return staged.select(*cols, "received_at")
    return staged.select(*cols, run_stamp(as_of).alias("extracted_at"))


def stage_production(raw: DataFrame, as_of: Column | _dt.datetime | None = None,
                     keep_arrival: bool = False) -> DataFrame:
    """Staged harvest snapshots: every row, quantity rounded to whole tonnes."""
    staged = typed_production(raw)
    cols = ["product_name", "region_name", "date", "quantity"]
    if keep_arrival:
        return staged.select(*cols, "received_at")
    return staged.select(*cols, run_stamp(as_of).alias("extracted_at"))
