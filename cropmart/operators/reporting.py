"""Reports over the monthly marts: slices, dices, filters, KPIs, pivots, menus.

Marts hold one row per month and series, so these run on aggregated data;
each is still a plain DataFrame transformation that Spark distributes, and
none pulls a mart to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropmart.functions import mean_double, month_start
from cropmart.functions.numeric import round_half_even
from cropmart.operators.common import any_null
from cropmart.operators.marts import GRAIN

ALL = "All"


def slice_on(mart: DataFrame, column: str, value) -> DataFrame:
    """Rows where ``column`` equals ``value`` exactly, without that column."""
    return mart.where(F.col(column) == F.lit(value)).drop(column)


def dice(df: DataFrame, filters: dict[str, Sequence | DataFrame]) -> DataFrame:
    """Keep rows whose columns take one of the given values.

    A value list becomes an ``IN`` predicate that reaches the scan.  A
    one-column DataFrame names the allowed values by data (for example the
    regions of chosen ids) and becomes a left-semi join; the caller passes
    only bounded lists of that kind, so Spark broadcasts them.
    """
    out = df
    for column, allowed in filters.items():
        if isinstance(allowed, DataFrame):
            names = allowed.select(F.col(allowed.columns[0]).alias(column))
            out = out.join(names, column, "left_semi").select(*df.columns)
        else:
            out = out.where(F.col(column).isin(list(allowed)))
    return out


def named_members(table: DataFrame, id_col: str, ids: Sequence[int], name_col: str) -> DataFrame:
    """Names of the rows with the given ids (ids are unique, so at most ``len(ids)`` rows)."""
    return table.where(F.col(id_col).isin(list(ids))).select(name_col)


def filter_mart(mart: DataFrame, product: str | None = None,
                region: str | None = None) -> DataFrame:
    """Optional exact filters on product and region; None or 'All' keeps all."""
    out = mart
    if product is not None and product != ALL:
        out = out.where(F.col("product_name") == F.lit(product))
    if region is not None and region != ALL:
        out = out.where(F.col("region_name") == F.lit(region))
    return out


def history(mart: DataFrame, product: str, region: str | None = None) -> DataFrame:
    """Monthly mean price of one series, oldest first.

    ``region=None`` leaves the region to an earlier filter (for example a
    semi-join on a region chosen by id).
    """
    rows = mart.where((F.col("product_name") == F.lit(product))
                      & F.col("year").isNotNull() & F.col("month").isNotNull())
    if region is not None:
        rows = rows.where(F.col("region_name") == F.lit(region))
    return rows.select("year", "month", "avg_price").orderBy("year", "month")


def with_month_start(mart: DataFrame) -> DataFrame:
    """Add ``date``, the first day of the row's month (NULL if year or month is)."""
    return mart.withColumn("date", month_start("year", "month"))


def kpis(monthly: DataFrame, product: str | None = None, region: str | None = None) -> DataFrame:
    """Headline figures of the selected mart rows, as one row.

    ``monthly`` carries both marts' measures per group.  avg_price is the
    unweighted mean of monthly means (NULL when nothing is selected); the
    totals are 0 when nothing is selected.
    """
    sel = filter_mart(monthly, product, region)
    return sel.agg(
        mean_double("avg_price").alias("avg_price"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint").alias("total_records"))


def kpi_labels(kpi_row: DataFrame, currency: str = "KES") -> DataFrame:
    """Headline figures as display text.

    The mean price gets a currency prefix and two decimals, the harvest
    total no decimals, the record count thousands separators only; a
    missing mean shows ``N/A``.
    """
    price = F.when(F.col("avg_price").isNotNull(),
                   F.concat(F.lit(f"{currency} "), F.format_number("avg_price", 2)))
    return kpi_row.select(
        F.coalesce(price, F.lit("N/A")).alias("avg_price_label"),
        F.coalesce(F.format_number(F.col("total_quantity").cast("double"), 0),
                   F.lit("N/A")).alias("total_harvest_label"),
        F.format_number(F.col("total_records").cast("double"), 0).alias("records_label"))


def price_trend(mart: DataFrame) -> DataFrame:
    """Mean monthly price per product across regions, by month start."""
    return (mart.where(~any_null("year", "month", "product_name"))
            .groupBy(month_start("year", "month").alias("date"), "product_name")
            .agg(mean_double("avg_price").alias("avg_price")))


def supply_share(supply: DataFrame) -> DataFrame:
    """Harvest total per region and its share of the total over all regions.

    The overall total is a scalar subquery: computed once by a global
    (partially aggregated) sum and used as a constant, so there is neither a
    join nor a window that gathers every region into one task.
    """
    per_region = (supply.where(F.col("region_name").isNotNull())
                  .groupBy("region_name")
                  .agg(F.sum("total_quantity").cast("bigint").alias("total_quantity")))
    total = per_region.agg(F.sum("total_quantity").alias("total"))
    return per_region.withColumn(
        "share", F.try_divide(F.col("total_quantity").cast("double"),
                              F.nullif(total.scalar(), F.lit(0)).cast("double")))


def pivot_prices(mart: DataFrame, product: str, regions: DataFrame,
                 labels: Sequence[str]) -> DataFrame:
    """One row per (year, month) of one product, one column per chosen region.

    ``regions`` maps a column ``label`` to a ``region_name`` for a handful of
    chosen regions (``labels`` lists the labels in column order).  Each label
    column holds the unrounded mean avg_price of that region's rows, NULL if
    it has none; rows where every column is NULL are left out.  The pivot
    values are given explicitly, so Spark needs no extra pass to find them.
    """
    labels = list(labels)
    base = (mart.where((F.col("product_name") == F.lit(product))
                       & F.col("year").isNotNull() & F.col("month").isNotNull())
            .join(regions.select("label", "region_name"), "region_name"))
    wide = base.groupBy("year", "month").pivot("label", labels).agg(mean_double("avg_price"))
    some_value = F.greatest(*[F.col(c).isNotNull().cast("int") for c in labels]) > 0
    return wide.where(some_value).select("year", "month", *[F.col(c) for c in labels])


def national_annual(mart: DataFrame, product: str | None = None) -> DataFrame:
    """Unweighted mean of monthly prices per year and product, 2 places, halves to even."""
    rows = mart.where(~any_null("year", "product_name"))
    if product is not None:
        rows = rows.where(F.col("product_name") == F.lit(product))
    return (rows.groupBy("year", "product_name")
            .agg(round_half_even(F.sum("avg_price"), F.count("avg_price"), 2).alias("avg_price")))


def drill_region(mart: DataFrame, product: str, year: int) -> DataFrame:
    """For one product and year: unrounded mean monthly price per region."""
    return (mart.where((F.col("product_name") == F.lit(product)) & (F.col("year") == F.lit(year))
                       & F.col("region_name").isNotNull())
            .groupBy("region_name").agg(mean_double("avg_price").alias("avg_price")))


def members(mart: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Distinct non-NULL members of the given dimensions, as (dimension, value)."""
    columns = columns or {"product": "product_name", "region": "region_name"}
    parts = [mart.select(F.lit(dim).alias("dimension"), F.col(col).alias("value"))
             for dim, col in columns.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def preview(mart: DataFrame, n: int = 50, order_by: Sequence[str] = tuple(GRAIN)) -> DataFrame:
    """First ``n`` rows in ascending grain order, NULLs last.

    ``orderBy`` + ``limit`` plans as a top-k: each task keeps its best ``n``
    rows and only those meet in the final merge.
    """
    return mart.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def regional_premium(mart: DataFrame) -> DataFrame:
    """Each region's monthly price against the all-region mean of that product and month."""
    from pyspark.sql import Window
    rows = mart.where(~any_null(*GRAIN))
    w = Window.partitionBy("year", "month", "product_name")
    national = (F.sum("avg_price").over(w) / F.count("avg_price").over(w)).cast("double")
    out = rows.select(*GRAIN, "avg_price", national.alias("national_avg"))
    premium = F.col("avg_price").cast("double") - F.col("national_avg")
    return out.select(
        *GRAIN, "avg_price", "national_avg", premium.alias("premium"),
        F.when(F.col("national_avg") != 0, 100 * premium / F.col("national_avg"))
        .alias("premium_pct"))
