"""OLAP statements: cubes, rollups, grouping sets, slices, dices, drills, ranks.

All subtotal queries go through :func:`subtotals`, which first aggregates
to the finest grain and only then expands the grouping sets.  A cube over
three keys otherwise multiplies every input row by eight before the partial
aggregate; pre-aggregating makes the expansion run over one row per
finest group instead, which is what keeps these queries cheap as the fact
grows.  Means are carried as exact sums and counts through both levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropmart.functions import exact_mean
from cropmart.functions.numeric import round_half_away


@dataclass(frozen=True)
class Measure:
    """One output measure of a subtotal query.

    kind: ``mean`` (exact, rounded to ``places`` halves away from zero),
    ``sum`` (NULL when every value is NULL) or ``rows`` (row count).
    """

    name: str
    kind: str
    column: str | None = None
    places: int = 2


def _partials(m: Measure) -> list[Column]:
    if m.kind == "mean":
        return [F.sum(m.column).alias(f"__s_{m.name}"), F.count(m.column).alias(f"__n_{m.name}")]
    if m.kind == "sum":
        return [F.sum(m.column).alias(f"__s_{m.name}")]
    if m.kind == "rows":
        return [F.count(F.lit(1)).alias(f"__n_{m.name}")]
    raise ValueError(f"unknown measure kind {m.kind}")


def _final(m: Measure) -> Column:
    if m.kind == "mean":
        return exact_mean(F.sum(f"__s_{m.name}"), F.sum(f"__n_{m.name}"), m.places).alias(m.name)
    if m.kind == "sum":
        return F.sum(f"__s_{m.name}").cast("bigint").alias(m.name)
    return F.sum(f"__n_{m.name}").cast("bigint").alias(m.name)


def subtotals(df: DataFrame, keys: Sequence[str], sets: Sequence[Sequence[str]],
              measures: Sequence[Measure]) -> DataFrame:
    """Measures for each grouping set of ``keys``, with ``__g_<key>`` rolled-up flags.

    A flag is 1 where the key is rolled up in that row's grouping set, so a
    real NULL key and a subtotal can be told apart.
    """
    keys = list(keys)
    fine = df.groupBy(*keys).agg(*[p for m in measures for p in _partials(m)])
    flags = [F.grouping(k).alias(f"__g_{k}") for k in keys]
    grouped = fine.groupingSets([list(s) for s in sets], *keys)
    return grouped.agg(*[_final(m) for m in measures], *flags)


def _label(key: str, label: str, null_too: bool = False) -> Column:
    value = F.col(key).cast("string")
    rolled = F.col(f"__g_{key}") == 1
    if null_too:
        return F.when(rolled | value.isNull(), F.lit(label)).otherwise(value)
    return F.when(rolled, F.lit(label)).otherwise(value)


def _order_details_first(keys: Sequence[str]) -> list[Column]:
    return [c for k in keys for c in (F.col(f"__g_{k}").asc(), F.col(k).asc_nulls_last())]


# Star-row statements -----------------------------------------------------

def price_rollup(star: DataFrame) -> DataFrame:
    """Mean price and rows per product and region, product subtotals and a grand total."""
    keys = ["product_name", "region_name"]
    t = subtotals(star, keys, [keys, ["product_name"], []],
                  [Measure("avg_price", "mean", "price", 2), Measure("records", "rows")])
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("product_name", "** ALL PRODUCTS **").alias("product"),
                    _label("region_name", "** ALL REGIONS **").alias("region"),
                    "avg_price", "records"))


def _all_sets(keys: Sequence[str]) -> list[list[str]]:
    out: list[list[str]] = [[]]
    for k in keys:
        out = out + [s + [k] for s in out]
    return out


def price_cube(star: DataFrame) -> DataFrame:
    """Mean price for all 8 groupings of product, region and year."""
    keys = ["product_name", "region_name", "year"]
    t = subtotals(star, keys, _all_sets(keys), [Measure("avg_price", "mean", "price", 2)])
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("product_name", "** ALL **").alias("product"),
                    _label("region_name", "** ALL **").alias("region"),
                    _label("year", "** ALL **").alias("year"), "avg_price"))


def product_slice(star: DataFrame, product: str) -> DataFrame:
    """One product per year, month and region: mean price, harvest total, mean rainfall."""
    return (star.where(F.col("product_name") == F.lit(product))
            .groupBy("year", "month", "region_name")
            .agg(exact_mean(F.sum("price"), F.count("price"), 2).alias("avg_price"),
                 F.sum("quantity").cast("bigint").alias("total_qty"),
                 exact_mean(F.sum("rainfall"), F.count("rainfall"), 1).alias("avg_rainfall"))
            .orderBy("year", "month", "region_name"))


def star_dice(star: DataFrame, products: Sequence[str], regions: DataFrame | Sequence[str],
              year: int) -> DataFrame:
    """Daily star rows for some products, regions and one year, repeats kept."""
    rows = star.where(F.col("product_name").isin(list(products)) & (F.col("year") == year))
    if isinstance(regions, DataFrame):
        names = regions.select(F.col(regions.columns[0]).alias("region_name"))
        rows = rows.join(names, "region_name", "left_semi")
    else:
        rows = rows.where(F.col("region_name").isin(list(regions)))
    return (rows.select("date", "product_name", "region_name", "price", "quantity",
                        "temperature", "rainfall")
            .orderBy("date", "product_name", "region_name"))


DRILL_LEVELS = {"year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "month"]}


def drill(star: DataFrame, level: str) -> DataFrame:
    """Mean price per year, per year and quarter, or per year and month."""
    keys = DRILL_LEVELS[level]
    return (star.groupBy(*keys)
            .agg(exact_mean(F.sum("price"), F.count("price"), 2).alias("avg_price"))
            .orderBy(*keys))


def country_summary(star: DataFrame) -> DataFrame:
    """Per country and product: days, mean price (2 places) and harvest total.

    Regions outside the master list have no country and form their own
    NULL-country group; harvest is NULL where no day had a snapshot.
    """
    return (star.groupBy("country", "product_name")
            .agg(F.count(F.lit(1)).alias("days"),
                 exact_mean(F.sum("price"), F.count("price"), 2).alias("avg_price"),
                 F.sum("quantity").cast("bigint").alias("total_qty"))
            .orderBy(F.col("country").asc_nulls_last(), "product_name"))


def rain_category(rainfall: Column, contiguous: bool = False) -> Column:
    """Rainfall band.

    By default the bands are exactly 0 (Dry), 1 to 15 (Light Rain) and 16 to
    30 (Moderate Rain), both inclusive; everything else, including values
    strictly between 0 and 1 or between 15 and 16 and negative values, is
    Heavy Rain.  ``contiguous=True`` closes those gaps: (0, 15] Light,
    (15, 30] Moderate, above 30 Heavy.
    """
    if contiguous:
        return (F.when(rainfall == 0, "Dry").when((rainfall > 0) & (rainfall <= 15), "Light Rain")
                .when((rainfall > 15) & (rainfall <= 30), "Moderate Rain")
                .otherwise("Heavy Rain"))
    return (F.when(rainfall == 0, "Dry").when(rainfall.between(1, 15), "Light Rain")
            .when(rainfall.between(16, 30), "Moderate Rain").otherwise("Heavy Rain"))


def rain_bands(star: DataFrame, contiguous: bool = False) -> DataFrame:
    """Days, mean price and mean harvest per product, region and rainfall band."""
    rows = star.where(F.col("rainfall").isNotNull() & F.col("quantity").isNotNull())
    return (rows.groupBy("product_name", "region_name",
                         rain_category(F.col("rainfall"), contiguous).alias("rain_category"))
            .agg(F.count(F.lit(1)).alias("days"),
                 exact_mean(F.sum("price"), F.count("price"), 2).alias("avg_price"),
                 exact_mean(F.sum("quantity"), F.count("quantity"), 0).alias("avg_quantity"))
            .orderBy("product_name", "region_name", "rain_category"))


def top_regions(star: DataFrame, k: int = 1) -> DataFrame:
    """Regions ranked by harvest total within each year and product; ranks <= k, ties kept."""
    totals = (star.where(F.col("quantity").isNotNull())
              .groupBy("year", "product_name", "region_name")
              .agg(F.sum("quantity").cast("bigint").alias("total_qty")))
    w = Window.partitionBy("year", "product_name").orderBy(F.col("total_qty").desc())
    return (totals.withColumn("supply_rank", F.rank().over(w).cast("int"))
            .where(F.col("supply_rank") <= k)
            .orderBy("year", "product_name", "region_name"))


def year_over_year(star: DataFrame) -> DataFrame:
    """Monthly mean price per product against the same month one year earlier.

    The prior value comes from a range frame of exactly one year on the
    (product, month) partition, so a missing year gives NULL and no self
    join is needed.  The change uses the rounded means.
    """
    monthly = (star.groupBy("year", "month", "product_name")
               .agg(exact_mean(F.sum("price"), F.count("price"), 2).alias("current_price")))
    w = Window.partitionBy("product_name", "month").orderBy("year").rangeBetween(-1, -1)
    with_prior = monthly.withColumn("prior_year_price", F.first("current_price").over(w))
    cur, prior = F.col("current_price"), F.col("prior_year_price")
    change = (cur - prior).cast("decimal(18,2)")
    pct = F.when(prior != 0, round_half_away((cur - prior) * 100, prior, 1))
    return (with_prior.select("year", "month", "product_name", "current_price",
                              "prior_year_price", change.alias("price_change"),
                              pct.alias("pct_change"))
            .orderBy("product_name", "year", "month"))


def supply_ranking(star: DataFrame) -> DataFrame:
    """Monthly harvest total and mean per product and region, ranked among regions."""
    totals = (star.where(F.col("quantity").isNotNull())
              .groupBy("year", "month", "product_name", "region_name")
              .agg(F.sum("quantity").cast("bigint").alias("total_qty"),
                   exact_mean(F.sum("quantity"), F.count("quantity"), 2).alias("avg_qty")))
    w = Window.partitionBy("year", "month", "product_name").orderBy(F.col("total_qty").desc())
    return totals.withColumn("qty_rank", F.rank().over(w).cast("int"))


# Fact statements ----------------------------------------------------------

def measure_cube(fact: DataFrame) -> DataFrame:
    """Mean price, mean temperature and total supply for all groupings of product, region, year."""
    keys = ["product_name", "region_name", "year"]
    rows = fact.withColumn("year", F.year("date"))
    t = subtotals(rows, keys, _all_sets(keys),
                  [Measure("avg_price", "mean", "avg_price", 2),
                   Measure("avg_temp", "mean", "temperature", 1),
                   Measure("total_supply", "sum", "quantity")])
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("product_name", "GRAND TOTAL / ALL PRODUCTS", True).alias("product"),
                    _label("region_name", "ALL REGIONS", True).alias("region"),
                    _label("year", "ALL YEARS", True).alias("year"),
                    "avg_price", "avg_temp", "total_supply"))


def region_product_sets(fact: DataFrame) -> DataFrame:
    """Mean price and total supply by region and product, each alone, and in total."""
    keys = ["region_name", "product_name"]
    t = subtotals(fact, keys, [[], ["region_name"], ["product_name"], keys],
                  [Measure("avg_price", "mean", "avg_price", 2),
                   Measure("total_supply", "sum", "quantity")])
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("product_name", "ALL PRODUCTS", True).alias("product"),
                    _label("region_name", "ALL REGIONS", True).alias("region"),
                    "avg_price", "total_supply"))


def time_rollup(fact: DataFrame) -> DataFrame:
    """Total supply and mean price per year and month, yearly subtotals, grand total."""
    keys = ["year", "month"]
    rows = fact.withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    t = subtotals(rows, keys, [keys, ["year"], []],
                  [Measure("total_supply", "sum", "quantity"),
                   Measure("avg_price", "mean", "avg_price", 2)])
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("year", "ALL YEARS", True).alias("year"),
                    _label("month", "ALL MONTHS", True).alias("month"),
                    "total_supply", "avg_price"))


def rain_subtotals(fact: DataFrame, threshold: float = 10) -> DataFrame:
    """Mean price and harvest by region and heavy-rain flag, with subtotals and total."""
    keys = ["region_name", "__heavy"]
    rows = (fact.where(F.col("rainfall").isNotNull())
            .withColumn("__heavy", F.col("rainfall") > F.lit(threshold)))
    t = subtotals(rows, keys, [[], ["region_name"], ["__heavy"], keys],
                  [Measure("avg_price", "mean", "avg_price", 2),
                   Measure("total_harvest", "sum", "quantity")])
    label = f"Heavy Rain (>{threshold:g}mm)"
    condition = (F.when(F.col("__g___heavy") == 1, "ANY RAIN")
                 .when(F.col("__heavy"), label).otherwise("Light/No Rain"))
    return (t.orderBy(*_order_details_first(keys))
            .select(_label("region_name", "ALL REGIONS", True).alias("region"),
                    condition.alias("weather_condition"), "avg_price", "total_harvest"))
