"""Lazy assembly of the warehouse layers from a folder of input tables."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.operators import dimensions, marts, staging, warehouse
from cropmart.session import run_dir
from cropmart.sources.sinks import publish_table
from cropmart.sources.tables import TableSource


class Warehouse:
    """Every layer of the warehouse as lazy DataFrames over one source folder.

    Nothing runs until an action: each property only declares the plan, so
    a caller that needs one mart gets one query that Catalyst optimises end
    to end (filters pushed into the Parquet scans, unused columns and
    measures pruned).  ``as_of`` pins the run timestamp, so two builds over
    the same feeds give identical tables.
    """

    def __init__(self, spark: SparkSession, source_root: str,
                 as_of: Column | _dt.datetime | None = None):
        self.spark = spark
        self.source = TableSource(spark, source_root)
        self.as_of = as_of

    # Staging
    @cached_property
    def staged_prices(self) -> DataFrame:
        return staging.stage_prices(self.source.prices(), self.as_of)

    @cached_property
    def staged_weather(self) -> DataFrame:
        return staging.stage_weather(self.source.weather(), self.as_of)

    @cached_property
    def staged_production(self) -> DataFrame:
        return staging.stage_production(self.source.harvest(), self.as_of)

    # Warehouse
    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.build_fact(self.staged_prices, self.staged_weather,
                                    self.staged_production, self.as_of)

    @cached_property
    def fact_unfilled(self) -> DataFrame:
        """The fact with quantity NULL on days without a harvest snapshot."""
        return warehouse.build_fact(self.staged_prices, self.staged_weather,
                                    self.staged_production, self.as_of,
                                    fill_quantity=None)

    @cached_property
    def dim_product(self) -> DataFrame:
        return warehouse.product_dimension(self.staged_prices, self.staged_production)

    # Marts
    @cached_property
    def monthly(self) -> DataFrame:
        return marts.monthly_measures(self.fact)

    @cached_property
    def market(self) -> DataFrame:
        return marts.market_mart(self.fact)

    @cached_property
    def supply(self) -> DataFrame:
        return marts.supply_mart(self.fact)

    # Views for SQL users
    def register_views(self, prefix: str = "") -> list[str]:
        """Publish every layer as a temporary view so that ``spark.sql`` can query it.

        The views are lazy: a SQL statement over them is planned together
        with the layers it reads, exactly like the DataFrame jobs.
        """
        layers = {"stg_market_prices": self.staged_prices, "stg_weather": self.staged_weather,
                  "stg_production": self.staged_production, "fact_agri": self.fact,
                  "dim_product": self.dim_product, "mart_market": self.market,
                  "mart_supply": self.supply, "star_rows": self.star}
        for name, df in layers.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in layers]

    # Star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar over the fact's date span.

        Every staged price row reaches the fact, so the fact's dates are the
        staged price dates; reading them there avoids building the joins.
        """
        return dimensions.date_dimension(self.staged_prices)

    @cached_property
    def dim_product_keyed(self) -> DataFrame:
        return dimensions.product_keyed(self.source.catalog(), self.dim_product)

    @cached_property
    def dim_region(self) -> DataFrame:
        return dimensions.region_dimension(self.source.regions(), self.staged_prices,
                                           self.staged_weather, self.staged_production)

    @cached_property
    def members(self) -> DataFrame:
        """Every name and the span of dates in the feeds, stored after one pass over each."""
        return publish_table(dimensions.feed_members(
            self.staged_prices, self.staged_weather, self.staged_production),
            f"{run_dir(self.spark, 'dimensions')}/members")

    @cached_property
    def stored_calendar(self) -> DataFrame:
        dates = self.members.select(F.explode("dates").alias("date"))
        return publish_table(dimensions.date_dimension(dates), f"{run_dir(self.spark, 'dimensions')}/dates")

    @cached_property
    def stored_dimensions(self) -> tuple[DataFrame, DataFrame]:
        """The keyed products and regions, each built once and stored.

        Spark judges a derived table by the size of the feeds behind it, a stored one by
        its own, so joins to these broadcast them as long as they are really small.
        """
        root = run_dir(self.spark, "dimensions")
        products, regions = (dimensions.named_members(self.members, field)
                             for field in ("product_name", "region_name"))
        return (publish_table(dimensions.product_keyed(self.source.catalog(), products), f"{root}/products"),
                publish_table(dimensions.region_dimension(self.source.regions(), regions), f"{root}/regions"))

    @cached_property
    def fact_star(self) -> DataFrame:
        return dimensions.star_fact(self.fact_unfilled, *self.stored_dimensions)

    @cached_property
    def star_joined(self) -> DataFrame:
        """Star rows through the ID-keyed fact and its dimensions."""
        return dimensions.star_join(self.fact_star, self.stored_calendar, *self.stored_dimensions)

    @cached_property
    def star(self) -> DataFrame:
        """Star rows read straight from the name-keyed fact (same rows, fewer joins)."""
        named = self.source.prices().dropna(subset=["date", "product", "region"])
        fact = warehouse.build_fact(staging.stage_prices(named, self.as_of), self.staged_weather,
                                    self.staged_production, self.as_of, fill_quantity=None)
        return dimensions.star_rows(fact, self.source.regions())


class StoredWarehouse(Warehouse):
    """The layers a full refresh stored under ``root``, read instead of rebuilt.

    ``source_root`` still provides the master lists (catalog and regions).

    Reports and OLAP statements take DataFrames, so they run unchanged on
    the stored tables: the fact (partitioned by year; :meth:`fact_for_years`
    reads only the wanted year folders), the combined monthly table and
    both marts.  The star rows come from the stored fact too; staging still
    derives from the landed raw tables.
    """

    def __init__(self, spark: SparkSession, root: str, source_root: str,
                 as_of: Column | _dt.datetime | None = None):
        self.root = root.rstrip("/")
        super().__init__(spark, source_root, as_of)
        self.source = _LandedSource(spark, f"{self.root}/raw", self.source)

    def _read(self, relative: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{relative}")

    @cached_property
    def fact(self) -> DataFrame:
        from cropmart.operators.warehouse import FACT_COLUMNS
        return self._read("warehouse/fact_agri").select(*FACT_COLUMNS)

    def fact_for_years(self, *years: int) -> DataFrame:
        """The stored fact of some years only; the filter on the partition
        column skips every other year's folder at planning time."""
        from cropmart.operators.warehouse import FACT_COLUMNS
        return (self._read("warehouse/fact_agri").where(F.col("year").isin(list(years)))
                .select(*FACT_COLUMNS))

    @cached_property
    def fact_unfilled(self) -> DataFrame:
        stored = self._read("warehouse/fact_agri")
        return stored.withColumn("quantity", F.col("reported_quantity")).select(*self.fact.columns)

    @cached_property
    def star(self) -> DataFrame:
        return dimensions.star_rows(self.fact_unfilled.dropna(subset=["product_name", "region_name"]),
                                    self.source.regions())

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._read("warehouse/dim_product")

    @cached_property
    def monthly(self) -> DataFrame:
        return self._read("marts/monthly_measures")

    @cached_property
    def market(self) -> DataFrame:
        return self._read("marts/mart_market").select(*marts.MARKET_COLUMNS)

    @cached_property
    def supply(self) -> DataFrame:
        return self._read("marts/mart_supply").select(*marts.SUPPLY_COLUMNS)


class _LandedSource:
    """Feeds from the landed raw folders; master lists and logs from the original source."""

    def __init__(self, spark: SparkSession, raw_root: str, original: TableSource):
        self.spark, self.raw_root, self.original = spark, raw_root, original

    def _raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.raw_root}/{name}")

    def prices(self) -> DataFrame:
        return self._raw("crop_prices")

    def weather(self) -> DataFrame:
        return self._raw("weather_readings")

    def harvest(self) -> DataFrame:
        return self._raw("harvest_reports")

    def __getattr__(self, name):
        return getattr(self.original, name)
