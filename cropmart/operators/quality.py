"""Data-quality checks on the typed feeds, before any staging filter.

Row rules are boolean failure predicates, so every rule of a feed is one
``count_if`` in a single aggregation pass.  Conformance needs the master
lists: each feed row is flagged by a left join to the distinct master names
(small lists; Spark broadcasts them when its size check allows).  Duplicate
grains are counted with a group-by whose partial aggregation keeps a hot
grain from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.operators.common import left_join

PERIOD = (dt.date(2020, 1, 1), dt.date(2025, 12, 31))


@dataclass(frozen=True)
class FeedSpec:
    """What the checks need to know about one feed."""

    table_name: str
    has_product: bool
    measures: tuple[str, ...]

    @property
    def grain(self) -> list[str]:
        return ["date", "product_name", "region_name"] if self.has_product else ["date", "region_name"]


PRICES = FeedSpec("crop_prices", True, ("price_range",))
WEATHER = FeedSpec("weather_readings", False, ("temperature_range", "rainfall_nonnegative"))
HARVEST = FeedSpec("harvest_reports", True, ("quantity_minimum",))
FEED_SPECS = {s.table_name: s for s in (PRICES, WEATHER, HARVEST)}

# Measure rules: failure when the value is missing or out of range (bounds inclusive).
MEASURE_RULES = {
    "price_range": ("avg_price", 5, 500),
    "temperature_range": ("temperature", 5, 40),
    "rainfall_nonnegative": ("rainfall", 0, None),
    "quantity_minimum": ("quantity", 50, None),
}

CHECK_ORDER = ["null_keys", "price_range", "temperature_range", "rainfall_nonnegative",
               "quantity_minimum", "region_conformance", "product_conformance",
               "date_range", "duplicate_grain"]


def out_of_range(col: str, low, high) -> Column:
    """True when the value is NULL or outside [low, high]; a None bound is open."""
    c = F.col(col)
    bad = c.isNull()
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return bad


def null_keys(spec: FeedSpec) -> Column:
    keys = ["date", "region_name"] + (["product_name"] if spec.has_product else [])
    out = F.lit(False)
    for k in keys:
        out = out | F.col(k).isNull()
    return out


def outside_period(period: tuple[dt.date, dt.date] = PERIOD) -> Column:
    d = F.col("date")
    return d.isNotNull() & ~d.between(F.lit(period[0]), F.lit(period[1]))


def with_conformance(typed: DataFrame, spec: FeedSpec, product_names: DataFrame | None,
                     region_names: DataFrame) -> DataFrame:
    """Add ``__region_known`` / ``__product_known`` flags by exact name lookup."""
    regions = region_names.select(F.col(region_names.columns[0]).alias("region_name")).distinct()
    out = left_join(typed, regions.withColumn("__region_known", F.lit(True)), ["region_name"])
    if spec.has_product and product_names is not None:
        products = (product_names.select(F.col(product_names.columns[0]).alias("product_name"))
                    .distinct())
        out = left_join(out, products.withColumn("__product_known", F.lit(True)),
                        ["product_name"])
    return out


def rule_failures(spec: FeedSpec, period=PERIOD) -> dict[str, Column]:
    """Per-row failure predicate of every row rule that applies to the feed."""
    rules = {"null_keys": null_keys(spec)}
    for name in spec.measures:
        col, low, high = MEASURE_RULES[name]
        rules[name] = out_of_range(col, low, high)
    rules["region_conformance"] = (F.col("region_name").isNotNull()
                                   & F.col("__region_known").isNull())
    if spec.has_product:
        rules["product_conformance"] = (F.col("product_name").isNotNull()
                                        & F.col("__product_known").isNull())
    rules["date_range"] = outside_period(period)
    return rules


def _stack(counts: DataFrame, spec: FeedSpec, checks: Sequence[str]) -> DataFrame:
    """One (table_name, check_name, failed_rows) row per check column of ``counts``."""
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failed_rows"))
        for c in checks])).alias("r"))
    return stacked.select(F.lit(spec.table_name).alias("table_name"), "r.check_name",
                          F.col("r.failed_rows").alias("failed_rows"))


def count_failures(typed: DataFrame, spec: FeedSpec, checks: Sequence[str],
                   product_names: DataFrame | None = None,
                   region_names: DataFrame | None = None, period=PERIOD) -> DataFrame:
    """Failed-row counts of the requested checks of one feed as (table_name, check_name, failed_rows).

    Row rules alone need one global aggregate over the rows.  When duplicate
    grains are requested too, the feed is read once: rows are first counted
    per grain (with each row rule's failures), which Spark pre-aggregates
    before the shuffle, and the conformance lookups and the totals then run
    over one row per grain.  Conformance depends only on the names, which
    are part of the grain, so each grain's flag applies to all its rows.
    """
    rules = rule_failures(spec, period)
    row_checks = [c for c in checks if c in rules]
    conformance = [c for c in row_checks if c.endswith("_conformance")]
    plain = [c for c in row_checks if c not in conformance]
    if "duplicate_grain" not in checks:
        rows = typed
        if conformance:
            rows = with_conformance(rows, spec, product_names, region_names)
        counts = rows.agg(*[F.count_if(rules[c]).alias(c) for c in row_checks])
        return _stack(counts, spec, row_checks)
    per_grain = typed.groupBy(*spec.grain).agg(
        F.count(F.lit(1)).alias("__n"), *[F.count_if(rules[c]).alias(c) for c in plain])
    if conformance:
        per_grain = with_conformance(per_grain, spec, product_names, region_names)
    totals = per_grain.agg(
        *[F.sum(c).alias(c) for c in plain],
        *[F.sum(F.when(rules[c], F.col("__n")).otherwise(0)).alias(c) for c in conformance],
        F.sum(F.col("__n") - 1).alias("duplicate_grain"))
    wanted = row_checks + ["duplicate_grain"]
    return _stack(totals.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in wanted]),
                  spec, wanted)


def duplicate_surplus(typed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows minus distinct grains; NULL key values count as equal."""
    per_grain = typed.groupBy(*spec.grain).agg(F.count(F.lit(1)).alias("__n"))
    return per_grain.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint")
                         .alias("failed_rows")).select(
        F.lit(spec.table_name).alias("table_name"), F.lit("duplicate_grain").alias("check_name"),
        "failed_rows")


def applicable_checks(spec: FeedSpec) -> list[str]:
    checks = ["null_keys", *spec.measures, "region_conformance"]
    if spec.has_product:
        checks.append("product_conformance")
    return checks + ["date_range", "duplicate_grain"]


# First failing rule, in the order rows are screened for quarantine.
def quarantine_order(spec: FeedSpec) -> list[str]:
    order = ["null_keys", "date_range", "region_conformance"]
    if spec.has_product:
        order.append("product_conformance")
    return order + list(spec.measures)


def tag_rows(typed: DataFrame, spec: FeedSpec, product_names: DataFrame,
             region_names: DataFrame, period=PERIOD) -> DataFrame:
    """Each row with ``reason``: 'passed' or the first rule it breaks."""
    rows = with_conformance(typed, spec, product_names, region_names)
    rules = rule_failures(spec, period)
    reason = F.lit("passed")
    for name in reversed(quarantine_order(spec)):
        reason = F.when(rules[name], F.lit(name)).otherwise(reason)
    return rows.withColumn("reason", reason).drop("__region_known", "__product_known")


def name_spellings(raw: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """How raw name spellings collapse under cleaning: rows per raw and cleaned value.

    Grouping by the raw text first keeps the work proportional to distinct
    spellings; cleaning then runs once per spelling, not once per row.
    """
    from cropmart.functions import clean_name
    parts = []
    for col in columns:
        per_raw = raw.groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(per_raw.select(F.lit(table_name).alias("table_name"),
                                    F.lit(col).alias("column_name"), "raw_value",
                                    clean_name("raw_value").alias("clean_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
