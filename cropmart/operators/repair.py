"""Misspelt names and the master names they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most insertions, deletions and replacements between a name and its repair.
MOST_EDITS = 2


def shortened(name: Column, most: int = MOST_EDITS) -> Column:
    """``name`` and all strings that deleting up to ``most`` of its characters leaves."""
    def without_one(text: Column) -> Column:
        each = F.sequence(F.lit(1), F.length(text))
        cut = F.transform(each, lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
        return F.when(F.length(text) > 0, cut).otherwise(F.array().cast("array<string>"))

    found = latest = F.array(name)
    for _ in range(most):
        latest = F.array_distinct(F.flatten(F.transform(latest, without_one)))
        found = F.concat(found, latest)
    return F.array_distinct(found)


def repair_names(names: DataFrame, master: DataFrame) -> DataFrame:
    """Match unknown names with the nearest master names of their field.

    ``names`` has one row per ``field``, ``name`` and its number of ``rows``; ``master`` has
    ``field`` and ``name``.  Names of the master list are left out.  Adds ``distance`` (the
    fewest edits to a master name, NULL beyond ``MOST_EDITS``), ``candidates`` at that
    distance, and ``repaired_name`` if there is just one.

    Two names within so many edits become equal by deleting as many characters from each,
    so an equi-join on shortened names finds every pair; only those pairs are measured.
    Names too long for any master name are not shortened at all.
    """
    master = master.where(F.col("name").isNotNull()).distinct()
    unknown = names.where(F.col("name").isNotNull()).join(master, ["field", "name"], "left_anti")
    longest = master.agg(F.max(F.length("name")) + MOST_EDITS).scalar()
    near = unknown.where(F.length("name") <= longest).select(
        "field", "name", F.explode(shortened(F.col("name"))).alias("short"))
    known = master.select("field", F.col("name").alias("master_name"),
                          F.explode(shortened(F.col("name"))).alias("short"))
    pairs = (near.join(known, ["field", "short"]).select("field", "name", "master_name").distinct()
             .withColumn("distance", F.levenshtein("name", "master_name"))
             .where(F.col("distance") <= MOST_EDITS))
    best = (pairs.groupBy("field", "name", "distance")
            .agg(F.count(F.lit(1)).alias("candidates"), F.min("master_name").alias("nearest"))
            .groupBy("field", "name")
            .agg(F.min(F.struct("distance", "candidates", "nearest")).alias("best")))
    return unknown.join(best, ["field", "name"], "left").select(
        "field", "name", "rows", F.col("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.nearest")).alias("repaired_name"))


def with_repaired(feed: DataFrame, repairs: DataFrame) -> DataFrame:
    """``feed`` with repaired names in place of the misspelt ones; every row stays."""
    repairs = repairs.where(F.col("repaired_name").isNotNull())
    out = feed
    for field in ("product", "region"):
        column = f"{field}_name"
        if column in feed.columns:
            named = repairs.where(F.col("field") == field).select(
                F.col("name").alias(column), F.col("repaired_name").alias("__repaired"))
            out = (out.join(named, column, "left")
                   .withColumn(column, F.coalesce("__repaired", column)).drop("__repaired"))
    return out.select(*feed.columns)
