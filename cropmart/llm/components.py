"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropmart.llm.tables import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component``.

    ``links`` has the id columns ``a`` and ``b``; loops and repeats do no harm.
    Alternates two steps until nothing changes: every id hands its larger neighbours,
    then its smaller ones, to the smallest id it knows.  Both are a grouped minimum and
    a join, so an id with very many links is never gathered in one place.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.where("a != b").select(larger.alias("a"), smaller.alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        handed = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                               F.col("least").alias("b"))
                  .where("a != b").distinct())
        least = handed.groupBy("a").agg(F.min("b").alias("least"))
        joined = handed.join(least, "a")
        links = stored(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(joined.select("a", F.col("least").alias("b")))
                       .where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
