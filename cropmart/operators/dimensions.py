"""Star schema: calendar, keyed product and region dimensions, ID-keyed fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropmart.functions import date_id
from cropmart.operators.common import left_join
from cropmart.operators.ids import sequential_ids

STAR_COLUMNS = ["date", "year", "quarter", "month", "product_name", "region_name", "country",
                "price", "quantity", "rainfall", "temperature"]


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row per day from the earliest to the latest non-NULL fact date.

    Days without facts are included.  The span is bounded by the calendar,
    not by the data volume: the only work proportional to the fact is one
    partially aggregated min/max.
    """
    bounds = fact.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        date_id("date").alias("date_id"), "date",
        F.dayofmonth("date").alias("day"), F.month("date").alias("month"),
        F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.weekofyear("date").alias("week"))


def keyed_dimension(names: DataFrame, seed: DataFrame, name_col: str, id_col: str,
                    extra: list[str] = ()) -> DataFrame:
    """Seed rows keep their ids; other names get ids after the largest seed id.

    New names are numbered in ascending code-point order.  ``extra`` seed
    columns (such as a region's country) are NULL for new names.
    """
    seed_rows = seed.select(F.col(id_col).cast("bigint").alias(id_col), name_col, *extra)
    new_names = (names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
                 .join(seed_rows.select(name_col), name_col, "left_anti"))
    top = seed_rows.agg(F.max(id_col)).scalar()
    numbered = sequential_ids(new_names, name_col, id_col, F.coalesce(top, F.lit(0)))
    new_rows = numbered.select(id_col, name_col, *[F.lit(None).cast(seed.schema[c].dataType)
                                                   .alias(c) for c in extra])
    return seed_rows.unionByName(new_rows)


def feed_members(prices: DataFrame, *others: DataFrame) -> DataFrame:
    """Every name in the staged feeds, each feed read once: ``field``, ``name``, ``dates``.

    ``dates`` holds the first and last date of a name's price rows; it is NULL for names of
    the other feeds.  All dimensions can be built from this small table.
    """
    def names(feed: DataFrame, dates: Column) -> DataFrame:
        fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("name"))
                  for c in ("product_name", "region_name") if c in feed.columns]
        return (feed.select("date", F.explode(F.array(*fields)).alias("member"))
                .groupBy("member.field", "member.name").agg(dates.alias("dates")))

    none = F.first(F.lit(None).cast("array<date>"))
    return reduce(DataFrame.unionByName, [names(prices, F.array(F.min("date"), F.max("date"))),
                                          *[names(feed, none) for feed in others]])


def named_members(members: DataFrame, field: str) -> DataFrame:
    """The names of one field of :func:`feed_members`, as a column of that name."""
    return members.where(F.col("field") == field).select(F.col("name").alias(field))


def product_keyed(catalog: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product dimension with integer ids: catalog ids kept, new names after them."""
    return keyed_dimension(dim_product, catalog, "product_name", "product_id")


def region_dimension(regions: DataFrame, *staged: DataFrame) -> DataFrame:
    """Region dimension with ids and country: master rows kept, feed names after them."""
    names = staged[0].select("region_name")
    for s in staged[1:]:
        names = names.unionByName(s.select("region_name"))
    return keyed_dimension(names, regions, "region_name", "region_id", ["country"])


def _lookup(dim: DataFrame, name_col: str, id_col: str, *extra: str) -> DataFrame:
    """One id per name (the smallest, should a name repeat in a master list)."""
    if not extra:
        return dim.groupBy(name_col).agg(F.min(id_col).alias(id_col))
    best = F.min(F.struct(id_col, *extra))
    return dim.groupBy(name_col).agg(best.alias("__b")).select(
        name_col, *[F.col("__b")[c].alias(c) for c in (id_col, *extra)])


def star_fact(fact_unfilled: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """The daily fact with ids in place of names; quantity NULL without a snapshot.

    One row per fact row.  The name lookups are left joins, so a NULL or
    unknown name gives a NULL id and no row is lost or repeated.
    """
    f = left_join(fact_unfilled, _lookup(products, "product_name", "product_id"), ["product_name"])
    f = left_join(f, _lookup(regions, "region_name", "region_id"), ["region_name"])
    return f.select(
        date_id("date").alias("date_id"), "product_id", "region_id",
        F.col("avg_price").alias("price"), "quantity", "rainfall", "temperature")


def star_join(fact_star: DataFrame, dim_date: DataFrame, products: DataFrame,
              regions: DataFrame) -> DataFrame:
    """Inner joins of the ID-keyed fact to its three dimensions.

    Rows with a NULL or unmatched id drop out.  Dimensions are joined by
    their unique ids; Spark broadcasts them when its size estimate allows.
    """
    d = dim_date.select("date_id", "date", "year", "quarter", "month")
    p = products.select("product_id", "product_name")
    r = regions.select("region_id", "region_name", "country")
    joined = (fact_star.join(d, "date_id").join(p, "product_id").join(r, "region_id"))
    return joined.select(*STAR_COLUMNS)


def star_rows(fact_unfilled: DataFrame, regions: DataFrame) -> DataFrame:
    """The rows ``star_join`` yields, computed straight from the name-keyed fact.

    ``fact_unfilled`` must be built from price rows that have a product and a region;
    asking for that in the raw feed is cheaper than asking it of the cleaned names.
    Every non-NULL name of the fact has an id in its dimension and every
    non-NULL date lies in the calendar, so the star join keeps exactly the
    fact rows whose date, product and region are all present.  Reading them
    directly saves the name-to-id lookups and the joins back, leaving one
    join for the region's country (NULL for names outside the master list).
    """
    rows = fact_unfilled.where(F.col("date").isNotNull())
    country = _lookup(regions.select("region_id", "region_name", "country"),
                      "region_name", "region_id", "country").select("region_name", "country")
    joined = rows.join(country, "region_name", "left")
    return joined.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), "product_name", "region_name", "country",
        F.col("avg_price").alias("price"), "quantity", "rainfall", "temperature")


def reference_counts(fact_star: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """How the ID-keyed fact uses each dimension, and the size of all.

    ``dims`` gives each table with its id column.  The fact is counted once per id and each
    dimension joined to those few counts: ``rows`` of the dimension, ``fact_rows`` that point
    to one of its members, ``null_rows`` without an id and ``unused_rows``, members that no
    fact row points to.  The fact's own row has only ``rows``.
    """
    report = [fact_star.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("fact_star").alias("table_name"), "rows",
        *[F.lit(None).cast("bigint").alias(c) for c in ("fact_rows", "null_rows", "unused_rows")])]
    ids = [key for _, key in dims.values()]
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("bigint").alias("id"))
                                for c in ids])).alias("used")
    uses = fact_star.select(named).groupBy("used.key", "used.id").agg(F.count(F.lit(1)).alias("uses"))
    for name, (dim, key) in dims.items():
        members = dim.select(F.col(key).cast("bigint").alias("id"), F.lit(1).alias("member"))
        both = members.join(uses.where(F.col("key") == key), "id", "full")
        count = lambda condition, what=F.lit(1): F.coalesce(F.sum(F.when(condition, what)), F.lit(0))
        member = F.col("member").isNotNull()
        report.append(both.agg(
            count(member).alias("rows"), count(member, F.coalesce("uses", F.lit(0))).alias("fact_rows"),
            count(F.col("id").isNull(), F.col("uses")).alias("null_rows"),
            count(member & F.col("uses").isNull()).alias("unused_rows")
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, report)
