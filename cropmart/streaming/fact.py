"""The conformed fact kept current while all three feeds stream in.

A price may wait for its weather or harvest, and either for the price, however long.  So
nothing waits in a stream's state: the latest versions of all feeds are stored by month, and
a batch merges its rows into the months they touch and rebuilds the fact of those months.
All of it becomes current at once, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropmart.operators import staging
from cropmart.operators.conformed import FEED_RULES, counting_rows, join_fact, latest_versions
from cropmart.sources.versions import TableSet

FACT = "fact_conformed"
BY_MONTH = ["year", "month"]


def one_stream(raw: dict[str, DataFrame]) -> DataFrame:
    """The three raw feeds as one stream of typed rows, each with the name of its ``feed``."""
    typed = {"crop_prices": staging.typed_prices, "weather_readings": staging.typed_weather,
             "harvest_reports": staging.typed_production}
    rows = [typed[name](feed).withColumn("feed", F.lit(name)) for name, feed in raw.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)


def merge_rows(rows: DataFrame, tables: TableSet, products: DataFrame, regions: DataFrame) -> None:
    """Merge typed rows of any feeds into the stored versions and the fact of their months."""
    feeds = counting_rows({name: rows.where(F.col("feed") == name) for name in FEED_RULES},
                          products, regions)
    feeds = {name: df.withColumns({"year": F.year("date"), "month": F.month("date")})
             for name, df in feeds.items()}
    # The covered period bounds the number of months.
    months = reduce(DataFrame.union, [df.select(*BY_MONTH) for df in feeds.values()]).distinct().collect()
    if not months:
        return
    touched = (F.col("year") * 100 + F.col("month")).isin([m.year * 100 + m.month for m in months])
    draft, latest = tables.draft(), {}
    for name, new in feeds.items():
        old = tables.read(name)
        if old is not None:
            new = new.unionByName(old.where(touched))
        draft.store(name, latest_versions(new, name), BY_MONTH, keep_other_parts=True)
        latest[name] = draft.read(name).where(touched).drop(*BY_MONTH)
    fact = join_fact(latest).withColumns({"year": F.year("date"), "month": F.month("date")})
    draft.store(FACT, fact, BY_MONTH, keep_other_parts=True)
    draft.commit()


def keep_fact_current(rows: DataFrame, tables: TableSet, products: DataFrame, regions: DataFrame,
                      checkpoint: str, once: bool = True) -> StreamingQuery:
    """Merge every batch of :func:`one_stream` into ``tables``; see :func:`merge_rows`.

    ``once=True`` processes everything available and stops; otherwise the query keeps running.
    """
    def merge(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            merge_rows(batch, tables, products, regions)
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
