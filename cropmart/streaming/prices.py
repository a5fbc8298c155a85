"""Streaming staging of the price feed and a continuously updated price mart.

Both jobs keep their progress in a checkpoint folder, so a stopped query
restarts where it left off: the staged table uses Spark's file sink, whose
commit log makes every batch appear exactly once, and the mart keeps its
aggregation state in the state store and rewrites the complete result per
batch, so replaying a batch after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cropmart.functions import exact_mean
from cropmart.operators import staging
from cropmart.operators.marts import MARKET_COLUMNS


def read_feed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                     file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, which may be a pattern.

    A pattern matches single files as well as folders of files.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def staged_price_stream(raw_stream: DataFrame) -> DataFrame:
    """Stage streaming price rows exactly as the batch staging does, keeping arrival time."""
    return staging.stage_prices(raw_stream, keep_arrival=True)


def append_staged(staged: DataFrame, table_path: str, checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Append each batch of staged rows to the Parquet table at ``table_path``.

    ``once=True`` processes everything available and stops (``availableNow``);
    otherwise the query keeps running on new files.
    """
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start(table_path)


def monthly_price_state(staged: DataFrame) -> DataFrame:
    """Streaming aggregate of staged prices per year, month, product and region.

    No watermark: a late row updates its month however late it is, and the
    state holds one entry per month and series, which the calendar bounds.
    Sums and counts are kept exactly, so the mean is rounded once, at the end.
    """
    return (staged.groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                           "product_name", "region_name")
            .agg(exact_mean(F.sum("avg_price"), F.count("avg_price"), 2).alias("avg_price"),
                 F.max("avg_price").alias("max_price"), F.min("avg_price").alias("min_price"),
                 F.count(F.lit(1)).alias("record_count")))


def keep_mart_current(aggregate: DataFrame, table_path: str, checkpoint: str,
                      once: bool = True) -> StreamingQuery:
    """Rewrite the mart table with the complete aggregate after every batch."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.select(*MARKET_COLUMNS).write.mode("overwrite").parquet(table_path)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
