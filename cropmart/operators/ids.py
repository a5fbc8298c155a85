"""Consecutive integer ids in name order, assigned without a single-task step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropmart.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def sequential_ids(df: DataFrame, order_col: str, id_col: str, start: Column) -> DataFrame:
    """Give the rows ids ``start + 1, start + 2, ...`` in ascending ``order_col``.

    ``order_col`` values must be distinct.  A window ``row_number`` without a
    partition would move every row into one task; instead the rows are
    range-partitioned by the global sort, each row takes its position inside
    its partition (``monotonically_increasing_id`` carries the partition
    index in its upper bits), and the checkpoint fixes those positions so a
    retried task cannot renumber them.  A per-partition count, one row per
    partition, then gives every partition its offset; that small table is
    the only thing broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    positioned = (df.orderBy(F.col(order_col).asc())
                  .withColumn("__pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("__pos"), _LOCAL_BITS)
    counts = positioned.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    local = F.col("__pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = positioned.join(F.broadcast(offsets), part == F.col("__part"))
    return numbered.select(
        *df.columns,
        (start.cast("bigint") + F.col("__offset") + local + 1).alias(id_col))
