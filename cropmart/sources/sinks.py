"""Publishing results: temporary views and stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy result by name without storing it (a staging view)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def for_partitioned_write(df: DataFrame, partition_by: list[str],
                          sort_within: list[str] | None = None) -> DataFrame:
    """Arrange rows so that each task writes the files of few partition values.

    Straight after a join every task holds every year, so a partitioned
    write would create tasks x years small files.  The ``rebalance`` hint
    shuffles by the partition columns and lets adaptive execution split a
    heavy value (a year holding a third of the data) into advisory-size
    tasks and merge light ones; sorting inside each task by ``sort_within``
    keeps Parquet row-group statistics tight for the filtered columns.
    """
    out = df.hint("rebalance", *partition_by)
    return out.sortWithinPartitions(*(partition_by + (sort_within or [])))


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path`` by full rebuild and return the stored table.

    The write replaces any earlier version.  With ``partition_by`` the table
    is split into one folder per value (for example the fact by year, so a
    year filter prunes whole folders), written as :func:`for_partitioned_write`
    arranges it.
    """
    out = df
    if partition_by:
        out = for_partitioned_write(df, partition_by, sort_within)
    elif sort_within:
        out = out.sortWithinPartitions(*((partition_by or []) + sort_within))
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, options: dict | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is an ``Observation`` gathered during the write itself, so no
    second pass over the data is needed.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a feed as headered CSV that :func:`read_feed` reads back exactly.

    Quotes are doubled inside quoted fields, NULL is an empty field and an
    empty string is a quoted empty field; surrounding spaces are kept and
    timestamps keep microseconds.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
     .csv(path))
