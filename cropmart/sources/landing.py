"""Landing the raw feeds: untouched copies, replaced on every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from cropmart.sources.schemas import SCHEMAS
from cropmart.sources.sinks import write_counted
from cropmart.sources.tables import read_feed

LANDING_SCHEMA = "table_name string, status string, rows bigint"


def _missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (cond() if cond else "") == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def land_feed(spark: SparkSession, source: str, target: str, name: str,
              fmt: str = "parquet") -> tuple[str, int | None]:
    """Replace the raw table at ``target`` with the rows of one feed.

    The feed is read with its declared schema and written without any
    filter, cleaning, cast or de-duplication.  A missing source is skipped
    and the earlier raw table is left in place.
    """
    try:
        df = read_feed(spark, source, SCHEMAS[name], fmt)
        df.schema  # resolves the path now, so a missing feed is detected here
    except AnalysisException as err:
        if _missing(err):
            return "SKIPPED", None
        raise
    return "LOADED", write_counted(df, target)


def land_feeds(spark: SparkSession, sources: dict[str, str], raw_root: str,
               fmt: str = "parquet") -> DataFrame:
    """Land every named feed under ``raw_root``; one report row per feed."""
    report = []
    for name, path in sources.items():
        status, rows = land_feed(spark, path, f"{raw_root.rstrip('/')}/{name}", name, fmt)
        report.append((name, status, rows))
    return spark.createDataFrame(report, LANDING_SCHEMA)
