"""Reports over the operational logs: job runs and quality results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pipeline_health(job_runs: DataFrame) -> DataFrame:
    """Per job name: runs, successes, failures, mean run time (s) and rows written.

    Run time is ``end_time - start_time`` in seconds with fractions, over
    finished runs (negative values from clock skew included).  Most-run jobs
    come first.
    """
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / 1e6
    return (job_runs.groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("run_count"),
                 F.count_if(F.col("status") == "SUCCESS").alias("success_count"),
                 F.count_if(F.col("status") == "FAILED").alias("fail_count"),
                 F.avg(seconds).alias("avg_duration_seconds"),
                 F.sum("records_written").cast("bigint").alias("total_rows_processed"))
            .orderBy(F.col("run_count").desc(), "job_name"))


def quality_summary(results: DataFrame) -> DataFrame:
    """Per table and check: runs, results, failing runs, failed rows and the latest result.

    Two plain aggregations replace the distinct counts: first per job run
    (so a check logged twice in one run counts once), then per check.  Both
    aggregate partially before their shuffle, so one busy check never sends
    all of its rows to one task.  The latest result is the row with the
    greatest (logged_at, log_id).
    """
    latest = F.max(F.struct("logged_at", "log_id", "failed_rows"))
    per_run = (results.groupBy("table_name", "check_name", "job_id")
               .agg(F.count(F.lit(1)).alias("__results"),
                    F.sum("failed_rows").alias("__failed"),
                    F.max((F.col("failed_rows") > 0).cast("int")).alias("__any"),
                    latest.alias("__latest")))
    summary = (per_run.groupBy("table_name", "check_name")
               .agg(F.count(F.lit(1)).alias("runs"),
                    F.sum("__results").cast("bigint").alias("results"),
                    F.sum("__any").cast("bigint").alias("failing_runs"),
                    F.sum("__failed").cast("bigint").alias("total_failed"),
                    F.max("__latest").alias("__latest")))
    return summary.select("table_name", "check_name", "runs", "results", "failing_runs",
                          "total_failed",
                          F.col("__latest.failed_rows").alias("latest_failed_rows"),
                          F.col("__latest.logged_at").alias("last_logged_at"))
