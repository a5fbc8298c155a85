"""The operational logs: job runs and quality results, stored as append-only tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cropmart.functions.calendar import ntz_literal
from cropmart.sources.schemas import JOB_RUNS, QUALITY_RESULTS


class OpsLog:
    """Job-run and quality-result logs under one folder.

    Each record is appended as new files, so existing rows never change.
    Ids continue from the largest stored id; concurrent writers to the same
    log would need an external id source.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def job_runs_path(self) -> str:
        return f"{self.root}/job_runs"

    @property
    def quality_results_path(self) -> str:
        return f"{self.root}/quality_results"

    def _read(self, path: str, schema) -> DataFrame | None:
        try:
            df = self.spark.read.schema(schema).parquet(path)
            df.schema
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def job_runs(self) -> DataFrame:
        df = self._read(self.job_runs_path, JOB_RUNS)
        return df if df is not None else self.spark.createDataFrame([], JOB_RUNS)

    def quality_results(self) -> DataFrame:
        df = self._read(self.quality_results_path, QUALITY_RESULTS)
        return df if df is not None else self.spark.createDataFrame([], QUALITY_RESULTS)

    def started(self) -> bool:
        """Whether any job run is stored yet."""
        return self._read(self.job_runs_path, JOB_RUNS) is not None

    def seed(self, job_runs: DataFrame | None = None,
             quality_results: DataFrame | None = None) -> None:
        """Start the logs from existing records (replacing whatever is stored)."""
        if job_runs is not None:
            job_runs.select(*JOB_RUNS.fieldNames()).write.mode("overwrite").parquet(self.job_runs_path)
        if quality_results is not None:
            (quality_results.select(*QUALITY_RESULTS.fieldNames())
             .write.mode("overwrite").parquet(self.quality_results_path))

    def _next_id(self, df: DataFrame, col: str) -> int:
        top = df.agg(F.max(col)).first()[0]
        return int(top or 0) + 1

    def next_job_id(self) -> int:
        """An id absent from the stored job runs: one more than the largest."""
        return self._next_id(self.job_runs(), "job_id")

    def record_run(self, job_name: str, start: dt.datetime, end: dt.datetime | None,
                   status: str, records_read: int | None, records_written: int | None,
                   error_message: str | None = None, job_id: int | None = None) -> int:
        """Append one job run; a FAILED run records 0 written.  Returns its job id."""
        job_id = job_id if job_id is not None else self.next_job_id()
        written = 0 if status == "FAILED" else records_written
        row = self.spark.createDataFrame(
            [(job_id, job_name, start, end, status, records_read, written, error_message)],
            JOB_RUNS)
        row.coalesce(1).write.mode("append").parquet(self.job_runs_path)
        return job_id

    def append_quality(self, results: DataFrame, job_id: int,
                       logged_at: dt.datetime) -> None:
        """Append check results (table_name, check_name, failed_rows) under one job id.

        Log ids continue from the largest stored one, in table and check
        order.  The numbering window spans one run's results: one row per
        feed and check, a fixed handful.
        """
        from pyspark.sql import Window
        first = self._next_id(self.quality_results(), "log_id")
        order = Window.orderBy("table_name", "check_name")
        rows = results.select(
            (F.row_number().over(order) + F.lit(first - 1)).cast("bigint").alias("log_id"),
            F.lit(job_id).cast("bigint").alias("job_id"), "table_name", "check_name",
            F.col("failed_rows").cast("bigint"), ntz_literal(logged_at).alias("logged_at"))
        rows.write.mode("append").parquet(self.quality_results_path)
