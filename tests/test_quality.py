"""Quality checks and log reports against independent DuckDB SQL, and rule edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cropmart.operators import logs, quality
from cropmart.plans import quality_jobs as qj
from tests.conftest import assert_same, duck_for

CASES = [
    (qj.null_key_counts, qj.NULL_KEY_COUNTS_SQL),
    (qj.price_range_count, qj.PRICE_RANGE_COUNT_SQL),
    (qj.temperature_range_count, qj.TEMPERATURE_RANGE_COUNT_SQL),
    (qj.rainfall_count, qj.RAINFALL_COUNT_SQL),
    (qj.quantity_count, qj.QUANTITY_COUNT_SQL),
    (qj.conformance_counts, qj.CONFORMANCE_COUNTS_SQL),
    (qj.date_range_counts, qj.DATE_RANGE_COUNTS_SQL),
    (qj.duplicate_grain_counts, qj.DUPLICATE_GRAIN_COUNTS_SQL),
    (qj.feed_check_results, qj.FEED_CHECK_RESULTS_SQL),
    (qj.job_run_health, qj.JOB_RUN_HEALTH_SQL),
    (qj.quality_log_summary, qj.QUALITY_LOG_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_checks_on_odd_tables(spark, odd_dir):
    """The table copy with nulls, repeats and repeated keys gives the same counts."""
    assert_same(qj.feed_check_results(spark, odd_dir), duck_for(odd_dir),
                qj.FEED_CHECK_RESULTS_SQL)


def test_feed_check_results_has_eighteen_rows(spark, small_dir):
    rows = qj.feed_check_results(spark, small_dir).collect()
    assert len(rows) == 18
    assert {r.table_name for r in rows} == {"crop_prices", "weather_readings", "harvest_reports"}


def test_health_example(spark):
    runs = spark.createDataFrame([
        (1, "load", dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 1, 500000),
         "SUCCESS", 500, 490, None),
        (2, "load", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 0, 0, 500000),
         "FAILED", 10, 0, "boom"),
        (3, "load", dt.datetime(2026, 1, 1), None, "RUNNING", None, None, None),
    ], "job_id long, job_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
       "status string, records_read long, records_written long, error_message string")
    r = logs.pipeline_health(runs).first()
    assert (r.run_count, r.success_count, r.fail_count, r.avg_duration_seconds,
            r.total_rows_processed) == (3, 1, 1, 1.0, 490)


def test_quarantine_reason_is_first_broken_rule(spark):
    typed = spark.createDataFrame([
        ("Maize", None, dt.date(2030, 1, 1), Decimal("1")),      # null key wins
        ("Maize", "Up", dt.date(2030, 1, 1), Decimal("1")),      # then the period
        ("Nope", "Up", dt.date(2021, 1, 1), Decimal("1")),       # then the product
        ("Maize", "Up", dt.date(2021, 1, 1), Decimal("500.01")),  # then the price
        ("Maize", "Up", dt.date(2021, 1, 1), Decimal("500")),    # passes
    ], "product_name string, region_name string, date date, avg_price decimal(18,4)")
    products = spark.createDataFrame([("Maize",)], "product_name string")
    regions = spark.createDataFrame([("Up",)], "region_name string")
    got = [r.reason for r in quality.tag_rows(typed, quality.PRICES, products, regions)
           .orderBy("avg_price", "date").collect()]
    assert sorted(got) == sorted(["null_keys", "date_range", "product_conformance",
                                  "price_range", "passed"])
