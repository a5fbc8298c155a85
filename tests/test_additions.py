"""CSV round trip, KPI labels, spelling audit and contiguous rain bands."""

from __future__ import annotations

import pytest

from cropmart.plans import olap_jobs as oj
from cropmart.plans import ops_jobs as xj
from cropmart.plans import quality_jobs as qj
from cropmart.plans import report_jobs as rj
from tests.conftest import assert_same, duck_for

CASES = [
    (xj.csv_feed_roundtrip, xj.CSV_FEED_ROUNDTRIP_SQL),
    (rj.headline_labels, rj.HEADLINE_LABELS_SQL),
    (qj.name_spellings, qj.NAME_SPELLINGS_SQL),
    (oj.rain_band_impact_contiguous, oj.RAIN_BAND_IMPACT_CONTIGUOUS_SQL),
    (oj.country_price_summary, oj.COUNTRY_PRICE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_addition_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_csv_roundtrip_on_odd_tables(spark, odd_dir):
    assert_same(xj.csv_feed_roundtrip(spark, odd_dir), duck_for(odd_dir), xj.CSV_FEED_ROUNDTRIP_SQL)


def test_kpi_labels_when_nothing_selected(spark):
    from cropmart.operators import reporting as rp
    row = spark.createDataFrame([(None, 0, 0)], "avg_price double, total_quantity bigint, total_records bigint")
    got = rp.kpi_labels(row).first()
    assert (got.avg_price_label, got.total_harvest_label, got.records_label) == ("N/A", "0", "0")
    row = spark.createDataFrame([(1234.567, 1234567, 9876)], "avg_price double, total_quantity bigint, total_records bigint")
    got = rp.kpi_labels(row).first()
    assert (got.avg_price_label, got.total_harvest_label, got.records_label) == (
        "KES 1,234.57", "1,234,567", "9,876")
