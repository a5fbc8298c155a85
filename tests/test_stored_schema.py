"""The stored star schema and the restated price mart."""

from __future__ import annotations

import tempfile

from cropmart.operators import olap
from cropmart.plans import ops_jobs, refresh, star_jobs
from cropmart.plans.build import Warehouse
from cropmart.plans.olap_jobs import PRICE_CUBE_SQL
from cropmart.sources.joblog import OpsLog
from cropmart.sources.versions import TableSet
from tests.conftest import assert_same, duck_for, rows_of


def test_star_schema_is_stored_whole(spark, sf_dir, duck):
    root = tempfile.mkdtemp(prefix="cropmart-star-")
    report = star_jobs.refresh_star_schema(spark, sf_dir, root)
    assert_same(report, duck, star_jobs.REFRESH_STAR_SCHEMA_SQL)
    rows = {r.table_name: r for r in report.collect()}
    size = rows.pop("fact_star").rows
    assert all(r.fact_rows + r.null_rows == size for r in rows.values())
    stored = star_jobs.stored_star_rows(TableSet(spark, f"{root}/star"))
    assert_same(olap.price_cube(stored), duck, PRICE_CUBE_SQL)


def test_second_refresh_leaves_the_same_tables(spark, small_dir):
    root = tempfile.mkdtemp(prefix="cropmart-star-")
    star = TableSet(spark, f"{root}/star")
    for _ in range(2):
        star_jobs.refresh_star_schema(spark, small_dir, root)
    assert star.version() == 2
    for name, key in [*star_jobs.STAR_KEYS.items(), ("fact_star", None)]:
        rows = star.read(name)
        assert rows_of(rows.collect()) == rows_of(star.read(name, 1).collect())
        assert key is None or rows.count() == rows.select(key).distinct().count()


def test_restated_mart(spark, sf_dir, duck):
    assert_same(ops_jobs.restate_mart(spark, sf_dir), duck, ops_jobs.RESTATE_MART_SQL)


def test_restatement_on_odd_rows_keeps_mart_and_log(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="cropmart-restate-")
    got = ops_jobs.restate_mart(spark, odd_dir, root)
    assert_same(got, duck_for(odd_dir), ops_jobs.RESTATE_MART_SQL)
    assert all(r.new_count > r.old_count for r in got.collect() if r.change == "changed")
    mart = TableSet(spark, f"{root}/marts").read(refresh.MART)
    assert rows_of(mart.collect()) == rows_of(Warehouse(spark, odd_dir).market.collect())
    runs = OpsLog(spark, f"{root}/logs").job_runs().orderBy("job_id").collect()
    assert [(r.job_name, r.status) for r in runs] == [("refresh_mart", "SUCCESS")] * 2
