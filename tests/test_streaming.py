"""Streaming staging and mart upkeep: equal to batch results, and restart-safe."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cropmart.plans import stream_jobs as stj
from cropmart.sources.schemas import CROP_PRICES
from cropmart.sources.tables import table_path
from cropmart.streaming import prices as ps
from tests.conftest import assert_same, duck_for


def test_stream_staging_matches_sql(spark, sf_dir, duck):
    assert_same(stj.stream_staged_prices(spark, sf_dir), duck, stj.STREAM_STAGED_PRICES_SQL)


def test_stream_mart_matches_sql(spark, sf_dir, duck):
    assert_same(stj.stream_monthly_prices(spark, sf_dir), duck, stj.STREAM_MONTHLY_PRICES_SQL)


def test_restart_after_stop_loses_and_repeats_nothing(spark, small_dir):
    """Files arrive in two drops; the query stops in between and resumes from its checkpoint."""
    feed = spark.read.schema(CROP_PRICES).parquet(table_path(small_dir, "crop_prices"))
    inbox = tempfile.mkdtemp(prefix="cropmart-inbox-")
    out = tempfile.mkdtemp(prefix="cropmart-stream-")
    cut = F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")
    feed.where(F.col("received_at") < cut).write.parquet(f"{inbox}/drop=1")

    def run():
        src = ps.read_feed_stream(spark, f"{inbox}/*", CROP_PRICES)
        staged = ps.staged_price_stream(src)
        ps.append_staged(staged, f"{out}/staged", f"{out}/cp_staged").awaitTermination()
        agg = ps.monthly_price_state(ps.staged_price_stream(
            ps.read_feed_stream(spark, f"{inbox}/*", CROP_PRICES)))
        ps.keep_mart_current(agg, f"{out}/mart", f"{out}/cp_mart").awaitTermination()

    run()
    feed.where(F.col("received_at") >= cut).write.parquet(f"{inbox}/drop=2")
    run()
    run()  # nothing new: no change
    con = duck_for(small_dir)
    staged = spark.read.parquet(f"{out}/staged").select(*stj.STAGED_STREAM_COLUMNS)
    assert_same(staged, con, stj.STREAM_STAGED_PRICES_SQL)
    mart = spark.read.parquet(f"{out}/mart")
    assert_same(mart, con, stj.STREAM_MONTHLY_PRICES_SQL)


def test_feed_in_several_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="cropmart-files-")
    feed = spark.read.schema(CROP_PRICES).parquet(table_path(small_dir, "crop_prices"))
    feed.repartition(3).write.parquet(table_path(folder, "crop_prices"))
    con = duck_for(small_dir)
    assert_same(stj.stream_staged_prices(spark, folder, f"{folder}/staged"), con, stj.STREAM_STAGED_PRICES_SQL)
    assert_same(stj.stream_monthly_prices(spark, folder), con, stj.STREAM_MONTHLY_PRICES_SQL)
    assert_same(stj.stream_staged_prices(spark, folder, f"{folder}/staged"), con, stj.STREAM_STAGED_PRICES_SQL)
