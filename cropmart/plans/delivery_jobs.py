"""The gate between the raw feeds and their clean tables.

A supplier's broken export shows as one day with many bad rows.  The gate judges each day's
delivery as a whole before any of its rows is published, and keeps held ones for inspection.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.operators import quality
from cropmart.operators.deliveries import DAY, judge_deliveries, of_deliveries
from cropmart.plans import quality_jobs as qj
from cropmart.plans.ops_jobs import QUARANTINE_RULES_SQL
from cropmart.session import run_dir
from cropmart.sources.joblog import OpsLog
from cropmart.sources.tables import TableSource
from cropmart.sources.versions import TableSet

MOST_BAD = Decimal("0.05")
JUDGED = "deliveries"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _admit_new(typed: dict[str, DataFrame], products: DataFrame, regions: DataFrame,
               gate: TableSet, most_bad: Decimal) -> tuple[int, int]:
    """Judge and store the deliveries that ``gate`` does not know; rows read and published."""
    draft, known = gate.draft(), gate.read(JUDGED)
    run = F.lit(draft.base + 1).alias("run")
    tagged = {}
    for name, rows in typed.items():
        rows = rows.withColumn(DAY, F.to_date("received_at"))
        if known is not None:
            rows = of_deliveries(rows, known.where(F.col("table_name") == name), "left_anti")
        tagged[name] = quality.tag_rows(rows, quality.FEED_SPECS[name], products, regions)
    draft.store(JUDGED, reduce(DataFrame.unionByName, [
        judge_deliveries(rows, most_bad).select(F.lit(name).alias("table_name"), "*", run)
        for name, rows in tagged.items()]), ["run"], keep_other_parts=True)
    if not draft.rows[JUDGED]:
        return 0, 0
    judged = draft.read(JUDGED).where(F.col("run") == draft.base + 1)
    for name, rows in tagged.items():
        own = judged.where(F.col("table_name") == name)
        clean = of_deliveries(rows.where("reason = 'passed'"), own.where("status = 'published'"))
        draft.store(name, clean.select(*typed[name].columns, run), ["run"], keep_other_parts=True)
        held = of_deliveries(rows, own.where("status = 'held'"))
        draft.store(f"{name}_held", held.select(*typed[name].columns, "reason", run), ["run"],
                    keep_other_parts=True)
    read = judged.agg(F.sum("rows")).first()[0]
    draft.commit()
    return read, sum(draft.rows[name] for name in typed)


def admit_deliveries(typed: dict[str, DataFrame], products: DataFrame, regions: DataFrame,
                     gate: TableSet, log: OpsLog, most_bad: Decimal = MOST_BAD) -> DataFrame:
    """Let the deliveries in ``typed`` (feeds by name, as staged) through the gate, or hold them.

    ``gate`` gets a clean table for each feed, a table ``<feed>_held`` with the whole held
    deliveries and the reason of each row, and ``deliveries``.  All change at once, so a run
    that stops leaves no trace and can be repeated.  A delivery that was judged before is passed
    over: hand one over when it is complete.  Each run is logged.  Returns all judged deliveries.
    """
    start = _now()
    try:
        read, written = _admit_new(typed, products, regions, gate, most_bad)
    except Exception as err:
        log.record_run("admit_deliveries", start, _now(), "FAILED", None, 0, repr(err))
        raise
    log.record_run("admit_deliveries", start, _now(), "SUCCESS", read, written)
    judged = gate.read(JUDGED)
    if judged is None:  # no feed has ever had a row
        judged = gate.spark.createDataFrame(
            [], f"table_name string, {DAY} date, rows long, bad_rows long, status string")
    return judged.select("table_name", DAY, "rows", "bad_rows", "status")


def gate_deliveries(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Judge every day's delivery of the three feeds and publish the good ones.

    Given the same ``root`` again, only deliveries that it does not know yet are judged.
    """
    source, root = TableSource(spark, source_dir), root or run_dir(spark, "deliveries")
    return admit_deliveries(
        qj.typed_feeds(source), source.catalog().select("product_name"), source.regions().select("region_name"),
        TableSet(spark, f"{root}/gate"), OpsLog(spark, f"{root}/logs"))


# Expected result, as DuckDB SQL over the raw input tables.
GATE_DELIVERIES_SQL = qj._TYPED + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, CAST(received_at AS DATE) AS delivery_date, count(*) AS rows,
       count(*) FILTER ({bad}) AS bad_rows,
       CASE WHEN count(*) FILTER ({bad}) * 100 > count(*) * 5 THEN 'held' ELSE 'published' END AS status
FROM {alias} GROUP BY 2""" for alias, table, bad in (
    (alias, table, " OR ".join(f"({rule})" for _, rule in rules)) for alias, table, rules in QUARANTINE_RULES_SQL))
