"""Exact duplicates by sorting whole contents.

Texts without their white space are range-partitioned by sampled splitters and
sorted externally, which puts equal contents side by side; comparing whole
neighbours then finds the runs of equal texts.  No hash decides equality.  Sampled
splitters travel through the driver, so they hold the first ``SPLITTER_LETTERS`` of a
content and a hash for contents that begin alike, never whole texts.

A content that holds a large share of the table would put its whole run into one
partition.  Contents with more than one row in ``SLICES`` are therefore cut into
slices by document id, which the splitters may separate; fewer than ``SLICES``
contents can be that frequent, whatever the size of the table, so their list is
small enough to broadcast, and so are the leaders of their slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropmart.llm.tables import read, stored, without_white_space

SLICES = 1000
SPLITTER_LETTERS = 32


def find_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``), the row of equal text that stays.

    Texts are equal when they are identical after removing ASCII white space; a
    NULL text counts as empty, and empty texts equal each other.  The longest
    original stays (in code points), then the smallest ``doc_id``, NULL last.  Of
    rows that repeat a ``doc_id`` and a text, one is ``kept``.  Other columns are
    ignored; an empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    contents = stored(
        docs.select("doc_id", F.length(text).cast("long").alias("points"),
                    without_white_space(text).alias("content"))
        .withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256)),
        "contents")
    rows = contents.count()
    frequent = (contents.groupBy("text_sha256").count()
                .where(F.col("count") * SLICES > rows)
                .select("text_sha256",
                        F.ceil(F.col("count") * SLICES / F.lit(max(rows, 1))).alias("slices")))
    sliced = (contents.join(F.broadcast(frequent), "text_sha256", "left")
              .withColumn("slice", F.coalesce(
                  F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(0)))
              .withColumn("beginning", F.left("content", F.lit(SPLITTER_LETTERS)))
              .withColumn("hash", F.xxhash64("content")))
    run = Window.partitionBy("beginning", "hash", "slice", "content")
    best_first = run.orderBy(F.col("points").desc(), F.col("doc_id").asc_nulls_last())
    runs = stored(
        sliced.repartitionByRange("beginning", "hash", "slice")
        .select("doc_id", "text_sha256", "slices", "points",
                F.row_number().over(best_first).alias("place"),
                F.first("doc_id").over(best_first).alias("leader"),
                F.count(F.lit(1)).over(run).alias("run_size")),
        "runs")
    leaders = (runs.where(F.col("slices").isNotNull() & (F.col("place") == 1))
               .groupBy("text_sha256")
               .agg(F.min(F.struct((-F.col("points")).alias("less"),
                                   F.col("doc_id").isNull().alias("unnamed"),
                                   F.col("doc_id"))).alias("best"),
                    F.sum("run_size").alias("all_rows")))
    keep = F.when(F.col("best").isNull(), F.col("leader")).otherwise(F.col("best.doc_id"))
    return (runs.join(F.broadcast(leaders), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("all_rows", "run_size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep)).alias("kept"),
                    "text_sha256"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`find_copies` over the whole ``documents`` table."""
    return find_copies(read(spark, source_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha256(content) AS text_sha256
FROM contents
WINDOW best AS (PARTITION BY content ORDER BY points DESC, doc_id)
"""
