"""From raw documents to packed training sequences.

Toxic documents go first; then exact copies, near duplicates and repeated passages; what is
left is packed into token windows.  Each stage reads what its predecessor kept, from Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.llm import exact_dedup, near_dedup, packing, repeats, toxicity
from cropmart.llm.tables import read, stored

ROW = "__row"


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, in the order of ``doc_id``.

    That is the id itself, unless an id is missing or comes twice; then rows are sorted and
    numbered, and stored so that the numbers stay.  Decisions on rows thus never hit others.
    """
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if repeated.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.orderBy("doc_id").withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose number is a ``doc_id`` of ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the table ``labels``, does not reject."""
    rows = _by_row(docs)
    scores = toxicity.fit(docs, read(spark, source_dir, "labels")).score(_texts(rows))
    return _without(rows, scores.where(F.col("score") >= toxicity.REJECT_FROM)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of equal texts, white space aside."""
    rows = _by_row(docs)
    return _without(rows, exact_dedup.find_copies(_texts(rows)).where("NOT kept")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group that similar shingle sets link."""
    rows = _by_row(docs)
    return _without(rows, near_dedup.near_duplicates(_texts(rows)).where("NOT kept")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier; ``n_chars`` follows the new text.

    A character that the cut splits is removed whole.  Untouched texts stay as they are.
    """
    others = [name for name in docs.columns if name != "text"]
    rows = _by_row(docs).select(F.col(ROW).alias("doc_id"), "text", F.struct(*others).alias("others"))
    cut = F.col("n_removed") > 0
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))

    def column(name: str) -> Column:
        if name == "text":
            return F.when(cut, left).otherwise(F.col("text")).alias(name)
        own = F.col("others")[name]
        return (F.when(cut, F.length(left).cast("long")).otherwise(own) if name == "n_chars" else own).alias(name)

    return repeats.remove_repeats(rows, "others").select(*map(column, docs.columns))


def pack_windows(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_windows),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
