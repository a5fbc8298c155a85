"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropmart.session import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) of ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    row positions and sampled values cannot change between two uses.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` as text, and ``text``.

    In pandas a NULL among integers turns all of them into doubles, which changes large ids.
    """
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")


def with_own_ids(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with ``doc_id`` in the type that it has in ``docs``."""
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split of the rows."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))


def id_remainders(ids: pd.Series, divisor: int) -> list[int]:
    """:func:`id_remainder` for ids inside a task."""
    return [zlib.crc32(str(i).encode()) % divisor for i in ids]


def without_white_space(text: Column) -> Column:
    """``text`` without any ASCII white space; one pass of byte searches for each kind."""
    for mark in WHITE_SPACE:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text
