"""Reading the named input tables of a warehouse folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cropmart.sources.schemas import SCHEMAS

# Markers that CSV exports use for a missing value; they read as NULL.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, schema: T.StructType | None = None,
              fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read one feed with its declared schema.

    Parquet columns are bound by name.  A headered CSV is read as text by
    header name (never by position); in typed columns the missing-value
    markers become NULL and every other value is cast to the declared type,
    so a value that does not parse raises under ANSI mode instead of
    silently turning into NULL.  Text columns keep the CSV distinction
    between an empty field (NULL) and a quoted empty string.  Without a
    schema, CSV types are inferred.  CSV files are split among tasks; set
    ``multiline`` only for files whose quoted fields hold line breaks, which
    one task must then read whole.
    """
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported feed format: {fmt}")
    if schema is None:
        return spark.read.csv(path, header=True, inferSchema=True, multiLine=multiline)
    from pyspark.sql import functions as F
    text = spark.read.csv(path, header=True, inferSchema=False, multiLine=multiline, escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).alias(f.name))
            continue
        raw = F.trim(F.col(f.name))
        cols.append(F.when(~raw.isin(*NULL_TOKENS), raw).cast(f.dataType).alias(f.name))
    return text.select(*cols)


@dataclass(frozen=True)
class TableSource:
    """The named input tables under one folder, each read with its declared schema."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.path(name), SCHEMAS.get(name))

    # Shorthands for the tables every job uses.
    def prices(self) -> DataFrame:
        return self.table("crop_prices")

    def weather(self) -> DataFrame:
        return self.table("weather_readings")

    def harvest(self) -> DataFrame:
        return self.table("harvest_reports")

    def catalog(self) -> DataFrame:
        return self.table("crop_catalog")

    def regions(self) -> DataFrame:
        return self.table("market_regions")

    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    def quality_results(self) -> DataFrame:
        return self.table("quality_results")
