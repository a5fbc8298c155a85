"""Stored tables that change together, and only as a whole.

Replacing files in place has moments in which the old ones are gone and the new ones not yet
there; a job that stops then loses rows for good.  A :class:`TableSet` never touches what is
stored: new files go beside the old ones, and one small file, written last, makes them the
current version.  Whenever a job stops, readers see the version before or the one after.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropmart.sources.sinks import for_partitioned_write, stored_table, write_counted

VERSIONS = "version long, table_name string, schema string, folders array<string>"


class TableSet:
    """The named tables under ``path`` and their versions, counted from 1.

    Folders of superseded versions stay until an administrator deletes them:
    :meth:`folders` lists what a version needs.  One job writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> DataFrame | None:
        return stored_table(self.spark, f"{self.path}/versions", VERSIONS)

    def version(self) -> int:
        """The current version; 0 before anything is stored."""
        versions = self._versions()
        return 0 if versions is None else versions.agg(F.max("version")).first()[0] or 0

    def _contents(self, version: int) -> dict[str, tuple[str, list[str]]]:
        """Schema and folders of every table in a version."""
        if version == 0:
            return {}
        rows = self._versions().where(F.col("version") == version).collect()
        return {r.table_name: (r.schema, r.folders) for r in rows}

    def folders(self, version: int | None = None) -> list[str]:
        """The folders that hold a version's rows (of the current one unless given)."""
        contents = self._contents(self.version() if version is None else version)
        return sorted(f for _, folders in contents.values() for f in folders)

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as of a version (the current one unless given), or None if it has none."""
        contents = self._contents(self.version() if version is None else version)
        return self._load(*contents[name]) if name in contents else None

    def _load(self, schema: str, folders: list[str]) -> DataFrame:
        columns = T.StructType.fromDDL(schema)
        if not folders:
            return self.spark.createDataFrame([], columns)
        return (self.spark.read.schema(columns).option("basePath", f"{self.path}/data")
                .parquet(*folders).select(*columns.fieldNames()))

    def draft(self) -> "Draft":
        """Begin the next version."""
        return Draft(self)


class Draft:
    """A version in the making: tables can be stored and read, but are not current yet."""

    def __init__(self, tables: TableSet):
        self.tables = tables
        self.base = tables.version()
        self.contents = tables._contents(self.base)
        self.rows: dict[str, int] = {}

    def store(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
              keep_other_parts: bool = False) -> DataFrame:
        """Write ``df`` as the table ``name`` and return what is stored.

        With ``partition_by`` there is one folder for each of its values; with
        ``keep_other_parts`` the values that ``df`` lacks keep their earlier folders.
        """
        folder = f"{self.tables.path}/data/written={uuid.uuid4().hex}"
        by = list(partition_by)
        self.rows[name] = write_counted(for_partitioned_write(df, by) if by else df, folder,
                                        partition_by=by)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        parts = {""}
        if by:
            files = self.tables.spark.read.schema(schema).parquet(folder).inputFiles() if self.rows[name] else []
            parts = {unquote(f.rpartition("/")[0]).partition(folder.rpartition("/")[2])[2] for f in files}
        kept = []
        if keep_other_parts and name in self.contents:
            kept = [f for f in self.contents[name][1]
                    if "/" + f.removeprefix(f"{self.tables.path}/data/").partition("/")[2] not in parts]
        self.contents[name] = (schema, kept + sorted(folder + p for p in parts))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """A table as this draft leaves it."""
        return self.tables._load(*self.contents[name])

    def commit(self) -> int:
        """Make the draft the current version and return its number.

        Its description is a single file, which appears when it is complete.
        """
        rows = [(self.base + 1, name, schema, folders)
                for name, (schema, folders) in self.contents.items()]
        (self.tables.spark.createDataFrame(rows, VERSIONS).coalesce(1)
         .write.mode("append").parquet(f"{self.tables.path}/versions"))
        return self.base + 1
