"""DuckDB views over the corpus tables and small hand-made document tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import data_root

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus():
    con = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{data_root()}/sf0.01/{name}.parquet')")
    return con


@pytest.fixture
def make_docs(spark):
    """Build a documents table from texts; ids count from 0 unless pairs are given."""
    def make(texts, **extra):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOC_SCHEMA)
        return df.repartition(3) if rows else df
    return make
