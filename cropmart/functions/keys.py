"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(date: Column, product: Column, region: Column) -> Column:
    """Lower-case hex MD5 of ``yyyy-MM-dd`` + product + region, no separator.

    ``concat`` (not ``concat_ws``) so that any NULL part makes the key NULL.
    """
    return F.md5(F.concat(date.cast("string"), product, region))
