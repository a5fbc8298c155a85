"""Calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of any time zone setting.

    ``F.lit`` of a naive datetime becomes a zone-aware timestamp built with
    the Python process's zone; going through text keeps the wall clock as
    written whatever the session time zone is.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a DATE; NULL stays NULL."""
    return F.to_date(_c(col), "yyyy-MM-dd")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); NULL when either part is NULL."""
    return F.make_date(_c(year), _c(month), F.lit(1))


def date_id(col: Column | str) -> Column:
    """The date as a ``yyyyMMdd`` integer."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return _c(year) * 12 + _c(month) - 1
