"""Small helpers shared by operators."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_stamp(as_of: Column | _dt.datetime | None) -> Column:
    """The run timestamp: a pinned value when given, else the query start time.

    ``current_timestamp`` is evaluated once per query, so every row of one
    run carries the same stamp.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def any_null(*cols: str | Column) -> Column:
    """True when any of the columns is NULL."""
    return reduce(lambda a, b: a | b,
                  [(F.col(c) if isinstance(c, str) else c).isNull() for c in cols])


NULL_SALT = "__null_key_salt"


def spread_null_keys(left: DataFrame, keys: list[str]) -> DataFrame:
    """Add a salt column that spreads rows whose key has a NULL over all partitions.

    Such rows can never match, but a plain hash shuffle sends all of them to the one
    partition that NULL hashes to; if a third of the input had a NULL region, one task
    would receive that third.  The salt is a hash of the whole row (deterministic, so a
    retried task rebuilds the same shuffle output); every row with a full key has salt 0.
    """
    spread = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    spread_salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                         F.lit(spread)) + 1
    return left.withColumn(NULL_SALT, F.when(any_null(*keys), spread_salt).otherwise(F.lit(0)))


def left_join(left: DataFrame, right: DataFrame, keys: list[str],
              condition: Column | None = None) -> DataFrame:
    """Left equi-join on ``keys`` in which a NULL key matches nothing and adds no skew.

    ``condition`` may ask more of a match.  The left rows are salted by
    :func:`spread_null_keys`; if they already have that salt it is used and kept, so that
    several joins on the same keys share one shuffle of the left side.
    """
    salted = NULL_SALT in left.columns
    l = left if salted else spread_null_keys(left, keys)
    # Always 0, written so that the optimizer cannot prove it: a literal (or
    # any non-NULL expression times 0) is folded into the join condition and
    # the salt would stop being a partition key.
    key_hash = F.hash(F.col(keys[0]))
    r = right.withColumn(NULL_SALT, F.coalesce(F.when(key_hash != 0, F.lit(0)), F.lit(0))
                         .cast("bigint"))
    on = keys + [NULL_SALT]
    if condition is None:
        joined = l.join(r, on, "left")
    else:
        r = r.withColumnsRenamed({c: f"__right_{c}" for c in on})
        equal = [F.col(c) == F.col(f"__right_{c}") for c in on]
        joined = l.join(r, reduce(Column.__and__, equal, condition), "left").drop(
            *[f"__right_{c}" for c in on])
    return joined if salted else joined.drop(NULL_SALT)
