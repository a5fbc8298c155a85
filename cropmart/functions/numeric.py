"""Exact decimal arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(18,4)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_exact(col: Column | str) -> Column:
    """A measure as an exact decimal with 4 places."""
    return _c(col).cast(MEASURE_TYPE)


def round_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """Exactly round ``numerator / denominator`` to ``places`` decimals.

    Halves go away from zero.  The quotient is formed with integral division
    (``div``), which is exact for decimals of any size, so no intermediate
    rounding can push a value across a half-way point.  NULL when either
    side is NULL or the denominator is 0.
    """
    scale = F.lit(10 ** places).cast("decimal(20,0)")
    scaled = numerator.cast("decimal(38,6)") * scale
    den = denominator.cast("decimal(38,6)")
    q = F.call_function("div", F.abs(scaled) * 2 + den, den * 2)
    signed = F.when(scaled < 0, -q).otherwise(q)
    exact = signed.cast("decimal(38,0)") / scale
    return F.when(den != 0, exact.cast(f"decimal(18,{places})"))


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean ``total / count`` rounded to ``places`` decimals, halves away from zero."""
    return round_half_away(total, count, places)


def exact_avg(col: Column | str, places: int) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero.

    Spark's decimal ``avg`` rounds at an intermediate scale first, which can
    move a result by one unit in the last place; summing exactly and dividing
    once avoids that.  Sum and count are both algebraic, so the aggregate is
    split into partial and final steps around the shuffle.
    """
    c = _c(col)
    return exact_mean(F.sum(c), F.count(c), places)


def round_half_even_int(col: Column | str) -> Column:
    """Round to the nearest integer with halves to the even neighbour, as INT."""
    return F.bround(_c(col).cast("double"), 0).cast("int")


def mean_double(col: Column | str) -> Column:
    """Aggregate: unrounded mean of a decimal column as DOUBLE.

    The sum is exact and the quotient is formed at 12 or more decimal
    places before conversion, so the result is the correctly rounded
    double of the true mean rather than a sum of float rounding errors.
    """
    c = _c(col)
    return (F.sum(c) / F.count(c)).cast("double")


def round_half_even(numerator: Column, denominator: Column, places: int) -> Column:
    """Exactly round ``numerator / denominator`` to ``places``, halves to even.

    Integral division gives the truncated quotient and the remainder decides
    the rounding, so no intermediate rounding is involved.
    """
    scale = F.lit(10 ** places).cast("decimal(20,0)")
    num = numerator.cast("decimal(38,6)") * scale
    den = denominator.cast("decimal(38,6)")
    t0 = F.call_function("div", num, den)
    rem = F.abs(num - t0.cast("decimal(38,0)") * den)
    step = (F.when(rem * 2 > den, F.lit(1))
            .when((rem * 2 == den) & (F.abs(t0) % 2 == 1), F.lit(1))
            .otherwise(F.lit(0)))
    signed = t0 + F.when(num < 0, -step).otherwise(step)
    exact = signed.cast("decimal(38,0)") / scale
    return F.when(den != 0, exact.cast(f"decimal(18,{places})"))


def round_ratio_long(numerator: Column, denominator: Column, places: int) -> Column:
    """Exactly round an integer ratio to ``places`` decimals, halves away from zero.

    For per-row use where both sides are integers small enough that
    ``numerator * 10**places`` fits in 64 bits: the arithmetic stays in
    longs (no arbitrary-precision decimals), which is several times
    cheaper than :func:`round_half_away`.  NULL when the denominator is 0.
    """
    scaled = numerator.cast("bigint") * F.lit(10 ** places)
    den = denominator.cast("bigint")
    q = F.call_function("div", F.abs(scaled) * 2 + den, den * 2)
    signed = F.when(scaled < 0, -q).otherwise(q)
    return F.when(den != 0, (signed.cast("decimal(38,0)") / F.lit(10 ** places))
                  .cast(f"decimal(18,{places})"))
