"""Arithmetic on temperatures and errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def temp_range(max_temp: Column | str = "max_temp", min_temp: Column | str = "min_temp") -> Column:
    """Maximum minus minimum, not clamped at zero; null when either is null."""
    return _col(max_temp) - _col(min_temp)


def signed_error(predicted: Column | str, actual: Column | str) -> Column:
    """Predicted minus actual: positive means forecast too warm."""
    return _col(predicted) - _col(actual)


def absolute_error(predicted: Column | str, actual: Column | str) -> Column:
    return F.abs(signed_error(predicted, actual))


def condition_match(predicted: Column | str, actual: Column | str) -> Column:
    """True when two categories are equal; two "Other" count as a match."""
    return _col(predicted) == _col(actual)


def round_half_away(value: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero."""
    return F.round(_col(value), digits)


def exact_mean_rounded(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean of integers, rounded half away from zero, computed exactly.

    ``total`` is an integer sum and ``count`` its number of values.  Rounding the
    double ``total / count`` can go the wrong way on a half (20.025 is stored as
    20.02499...), so the rounding is done on integers: with ``q = 10**digits``
    the result is ``sign(s) * floor((2*q*|s| + n) / (2*n)) / q``.  Null when the
    count is zero or null.
    """
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    q = 10**digits
    num = F.abs(s) * F.lit(2 * q) + n
    den = n * F.lit(2)
    whole = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    signed = F.when(s < 0, -whole).otherwise(whole)
    return F.when(n > 0, signed.cast("double") / F.lit(float(q)))
