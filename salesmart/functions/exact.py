"""Exact decimal arithmetic for report ratios.

Reports round every mean, ratio and percentage half away from zero to a
fixed number of places.  Dividing decimals in Spark rounds the quotient to
a scale chosen by the type rules and rounding that again can be off by one
unit, so the ratio here is computed on integers: for a result in units of
10^-scale with numerator N and divisor D, the answer is
floor((2|N| + |D|) / (2|D|)) with the sign restored.  The floor is taken
exactly, by subtracting the remainder before dividing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_integer(c: Column, scale: int) -> Column:
    """The unscaled integer of a value with `scale` decimal places."""
    if scale == 0:
        return c.cast(_INT)
    return (c * F.lit(10 ** scale)).cast(_INT)


def exact_ratio(
    numerator: Column,
    divisor: Column,
    numerator_scale: int = 0,
    divisor_scale: int = 0,
    factor: int = 1,
    scale: int = 2,
    precision: int = 20,
) -> Column:
    """factor * numerator / divisor, rounded half away from zero to `scale`.

    `numerator_scale` and `divisor_scale` are the decimal places of the
    inputs (0 for counts).  The result is null when the divisor is 0 or
    null, or when the numerator is null.
    """
    a = _as_integer(numerator, numerator_scale)
    b = _as_integer(divisor, divisor_scale)
    shift = divisor_scale - numerator_scale + scale
    n = a * F.lit(factor)
    d = b
    if shift > 0:
        n = n * F.lit(10 ** shift)
    elif shift < 0:
        d = d * F.lit(10 ** (-shift))
    n = n.cast(_INT)
    d = d.cast(_INT)
    x = (F.abs(n) * F.lit(2) + F.abs(d)).cast(_INT)
    y = (F.abs(d) * F.lit(2)).cast(_INT)
    q = ((x - x % y) / y).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return F.when((d == 0) | d.isNull() | n.isNull(), F.lit(None)).otherwise(value)


def exact_mean(total: Column, count: Column, total_scale: int = 2, scale: int = 2) -> Column:
    """Mean of a decimal sum over a row count, rounded exactly; null when empty."""
    return exact_ratio(total, count, numerator_scale=total_scale, divisor_scale=0, scale=scale)


def exact_percentage(part: Column, whole: Column, part_scale: int = 2, whole_scale: int = 2,
                     scale: int = 2, precision: int = 20) -> Column:
    """100 * part / whole, rounded exactly; null when whole is 0."""
    return exact_ratio(part, whole, numerator_scale=part_scale, divisor_scale=whole_scale,
                       factor=100, scale=scale, precision=precision)


def round_cents(c: Column) -> Column:
    """Round an exact decimal half away from zero to cents."""
    return F.round(c, 2)
