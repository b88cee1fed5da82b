"""Strict readers for feed dates and numbers, as column expressions.

Spark's own casts are lenient in ways the cleaning must not be: a bare cast
reads 37676 as a year and a double cast accepts NaN and 1d.  Each reader
here first checks the whole text against the accepted shape with a regular
expression, and only then converts it, so everything stays inside Spark's
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.text import trim_ws

_D12 = r"\d{1,2}"
_MDY = rf"{_D12}/{_D12}/\d{{4}}"
_HOUR = r"(?:[01]?\d|2[0-3])"
_MINUTE = r"[0-5]\d"

# layout -> (shape of the whole trimmed text, with the date part as group 1;
#            Spark pattern that reads the date part).  A time of day must be
#            a real one but is otherwise dropped.
_DATE_READERS = {
    "M/d/yyyy H:mm": (rf"^({_MDY}) {_HOUR}:{_MINUTE}$", "M/d/yyyy"),
    "M/d/yyyy": (rf"^({_MDY})$", "M/d/yyyy"),
    "yyyy-M-d": (rf"^(\d{{4}}-{_D12}-{_D12})$", "yyyy-M-d"),
    "M/d/yyyy H:mm:ss": (rf"^({_MDY}) {_HOUR}:{_MINUTE}:{_MINUTE}$", "M/d/yyyy"),
    "yyyy/M/d": (rf"^(\d{{4}}/{_D12}/{_D12})$", "yyyy/M/d"),
    "yyyyMMdd": (r"^(\d{8})$", "yyyyMMdd"),
    "MMM d, yyyy": (rf"^([A-Za-z]{{3}} {_D12}, \d{{4}})$", "MMM d, yyyy"),
    "d/M/yyyy": (rf"^({_MDY})$", "d/M/yyyy"),
    # The date part of an ISO-8601 timestamp such as 2022-03-04T10:15:00Z.
    "iso-timestamp": (rf"^(\d{{4}}-\d{{2}}-\d{{2}})[T ]{_HOUR}:{_MINUTE}(?::{_MINUTE}(?:\.\d{{1,9}})?)?"
                      r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$", "yyyy-MM-dd"),
}


def _read_layout(t: Column, layout: str) -> Column:
    # regexp_extract gives '' when the whole text does not have the shape;
    # the date parser runs only on texts of the right shape, since a failed
    # parse is far slower than a regex miss.
    shape, pattern = _DATE_READERS[layout]
    part = F.regexp_extract(t, shape, 1)
    return F.when(part != "", F.try_to_date(part, pattern))


def parse_date(text: Column, layouts: list[str] = spec.DATE_LAYOUTS) -> Column:
    """The first layout that reads the whole trimmed text as a real date, else null."""
    t = trim_ws(text)
    return F.coalesce(*[_read_layout(t, layout) for layout in layouts])


# Optional sign, digits with optional fraction, optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_BIGINT_MIN = -(2 ** 63)
_BIGINT_MAX = 2 ** 63 - 1


def exact_number(text: Column) -> Column:
    """The text as an exact decimal(38,18), or null when it is not a number.

    Null also when the magnitude reaches 10^20, which that type cannot hold.
    """
    t = trim_ws(text)
    return F.when(t.rlike(NUMBER_SHAPE), t.try_cast(spec.WIDE_DECIMAL))


def is_number(text: Column) -> Column:
    """True when the trimmed text has the shape of a decimal number."""
    return trim_ws(text).rlike(NUMBER_SHAPE)


def is_fraction(text: Column) -> Column:
    """True for text that is a valid number but not a whole one, of any size.

    Read from the digits alone: plain digits are whole, a plain decimal is not whole exactly when a
    non-zero digit follows the point, and an exponent moves the point first.
    """
    t = trim_ws(text)
    exponent = F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1).try_cast("bigint")
    after_point = F.length(F.regexp_extract(t, r"\.(\d*?)0*[eE]", 1))
    end_zeros = F.when(after_point == 0, F.length(F.regexp_extract(t, r"(0*)(?:\.0*)?[eE]", 1))).otherwise(0)
    # An exponent too long for a bigint says by its sign where the point goes.
    moved = F.coalesce(after_point - end_zeros > exponent, t.rlike(r"[eE]-"))
    return (F.when(t.rlike(r"^[+-]?\d+$"), F.lit(False))
            .when(t.rlike(r"^[+-]?\d*\.\d*$"), t.rlike(NUMBER_SHAPE) & t.rlike(r"\.\d*[1-9]"))
            .otherwise(t.rlike(NUMBER_SHAPE) & t.rlike(r"^[+-]?[0.]*[1-9]") & moved))


def is_negative(text: Column) -> Column:
    """True for a number below zero, however close: told from its sign and digits, before rounding."""
    return trim_ws(text).rlike(r"^-[0.]*[1-9]")


def whole_number(value: Column, text: Column, fraction: Column | None = None) -> Column:
    """A whole number within bigint as a bigint; null otherwise.

    `value` is the text's exact number, `fraction` its is_fraction if that is
    known already.  Plain digit strings of up to 18 digits (nearly every
    value) are cast straight to bigint, skipping decimal arithmetic.
    """
    in_range = (value >= F.lit(_BIGINT_MIN)) & (value <= F.lit(_BIGINT_MAX))
    slow = F.when(~(is_fraction(text) if fraction is None else fraction) & in_range, value.cast("bigint"))
    t = trim_ws(text)
    return F.when(t.rlike(r"^[+-]?\d{1,18}$"), t.cast("bigint")).otherwise(slow)
