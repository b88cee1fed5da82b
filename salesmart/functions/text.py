"""Column expressions over feed text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import spec

# The pandas UDF below runs in Python workers, which need not have this
# package installed; ship this module's code with the UDF instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def null_if_marker(c: Column, markers: Iterable[str] = spec.NULL_MARKERS) -> Column:
    """Null where the value equals a missing-value marker exactly, else unchanged."""
    return F.when(c.isin(list(markers)), F.lit(None).cast("string")).otherwise(c)


WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def _normal(value: str) -> str:
    composed = unicodedata.normalize("NFC", value)
    lowered = unicodedata.normalize("NFC", composed.lower())
    return " ".join(lowered.split())


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Case-, spacing- and composition-insensitive form of a text value.

    Unicode NFC, lower-cased by the default Unicode mapping, trimmed at both
    ends, inner white-space runs made one space.  Spark SQL has no Unicode
    normalisation, so this is an Arrow-batched helper; applying it twice
    gives the same value.
    """
    return values.map(lambda v: _normal(v) if isinstance(v, str) else None)


def rtrim_spaces(c: Column) -> Column:
    """Drop trailing spaces only, as a fixed-width text column does on store."""
    return F.regexp_replace(c, " +$", "")
