"""A data catalog: type, gaps, distinct values and range of every column."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(value: Column, kind: T.DataType) -> Column:
    """A value in plain digits, or as yyyy-MM-dd, or as yyyy-MM-dd HH:mm:ss.SSSSSS in UTC."""
    if isinstance(kind, T.TimestampType):
        value = F.timestamp_add("MICROSECOND", F.unix_micros(value), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    text = value.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    if isinstance(kind, T.DecimalType):
        # A cast writes small decimals with an exponent.
        return F.when(text.contains("E"), F.format_string(f"%.{kind.scale}f", value)).otherwise(text)
    return text


def describe_column(table: DataFrame, field: T.StructField) -> DataFrame:
    """One row: rows, nulls and distinct values of a column, and its smallest and largest value as text.

    Equal values are brought together first, so a column costs one shuffle of its distinct values.  Binary
    values are told apart by their SHA-256 digests and have no range.
    """
    value, binary = F.col(f"`{field.name}`"), isinstance(field.dataType, T.BinaryType)
    values = table.select((F.sha2(value, 256) if binary else value).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    ends = [F.lit(None).cast("string") if binary else as_text(end("value"), field.dataType) for end in (F.min, F.max)]
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), ends[0].alias("min_value"), ends[1].alias("max_value"))


def data_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for every column of the named tables.

    Each column is read by itself, so together the columns cost one scan of a columnar table.
    """
    parts = [describe_column(table, field).select(
        F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), F.lit(place).alias("ordinal_position"),
        F.lit(field.dataType.simpleString()).alias("data_type"), "row_count", "null_count", "distinct_count", "min_value", "max_value")
        for name, table in tables.items() for place, field in enumerate(table.schema.fields, 1)]
    return reduce(DataFrame.unionByName, parts)
