"""Missing customers, countries and product lines filled in from related order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import spec

#: What is filled in, and the column that related lines share.
RELATED_BY = {"customer_name": "order_number", "country": "order_number", "product_line": "product_code"}


def is_unknown(column: str) -> Column:
    """True for a null and for the placeholder that the load stores instead of one."""
    return F.coalesce(F.col(column) == spec.DEFAULTS[column], F.lit(True))


def usual_values(table: DataFrame, column: str, by: str) -> DataFrame:
    """The known value in most rows for each `by`; on a tie the first by code points."""
    counts = table.where(~is_unknown(column)).groupBy(by, column).agg(F.count("*").alias("n"))
    return counts.groupBy(by).agg(F.min(F.struct((-F.col("n")).alias("n"), column))[column].alias(f"usual_{column}"))


def repair_placeholders(table: DataFrame) -> DataFrame:
    """All rows, with unknown values replaced by the usual one of their order or product, if there is one.

    `repaired` names the columns filled in a row.  Known values never change, so rows without an unknown
    value take part in no join.
    """
    some = F.lit(False)
    for column in RELATED_BY:
        some = some | is_unknown(column)
    gaps = table.where(some)
    for column, by in RELATED_BY.items():
        gaps = gaps.join(usual_values(table, column, by), by, "left")
    filled = {c: is_unknown(c) & F.col(f"usual_{c}").isNotNull() for c in RELATED_BY}
    repaired = gaps.select(
        *[F.when(filled[c], F.col(f"usual_{c}")).otherwise(F.col(c)).alias(c) if c in filled else c for c in table.columns],
        F.array_compact(F.array(*[F.when(f, F.lit(c)) for c, f in filled.items()])).alias("repaired"))
    return repaired.unionByName(table.where(~some).withColumn("repaired", F.array().cast("array<string>")))
