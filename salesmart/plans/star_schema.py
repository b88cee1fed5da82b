"""The flat order-line table as a star: products, customers, and facts that refer to both.

Text is compared exactly, and a null equals a null, so joining the three tables gives the flat rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import spec

DIMENSIONS = {"product": ["product_code", "product_line"], "customer": ["customer_name", "country"]}


def write_star_schema(spark: SparkSession, table: DataFrame, path: str) -> str:
    """Write products, customers and facts as three Parquet tables in a new folder."""
    facts = table
    for name, columns in DIMENSIONS.items():
        key = f"{name}_key"
        # The keys depend on how rows were dealt out, so the facts take them from the written table.
        table.select(*columns).distinct().withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{path}/{name}s")
        facts = _join(facts, spark.read.parquet(f"{path}/{name}s"), columns).drop(*columns)
    facts.write.parquet(f"{path}/facts")
    return path


def _join(facts: DataFrame, dimension: DataFrame, columns: list[str]) -> DataFrame:
    renamed = dimension.withColumnsRenamed({c: f"_{c}" for c in columns})
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return facts.join(renamed, same).drop(*[f"_{c}" for c in columns])


def read_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """The facts joined to their products and customers: the flat rows and both keys."""
    rows = spark.read.parquet(f"{path}/facts")
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(f"{path}/{name}s"), f"{name}_key")
    return rows.select(*spec.TABLE_COLUMNS, *[f"{name}_key" for name in DIMENSIONS])
