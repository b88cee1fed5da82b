"""Reading the landed tables and the stored fact table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart import spec


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines: one row per delivered CSV data line (copies possible)."""
    return read_table(spark, tables_dir, "order_feed")


def read_feed_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines for work that parses them (see on_all_cores)."""
    return on_all_cores(read_order_feed(spark, tables_dir))


def on_all_cores(lines: DataFrame) -> DataFrame:
    """Stored lines dealt out to every core if they lie in fewer partitions; otherwise as they are.

    Counting the partitions of a plain scan starts no job.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines if lines.rdd.getNumPartitions() >= cores else lines.repartition(cores)


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact table as earlier loads left it, in declared column order."""
    return read_table(spark, tables_dir, "order_lines").select(*spec.TABLE_COLUMNS)
