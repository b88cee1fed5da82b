"""The stored order-line table: set-up, reads, column listing and layout.

The table is a folder with one sub-folder per load (`load=base` for the
rows it was created with), and in each one folder per order month, so
reads of a date range touch only its months.  Each load is a new folder
written with Spark's job commit: a load stopped part-way leaves only an
uncommitted `_temporary` folder, which readers skip, and a restarted load
never merges stale task output into its own.  Parquet enforces no NOT
NULL, CHECK or UNIQUE rule, so the loader checks them before writing (see
operators.loading) and the declared nullability is kept in
`spec.TABLE_SCHEMA`.  The layout columns load and order_month are hidden
unless a reader asks for them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import spec

LAYOUT_COLUMN = "order_month"
LAID_OUT_SCHEMA = T.StructType([*spec.TABLE_SCHEMA.fields, T.StructField("load", T.StringType()),
                                T.StructField(LAYOUT_COLUMN, T.DateType())])
BASE = "base"


def create_table(spark: SparkSession, path: str, rows: DataFrame | None = None) -> str:
    """Create the table at a new path, empty or holding `rows`; never overwrites."""
    if rows is None:
        rows = spark.createDataFrame([], spec.TABLE_SCHEMA)
    write_load(rows.select(*[F.col(f.name).cast(f.dataType) for f in spec.TABLE_SCHEMA.fields]), path, BASE)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was created at this path."""
    try:
        spark.read.schema(spec.TABLE_SCHEMA).parquet(load_folder(path, BASE))
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def load_folder(path: str, run_id: str) -> str:
    """The folder inside the table for one load's rows, named by its run."""
    return os.path.join(path, f"load={run_id}")


def write_load(rows: DataFrame, path: str, run_id: str | None = None) -> int:
    """Write one load's rows, one folder per order month; returns how many were written.

    Rows of a month meet in few tasks, so few files are written, but a
    month too large for one task is split over several (adaptive execution
    sizes them).  Rows are sorted by date and key within a file, which
    keeps Parquet statistics tight.  The count is observed in the job that
    writes, so it is the count of exactly the rows written.
    """
    seen = Observation("load")
    laid = (rows.select(*spec.TABLE_COLUMNS, F.trunc("order_date", "month").alias(LAYOUT_COLUMN))
            .hint("rebalance", LAYOUT_COLUMN)
            .sortWithinPartitions(LAYOUT_COLUMN, "order_date", *spec.KEY))
    laid.observe(seen, F.count(F.lit(1)).alias("n")) \
        .write.mode("errorifexists").partitionBy(LAYOUT_COLUMN).parquet(load_folder(path, run_id or uuid.uuid4().hex))
    return int(seen.get.get("n", 0))


def load_committed(spark: SparkSession, path: str, run_id: str) -> bool:
    """Whether the load folder of `run_id` was committed (Spark wrote _SUCCESS)."""
    marker = os.path.join(load_folder(path, run_id), "_SUCCESS")
    try:
        spark.read.format("text").load(marker).limit(1).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_laid_out(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows with the layout columns load and order_month."""
    return spark.read.schema(LAID_OUT_SCHEMA).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """All committed rows of the table, in declared column order."""
    return read_laid_out(spark, path).select(*spec.TABLE_COLUMNS)


def read_months(spark: SparkSession, path: str, months: Sequence[dt.date]) -> DataFrame:
    """Rows ordered in the given months (each by its first day); no other month's folders are read."""
    return read_laid_out(spark, path).where(F.col(LAYOUT_COLUMN).isin(list(months))).select(*spec.TABLE_COLUMNS)


def describe_table(spark: SparkSession, table: DataFrame, table_name: str = "order_lines") -> DataFrame:
    """Column listing of a stored table: name, Spark SQL type, nullability, position.

    Names and types come from the table itself, in declared order; layout
    columns are left out.  Nullability is the declared one,
    since Parquet reports every column as nullable.  Raises if the table's
    columns are not the declared ones.
    """
    declared = {f.name: f for f in spec.TABLE_SCHEMA.fields}
    actual = [f for f in table.schema.fields if f.name not in ("load", LAYOUT_COLUMN)]
    names = [f.name for f in actual]
    if names != spec.TABLE_COLUMNS:
        raise ValueError(f"table columns {names} differ from the declared {spec.TABLE_COLUMNS}")
    rows = [(table_name, f.name, f.dataType.simpleString(),
             "YES" if declared[f.name].nullable else "NO", i + 1)
            for i, f in enumerate(actual)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_nullable string, "
              "ordinal_position int")


def read_slice(spark: SparkSession, path: str, start: dt.date | None = None,
               end: dt.date | None = None, **equals: str) -> DataFrame:
    """Rows with start <= order_date < end and the given columns equal to values.

    The date range is also stated on order_month, so only the folders of months in range are listed and
    read; the equalities and the date bounds are pushed to the Parquet scan.
    Allowed equality columns: product_line, country, status.
    """
    allowed = {"product_line", "country", "status"}
    unknown = set(equals) - allowed
    if unknown:
        raise ValueError(f"cannot filter on {sorted(unknown)}; allowed: {sorted(allowed)}")
    df = read_laid_out(spark, path)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("order_date") >= F.lit(start)) & \
            (F.col(LAYOUT_COLUMN) >= F.trunc(F.lit(start), "month"))
    if end is not None:
        cond = cond & (F.col("order_date") < F.lit(end)) & (F.col(LAYOUT_COLUMN) < F.lit(end))
    for c, v in equals.items():
        if v is not None:
            cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond).select(*spec.TABLE_COLUMNS)
