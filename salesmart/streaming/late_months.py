"""Alerts on months whose figures changed after they were first reported, kept by the continuous load.

A month is first reported when it ends, at midnight UTC.  Each load notes how many of the lines that it
appends came later than that, in a few rows beside the table.  The alerts add up the notes of loads that
were finished, so a load that was stopped and done again counts once.  No month is ever closed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.reports import month_of
from salesmart.plans import ingest

NOTES = "sales_month date, late_lines bigint, late_revenue decimal(20,2), last_late_at timestamp"


def late_lines(rows: DataFrame) -> DataFrame:
    """Per order month, the lines that arrived after the month had ended."""
    ended = F.expr("make_timestamp(year(add_months(sales_month, 1)), month(add_months(sales_month, 1)), 1, 0, 0, 0, 'UTC')")
    return rows.withColumn("sales_month", month_of()).where(F.col("received_at") >= ended).groupBy("sales_month").agg(
        F.count("*").alias("late_lines"), F.sum("total_amount").cast("decimal(20,2)").alias("late_revenue"),
        F.max("received_at").alias("last_late_at"))


class AlertingTable(ingest.ParquetTable):
    """The stored table, noting the late lines of each load before it appends them."""

    def __init__(self, spark: SparkSession, path: str, notes_dir: str) -> None:
        super().__init__(spark, path)
        self.notes_dir = notes_dir

    def append(self, rows: DataFrame, run_id: str | None = None) -> int:
        late_lines(rows).coalesce(1).write.parquet(f"{self.notes_dir}/run={run_id}")
        return super().append(rows, run_id)

    def alerts(self, ledger_path: str | None = None) -> DataFrame:
        """One row for each month with late lines: their number, revenue and latest arrival."""
        try:
            notes = self.spark.read.schema(NOTES + ", run string").parquet(self.notes_dir)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            notes = self.spark.createDataFrame([], NOTES + ", run string")
        done = ingest.read_ledger(self.spark, ledger_path or ingest.default_ledger(self.path), self)
        if done is not None:
            notes = notes.join(done.select(F.col("run_id").alias("run")).distinct(), "run", "left_semi")
        return notes.groupBy("sales_month").agg(
            F.sum("late_lines").alias("late_lines"), F.sum("late_revenue").cast("decimal(20,2)").alias("late_revenue"),
            F.max("last_late_at").alias("last_late_at")).orderBy("sales_month")
