"""Command-line runs: load landed feed lines into a table, or print the reports.

    python -m salesmart.cli ingest --feed FEED.parquet --table TABLE_FOLDER
    python -m salesmart.cli ingest-csv --files FOLDER --table TABLE_FOLDER
    python -m salesmart.cli reports --table TABLE_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.plans import ingest
from salesmart.session import configure
from salesmart.sources import stored_table


def _ingest(spark: SparkSession, feed_path: str, table_path: str) -> None:
    if not stored_table.exists(spark, table_path):
        stored_table.create_table(spark, table_path)
    result = ingest.ingest_feed(spark, spark.read.parquet(feed_path), table_path)
    target = ingest.ParquetTable(spark, table_path)
    summary = ingest.run_summary(spark, ingest.ledger_outcomes(spark, result.ledger_path, target),
                                 stored_table.read_stored(spark, table_path))
    result.outcomes.orderBy(*ingest.FILE_ORDER).show(truncate=False)
    summary.show(truncate=False)


def _ingest_csv(spark: SparkSession, folder: str, table_path: str) -> None:
    """Load every *.csv file under `folder` that was not loaded before.

    A file is known by its path and content, so files that arrive later, whatever their names,
    change no other file's identity.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true")
             .load(folder).select(F.shiftrightunsigned(F.xxhash64("path", "content"), 1).alias("file_id"),
                                  F.col("path").alias("location"), F.col("modificationTime").alias("modified_at")))
    if not stored_table.exists(spark, table_path):
        stored_table.create_table(spark, table_path)
    result, checks = ingest.load_csv_files(spark, files, table_path)
    checks.orderBy("file_id").show(truncate=False)
    target = ingest.ParquetTable(spark, table_path)
    ingest.run_summary(spark, ingest.ledger_outcomes(spark, result.ledger_path, target),
                       stored_table.read_stored(spark, table_path)).show(truncate=False)


def _reports(spark: SparkSession, table_path: str) -> None:
    table = stored_table.read_stored(spark, table_path)
    for name, report in reports.REPORTS.items():
        print(f"== {name}")
        report(table).show(100, truncate=False)
    reports.table_stats(table).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("ingest", help="load landed feed lines into the stored table")
    load.add_argument("--feed", required=True, help="Parquet of landed feed lines")
    load.add_argument("--table", required=True, help="stored table folder (created if absent)")
    csv = sub.add_parser("ingest-csv", help="load a folder of delivered CSV files")
    csv.add_argument("--files", required=True, help="folder searched for *.csv files")
    csv.add_argument("--table", required=True, help="stored table folder (created if absent)")
    rep = sub.add_parser("reports", help="print the seven reports and the table statistics")
    rep.add_argument("--table", required=True)
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName("salesmart")).getOrCreate()
    if args.command == "ingest":
        _ingest(spark, args.feed, args.table)
    elif args.command == "ingest-csv":
        _ingest_csv(spark, args.files, args.table)
    else:
        _reports(spark, args.table)


if __name__ == "__main__":
    main()
