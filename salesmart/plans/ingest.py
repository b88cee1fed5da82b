"""Loading delivered feed files into the stored table, file by file.

Semantics: files are taken in feed order (received_at, then file_id) and
each file is one all-or-nothing batch.  A file's lines are cleaned with the
cleaning rules, duplicates judged within the file.  The file fails, adding
nothing, when any line is fractional_integer or any kept line breaks a
table rule.  Otherwise each kept line whose key the table does not hold yet
is appended; stored rows never change, so the first stored version of a key
wins.

Plan: that sequential definition is computed for all files at once.
  1. One narrow pass tags every line (operators.cleaning.tag_lines); the
     tagged lines are numbered and written once, since all later steps read them.
  2. Keep-first per (file_id, key) gives each file's kept lines; Spark
     trims each map task to one row per group before the shuffle.
  3. Per-file counts and violations give each file's outcome (one row per
     file).
  4. Among valid lines of loaded files, keep-first per key gives the line
     that an in-order, file-by-file load would insert first; an anti-join
     against the stored keys removes keys already held.
  5. Steps 2 to 4 shuffle keys and row numbers only.  The new lines are
     then picked by row number from the tagged ones, counted per file and
     appended in one write, with ids increasing in feed order and one
     load time per file.
No step loops over files on the Spark driver, collects rows, or moves a file or
key group into one task.  The outcome of every file is recorded in a
ledger beside the table, so a stopped run can be restarted: files with a
recorded outcome are skipped, and keys already stored are skipped anyway.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.operators import loading
from salesmart.operators.cleaning import CLEAN_COLUMNS, TAGGED_COLUMNS, Stages, keep_first, pick_rows, tag_lines
from salesmart.operators.quality import reject_counts
from salesmart.operators.reports import table_stats
from salesmart.sources import csv_files
from salesmart.sources.stored_table import load_committed, read_stored, write_load
from salesmart.sources.table_versions import TableVersions

FILE_ORDER = ["received_at", "file_id"]
OUTCOME_COLUMNS = [
    "file_id", "received_at", "outcome", "lines", "bad_date", "null_critical",
    "fractional_integer", "bad_number", "out_of_range", "duplicate", "kept",
    "violations", "inserted", "skipped",
]
LINE_MARKS = ["first_line", "last_line", "line_numbers", "line_hash"]


LEDGER_SCHEMA = ("file_id bigint, received_at timestamp, outcome string, "
                 + ", ".join(f"{c} bigint" for c in OUTCOME_COLUMNS[3:])
                 + ", run_started timestamp_ntz, run_id string, first_line bigint, last_line bigint, "
                 "line_numbers bigint, line_hash bigint")


@dataclass
class IngestResult:
    """What one run of the feed load did."""

    outcomes: DataFrame        # one row per file processed by this run
    inserted: int              # rows appended by this run
    table_path: str
    ledger_path: str


def file_kept_lines(tagged: DataFrame) -> DataFrame:
    """Each file's valid lines, reduced to the first per key within the file."""
    valid = tagged.where(F.col("reason").isNull())
    return keep_first(valid, ["file_id", *spec.KEY], spec.FEED_ORDER).select(*CLEAN_COLUMNS)


def file_verdicts(tagged: DataFrame) -> DataFrame:
    """One row per file: line counts per cause, kept, violations and outcome.

    Rules are tried before keep-first, so only keys and marks are shuffled, not whole lines.
    """
    counts = reject_counts(tagged, by=["file_id", "received_at"])
    marked = (tagged.where(F.col("reason").isNull())
              .select(*spec.FEED_ORDER, *spec.KEY, loading.breaks_any_rule(tagged).alias("_bad")))
    violations = (keep_first(marked, ["file_id", *spec.KEY], spec.FEED_ORDER)
                  .groupBy("file_id").agg(F.count_if("_bad").alias("violations")))
    joined = counts.join(violations, "file_id", "left").withColumn(
        "violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint"))
    failed = (F.col("fractional_integer") > 0) | (F.col("violations") > 0)
    return joined.withColumn("outcome", F.when(failed, "failed").otherwise("loaded"))


def lines_to_insert(tagged: DataFrame, verdicts: DataFrame, table: DataFrame, stages: Stages) -> DataFrame:
    """Lines of loaded files that an in-order load would append, narrowed.

    `tagged` has a number for each row in `_row`.  The first line of a key over all loaded files is
    also the first in its own file, so one keep-first finds it.  It moves keys and row numbers alone;
    the whole lines are picked by row number where they are read.
    """
    loaded = verdicts.where(F.col("outcome") == "loaded").select("file_id")
    candidates = (tagged.where(F.col("reason").isNull()).select(*spec.FEED_ORDER, *spec.KEY, "_row")
                  .join(loaded, "file_id", "left_semi"))
    first = keep_first(candidates, spec.KEY, spec.FEED_ORDER).select(*spec.KEY, "_row")
    chosen = loading.new_rows(first, table)
    return loading.narrow(pick_rows(tagged, chosen, "_row", stages.keep).select(*CLEAN_COLUMNS))


def with_id_and_time(fresh: DataFrame, files: DataFrame, after: int, start: dt.datetime, stages: Stages) -> DataFrame:
    """New lines with unique ids above `after` that grow in feed order, and one load time per file.

    `files` has one row per file of these lines.  An id is made of the file's ordinal in feed order and
    the line number, so lines are not sorted; ids have gaps.  The time is the run's start plus
    the ordinal in microseconds.
    """
    ranked = loading.ordinal(files.select(*FILE_ORDER), FILE_ORDER, "_file_ordinal", keep=stages.keep)
    low, high = fresh.agg(F.min("line_no"), F.max("line_no")).first()
    span = 0 if low is None else high - low + 1
    at = F.lit(loading.load_time(start)).cast("timestamp_ntz")
    places = ranked.select("file_id", (F.lit(after + 1) + (F.col("_file_ordinal") - 1) * F.lit(span)).alias("_first_id"),
                           F.timestamp_add("MICROSECOND", F.col("_file_ordinal"), at).alias("created_at"))
    return (fresh.join(places, "file_id")
            .withColumn("id", F.col("_first_id") + F.col("line_no") - F.lit(low)).drop("_first_id"))


def default_ledger(table_path: str) -> str:
    """Where a table's file outcomes are recorded unless the caller says."""
    return table_path.rstrip("/") + "_ledger"


def create_ledger(spark: SparkSession, ledger_path: str) -> str:
    """Start an empty ledger, so the first run finds it."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("errorifexists") \
        .parquet(os.path.join(ledger_path, "created"))
    spark.createDataFrame([], "run_id string").write.mode("append").parquet(ended_runs(ledger_path))
    return ledger_path


def read_ledger(spark: SparkSession, ledger_path: str, target=None) -> DataFrame | None:
    """Recorded file outcomes of finished runs, or None before the first run.

    A run records its outcomes before it writes its rows, and its end after.
    With `target`, only finished runs count, so a restart redoes the files
    of a stopped run and each file keeps one outcome.  A stop between the
    rows and the record of the end leaves a run that the target itself may
    know as committed; only runs without such a record are looked up there.
    """
    try:
        recorded = (spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(ledger_path))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if target is None:
        return recorded
    try:
        ended = spark.read.schema("run_id string").parquet(ended_runs(ledger_path))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        ended = spark.createDataFrame([], "run_id string")
    open_runs = recorded.select("run_id").distinct().join(ended, "run_id", "left_anti").collect()
    committed = [(r["run_id"],) for r in open_runs if r["run_id"] is not None and target.committed(r["run_id"])]
    if committed:
        ended = ended.union(spark.createDataFrame(committed, "run_id string"))
    return recorded.join(ended, "run_id", "left_semi").select(*recorded.columns)


def ended_runs(ledger_path: str) -> str:
    """Where the runs are recorded whose rows are all written."""
    return ledger_path.rstrip("/") + "_ended"


def line_marks(lines: DataFrame) -> DataFrame:
    """Per file, which line numbers it has: the first, the last, how many, and a hash of them all."""
    number = F.col("line_no").cast("bigint")
    return (lines.select("file_id", number.alias("line_no")).distinct().groupBy("file_id")
            .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                 F.count(F.lit(1)).alias("line_numbers"), F.bit_xor(F.xxhash64("line_no")).alias("line_hash")))


def refuse_late_lines(feed: DataFrame, done: DataFrame) -> None:
    """Raise if a file that was loaded before now comes with other lines than it had then.

    A file is loaded once and whole, so later lines of it would be lost, also those whose numbers
    lie between the loaded ones.  Outcomes recorded without a count and hash of the line numbers
    are held to the first and last number alone.
    """
    before = done.select("file_id", *[F.col(c).alias(f"_{c}") for c in LINE_MARKS])
    again = feed.join(before.select("file_id").distinct(), "file_id", "left_semi")
    late = (line_marks(again).join(before, "file_id")
            .where((F.col("first_line") < F.col("_first_line")) | (F.col("last_line") > F.col("_last_line"))
                   | (F.col("line_numbers") != F.col("_line_numbers")) | (F.col("line_hash") != F.col("_line_hash")))
            .limit(5).collect())
    if late:
        raise ValueError("more lines arrived for files that are loaded already, or only a part of their lines: "
                         + ", ".join(str(r["file_id"]) for r in late))


class ParquetTable:
    """The stored table as a folder of load folders (see sources.stored_table)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path)

    def committed(self, run_id: str) -> bool:
        return load_committed(self.spark, self.path, run_id)

    def append(self, rows: DataFrame, run_id: str | None = None) -> int:
        return write_load(rows, self.path, run_id)


def ingest_feed(spark: SparkSession, feed: DataFrame, table_path: str,
                ledger_path: str | None = None, start: dt.datetime | None = None,
                resume: bool = True, target=None) -> IngestResult:
    """Load every delivered file of `feed` into the table at `table_path`.

    With `resume`, files already recorded in the ledger are skipped, so
    running again after a stop finishes the work.  Without it every file is
    judged again; keys already stored are skipped either way, so a replay
    adds nothing.  `target` is where rows are read from and appended to:
    the Parquet table at `table_path` unless another (a JDBC table) is given.
    """
    ledger_path = ledger_path or default_ledger(table_path)
    start = start or dt.datetime.now(dt.timezone.utc)
    target = target or ParquetTable(spark, table_path)
    if read_ledger(spark, ledger_path) is None:
        create_ledger(spark, ledger_path)
    done = read_ledger(spark, ledger_path, target) if resume else None
    if done is not None:
        refuse_late_lines(feed, done)
        feed = feed.join(done.select("file_id").distinct(), "file_id", "left_anti")
    stages = Stages(spark)
    try:
        return _load(spark, feed, target, stages, table_path, ledger_path, start)
    finally:
        stages.delete()


def _load(spark: SparkSession, feed: DataFrame, target, stages: Stages, table_path: str, ledger_path: str,
          start: dt.datetime) -> IngestResult:
    """One run over files that are all still to load."""
    table = target.read()
    after = loading.max_id(table)
    tagged = stages.keep(tag_lines(feed).select(*TAGGED_COLUMNS, F.monotonically_increasing_id().alias("_row")))
    verdicts = stages.keep(file_verdicts(tagged))
    fresh = lines_to_insert(tagged, verdicts, table, stages)

    inserted_per_file = fresh.groupBy("file_id").agg(F.count(F.lit(1)).alias("inserted"))
    outcomes = (verdicts.join(inserted_per_file, "file_id", "left")
                .withColumn("inserted", F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint"))
                .withColumn("skipped", F.when(F.col("outcome") == "loaded",
                                              F.col("kept") - F.col("inserted")).otherwise(F.lit(0)))
                .join(line_marks(tagged), "file_id")
                .select(*OUTCOME_COLUMNS, *LINE_MARKS))

    run_id = _stamp(start)
    record = os.path.join(ledger_path, f"run-{run_id}")
    # Outcomes first, rows second: the outcomes count only once the rows of
    # their run are committed (see read_ledger).
    outcomes.withColumn("run_started", F.lit(loading.load_time(start)).cast("timestamp_ntz")) \
        .withColumn("run_id", F.lit(run_id)) \
        .write.mode("errorifexists").parquet(record)
    loaded = verdicts.where(F.col("outcome") == "loaded")
    inserted = target.append(with_id_and_time(fresh, loaded, after, start, stages), run_id)
    spark.createDataFrame([(run_id,)], "run_id string").coalesce(1).write.mode("append").parquet(ended_runs(ledger_path))
    return IngestResult(outcomes=spark.read.schema(LEDGER_SCHEMA).parquet(record).select(*OUTCOME_COLUMNS), inserted=inserted,
                        table_path=table_path, ledger_path=ledger_path)


def in_feed_order(feed: DataFrame, first: tuple | None, end: tuple | None) -> DataFrame:
    """Lines of the files from `first` up to, but without, `end`, each given as (received_at, file_id).

    None stands for an open end.  The bounds on received_at are stated on their own too, so that a scan
    can skip what lies outside.
    """
    def place(file: tuple) -> Column:
        return F.struct(F.lit(file[0]).alias("received_at"), F.lit(file[1]).cast("bigint").alias("file_id"))

    if first is not None:
        feed = feed.where((F.col("received_at") >= F.lit(first[0])) & (F.struct(*FILE_ORDER) >= place(first)))
    if end is not None:
        feed = feed.where((F.col("received_at") <= F.lit(end[0])) & (F.struct(*FILE_ORDER) < place(end)))
    return feed


def ingest_in_groups(spark: SparkSession, feed: DataFrame, table_path: str, files_per_group: int,
                     ledger_path: str | None = None, target=None) -> int:
    """Load the feed in groups of files, each written and recorded before the next; returns rows inserted.

    The finished table is the one that a single load gives, since groups follow feed order.  After a stop
    only the group under way is done again: files of finished groups are in the ledger and form no
    group any more.  A run costs a fixed number of jobs, so groups should hold minutes of work.
    """
    ledger_path = ledger_path or default_ledger(table_path)
    target = target or ParquetTable(spark, table_path)
    files = feed.select("received_at", F.col("file_id").cast("bigint").alias("file_id")).distinct()
    done = read_ledger(spark, ledger_path, target)
    if done is not None:
        refuse_late_lines(feed, done)
        files = files.join(done.select("file_id").distinct(), "file_id", "left_anti")
    stages = Stages(spark)
    try:
        first = loading.ordinal(files, FILE_ORDER, keep=stages.keep).where((F.col("ordinal") - 1) % files_per_group == 0)
        starts = [tuple(r) for r in first.orderBy(*FILE_ORDER).select(*FILE_ORDER).collect()]
    finally:
        stages.delete()
    return sum(ingest_feed(spark, in_feed_order(feed, a, b), table_path, ledger_path, target=target).inserted
               for a, b in zip(starts, [*starts[1:], None]))


def _stamp(start: dt.datetime) -> str:
    return f"{loading.load_time(start):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def ledger_outcomes(spark: SparkSession, ledger_path: str, target=None) -> DataFrame:
    """Every file outcome recorded by a finished run, in feed order."""
    done = read_ledger(spark, ledger_path, target)
    if done is None:
        done = spark.createDataFrame([], LEDGER_SCHEMA)
    return done.select(*OUTCOME_COLUMNS).orderBy(*FILE_ORDER)


def run_summary(spark: SparkSession, outcomes: DataFrame, table: DataFrame) -> DataFrame:
    """One row: files loaded and failed, rows inserted, then the table statistics."""
    files = outcomes.agg(
        F.count_if(F.col("outcome") == "loaded").alias("files_loaded"),
        F.count_if(F.col("outcome") == "failed").alias("files_failed"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    )
    stats = table_stats(table)
    # Both sides are single-row aggregates; a union plus one aggregate
    # combines them without a join.
    left = files.select("files_loaded", "files_failed", "rows_inserted",
                        *[F.lit(None).cast(t).alias(c) for c, t in _STATS])
    right = stats.select(*[F.lit(None).cast("bigint").alias(c)
                           for c in ("files_loaded", "files_failed", "rows_inserted")],
                         *[c for c, _ in _STATS])
    both = left.unionByName(right)
    return both.agg(*[F.max(c).alias(c) for c in ("files_loaded", "files_failed", "rows_inserted")],
                    *[F.max(c).alias(c) for c, _ in _STATS])


_STATS = [("total_records", "bigint"), ("earliest_date", "date"), ("latest_date", "date"),
          ("total_sales", "decimal(20,2)"), ("unique_customers", "bigint"), ("product_lines", "bigint")]


def replay(spark: SparkSession, feed: DataFrame, table_path: str) -> DataFrame:
    """Run the load twice over the same feed; per file, what each run inserted.

    The second run judges every file again (it does not skip recorded
    files), starting from the table the first run left.
    """
    first_ledger = create_ledger(spark, table_path + "_ledger_first")
    second_ledger = create_ledger(spark, table_path + "_ledger_second")
    first = ingest_feed(spark, feed, table_path, ledger_path=first_ledger)
    second = ingest_feed(spark, feed, table_path, ledger_path=second_ledger, resume=False)
    a = ledger_outcomes(spark, first.ledger_path).select(
        "file_id", F.col("inserted").alias("inserted_first"))
    b = ledger_outcomes(spark, second.ledger_path).select(
        "file_id", F.col("inserted").alias("inserted_second"), F.col("outcome").alias("outcome_second"))
    return a.join(b, "file_id", "full").orderBy("file_id")


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose monthly_sales row a load changed or added.

    Both inputs have one row per month, so the join is between two small,
    month-bounded frames.
    """
    money = "decimal(20,2)"
    b = before.select("sales_month", F.col("total_order_lines").alias("lines_before"),
                      F.col("total_revenue").alias("revenue_before"),
                      F.struct(*before.columns).alias("_b"))
    a = after.select("sales_month", F.col("total_order_lines").alias("lines_after"),
                     F.col("total_revenue").alias("revenue_after"),
                     F.struct(*after.columns).alias("_a"))
    joined = b.join(a, "sales_month", "full")
    zero = F.lit(0).cast(money)
    out = joined.where(~F.col("_b").eqNullSafe(F.col("_a"))).select(
        "sales_month",
        F.coalesce("lines_before", F.lit(0)).cast("bigint").alias("lines_before"),
        F.coalesce("lines_after", F.lit(0)).cast("bigint").alias("lines_after"),
        F.coalesce("revenue_before", zero).alias("revenue_before"),
        F.coalesce("revenue_after", zero).alias("revenue_after"))
    return (out.withColumn("revenue_added",
                           (F.col("revenue_after") - F.col("revenue_before")).cast(money))
            .orderBy("sales_month"))


def csv_feed(spark: SparkSession, files: DataFrame, stages: Stages) -> tuple[DataFrame, DataFrame]:
    """Delivered CSV files as feed lines, and the header check of every file.

    `files` lists file_id, location (URI) and modified_at of each file.  Files whose header lacks a
    required name or that hold an over-long record are left out whole.
    """
    records = stages.keep(csv_files.read_records(spark, files, stages.keep))
    checks = csv_files.header_check(records, files)
    feed = (csv_files.csv_scan(records, checks)
            .join(files.select("file_id", F.col("modified_at").alias("received_at")), "file_id")
            .withColumnRenamed("record_no", "line_no"))
    return feed, checks


def load_csv_files(spark: SparkSession, files: DataFrame, table_path: str,
                   ledger_path: str | None = None) -> tuple[IngestResult, DataFrame]:
    """Read delivered CSV files, check their headers and load them, file by file.

    See csv_feed for `files` and which are left out; the rest are cleaned, gated and appended like any
    feed, in order of (modified_at, file_id).  Returns the load's result and the header check of every
    file, which stays on record beside the ledger.
    """
    stages = Stages(spark)
    record = f"{(ledger_path or default_ledger(table_path)).rstrip('/')}_headers/{uuid.uuid4().hex}"
    try:
        feed, checks = csv_feed(spark, files, stages)
        checks.write.parquet(record)
        return ingest_feed(spark, feed, table_path, ledger_path=ledger_path), spark.read.parquet(record)
    finally:
        stages.delete()


def rebuild_table(spark: SparkSession, table: TableVersions, feed: DataFrame, files: DataFrame) -> IngestResult:
    """Reset the table and fill it afresh from all landed feed lines and all delivered CSV files.

    Both kinds of files are taken in one order of arrival, so the first loaded version of a key wins
    across them.  Readers see the former table until the new one is complete.
    """
    stages = Stages(spark)
    try:
        uploads, _ = csv_feed(spark, files, stages)
        columns = ["file_id", "line_no", "received_at", *spec.REQUIRED_COLUMNS]
        every = feed.select(*columns).unionByName(uploads.select(*columns))
        return table.reset(lambda path: ingest_feed(spark, every, path))
    finally:
        stages.delete()
