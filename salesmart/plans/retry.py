"""Second chance for refused files: their sound lines are loaded, the lines at fault set aside."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.operators import loading
from salesmart.operators.cleaning import TAGGED_COLUMNS, Stages, distinct_lines, keep_first, tag_lines
from salesmart.plans import ingest

QUARANTINE = [*spec.FEED_ORDER, "rule", *spec.LOAD_COLUMNS]


def broken_rule(tagged: DataFrame) -> Column:
    """The rule for which a line makes its whole file fail, or null: the first one in reporting order."""
    rules = [F.when(broken, F.lit(name)) for name, broken in loading.row_violations(tagged).items()]
    return F.when(F.col("reason") == "fractional_integer", F.col("reason")).when(F.col("reason").isNull(), F.coalesce(*rules))


def retry_failed_files(spark: SparkSession, feed: DataFrame, table_path: str, quarantine_path: str,
                       ledger_path: str | None = None, start: dt.datetime | None = None) -> int:
    """Append what is sound in the files that the ledger has as failed; returns rows inserted.

    Lines at fault go to the quarantine, each with the rule it breaks, before duplicates are judged, so a
    later sound line with the same key takes their place.  Stored rows never change.  A retry that is
    stopped, or run again, inserts only what is still missing; each run sets the lines at fault aside in a
    folder of its own, and read_quarantine gives each line once.
    """
    target = ingest.ParquetTable(spark, table_path)
    done = ingest.read_ledger(spark, ledger_path or ingest.default_ledger(table_path), target)
    if done is None:
        return 0
    failed = done.where("outcome = 'failed'").select("file_id", "received_at", "outcome")
    start = start or dt.datetime.now(dt.timezone.utc)
    table = target.read()
    stages = Stages(spark)
    try:
        again = feed.join(failed.select("file_id"), "file_id", "left_semi")
        tagged = tag_lines(again).select(*TAGGED_COLUMNS)
        judged = stages.keep(tagged.withColumn("rule", broken_rule(tagged)))
        judged.where("rule is not null").select(*QUARANTINE).write.parquet(f"{quarantine_path}/run={uuid.uuid4().hex}")
        sound = keep_first(judged.where("rule is null and reason is null"), spec.KEY, spec.FEED_ORDER)
        fresh = stages.keep(loading.narrow(loading.new_rows(sound, table)))
        return target.append(ingest.with_id_and_time(fresh, failed, loading.max_id(table), start, stages))
    finally:
        stages.delete()


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every line that retries set aside, once, with its rule and the values read from it."""
    return distinct_lines(spark.read.parquet(quarantine_path).select(*QUARANTINE))
