"""Where stored order lines came from, and which delivered ones never got there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.parsing import exact_number, whole_number
from salesmart.functions.text import null_if_marker
from salesmart.plans.ingest import file_kept_lines, file_verdicts

ORIGIN = ["file_id", "line_no"]


def row_lineage(tagged: DataFrame, table: DataFrame, files: DataFrame) -> DataFrame:
    """Each row of the table after a load of the feed, with the delivered line it was appended from.

    `tagged` holds the feed's lines from the cleaning and is read twice; `table` is the table before the
    load.  Of the lines that loaded files keep for a key, the first is appended if the key is new, and the
    rest are ignored: ignored_lines counts them.  Rows that were stored before have no origin (nulls), and a
    file that `files` does not list has no path or sender.
    """
    kept = file_kept_lines(tagged)
    loaded = file_verdicts(tagged).where("outcome = 'loaded'").select("file_id")
    sent = kept.join(loaded, "file_id", "left_semi").groupBy(*spec.KEY).agg(
        F.min(F.struct(*spec.FEED_ORDER)).alias("first"), F.count("*").alias("lines"))
    stored = table.select(*[F.col(k).cast("bigint").alias(k) for k in spec.KEY], F.lit(True).alias("stored"))
    appended = F.col("stored").isNull()
    rows = stored.join(sent, spec.KEY, "full").select(
        *[F.col(k).cast("int").alias(k) for k in spec.KEY],
        *[F.when(appended, F.col(f"first.{c}")).alias(c) for c in ORIGIN],
        (F.coalesce("lines", F.lit(0)) - appended.cast("int")).cast("bigint").alias("ignored_lines"))
    return rows.join(files.select("file_id", "path", "sender"), "file_id", "left").select(
        *spec.KEY, *ORIGIN, "path", "sender", "ignored_lines")


def incomplete_orders(feed: DataFrame, table: DataFrame) -> DataFrame:
    """Orders with delivered lines that the table lacks: stored lines, missing line numbers, last delivery.

    A line counts as delivered if both parts of its key can be read, whatever else is wrong with it.  `table`
    needs only the key columns of the table after the load.
    """
    headers = {c: h for h, c in spec.RENAMES.items()}
    text = feed.select("received_at", *[null_if_marker(F.col(headers[k])).alias(k) for k in spec.KEY])
    delivered = text.select("received_at", *[whole_number(exact_number(F.col(k)), F.col(k)).alias(k) for k in spec.KEY]) \
        .dropna(subset=spec.KEY).groupBy(*spec.KEY).agg(F.max("received_at").alias("sent_at"))
    stored = table.select(*[F.col(k).cast("bigint").alias(k) for k in spec.KEY])
    missing = delivered.join(stored, spec.KEY, "left_anti").groupBy("order_number").agg(
        F.sort_array(F.collect_list("order_line_number")).alias("missing_line_numbers"), F.max("sent_at").alias("last_sent_at"))
    lines = stored.groupBy("order_number").agg(F.count("*").alias("stored_lines"))
    return missing.join(lines, "order_number", "left").select(
        "order_number", F.coalesce("stored_lines", F.lit(0)).cast("bigint").alias("stored_lines"), "missing_line_numbers", "last_sent_at")
