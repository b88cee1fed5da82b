"""Data-quality accounting and checks over the feed and the stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.exact import exact_ratio, round_cents
from salesmart.functions.text import normal_form, null_if_marker
from salesmart.operators import reports
from salesmart.operators.cleaning import LINE_ID, RAW_PREFIX, clean, distinct_lines, keep_first
from salesmart.session import new_work_dir

CAUSE_COLUMNS = list(spec.REJECT_CAUSES)


def reject_counts(tagged: DataFrame, by: Sequence[str] = (), kept: DataFrame | None = None,
                  keys: Sequence[str] = spec.KEY) -> DataFrame:
    """Lines, kept lines and lines per cause, optionally per group.

    Counts distinct (file_id, line_no), so landing copies count once.
    Without `kept`, duplicates are judged within each group: keep-first
    leaves one line per distinct key of the group's valid lines, so `kept`
    is that distinct key count, taken in the same aggregate as the line
    counts (one scan).  With `kept` (lines kept by a keep-first over a wider
    scope, carrying the `by` columns), `kept` counts those rows and
    `duplicate` is the group's valid lines beyond them.  The partial counts
    are folded into one row per group by a pivoting sum, without a join.
    """
    by = list(by)
    per_reason = tagged.groupBy(*by, "reason").agg(
        F.count_distinct(*LINE_ID).alias("_n"),
        F.count_distinct(*keys).alias("_keys"))
    long = per_reason.select(*by, F.coalesce(F.col("reason"), F.lit("_valid")).alias("_what"),
                             "_n", F.when(F.col("reason").isNull(), F.col("_keys")).alias("_keys"))
    if kept is not None:
        kept_n = kept.groupBy(*by).agg(F.count(F.lit(1)).alias("_kept"))
        long = (long.withColumn("_keys", F.lit(None).cast("bigint"))
                .unionByName(kept_n.select(*by, F.lit("_kept").alias("_what"),
                                           F.lit(0).cast("bigint").alias("_n"),
                                           F.col("_kept").alias("_keys"))))

    def total(what: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_what") == what, F.col("_n"))), F.lit(0)).cast("bigint")

    kept_total = F.coalesce(F.sum("_keys"), F.lit(0)).cast("bigint")
    causes = [c for c in spec.REJECT_CAUSES if c != "duplicate"]
    return long.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("lines"),
        *[total(c).alias(c) for c in causes],
        (total("_valid") - kept_total).alias("duplicate"),
        kept_total.alias("kept"),
    )


def pct_removed(lines: Column, kept: Column) -> Column:
    """100 x removed / lines to one place, exact; null when there are no lines."""
    return exact_ratio(lines - kept, lines, factor=100, scale=1, precision=4)


def cleaning_summary(tagged: DataFrame) -> DataFrame:
    """One row: lines in and out, share removed and the count of every cause."""
    counts = reject_counts(tagged)
    return counts.select(
        F.col("lines").alias("initial_rows"),
        F.col("kept").alias("final_rows"),
        (F.col("lines") - F.col("kept")).alias("rows_removed"),
        pct_removed(F.col("lines"), F.col("kept")).alias("pct_removed"),
        *CAUSE_COLUMNS,
    )


def rejected_lines(tagged: DataFrame) -> DataFrame:
    """Every removed line once, with its reason and its text as sent.

    Duplicates are the valid lines that keep-first did not keep; they are
    found by an anti-join on the line id, which is unique per line and so
    spreads evenly whatever the key skew.
    """
    valid = tagged.where(F.col("reason").isNull())
    kept_ids = clean(tagged).select(*LINE_ID)
    duplicates = (valid.join(kept_ids, LINE_ID, "left_anti")
                  .withColumn("reason", F.lit("duplicate")))
    row_local = tagged.where(F.col("reason").isNotNull())
    raw_cols = [F.col(RAW_PREFIX + h).alias(h) for h in spec.RENAMES]
    both = (row_local.select(*LINE_ID, "received_at", "reason", *raw_cols)
            .unionByName(duplicates.select(*LINE_ID, "received_at", "reason", *raw_cols)))
    return distinct_lines(both)


def write_quarantine(spark: SparkSession, tagged: DataFrame, path: str | None = None) -> DataFrame:
    """Write the removed lines to a quarantine table, by reason, and read it back."""
    path = path or new_work_dir(spark, "quarantine")
    rejected_lines(tagged).write.mode("errorifexists").partitionBy("reason").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*LINE_ID, "received_at", "reason", *spec.RENAMES)


def report_reconciliation(df: DataFrame) -> DataFrame:
    """Revenue summed over each grouped report against the table's total sales."""
    names = ["monthly_sales", "sales_by_country", "deal_size_mix", "product_line_ranking"]
    parts = [
        reports.REPORTS[name](df).agg(F.sum("total_revenue").cast(reports.MONEY).alias("revenue"))
        .select(F.lit(name).alias("report"), "revenue")
        for name in names
    ]
    table = reports.table_stats(df).select(F.lit("_table").alias("report"),
                                           F.col("total_sales").alias("revenue"))
    combined = parts[0]
    for p in parts[1:] + [table]:
        combined = combined.unionByName(p)
    zero = F.lit(0).cast(reports.MONEY)
    table_revenue = F.max(F.when(F.col("report") == "_table", F.col("revenue"))).over(Window.partitionBy())
    out = (combined.withColumn("table_revenue", F.coalesce(table_revenue, zero))
           .where(F.col("report") != "_table")
           .select("report",
                   F.coalesce(F.col("revenue"), zero).alias("report_revenue"),
                   "table_revenue"))
    return out.withColumn("difference",
                          (F.col("report_revenue") - F.col("table_revenue")).cast(reports.MONEY))


def amount_mismatch(df: DataFrame) -> DataFrame:
    """Stored lines whose amount differs from quantity x unit price (exact)."""
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price"))
    out = (df.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                    & F.col("total_amount").isNotNull())
           .withColumn("expected_amount", expected.cast("decimal(21,2)"))
           .where(F.col("total_amount") != F.col("expected_amount")))
    return out.select("id", "order_number", "order_line_number", "quantity", "unit_price",
                      "total_amount", "expected_amount",
                      (F.col("total_amount") - F.col("expected_amount")).cast("decimal(22,2)")
                      .alias("difference"))


def attribute_conflicts(df: DataFrame) -> DataFrame:
    """Codes filed under several product lines, customers under several countries.

    collect_set is aggregated map-side, and each set holds only the distinct
    values of one key, so a key with many rows stays cheap.
    """
    def conflicts(key: str, attr: str) -> DataFrame:
        grouped = (df.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.sort_array(F.collect_set(attr)).alias("distinct_values"),
                        F.count(F.lit(1)).alias("lines")))
        return (grouped.where(F.size("distinct_values") >= 2)
                .select(F.lit(attr).alias("attribute"), F.col(key).alias("key_value"),
                        "distinct_values", "lines"))

    return conflicts("product_code", "product_line").unionByName(conflicts("customer_name", "country"))


VARIANT_COLUMNS = ["STATUS", "PRODUCTCODE", "PRODUCTLINE", "CUSTOMERNAME", "COUNTRY", "DEALSIZE"]


def text_variants(feed: DataFrame, columns: Sequence[str] = VARIANT_COLUMNS) -> DataFrame:
    """Values of one column that share a normal form but are written differently.

    Landing copies go first, in one shuffle of the lines; the values are then
    counted with partial sums in each task.  Lines are counted per distinct
    raw value, so the normal form (a Python helper) runs once per distinct
    value, not once per line.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    lines = feed.select(*LINE_ID, *[null_if_marker(F.col(c)).alias(c) for c in columns]).distinct()
    long = (lines.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)"))
            .where(F.col("value").isNotNull()))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    normal = per_value.withColumn("normal_form", normal_form(F.col("value")))
    grouped = normal.groupBy("column_name", "normal_form").agg(
        F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("lines").cast("bigint").alias("lines"))
    return grouped.where(F.size("variants") >= 2).select("column_name", "normal_form", "variants", "lines")


VERSION_COLUMNS = ["order_date", "status", "product_code", "product_line", "customer_name",
                   "country", "quantity", "unit_price", "total_amount", "deal_size"]


def duplicate_key_conflicts(tagged: DataFrame) -> DataFrame:
    """Keys with two or more distinct valid versions, and the line kept for each."""
    valid = tagged.where(F.col("reason").isNull())
    # A line has exactly one version, so per key the versions are the
    # (key, version) groups and its lines add up over them: one distinct
    # count, and no multi-distinct expansion of the rows.
    per_version = valid.groupBy(*spec.KEY, *VERSION_COLUMNS).agg(
        F.count_distinct(*LINE_ID).alias("_lines"))
    per_key = per_version.groupBy(*spec.KEY).agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"))
    conflicted = per_key.where(F.col("versions") >= 2)
    kept = keep_first(valid).select(*spec.KEY, F.col("file_id").alias("kept_file_id"),
                                    F.col("line_no").alias("kept_line_no"))
    return (conflicted.join(kept, list(spec.KEY), "inner")
            .select(*spec.KEY, "lines", "versions", "kept_file_id", "kept_line_no"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(kept: DataFrame, threshold_days: int = 31) -> DataFrame:
    """Per order month: kept lines, late lines and their revenue, largest lag."""
    lag = F.datediff(utc_date(F.col("received_at")), F.col("order_date"))
    with_lag = kept.withColumn("lag_days", lag).withColumn("_late", F.col("lag_days") > threshold_days)
    money = reports.MONEY
    return (with_lag.groupBy(reports.month_of().alias("sales_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("_late")).alias("late_lines"),
                 F.coalesce(F.sum(F.when(F.col("_late"), round_cents(F.col("total_amount")))),
                            F.lit(0)).cast(money).alias("late_revenue"),
                 F.max("lag_days").cast("int").alias("max_lag_days"))
            .orderBy("sales_month"))


def sender_quality(tagged: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per sending system, the feed cleaned as one batch.

    The file list has one row per delivered file; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles it
    otherwise.
    """
    senders = files.select("file_id", "sender")
    with_sender = tagged.join(senders, "file_id", "inner")
    kept = clean(tagged).join(senders, "file_id", "inner")
    counts = reject_counts(with_sender, by=["sender"], kept=kept)
    file_counts = with_sender.groupBy("sender").agg(F.count_distinct("file_id").alias("files"))
    return (counts.join(file_counts, "sender", "inner")
            .select("sender", "files", "lines", "kept", *CAUSE_COLUMNS,
                    pct_removed(F.col("lines"), F.col("kept")).alias("pct_removed")))


def approx_monthly_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct orders and customers per month."""
    return (df.groupBy(reports.month_of().alias("sales_month"))
            .agg(F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders"),
                 F.approx_count_distinct("customer_name", rsd).cast("double").alias("approx_customers"))
            .orderBy("sales_month"))


def approx_distinct_by_country(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct customers and orders per country."""
    return (df.groupBy("country")
            .agg(F.approx_count_distinct("customer_name", rsd).cast("double").alias("approx_customers"),
                 F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders"))
            .orderBy(F.col("country").asc_nulls_first()))


COMPARED_COLUMNS = ["order_date", "status", "product_code", "product_line", "customer_name",
                    "country", "quantity", "unit_price", "total_amount", "deal_size"]


def resend_conflicts(kept: DataFrame, table: DataFrame) -> DataFrame:
    """Kept lines whose key is stored, with the columns where they differ.

    Money is compared after rounding the line to cents; text exactly; two
    nulls are equal.  Both sides hold one row per key, so the join on the
    key spreads evenly.
    """
    line = kept.withColumns({c: round_cents(F.col(c)) for c in spec.MONEY_COLUMNS})
    stored = table.select(*[F.col(c).cast("bigint").alias(c) for c in spec.KEY],
                          *[F.col(c).alias(f"_stored_{c}") for c in COMPARED_COLUMNS])
    joined = line.join(stored, list(spec.KEY), "inner")
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_stored_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (joined.withColumn("differing", differing)
            .where(F.size("differing") > 0)
            .select(*spec.KEY, *LINE_ID, "differing"))
