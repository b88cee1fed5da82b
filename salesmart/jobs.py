"""Ready-to-run jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(order_feed, feed_files, feed_blobs, order_lines) and returns a DataFrame.
They are thin: the work is in the operators and plans they call.  Jobs
that write put their output in a new folder under the session's
checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.parsing import parse_date
from salesmart.functions.text import null_if_marker
from salesmart.operators import catalog, cleaning, dashboards, loading, quality, repair, reports, trends
from salesmart.operators.cleaning import LINE_ID, RAW_PREFIX
from salesmart.plans import history, ingest, lineage, retry, star_schema
from salesmart.session import new_work_dir
from salesmart.sources import jdbc_table, stored_table
from salesmart.sources.tables import read_feed_to_parse, read_order_feed, read_order_lines, read_table


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.tag_lines(read_feed_to_parse(spark, tables_dir))


# ---------------------------------------------------------------- cleaning steps

def null_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line once, with missing-value markers turned into nulls."""
    feed = read_order_feed(spark, tables_dir).select(*LINE_ID, *spec.FEED_COLUMNS)
    return cleaning.null_markers(cleaning.distinct_stored_lines(feed))


def select_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line once, with the twelve required columns under table names."""
    feed = cleaning.select_required(read_order_feed(spark, tables_dir), keep=LINE_ID)
    return cleaning.distinct_stored_lines(feed)


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with their order-date text and the date read from it; no other column is read."""
    text = read_order_feed(spark, tables_dir).select(
        *LINE_ID, null_if_marker(F.col("ORDERDATE")).alias("order_date_text"))
    return cleaning.computed_once(text.withColumn("order_date", parse_date(F.col("order_date_text"))))


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line once, with its order-date text and the date read from it."""
    return cleaning.distinct_lines(_dated(spark, tables_dir))


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines whose order date could be read."""
    kept = _dated(spark, tables_dir).where(F.col("order_date").isNotNull())
    return cleaning.distinct_lines(kept.select(*LINE_ID, "order_date"))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line once, with defaults in the five optional text columns."""
    headers = {c: h for h, c in spec.RENAMES.items()}
    marked = read_order_feed(spark, tables_dir).select(
        *LINE_ID, *[null_if_marker(F.col(headers[c])).alias(c) for c in spec.OPTIONAL_TEXT])
    return cleaning.distinct_lines(cleaning.fill_defaults(marked))


def _marked_critical(tagged: DataFrame) -> DataFrame:
    """Dated lines with the six critical values as text after null markers."""
    dated = tagged.where(F.col("order_date").isNotNull())
    marked = {c: F.when(~F.col(RAW_PREFIX + h).isin(spec.NULL_MARKERS), F.col(RAW_PREFIX + h))
              for h, c in spec.RENAMES.items() if c in spec.CRITICAL_COLUMNS}
    return dated.select(*LINE_ID, *[marked[c].alias(c) for c in spec.CRITICAL_COLUMNS])


def drop_critical_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated lines that have both key parts, the product code and all three measures."""
    marked = _marked_critical(_tagged(spark, tables_dir))
    complete = marked.dropna(subset=spec.CRITICAL_COLUMNS)
    return cleaning.distinct_lines(complete)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines past the critical-null rule, with their five numbers read exactly."""
    tagged = _tagged(spark, tables_dir)
    past = tagged.where(F.col("reason").isNull() | ~F.col("reason").isin("bad_date", "null_critical"))
    return cleaning.distinct_lines(past.select(
        *LINE_ID, "order_number", "order_line_number", "quantity", "unit_price", "total_amount",
        "numeric_status"))


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with valid numbers that are in range: quantity > 0, money >= 0."""
    valid = _tagged(spark, tables_dir).where(F.col("reason").isNull())
    return cleaning.distinct_lines(valid.select(*LINE_ID, "quantity", "unit_price", "total_amount"))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order-line key, the first valid line in feed order."""
    kept = cleaning.clean(_tagged(spark, tables_dir))
    return kept.select(*spec.KEY, *LINE_ID)


def clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed cleaned as one batch: one valid, typed line per key."""
    return _clean_batch(spark, tables_dir)


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row accounting for every line of the feed cleaned as one batch."""
    return quality.cleaning_summary(_tagged(spark, tables_dir))


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every removed line with its reason and original text, written aside."""
    return quality.write_quarantine(spark, cleaning.materialize(_tagged(spark, tables_dir)))


# ---------------------------------------------------------------- reports

def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend of the stored table."""
    return reports.monthly_sales(read_order_lines(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products with the most revenue."""
    return reports.top_products(read_order_lines(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten customers (per country) with the most revenue."""
    return reports.top_customers(read_order_lines(spark, tables_dir))


def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by country with each country's share."""
    return reports.sales_by_country(read_order_lines(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    return reports.monthly_growth(read_order_lines(spark, tables_dir))


def deal_size_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and lines by deal size."""
    return reports.deal_size_mix(read_order_lines(spark, tables_dir))


def product_line_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product lines ranked by revenue."""
    return reports.product_line_ranking(read_order_lines(spark, tables_dir))


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the stored table."""
    return reports.table_stats(read_order_lines(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each grouped report against the table's total sales."""
    return quality.report_reconciliation(read_order_lines(spark, tables_dir))


# ---------------------------------------------------------------- table checks

def amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines whose amount differs from quantity times unit price."""
    return quality.amount_mismatch(read_order_lines(spark, tables_dir))


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes under several lines and customers under several countries."""
    return quality.attribute_conflicts(read_order_lines(spark, tables_dir))


def text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed values that differ only by case, spacing or Unicode composition."""
    return quality.text_variants(read_order_feed(spark, tables_dir))


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys sent more than once with different content, and the version kept."""
    return quality.duplicate_key_conflicts(
        cleaning.materialize(_tagged(spark, tables_dir), cleaning.TAGGED_COLUMNS))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month, kept lines that arrived long after their order date."""
    return quality.late_arrivals(cleaning.clean(_tagged(spark, tables_dir)))


def sender_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per sending system."""
    files = read_table(spark, tables_dir, "feed_files")
    tagged = cleaning.materialize(_tagged(spark, tables_dir), cleaning.TAGGED_COLUMNS)
    return quality.sender_quality(tagged, files)


def approx_monthly_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders and customers per month."""
    return quality.approx_monthly_distinct(read_order_lines(spark, tables_dir))


def approx_distinct_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers and orders per country."""
    return quality.approx_distinct_by_country(read_order_lines(spark, tables_dir))


# ---------------------------------------------------------------- gate and load

def _clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_whole_lines(_tagged(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-rule violations of the cleaned feed, one row per rule."""
    return loading.constraint_violations(_clean_batch(spark, tables_dir))


def narrow_to_table_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines that break no rule, in the stored table's types."""
    narrowed = loading.narrow(loading.passing_lines(_clean_batch(spark, tables_dir)))
    return narrowed.select(*LINE_ID, *spec.LOAD_COLUMNS)


def new_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines whose key the stored table does not hold."""
    fresh = loading.new_rows(cleaning.clean(_tagged(spark, tables_dir)), read_order_lines(spark, tables_dir))
    return fresh.select(*spec.KEY, *LINE_ID)


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate ids and one load time for the new lines, appended as one load."""
    table = read_order_lines(spark, tables_dir)
    fresh = loading.new_rows(cleaning.clean(_tagged(spark, tables_dir)), table)
    stamped = loading.with_created_at(
        loading.with_surrogate_id(fresh, loading.max_id(table), spec.FEED_ORDER))
    return stamped.select(*LINE_ID, "id", "created_at")


def _table_copy(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """A writable stored table holding the rows of order_lines."""
    path = new_work_dir(spark, purpose)
    stored_table.create_table(spark, path, read_order_lines(spark, tables_dir))
    return path


def idempotent_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the passing cleaned lines to a copy of the stored table, new keys only."""
    path = _table_copy(spark, tables_dir, "append")
    batch = loading.narrow(loading.passing_lines(_clean_batch(spark, tables_dir)))
    counts = loading.idempotent_append(spark, batch, path)
    return spark.createDataFrame(
        [(counts["batch_rows"], counts["inserted"], counts["skipped"], counts["table_rows"])],
        "batch_rows bigint, inserted bigint, skipped bigint, table_rows bigint")


def _ingest(spark: SparkSession, tables_dir: str) -> ingest.IngestResult:
    path = _table_copy(spark, tables_dir, "ingest")
    return ingest.ingest_feed(spark, read_feed_to_parse(spark, tables_dir), path)


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after loading every delivered feed file."""
    result = _ingest(spark, tables_dir)
    return stored_table.read_stored(spark, result.table_path)


def ingest_file_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, causes, kept, violations, outcome, inserted, skipped."""
    result = _ingest(spark, tables_dir)
    return ingest.ledger_outcomes(spark, result.ledger_path)


def ingest_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files, then report file counts and the final table's statistics."""
    result = _ingest(spark, tables_dir)
    return ingest.run_summary(spark, ingest.ledger_outcomes(spark, result.ledger_path),
                              stored_table.read_stored(spark, result.table_path))


def replay_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load twice; the second run must insert nothing."""
    return ingest.replay(spark, read_order_feed(spark, tables_dir),
                         _table_copy(spark, tables_dir, "replay"))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the monthly trend that the feed load changes."""
    before = reports.monthly_sales(read_order_lines(spark, tables_dir))
    result = _ingest(spark, tables_dir)
    after = reports.monthly_sales(stored_table.read_stored(spark, result.table_path))
    return ingest.restated_months(before, after)


# ---------------------------------------------------------------- table layout

def table_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column listing of the stored table, with declared nullability."""
    return stored_table.describe_table(spark, read_order_lines(spark, tables_dir))


def write_month_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table laid out by order month, read back with order_month."""
    path = _table_copy(spark, tables_dir, "by-month")
    return stored_table.read_laid_out(spark, path).drop("load")


def filtered_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USA lines ordered from March to May 2020, read from the month layout."""
    path = _table_copy(spark, tables_dir, "by-month")
    return stored_table.read_slice(spark, path, dt.date(2020, 3, 1), dt.date(2020, 6, 1), country="USA")


# ---------------------------------------------------------------- further reports

def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven fixed reports in one run, as (report, position, row as JSON)."""
    return reports.run_all(read_order_lines(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order month, followed through later months."""
    return trends.customer_cohorts(read_order_lines(spark, tables_dir))


def revenue_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of unusual revenue and arrival days of unusual reject rates."""
    return trends.revenue_anomalies(read_order_lines(spark, tables_dir), _tagged(spark, tables_dir))


def resend_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent lines the insert-only load ignores although they differ from the stored row."""
    return quality.resend_conflicts(_clean_batch(spark, tables_dir), read_order_lines(spark, tables_dir))


def ingest_to_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed load into a relational table over JDBC, in batches of 100 rows.

    The database is an in-memory Derby database inside this job's own
    process, so the job needs no server; pass another URL (and table
    statement) to `jdbc_table.JdbcTable` to load a database server.
    """
    name = new_work_dir(spark, "jdbc").rsplit("/", 1)[-1].replace("-", "_")
    target = jdbc_table.JdbcTable(spark, f"jdbc:derby:memory:{name};create=true",
                                  table="order_lines", batch_size=100,
                                  driver="org.apache.derby.jdbc.EmbeddedDriver")
    target.create()
    target.append(read_order_lines(spark, tables_dir))
    ledger = new_work_dir(spark, "jdbc-ledger")
    ingest.create_ledger(spark, ledger)
    ingest.ingest_feed(spark, read_order_feed(spark, tables_dir), ledger, ledger_path=ledger,
                       target=target)
    return target.read()


def customer_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by their risk of ordering no more."""
    return trends.customer_churn(read_order_lines(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue forecast for the next three months from the recent monthly trend."""
    return trends.sales_forecast(read_order_lines(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales figures for every mix of month, country, product line and deal size, subtotals included."""
    return dashboards.dashboard_cube(read_order_lines(spark, tables_dir))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return dashboards.products_ordered_together(read_order_lines(spark, tables_dir))


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order line with its period of validity, ignored corrections included."""
    tagged = cleaning.materialize(_tagged(spark, tables_dir), cleaning.TAGGED_COLUMNS)
    return history.order_line_history(tagged, read_order_lines(spark, tables_dir))


def row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the loaded table with the delivered file and line it came from, and its ignored re-sends."""
    tagged = cleaning.materialize(_tagged(spark, tables_dir), cleaning.TAGGED_COLUMNS)
    return lineage.row_lineage(tagged, read_order_lines(spark, tables_dir), read_table(spark, tables_dir, "feed_files"))


def incomplete_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of which delivered lines never reached the loaded table."""
    path = _ingest(spark, tables_dir).table_path
    return lineage.incomplete_orders(read_order_feed(spark, tables_dir), stored_table.read_stored(spark, path))


def retry_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after the feed load and a retry of the files it refused, less their lines at fault."""
    path = _ingest(spark, tables_dir).table_path
    retry.retry_failed_files(spark, read_order_feed(spark, tables_dir), path, new_work_dir(spark, "retry-quarantine"))
    return stored_table.read_stored(spark, path)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table written as products, customers and facts, and joined again."""
    path = star_schema.write_star_schema(spark, read_order_lines(spark, tables_dir), new_work_dir(spark, "star"))
    return star_schema.read_star_schema(spark, path)


def repair_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table with missing customers, countries and product lines filled from related lines."""
    return repair.repair_placeholders(read_order_lines(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    return trends.customer_segments(read_order_lines(spark, tables_dir))


def data_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, gaps, distinct values and range of every column of the landed and stored tables."""
    names = ["order_feed", "feed_files", "feed_blobs", "order_lines"]
    return catalog.data_catalog({name: read_table(spark, tables_dir, name) for name in names})
