"""The whole cleaner and every report on a small feed with known results."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.operators import cleaning, loading, quality, reports
from tests.golden import EXPECTED, golden_feed


def _table(spark):
    kept = cleaning.clean(cleaning.tag_lines(golden_feed(spark)))
    return loading.narrow(loading.passing_lines(kept))


def test_every_line_is_charged_to_its_expected_cause(spark):
    feed = golden_feed(spark)
    tagged = cleaning.tag_lines(feed.drop("NOTE"))
    removed = {(r.file_id, r.line_no): r.reason for r in quality.rejected_lines(tagged).collect()}
    for row in feed.select("file_id", "line_no", "NOTE").collect():
        expected = None if row.NOTE == "kept" else row.NOTE
        assert removed.get((row.file_id, row.line_no)) == expected, row


def test_cleaning_summary_accounts_for_every_line(spark):
    tagged = cleaning.tag_lines(golden_feed(spark))
    row = quality.cleaning_summary(tagged).first().asDict()
    assert row["initial_rows"] == 14 and row["final_rows"] == 6 and row["rows_removed"] == 8
    assert str(row["pct_removed"]) == "57.1"
    assert (row["bad_date"], row["null_critical"], row["fractional_integer"], row["bad_number"],
            row["out_of_range"], row["duplicate"]) == (3, 1, 0, 1, 2, 1)


def test_defaults_and_cents(spark):
    order3 = _table(spark).where(F.col("order_number") == 3).first()
    assert (order3.status, order3.product_line, order3.customer_name, order3.country,
            order3.deal_size) == ("Unknown", "Uncategorized", "Unknown Customer", "Unknown", "Unknown")
    assert str(order3.unit_price) == "1.01"


def test_reports_match_the_expected_rows_in_order(spark):
    table = _table(spark)
    for name, expected in EXPECTED.items():
        fn = reports.table_stats if name == "table_stats" else reports.REPORTS[name]
        got = [tuple(r) for r in fn(table).collect()]
        assert got == expected, name
