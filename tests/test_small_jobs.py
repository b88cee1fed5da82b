"""Single steps of the cleaning, the column listing and the run summary, on a few lines with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart import jobs, spec
from tests.builders import BASE_LINE, at, feed, table_rows

LINES = [
    (1, 1, at(1), {"STATUS": "NA", "COUNTRY": " USA", "DEALSIZE": None, "PRODUCTLINE": "null", "CUSTOMERNAME": ""}),
    (1, 2, at(1), {"ORDERDATE": "2024-02-30"}),
    (1, 3, at(1), {"ORDERDATE": None}),
    (1, 4, at(1), {"PRODUCTCODE": "N/A", "ORDERLINENUMBER": "4"}),
    (1, 5, at(1), {"SALES": None, "ORDERLINENUMBER": "5"}),
    (1, 6, at(1), {"QUANTITYORDERED": "junk", "ORDERLINENUMBER": "6"}),
    (1, 6, at(1), {"QUANTITYORDERED": "junk", "ORDERLINENUMBER": "6"}),
    (2, 1, at(2), {"QUANTITYORDERED": "1.5"}),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    feed(spark, LINES).write.parquet(f"{folder}/order_feed.parquet")
    table_rows(spark, [(7, 1, 1, "Stored")]).write.parquet(f"{folder}/order_lines.parquet")
    return folder


def _by_line(df):
    return {(r.file_id, r.line_no): r for r in df.collect()}


def test_required_columns_come_under_table_names_with_their_text(spark, tables):
    rows = jobs.select_required_columns(spark, tables)
    assert set(rows.columns) == {"file_id", "line_no", *spec.RENAMES.values()}
    found = _by_line(rows)
    assert len(found) == rows.count() == 7
    assert (found[1, 1].status, found[1, 1].country, found[1, 1].deal_size) == ("NA", " USA", None)
    assert found[1, 2].order_number == BASE_LINE["ORDERNUMBER"]


def test_lines_without_a_real_date_go(spark, tables):
    found = _by_line(jobs.drop_invalid_dates(spark, tables))
    assert set(found) == {(1, 1), (1, 4), (1, 5), (1, 6), (2, 1)}
    assert found[1, 1].order_date == dt.date(2024, 3, 5)


def test_defaults_fill_only_what_is_missing(spark, tables):
    found = _by_line(jobs.fill_defaults(spark, tables))
    first = found[1, 1]
    assert [first[c] for c in ("status", "product_line", "customer_name", "country", "deal_size")] == \
        ["Unknown", "Uncategorized", "Unknown Customer", " USA", "Unknown"]
    assert (found[1, 2].status, found[1, 2].deal_size) == ("Shipped", "Small") and len(found) == 7


def test_dated_lines_without_a_critical_value_go(spark, tables):
    found = _by_line(jobs.drop_critical_nulls(spark, tables))
    assert set(found) == {(1, 1), (1, 6), (2, 1)} and found[1, 6].quantity == "junk"


def test_column_listing_has_declared_types_and_nullability(spark, tables):
    rows = jobs.table_schema(spark, tables).orderBy("ordinal_position").collect()
    assert [r.column_name for r in rows] == spec.TABLE_COLUMNS
    assert {(r.column_name, r.data_type, r.is_nullable) for r in rows} >= {
        ("id", "bigint", "NO"), ("order_date", "date", "NO"), ("unit_price", "decimal(10,2)", "YES"), ("created_at", "timestamp_ntz", "YES")}


def test_run_summary_counts_files_rows_and_the_table(spark, tables):
    row = jobs.ingest_and_report(spark, tables).collect()
    assert len(row) == 1
    row = row[0]
    assert (row.files_loaded, row.files_failed, row.rows_inserted, row.total_records) == (1, 1, 1, 2)
    assert (row.earliest_date, row.latest_date, row.total_sales) == (dt.date(2024, 1, 1), dt.date(2024, 3, 5), Decimal("21.00"))
    assert (row.unique_customers, row.product_lines) == (2, 2)
