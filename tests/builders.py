"""Small made-up feeds and tables for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart import spec

FEED_SCHEMA = ("file_id bigint, line_no bigint, received_at timestamp, "
               + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS))

BASE_LINE = {
    "ORDERNUMBER": "100", "ORDERLINENUMBER": "1", "ORDERDATE": "3/5/2024", "STATUS": "Shipped",
    "PRODUCTCODE": "T1", "PRODUCTLINE": "Trains", "CUSTOMERNAME": "Acme", "COUNTRY": "USA",
    "QUANTITYORDERED": "2", "PRICEEACH": "10.00", "SALES": "20.00", "DEALSIZE": "Small",
}


def feed(spark, lines):
    """Feed rows from (file_id, line_no, received_at, {header: text}) tuples."""
    rows = []
    for file_id, line_no, received, values in lines:
        merged = {**BASE_LINE, **values}
        rows.append((file_id, line_no, received, *[merged.get(c) for c in spec.FEED_COLUMNS]))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def table_rows(spark, rows):
    """Stored-table rows from (id, order_number, order_line_number, status) tuples."""
    full = [(i, o, ln, dt.date(2024, 1, 1), status, "T1", "Trains", "Acme", "USA", 1,
             Decimal("1.00"), Decimal("1.00"), "Small", dt.datetime(2024, 1, 2))
            for i, o, ln, status in rows]
    return spark.createDataFrame(full, spec.TABLE_SCHEMA)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day, 8, 0, 0)
