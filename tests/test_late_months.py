"""Late lines per month, also when a load is stopped after its note and done again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import ingest
from salesmart.session import new_work_dir
from salesmart.sources import stored_table
from salesmart.streaming.late_months import AlertingTable
from tests.builders import feed, table_rows


def _line(file_id, line_no, received, order_date, **more):
    return file_id, line_no, received, {"ORDERNUMBER": str(100 * file_id + line_no), "ORDERDATE": order_date, **more}


MAY, JUNE = dt.datetime(2024, 5, 31, 23, 59, 59), dt.datetime(2024, 6, 1)
LINES = [
    _line(1, 1, MAY, "5/2/2024"), _line(1, 2, MAY, "4/30/2024", SALES="7.125"), _line(1, 3, MAY, "bad"),
    _line(2, 1, JUNE, "5/2/2024"), _line(2, 1, JUNE, "5/2/2024"), _line(2, 2, JUNE, "6/1/2024"),
    # Stored already, sent before, and of a failed file.
    _line(3, 1, JUNE, "4/1/2024", ORDERNUMBER="1"), _line(3, 2, JUNE, "4/1/2024", ORDERNUMBER="102"),
    _line(4, 1, JUNE, "4/1/2024"), _line(4, 2, JUNE, "4/1/2024", QUANTITYORDERED="1.5"),
    _line(5, 1, JUNE, "12/31/2023"), _line(5, 2, JUNE, "4/2/2024"),
]
WANTED = [(dt.date(2023, 12, 1), 1, Decimal("20.00"), JUNE), (dt.date(2024, 4, 1), 2, Decimal("27.13"), JUNE),
          (dt.date(2024, 5, 1), 1, Decimal("20.00"), JUNE)]


def _table(spark):
    path = new_work_dir(spark, "late")
    stored_table.create_table(spark, path, table_rows(spark, [(7, 1, 1, "Stored")]))
    return AlertingTable(spark, path, new_work_dir(spark, "late-notes"))


def test_a_load_that_is_done_again_counts_once(spark, monkeypatch):
    table = _table(spark)
    lines = feed(spark, LINES)

    def stop(*_):
        raise RuntimeError("stopped")

    # After the note, before the rows.
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(ingest, "write_load", stop)
        ingest.ingest_feed(spark, lines, table.path, target=table)
    assert table.alerts().isEmpty()
    ingest.ingest_feed(spark, lines, table.path, target=table)
    assert [tuple(r) for r in table.alerts().collect()] == WANTED
