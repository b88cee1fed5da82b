"""Origins of stored lines, orders with missing lines, and the second chance for refused files."""

from __future__ import annotations

import pytest

from salesmart.operators.cleaning import tag_lines
from salesmart.plans import ingest, lineage, retry
from salesmart.session import new_work_dir
from salesmart.sources import stored_table
from tests.builders import at, feed, table_rows


def _line(file_id, line_no, order, status="Sent", **more):
    return file_id, line_no, at(file_id), {"ORDERNUMBER": str(order), "STATUS": status, **more}


LINES = [
    _line(1, 1, 7), _line(1, 2, 100, "First"), _line(1, 3, 100, "Duplicate in the file"), _line(1, 3, 100, "Duplicate in the file"),
    # A refused file: a fraction, a status that is too long with a sound line after it, and a key stored later.
    _line(2, 1, 200, QUANTITYORDERED="1.5"), _line(2, 2, 300, "S" * 51), _line(2, 3, 300, "Sound"), _line(2, 4, 400, "Refused"),
    _line(2, 5, 500, ORDERDATE="never"),
    _line(3, 1, 100, "Again"), _line(3, 2, 400, "Stored"), _line(3, 3, 7), _line(3, 4, 600, ORDERLINENUMBER="1.5"),
    _line(4, 1, 300, "Of a second refused file"), _line(4, 2, 700, "Refused too"), _line(4, 3, 700, "x", SALES="100000000", ORDERLINENUMBER="2"),
]
# The fraction in file 3 would refuse the file, so it stays out where a loaded file is needed.
SENT = [line for line in LINES if line[:2] != (3, 4)]


@pytest.fixture
def loaded(spark):
    path = new_work_dir(spark, "lineage")
    stored_table.create_table(spark, path, table_rows(spark, [(5, 7, 1, "Old"), (6, 8, 1, "Old")]))
    ingest.ingest_feed(spark, feed(spark, SENT), path)
    return path


def test_each_stored_row_has_its_origin(spark, loaded):
    before = table_rows(spark, [(5, 7, 1, "Old"), (6, 8, 1, "Old")])
    files = spark.createDataFrame([(1, "a.csv", "north")], "file_id bigint, path string, sender string")
    rows = lineage.row_lineage(tag_lines(feed(spark, SENT)), before, files).orderBy("order_number").collect()
    assert [tuple(r) for r in rows] == [
        (7, 1, None, None, None, None, 2), (8, 1, None, None, None, None, 0),
        (100, 1, 1, 2, "a.csv", "north", 1), (400, 1, 3, 2, None, None, 0)]
    stored = stored_table.read_stored(spark, loaded)
    assert {r.order_number for r in rows} == {r.order_number for r in stored.collect()}
    outcomes = ingest.ledger_outcomes(spark, ingest.default_ledger(loaded)).collect()
    assert sum(r.skipped for r in outcomes) == sum(r.ignored_lines for r in rows)


def test_orders_with_missing_lines_are_listed_once(spark, loaded):
    more = feed(spark, [*LINES, _line(5, 1, 100, ORDERLINENUMBER="9"), _line(6, 1, 100, ORDERLINENUMBER="3"),
                        _line(6, 2, 100, ORDERLINENUMBER="3"), _line(6, 3, "NA"), _line(6, 4, "9" * 19)])
    rows = lineage.incomplete_orders(more, stored_table.read_stored(spark, loaded)).orderBy("order_number").collect()
    assert [tuple(r) for r in rows] == [
        (100, 1, [3, 9], at(6)), (200, 0, [1], at(2)), (300, 0, [1], at(4)), (500, 0, [1], at(2)), (700, 0, [1, 2], at(4))]


def test_sound_lines_of_refused_files_are_loaded_once(spark, loaded):
    lines, quarantine = feed(spark, SENT), new_work_dir(spark, "quarantine")
    before = stored_table.read_stored(spark, loaded).collect()
    assert retry.retry_failed_files(spark, lines, loaded, quarantine) == 2
    after = stored_table.read_stored(spark, loaded).orderBy("id").collect()
    assert set(before) < set(after)
    new = after[len(before):]
    assert [(r.order_number, r.status) for r in new] == [(300, "Sound"), (700, "Refused too")]
    assert new[0].created_at < new[1].created_at
    assert retry.retry_failed_files(spark, lines, loaded, quarantine) == 0
    aside = {(r.file_id, r.line_no, r.rule) for r in retry.read_quarantine(spark, quarantine).collect()}
    assert aside == {(2, 1, "fractional_integer"), (2, 2, "status_length"), (4, 3, "total_amount_width")}
