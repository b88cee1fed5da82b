"""Reading delivered CSV files: dialect, header binding, header and width checks."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart import spec
from salesmart.sources import csv_files

HEADER = ",".join(spec.FEED_COLUMNS)


def _line(values: dict[str, str], order=spec.FEED_COLUMNS) -> str:
    return ",".join(values.get(c, "") for c in order)


def _write(folder: str, name: str, text: str, encoding: str = "latin-1") -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return "file:" + os.path.abspath(path)


def _files(spark):
    # Made-up uploads: one clean file in another column order with quoted
    # fields, a CRLF file with a blank line and a short row, a lower-case
    # header, a missing column and an over-long record.
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    reordered = list(reversed(spec.FEED_COLUMNS))
    good = "\n".join([
        ",".join(reordered),
        _line({"ORDERNUMBER": "00123", "CUSTOMERNAME": '"Café ""Sol"", SA"', "STATUS": "Shipped "},
              reordered),
        _line({"ORDERNUMBER": "124", "STREET1": '"line one\nline two"', "STATUS": '""'}, reordered),
    ]) + "\n"
    crlf = "\r\n".join([HEADER, _line({"ORDERNUMBER": "5"}), "", "6,7"]) + "\r\n"
    lower = "\n".join([HEADER.lower(), _line({"ORDERNUMBER": "8"})]) + "\n"
    missing = "\n".join([",".join(c for c in spec.FEED_COLUMNS if c != "DEALSIZE"), "1"]) + "\n"
    overlong = "\n".join([HEADER, _line({"ORDERNUMBER": "9"}) + ",extra", _line({"ORDERNUMBER": "10"})]) + "\n"
    locations = [_write(folder, n, t) for n, t in
                 [("good.csv", good), ("crlf.csv", crlf), ("lower.csv", lower),
                  ("missing.csv", missing), ("overlong.csv", overlong)]]
    return spark.createDataFrame([(i + 1, loc) for i, loc in enumerate(locations)],
                                 "file_id bigint, location string")


def test_columns_beyond_the_feeds_own_are_allowed_in_any_number(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    extra = [f"EXTRA{k}" for k in range(60)]
    text = ",".join([*extra, *spec.FEED_COLUMNS]) + "\n" + "," * 60 + _line({"ORDERNUMBER": "77", "DEALSIZE": "Small"}) + "\n"
    files = spark.createDataFrame([(1, _write(folder, "wide.csv", text))], "file_id bigint, location string")
    records = csv_files.read_records(spark, files)
    checks = csv_files.header_check(records, files)
    assert checks.first().ok
    row = csv_files.csv_scan(records, checks).first()
    assert (row.ORDERNUMBER, row.DEALSIZE) == ("77", "Small")


def test_header_check(spark):
    files = _files(spark)
    records = csv_files.read_records(spark, files)
    got = {r.file_id: (r.missing, r.overlong_records, r.ok)
           for r in csv_files.header_check(records, files).collect()}
    assert got[1] == ([], 0, True) and got[2] == ([], 0, True)
    assert got[3][0] == sorted(spec.REQUIRED_COLUMNS) and not got[3][2]
    assert got[4] == (["DEALSIZE"], 0, False)
    assert got[5] == ([], 1, False)


def test_scan_binds_by_name_and_keeps_text(spark):
    files = _files(spark)
    records = csv_files.read_records(spark, files)
    rows = csv_files.csv_scan(records, csv_files.header_check(records, files)).collect()
    by_key = {(r.file_id, r.record_no): r for r in rows}
    assert {f for f, _ in by_key} == {1, 2}
    first = by_key[(1, 1)]
    assert first.ORDERNUMBER == "00123" and first.CUSTOMERNAME == 'Café "Sol", SA'
    assert first.STATUS == "Shipped " and first.DEALSIZE is None
    second = by_key[(1, 2)]
    assert second.STREET1 == "line one\nline two" and second.STATUS is None
    assert by_key[(2, 1)].ORDERNUMBER == "5"
    short = by_key[(2, 2)]
    assert (short.ORDERNUMBER, short.QUANTITYORDERED, short.DEALSIZE) == ("6", "7", None)


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 100 bytes."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_a_large_file_is_read_by_several_tasks_also_inside_quoted_text(spark, small_blocks, tmp_path):
    # Made-up records; one field reaches over several blocks, and blank lines stand inside and between records.
    names = [["id", "note"], *[[str(k), note] for k, note in enumerate([
        "plain", 'two\nlines "quoted"', "x" * 130 + "\r\n\r\n" + "y\n" * 90 + '"', "", '"', "\n", "é, ü", "last\r"] * 3)]]

    def text(end):
        return end.join(",".join('"' + v.replace('"', '""') + '"' for v in row) + (end if k % 4 == 0 else "") for k, row in enumerate(names))

    files = spark.createDataFrame([(k, "file://" + _write(str(tmp_path), f"{k}.csv", text(end))[5:]) for k, end in enumerate(["\n", "\r\n"])],
                                  "file_id bigint, location string")
    lines = csv_files.read_lines(spark, [r.location for r in files.collect()])
    assert lines.select("location", "block").distinct().count() > 12
    records = csv_files.read_records(spark, files).orderBy("file_id", "record_index").collect()
    assert [(r.file_id, r.record_index, r.fields[:2], r.field_count) for r in records] == \
        [(f, k, row, 2) for f in (0, 1) for k, row in enumerate(names)]
