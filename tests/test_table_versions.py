"""Resets of a stored table: readers find the old rows or the new ones, never a mix."""

from __future__ import annotations

import pytest

from salesmart import spec
from salesmart.plans import ingest
from salesmart.session import new_work_dir
from salesmart.sources.table_versions import TableVersions
from tests.builders import BASE_LINE, at, feed, table_rows


def _keys(table):
    return sorted((r.order_number, r.order_line_number, r.status) for r in table.read().collect())


def test_a_reset_shows_all_or_nothing(spark):
    table = TableVersions(spark, new_work_dir(spark, "versions"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.reset(lambda path: None, table_rows(spark, [(7, 1, 1, "Old"), (8, 2, 1, "Old")]))
    assert _keys(table) == [(1, 1, "Old"), (2, 1, "Old")]
    reader = table.read()

    def stopped(path):
        ingest.ingest_feed(spark, feed(spark, [(1, 1, at(1), {"STATUS": "New"})]), path)
        assert _keys(table) == [(1, 1, "Old"), (2, 1, "Old")]
        raise RuntimeError("stopped before the end")

    with pytest.raises(RuntimeError):
        table.reset(stopped)
    assert _keys(table) == [(1, 1, "Old"), (2, 1, "Old")]
    result = table.reset(lambda path: ingest.ingest_feed(spark, feed(spark, [(1, 1, at(1), {"STATUS": "New"})]), path))
    assert result.inserted == 1 and _keys(table) == [(100, 1, "New")]
    assert reader.count() == 2
    table.reset(lambda path: None)
    assert _keys(table) == []


def test_rebuild_takes_feed_lines_and_csv_files_in_one_order_of_arrival(spark, tmp_path):
    table = TableVersions(spark, new_work_dir(spark, "rebuilt"))
    table.reset(lambda path: None, table_rows(spark, [(7, 1, 1, "Old"), (8, 100, 1, "Old")]))
    lines = feed(spark, [(1, 1, at(1), {"ORDERLINENUMBER": "1", "STATUS": "Feed"}), (3, 1, at(3), {"ORDERLINENUMBER": "2", "STATUS": "Feed"}),
                         (3, 2, at(3), {"ORDERLINENUMBER": "3", "STATUS": "Feed"})])
    headers = list(BASE_LINE)
    rows = [",".join({**BASE_LINE, "ORDERLINENUMBER": str(k), "STATUS": "Upload"}[h] for h in headers) for k in (1, 2, 4)]
    (tmp_path / "good.csv").write_text("\n".join([",".join(headers), *rows]))
    (tmp_path / "bad.csv").write_text("\n".join([",".join(headers).lower(), rows[0].replace("100", "300")]))
    files = spark.createDataFrame([(2, f"file://{tmp_path}/good.csv", at(2)), (4, f"file://{tmp_path}/bad.csv", at(4))],
                                  "file_id bigint, location string, modified_at timestamp")
    for _ in range(2):
        ingest.rebuild_table(spark, table, lines, files)
        assert _keys(table) == [(100, 1, "Feed"), (100, 2, "Upload"), (100, 3, "Feed"), (100, 4, "Upload")]
    stored = table.read().orderBy("id").collect()
    assert [r.order_line_number for r in stored] == [1, 2, 4, 3] and stored[0].id > 0
    assert len({r.created_at for r in stored}) == 3 and table.read().columns == spec.TABLE_COLUMNS
