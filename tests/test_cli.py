"""The command line loads new files whatever their names, and each file once."""

from __future__ import annotations

import tempfile

from salesmart import cli
from salesmart.sources import stored_table
from tests.test_csv_files import HEADER, _line, _write


def test_a_file_added_before_a_loaded_one_in_name_order_is_loaded(spark):
    folder, table = tempfile.mkdtemp(prefix="csv-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"

    def text(order: str) -> str:
        return HEADER + "\n" + _line({
            "ORDERNUMBER": order, "ORDERLINENUMBER": "1", "ORDERDATE": "3/5/2024", "PRODUCTCODE": "T1",
            "QUANTITYORDERED": "2", "PRICEEACH": "10", "SALES": "20"}) + "\n"

    _write(folder, "b.csv", text("2"))
    cli._ingest_csv(spark, folder, table)
    _write(folder, "a.csv", text("1"))
    cli._ingest_csv(spark, folder, table)
    cli._ingest_csv(spark, folder, table)
    stored = stored_table.read_stored(spark, table).select("order_number").collect()
    assert sorted(r.order_number for r in stored) == [1, 2]
