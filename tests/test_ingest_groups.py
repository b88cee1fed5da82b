"""A load in groups of files: stopped inside a write, it goes on where it was and ends with the same table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.plans import ingest
from salesmart.session import checkpoint_root, new_work_dir
from salesmart.sources import stored_table
from tests.builders import at, feed, table_rows

#: Seven files; the fourth fails, the last re-sends a key of the first.
LINES = [(k, n, at(k), {"ORDERNUMBER": str(100 * k), "ORDERLINENUMBER": str(n), "QUANTITYORDERED": "1.5" if k == 4 and n == 3 else "2"})
         for k in range(1, 7) for n in range(1, 5)] + [(7, 1, at(6), {"ORDERNUMBER": "100", "STATUS": "Resent"})]


class StopsInsideAWrite(ingest.ParquetTable):
    """Fails on the last row of one append, when others are written already."""

    def __init__(self, spark, path, append_number):
        super().__init__(spark, path)
        self.left = append_number

    def append(self, rows, run_id=None):
        self.left -= 1
        if not self.left:
            last = rows.agg(F.max("id")).first()[0]
            rows = rows.withColumn("id", F.when(F.col("id") == last, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(F.col("id")))
        return super().append(rows, run_id)


def _table(spark):
    path = new_work_dir(spark, "groups")
    stored_table.create_table(spark, path, table_rows(spark, [(7, 1, 1, "Stored"), (8, 200, 1, "Stored")]))
    return path


def _rows(spark, path):
    columns = [c for c in spec.TABLE_COLUMNS if c not in ("id", "created_at")]
    return sorted(map(str, stored_table.read_stored(spark, path).select(*columns).collect()))


def _stages(spark):
    return {f for f in os.listdir(checkpoint_root(spark).removeprefix("file:")) if f.startswith("stage")}


def test_a_stopped_load_keeps_finished_groups_and_redoes_only_the_last(spark):
    lines, path, whole, before = feed(spark, LINES), _table(spark), _table(spark), _stages(spark)
    ingest.ingest_feed(spark, lines, whole)
    with pytest.raises(Exception, match="stopped"):
        ingest.ingest_in_groups(spark, lines, path, 2, target=StopsInsideAWrite(spark, path, 3))
    ledger = ingest.default_ledger(path)
    finished = {r.file_id: r.run_id for r in ingest.read_ledger(spark, ledger, ingest.ParquetTable(spark, path)).collect()}
    assert set(finished) == {1, 2, 3, 4} and len(set(finished.values())) == 2
    assert stored_table.read_stored(spark, path).count() == 2 + 4 + 3 + 4
    # The files left over: 5, 7 and 6 by arrival and number.
    assert ingest.ingest_in_groups(spark, lines, path, 2) == 8
    after = {r.file_id: r.run_id for r in ingest.read_ledger(spark, ledger, ingest.ParquetTable(spark, path)).collect()}
    assert set(after) == set(range(1, 8)) and {f: after[f] for f in finished} == finished
    assert _rows(spark, path) == _rows(spark, whole)
    ids = [r.order_number for r in stored_table.read_stored(spark, path).where("id > 8").orderBy("id").collect()]
    assert ids == sorted(ids)
    assert ingest.ingest_in_groups(spark, lines, path, 2) == 0
    assert _stages(spark) == before
