"""File-by-file load of a small feed: outcomes, first-stored-wins, replay and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning
from salesmart.plans import ingest
from salesmart.session import new_work_dir
from salesmart.sources import stored_table
from tests.builders import at, feed, table_rows

LINES = [
    # file 1: a new key, a key sent twice in a row, a key already stored
    (1, 1, at(1), {"ORDERNUMBER": "100", "ORDERLINENUMBER": "1", "STATUS": "First"}),
    (1, 2, at(1), {"ORDERNUMBER": "100", "ORDERLINENUMBER": "2"}),
    (1, 3, at(1), {"ORDERNUMBER": "100", "ORDERLINENUMBER": "2", "QUANTITYORDERED": "9"}),
    (1, 4, at(1), {"ORDERNUMBER": "1", "ORDERLINENUMBER": "1"}),
    (1, 5, at(1), {"ORDERDATE": "garbage"}),
    # file 2 fails: one fractional quantity
    (2, 1, at(2), {"ORDERNUMBER": "200", "ORDERLINENUMBER": "1", "STATUS": "Failed file"}),
    (2, 2, at(2), {"ORDERNUMBER": "200", "ORDERLINENUMBER": "2", "QUANTITYORDERED": "34.5"}),
    # file 3: a re-send of a key file 1 inserted, a key of the failed file, a landing copy
    (3, 1, at(3), {"ORDERNUMBER": "100", "ORDERLINENUMBER": "1", "STATUS": "Resent"}),
    (3, 2, at(3), {"ORDERNUMBER": "200", "ORDERLINENUMBER": "1", "STATUS": "Third file"}),
    (3, 2, at(3), {"ORDERNUMBER": "200", "ORDERLINENUMBER": "1", "STATUS": "Third file"}),
]


def _table(spark, purpose):
    path = new_work_dir(spark, purpose)
    stored_table.create_table(spark, path, table_rows(spark, [(7, 1, 1, "Stored")]))
    return path


def _outcomes(result):
    return {r.file_id: r for r in result.outcomes.collect()}


def test_outcomes_and_final_table(spark):
    path = _table(spark, "test-ingest")
    result = ingest.ingest_feed(spark, feed(spark, LINES), path)
    out = _outcomes(result)
    assert (out[1].outcome, out[1].lines, out[1].bad_date, out[1].duplicate, out[1].kept,
            out[1].inserted, out[1].skipped) == ("loaded", 5, 1, 1, 3, 2, 1)
    assert (out[2].outcome, out[2].fractional_integer, out[2].inserted) == ("failed", 1, 0)
    assert (out[3].outcome, out[3].lines, out[3].kept, out[3].inserted, out[3].skipped) == \
        ("loaded", 2, 2, 1, 1)
    table = {(r.order_number, r.order_line_number): r for r in stored_table.read_stored(spark, path).collect()}
    assert set(table) == {(1, 1), (100, 1), (100, 2), (200, 1)}
    assert table[(1, 1)].status == "Stored" and table[(1, 1)].id == 7
    assert table[(100, 1)].status == "First" and table[(100, 2)].quantity == 2
    assert table[(200, 1)].status == "Third file"
    assert table[(100, 1)].id < table[(100, 2)].id < table[(200, 1)].id
    assert table[(100, 1)].created_at == table[(100, 2)].created_at < table[(200, 1)].created_at


def test_replay_inserts_nothing_and_keeps_outcomes(spark):
    path = _table(spark, "test-replay")
    got = {r.file_id: r for r in ingest.replay(spark, feed(spark, LINES), path).collect()}
    assert {f: (r.inserted_first, r.inserted_second, r.outcome_second) for f, r in got.items()} == \
        {1: (2, 0, "loaded"), 2: (0, 0, "failed"), 3: (1, 0, "loaded")}
    assert stored_table.read_stored(spark, path).count() == 4


def test_restated_months_lists_only_changed_months(spark):
    from salesmart.operators import reports

    before_rows = table_rows(spark, [(7, 1, 1, "Stored")])
    path = _table(spark, "test-restated")
    ingest.ingest_feed(spark, feed(spark, LINES), path)
    after = reports.monthly_sales(stored_table.read_stored(spark, path))
    got = ingest.restated_months(reports.monthly_sales(before_rows), after).collect()
    assert [(r.sales_month.isoformat(), r.lines_before, r.lines_after) for r in got] == \
        [("2024-03-01", 0, 3)]
    assert all(r.lines_after > r.lines_before for r in got)
    assert got[0].revenue_added > 0


def test_outcomes_of_a_run_whose_rows_never_landed_are_ignored(spark):
    path = _table(spark, "test-ghost-run")
    ledger = ingest.default_ledger(path)
    ingest.create_ledger(spark, ledger)
    # A run that recorded outcomes for file 1 and then stopped before its rows were committed.
    ghost = spark.createDataFrame(
        [(1, at(1), "loaded", 5, 1, 0, 0, 0, 0, 1, 3, 0, 2, 1, None, "stopped-run", 1, 5, 5, 0)], ingest.LEDGER_SCHEMA)
    ghost.write.parquet(f"{ledger}/run-stopped-run")
    target = ingest.ParquetTable(spark, path)
    assert ingest.read_ledger(spark, ledger, target).count() == 0
    result = ingest.ingest_feed(spark, feed(spark, LINES), path)
    assert {r.file_id: r.inserted for r in result.outcomes.collect()} == {1: 2, 2: 0, 3: 1}
    assert stored_table.read_stored(spark, path).count() == 4
    recorded = ingest.ledger_outcomes(spark, ledger, target).collect()
    assert sorted(r.file_id for r in recorded) == [1, 2, 3]


@pytest.mark.parametrize("stop", ["before the rows", "after the rows"])
def test_a_load_stopped_around_its_row_write_is_finished_by_the_next(spark, stop):
    path = _table(spark, "test-stopped")

    class Stopping(ingest.ParquetTable):
        def append(self, rows, run_id=None):
            if stop == "after the rows":
                super().append(rows, run_id)
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        ingest.ingest_feed(spark, feed(spark, LINES), path, target=Stopping(spark, path))
    ingest.ingest_feed(spark, feed(spark, LINES), path)
    target = ingest.ParquetTable(spark, path)
    recorded = ingest.ledger_outcomes(spark, ingest.default_ledger(path), target).collect()
    assert {r.file_id: r.inserted for r in recorded} == {1: 2, 2: 0, 3: 1} and len(recorded) == 3
    assert target.read().count() == 4


def test_more_lines_of_a_loaded_file_are_refused(spark):
    path = _table(spark, "test-late-lines")
    ingest.ingest_feed(spark, feed(spark, LINES), path)
    more = [(1, 6, at(1), {"ORDERNUMBER": "300"})]
    with pytest.raises(ValueError, match="more lines arrived"):
        ingest.ingest_feed(spark, feed(spark, more), path)


def test_parts_of_a_file_with_interleaved_lines_are_refused(spark):
    path = _table(spark, "test-interleaved-lines")
    lines = feed(spark, LINES).where("file_id = 1")
    ingest.ingest_feed(spark, lines.where("line_no in (1, 3, 5)"), path)
    ingest.ingest_feed(spark, lines.where("line_no in (1, 3, 5)"), path)
    for part in ("line_no in (2, 4)", "line_no in (1, 2, 5)"):
        with pytest.raises(ValueError, match="more lines arrived"):
            ingest.ingest_feed(spark, lines.where(part), path)


def test_new_lines_are_found_without_shuffling_whole_lines(spark):
    stages = cleaning.Stages(spark)
    tagged = stages.keep(cleaning.tag_lines(feed(spark, LINES)).withColumn("_row", F.monotonically_increasing_id()))
    fresh = ingest.lines_to_insert(tagged, ingest.file_verdicts(tagged), table_rows(spark, [(7, 1, 1, "Stored")]), stages)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert {(r.file_id, r.line_no) for r in fresh.collect()} == {(1, 1), (1, 2), (3, 2)}
    assert "customer_name" in plan and "Exchange hashpartitioning" not in plan


def test_rows_are_picked_by_number_in_every_partition(spark, monkeypatch):
    stages = cleaning.Stages(spark)
    rows = stages.keep(spark.range(0, 100_000, 1, 3).withColumn("n", F.monotonically_increasing_id()))
    chosen = rows.where("id % 7 = 0 or id = 99999").select("n")
    want = sorted({*range(0, 100_000, 7), 99_999})
    for broadcast in (cleaning.BROADCAST_BITMAPS, 0):
        monkeypatch.setattr(cleaning, "BROADCAST_BITMAPS", broadcast)
        assert sorted(r.id for r in cleaning.pick_rows(rows, chosen, "n", stages.keep).collect()) == want
