"""Constraint gate, narrowing, new-key detection, ids and the insert-only append."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart import spec
from salesmart.operators import cleaning, loading
from salesmart.session import new_work_dir
from salesmart.sources import stored_table
from tests.builders import at, feed, table_rows


def _clean(spark, lines):
    return cleaning.clean(cleaning.tag_lines(feed(spark, lines)))


def test_every_rule_is_reported_and_counted(spark):
    batch = _clean(spark, [
        (1, 1, at(1), {"ORDERNUMBER": "2147483648"}),
        (1, 2, at(1), {"ORDERNUMBER": "7", "SALES": "100000000"}),
        (1, 3, at(1), {"ORDERNUMBER": "8", "DEALSIZE": "X" * 21}),
        (1, 4, at(1), {"ORDERNUMBER": "9", "STATUS": "S" * 50 + "   "}),
        (1, 5, at(1), {"ORDERNUMBER": "10", "SALES": "99999999.994"}),
    ])
    got = {r.rule: r.violations for r in loading.constraint_violations(batch).collect()}
    assert list(got) == loading.RULE_NAMES
    assert got["order_number_width"] == 1 and got["total_amount_width"] == 1
    assert got["deal_size_length"] == 1 and got["status_length"] == 0
    assert sum(got.values()) == 3


def test_key_unique_counts_lines_beyond_the_first(spark):
    raw = cleaning.tag_lines(feed(spark, [(1, 1, at(1), {}), (1, 2, at(1), {})]))
    valid = raw.where(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS)
    got = {r.rule: r.violations for r in loading.constraint_violations(valid).collect()}
    assert got["key_unique"] == 1


def test_narrowing_rounds_half_away_and_cuts_trailing_spaces(spark):
    batch = _clean(spark, [
        (1, 1, at(1), {"ORDERNUMBER": "1", "PRICEEACH": "1.005", "SALES": "12.345"}),
        (1, 2, at(1), {"ORDERNUMBER": "2", "PRICEEACH": "0.004", "STATUS": "S" * 50 + "  "}),
    ])
    rows = {r.order_number: r for r in loading.narrow(loading.passing_lines(batch)).collect()}
    assert rows[1].unit_price == Decimal("1.01") and rows[1].total_amount == Decimal("12.35")
    assert rows[2].unit_price == Decimal("0.00") and rows[2].status == "S" * 50
    assert isinstance(rows[1].order_number, int)


def test_new_rows_match_keys_of_every_month(spark):
    batch = _clean(spark, [(1, 1, at(1), {"ORDERNUMBER": "1", "ORDERDATE": "1/1/2030"}),
                           (1, 2, at(1), {"ORDERNUMBER": "2"})])
    stored = table_rows(spark, [(1, 1, 1, "Other")])
    got = [(r.order_number, r.order_line_number) for r in loading.new_rows(batch, stored).collect()]
    assert got == [(2, 1)]


def test_ids_are_unique_above_the_stored_and_grow_in_feed_order(spark):
    batch = _clean(spark, [(f, n, at(f), {"ORDERNUMBER": str(10 * f + n)})
                           for f in (3, 1, 2) for n in range(1, 30)]).repartition(7)
    rows = loading.with_surrogate_id(batch, 500, spec.FEED_ORDER).select("received_at", "file_id",
                                                                         "line_no", "id").collect()
    ordered = sorted(rows, key=lambda r: (r.received_at, r.file_id, r.line_no))
    ids = [r.id for r in ordered]
    assert len(set(ids)) == len(ids) and min(ids) > 500 and ids == sorted(ids)


def test_ordinal_is_dense_in_order(spark):
    df = spark.range(0, 1000, 1, 9).select((F.col("id") * 7 % 1000).alias("k"))
    got = sorted((r.k, r.ordinal) for r in loading.ordinal(df, ["k"]).collect())
    assert [o for _, o in got] == list(range(1, 1001))


def test_append_inserts_unseen_keys_and_a_replay_inserts_nothing(spark):
    path = new_work_dir(spark, "test-append")
    stored_table.create_table(spark, path, table_rows(spark, [(1, 100, 1, "Stored")]))
    batch = loading.narrow(_clean(spark, [(1, 1, at(1), {"STATUS": "New"}),
                                          (1, 2, at(1), {"ORDERLINENUMBER": "2"})]))
    first = loading.idempotent_append(spark, batch, path, at=dt.datetime(2024, 7, 1))
    again = loading.idempotent_append(spark, batch, path)
    assert first == {"batch_rows": 2, "inserted": 1, "skipped": 1, "table_rows": 2}
    assert again == {"batch_rows": 2, "inserted": 0, "skipped": 2, "table_rows": 2}
    table = stored_table.read_stored(spark, path)
    stored = table.where("order_line_number = 1").first()
    assert stored.status == "Stored" and stored.id == 1
    new = table.where("order_line_number = 2").first()
    assert new.id > 1 and new.created_at == dt.datetime(2024, 7, 1)


def test_a_batch_breaking_a_rule_fails_whole_and_writes_nothing(spark):
    import pytest

    path = new_work_dir(spark, "test-gate")
    stored_table.create_table(spark, path, table_rows(spark, [(1, 100, 1, "Stored")]))
    raw = cleaning.tag_lines(feed(spark, [(1, 1, at(1), {"ORDERNUMBER": "5"}),
                                          (1, 2, at(1), {"ORDERNUMBER": "5"})]))
    repeated = loading.narrow(raw.where(F.col("reason").isNull()).select(*cleaning.CLEAN_COLUMNS))
    with pytest.raises(ValueError, match="key_unique"):
        loading.idempotent_append(spark, repeated, path)
    assert stored_table.read_stored(spark, path).count() == 1
