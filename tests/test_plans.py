"""Physical plans: no Python in reports, one scan each, trims before shuffles, pruning."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from salesmart.operators import cleaning, reports
from salesmart.session import new_work_dir
from salesmart.sources import stored_table
from salesmart.sources.tables import read_order_feed, read_order_lines
from tests.builders import at, feed, table_rows


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(reports.REPORTS) + ["table_stats"])
def test_reports_run_without_python_and_scan_once(spark, data_dir, name):
    table = read_order_lines(spark, os.path.join(data_dir, "sf0.001"))
    fn = reports.table_stats if name == "table_stats" else reports.REPORTS[name]
    plan = _plan(fn(table))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan parquet") == 1, plan


def test_reports_read_only_the_columns_they_use(spark, data_dir):
    table = read_order_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(reports.monthly_sales(table))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "customer_name" not in schema and "order_date" in schema


def test_keep_first_trims_each_task_before_the_shuffle(spark, data_dir):
    feed = read_order_feed(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(cleaning.clean(cleaning.tag_lines(feed)))
    below_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in below_exchange


@pytest.mark.parametrize("most", [cleaning.BROADCAST_COPIES, 0])
def test_copies_of_wide_lines_are_dropped_and_other_lines_stay_in_place(spark, monkeypatch, most):
    monkeypatch.setattr(cleaning, "BROADCAST_COPIES", most)
    lines = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, None)], "file_id bigint, line_no bigint, text string")
    once = cleaning.distinct_stored_lines(cleaning.materialize(lines))
    assert sorted(tuple(r)[:2] for r in once.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert ("LeftAnti" in _plan(once)) == (most > 0)


def test_filters_on_the_reason_do_not_repeat_the_parse(spark, data_dir):
    feed = read_order_feed(spark, os.path.join(data_dir, "sf0.001"))
    tagged = cleaning.tag_lines(feed).where(F.col("reason").isNull())
    optimized = tagged._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.split("\n") if "Filter" in line]
    assert filters and all(len(line) < 200 for line in filters), filters


def test_range_reads_prune_month_folders(spark, data_dir):
    path = new_work_dir(spark, "test-by-month")
    stored_table.create_table(spark, path, read_order_lines(spark, os.path.join(data_dir, "sf0.001")))
    df = stored_table.read_slice(spark, path, dt.date(2020, 3, 1), dt.date(2020, 6, 1), country="USA")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(order_month" in plan
    assert "EqualTo(country,USA)" in plan
    assert df.where(~F.col("order_date").between(dt.date(2020, 3, 1), dt.date(2020, 5, 31))).count() == 0


def test_months_of_every_load_are_read_alone(spark):
    path = new_work_dir(spark, "test-months")
    stored_table.create_table(spark, path, table_rows(spark, [(1, 1, 1, "January"), (2, 2, 1, "January")]))
    later = table_rows(spark, [(3, 3, 1, "January"), (4, 4, 1, "March")]).withColumn(
        "order_date", F.when(F.col("status") == "March", F.lit(dt.date(2024, 3, 9))).otherwise(F.col("order_date")))
    assert stored_table.write_load(later, path) == 2
    march = stored_table.read_months(spark, path, [dt.date(2024, 3, 1)])
    scan = next(line for line in _plan(march).split("\n") if "FileScan" in line)
    assert "PartitionFilters: [(order_month" in scan or "PartitionFilters: [isnotnull(order_month" in scan, scan
    assert [r.id for r in march.collect()] == [4]
    assert stored_table.read_months(spark, path, [dt.date(2024, 1, 1)]).count() == 3
    assert stored_table.read_stored(spark, path).count() == 4


def test_code_of_the_tagging_is_small_enough_to_be_compiled(spark, capsys):
    # The JVM interprets a method of more than 8000 bytes.
    lines = cleaning.materialize(feed(spark, [(1, 1, at(1), {})]))
    for carry in ([], ["PHONENUMBER", "TOWN", "PROVINCE", "ZIPCODE"]):
        cleaning.tag_lines(lines, carry=carry).explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000


def test_whole_lines_are_cleaned_without_a_shuffle_of_their_text(spark):
    tagged = cleaning.tag_lines(feed(spark, [
        (2, 1, at(2), {"STATUS": "Late"}), (1, 2, at(1), {}), (1, 2, at(1), {}), (1, 3, at(1), {"STATUS": "Again"}),
        (1, 4, at(1), {"ORDERNUMBER": "101"}), (1, 5, at(1), {"ORDERNUMBER": "102", "ORDERDATE": "TBD"})]))
    kept = cleaning.clean_whole_lines(tagged)
    assert sorted(kept.collect()) == sorted(cleaning.clean(tagged).collect())
    assert kept.count() == 2 and "Exchange hashpartitioning" not in _plan(kept)
