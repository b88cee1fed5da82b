"""Laws of the cleaning and the reports over the shared tables."""

from __future__ import annotations

import os


from salesmart import jobs
from salesmart.operators import cleaning, quality
from salesmart.sources.tables import read_order_feed


def test_clean_feed_does_not_depend_on_partitioning(spark, data_dir):
    feed = read_order_feed(spark, os.path.join(data_dir, "odd"))
    one = cleaning.clean(cleaning.tag_lines(feed.coalesce(1)))
    many = cleaning.clean(cleaning.tag_lines(feed.repartition(7, "line_no")))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_kept_and_rejected_lines_are_all_lines_once(spark, data_dir):
    feed = read_order_feed(spark, os.path.join(data_dir, "odd"))
    tagged = cleaning.materialize(cleaning.tag_lines(feed))
    kept = cleaning.clean(tagged).select(*cleaning.LINE_ID)
    rejected = quality.rejected_lines(tagged).select(*cleaning.LINE_ID)
    both = kept.unionByName(rejected)
    lines = feed.select(*cleaning.LINE_ID).distinct()
    assert both.count() == both.distinct().count() == lines.count()
    assert both.exceptAll(lines).count() == 0
    keys = cleaning.clean(tagged).select("order_number", "order_line_number")
    assert keys.count() == keys.distinct().count()


def test_grouped_revenue_adds_up_to_the_table_total(spark, data_dir):
    for scale in ["sf0.01", "odd"]:
        rows = jobs.report_reconciliation(spark, os.path.join(data_dir, scale)).collect()
        assert {r.report for r in rows} == {"monthly_sales", "sales_by_country", "deal_size_mix",
                                            "product_line_ranking"}
        assert all(r.difference == 0 for r in rows), rows


def test_cause_counts_add_up(spark, data_dir):
    row = jobs.cleaning_summary(spark, os.path.join(data_dir, "odd")).first()
    causes = [row[c] for c in ["bad_date", "null_critical", "fractional_integer", "bad_number",
                               "out_of_range", "duplicate"]]
    assert sum(causes) == row.rows_removed == row.initial_rows - row.final_rows
