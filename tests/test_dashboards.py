"""Product pairs of small and very large orders against a count of all pairs; subtotals against plain reports."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

from salesmart.operators import dashboards, reports
from tests.builders import table_rows


def test_pairs_equal_a_plain_count_with_one_huge_order(spark):
    pick = random.Random(4)
    codes = [f"P{k}" for k in range(150)] + ["p1", "P1 ", "é", "é"]
    lines = [(1, c) for c in codes * 2] + [(o, pick.choice(codes[:20])) for o in range(2, 60) for _ in range(pick.randint(1, 6))]
    table = spark.createDataFrame(lines, "order_number int, product_code string").repartition(5)
    orders = {o: {c for own, c in lines if own == o} for o, _ in lines}
    holding = Counter(c for own in orders.values() for c in own)
    together = Counter(p for own in orders.values() for p in itertools.combinations(sorted(own), 2))
    wanted = {(a, b): (n, holding[a], holding[b], n * len(orders) / (holding[a] * holding[b])) for (a, b), n in together.items()}
    for part in (dashboards.PART, 7, 1000):
        rows = dashboards.products_ordered_together(table, part).collect()
        assert len(rows) == len(wanted)
        assert {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in rows} == wanted


def test_subtotals_agree_with_the_reports_and_nulls_stay_values(spark):
    table = table_rows(spark, [(1, 1, 1, "a"), (2, 1, 2, "a"), (3, 2, 1, "b")])
    table = table.unionByName(table.selectExpr(*[f"cast(null as string) as {c}" if c in ("country", "customer_name") else c for c in table.columns]))
    cube = dashboards.dashboard_cube(table).cache()
    by_country = {r.country: (r.total_orders, r.unique_customers, r.total_revenue) for r in cube.where("grouped_by = 'country'").collect()}
    assert by_country == {r.country: (r.total_orders, r.unique_customers, r.total_revenue) for r in reports.sales_by_country(table).collect()}
    assert set(by_country) == {"USA", None} and cube.select("grouped_by").distinct().count() == 16
    total = cube.where("grouped_by = ''").first()
    assert (total.total_orders, total.unique_customers, total.total_order_lines) == (2, 1, 6)
    assert dashboards.dashboard_cube(table.where("false")).isEmpty()


def test_distinct_counts_of_every_subset_equal_a_plain_count(spark):
    pick = random.Random(7)
    days = [datetime.date(2020, 1, 3), datetime.date(2020, 1, 30), datetime.date(2020, 2, 1)]
    lines = [(pick.randrange(12), pick.choice(["a", "b", "A", None]), pick.choice(days), pick.choice(["US", "us", None]),
              pick.choice(["x", "y"]), pick.choice(["S", "L", None]), 1, None) for _ in range(200)]
    table = spark.createDataFrame(lines, "order_number int, customer_name string, order_date date, country string, "
                                         "product_line string, deal_size string, quantity int, total_amount decimal(10,2)").repartition(3)
    wanted = {}
    for order, customer, day, *others, _, _ in lines:
        for chosen in itertools.product([True, False], repeat=4):
            names = ",".join(itertools.compress(dashboards.DIMENSIONS, chosen))
            group = (names, *[v if c else None for v, c in zip([day.replace(day=1), *others], chosen)])
            orders, customers = wanted.setdefault(group, (set(), set()))
            orders.add(order)
            customers.update([customer] if customer is not None else [])
    cube = dashboards.dashboard_cube(table)
    rows = cube.collect()
    assert len(rows) == len(wanted)
    assert {(r.grouped_by, r.sales_month, r.country, r.product_line, r.deal_size): (r.total_orders, r.unique_customers) for r in rows} \
        == {group: (len(orders), len(customers)) for group, (orders, customers) in wanted.items()}
    # Only the sums of the finest groups are repeated for each subset, not the orders and customers.
    assert cube._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
