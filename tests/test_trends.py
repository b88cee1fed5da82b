"""Cohorts, churn scores and the revenue forecast against brute-force versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from salesmart import spec
from salesmart.operators import trends


def _table(spark, rows):
    # Made-up order lines: (order_number, line, date, customer, amount).
    full = [(i + 1, o, ln, d, "Shipped", "P1", "Cars", c, "USA", 1, Decimal("1.00"), Decimal(a),
             "Small", dt.datetime(2024, 1, 1)) for i, (o, ln, d, c, a) in enumerate(rows)]
    return spark.createDataFrame(full, spec.TABLE_SCHEMA)


ROWS = [
    (1, 1, dt.date(2023, 1, 5), "A", "10.00"), (1, 2, dt.date(2023, 1, 5), "A", "5.00"),
    (2, 1, dt.date(2023, 2, 7), "B", "20.00"), (3, 1, dt.date(2023, 3, 1), "A", "7.00"),
    (4, 1, dt.date(2023, 6, 30), "B", "1.00"), (5, 1, dt.date(2023, 6, 30), None, "3.00"),
    (6, 1, dt.date(2023, 7, 15), "C", "9.00"),
]


def test_cohorts_follow_first_order_months(spark):
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers, r.orders, r.revenue)
           for r in trends.customer_cohorts(_table(spark, ROWS)).collect()}
    assert got[(dt.date(2023, 1, 1), 0)] == (1, 1, 1, Decimal("15.00"))
    assert got[(dt.date(2023, 1, 1), 2)] == (1, 1, 1, Decimal("7.00"))
    assert got[(dt.date(2023, 2, 1), 4)] == (1, 1, 1, Decimal("1.00"))
    assert got[(dt.date(2023, 7, 1), 0)] == (1, 1, 1, Decimal("9.00"))


def test_churn_scores_match_a_brute_force(spark):
    rows = {r.customer_name: r for r in trends.customer_churn(_table(spark, ROWS)).collect()}
    as_of = max(d for _, _, d, _, _ in ROWS)
    for name in ["A", "B", "C"]:
        days = sorted({d for _, _, d, c, _ in ROWS if c == name})
        gap = (days[-1] - days[0]).days / (len(days) - 1) if len(days) > 1 else None
        silence = (as_of - days[-1]).days
        assert rows[name].days_since_last_order == silence
        assert rows[name].mean_gap_days == gap
        flagged = silence > 180 if gap is None else silence > 2 * gap
        assert rows[name].likely_churned == flagged
    assert set(rows) == {"A", "B", "C"}


def test_forecast_matches_a_least_squares_fit(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 9)]
    revenue = [100, 120, 90, 150, 160, 170, 150, 200]
    rows = [(i + 1, 1, m, "A", f"{v}.00") for i, (m, v) in enumerate(zip(months, revenue))]
    got = trends.sales_forecast(_table(spark, rows), history=6, horizon=2).collect()
    t = np.arange(-5, 1)
    slope, intercept = np.polyfit(t, revenue[-6:], 1)
    assert [r.sales_month for r in got] == [dt.date(2023, 9, 1), dt.date(2023, 10, 1)]
    for r in got:
        assert abs(r.forecast_revenue - (intercept + slope * r.step)) < 1e-6


def test_a_spike_after_equal_months_is_an_alert(spark):
    from salesmart.operators import trends

    # Made-up months: eleven of the same revenue, then one far above.
    months = spark.createDataFrame([(f"2023-{m:02d}", 100.0) for m in range(1, 12)] + [("2023-12", 90000.0)],
                                   "period string, revenue double")
    flagged = trends._flag(months, "period", "revenue", "monthly_revenue", 12, 3.0).where("is_anomaly").collect()
    assert [r.period for r in flagged] == ["2023-12"]
