"""Quality queries against brute-force pandas versions over the table copy with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from salesmart import jobs, spec


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _markers(v):
    return None if v is None or v in spec.NULL_MARKERS else v


def _normal(v: str) -> str:
    lowered = unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).lower())
    return " ".join(lowered.split())


def test_text_variants_match_a_brute_force(spark, odd):
    feed = pd.read_parquet(os.path.join(odd, "order_feed.parquet")).drop_duplicates(["file_id", "line_no"])
    want = {}
    for col in ["STATUS", "PRODUCTCODE", "PRODUCTLINE", "CUSTOMERNAME", "COUNTRY", "DEALSIZE"]:
        values = feed[col].map(_markers).dropna()
        groups = {}
        for v, n in values.value_counts().items():
            entry = groups.setdefault(_normal(v), [set(), 0])
            entry[0].add(v)
            entry[1] += int(n)
        for form, (raw, n) in groups.items():
            if len(raw) >= 2:
                want[(col, form)] = (sorted(raw, key=lambda s: s.encode("utf-8")), n)
    got = {(r.column_name, r.normal_form): (r.variants, r.lines)
           for r in jobs.text_variants(spark, odd).collect()}
    assert got == want


def test_late_arrivals_match_a_brute_force(spark, odd):
    kept = jobs.clean_feed(spark, odd).toPandas()
    kept["lag"] = [(r.astimezone(dt.timezone.utc).date() if r.tzinfo else r.date()) - d
                   for r, d in zip(kept["received_at"], kept["order_date"])]
    kept["lag"] = kept["lag"].map(lambda x: x.days)
    kept["month"] = kept["order_date"].map(lambda d: d.replace(day=1))
    got = {r.sales_month: r for r in jobs.late_arrivals(spark, odd).collect()}
    for month, grp in kept.groupby("month"):
        late = grp[grp["lag"] > 31]
        revenue = sum((Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in late["total_amount"]),
                      Decimal("0.00"))
        r = got[month]
        assert (r.lines, r.late_lines, r.late_revenue, r.max_lag_days) == \
            (len(grp), len(late), revenue, int(grp["lag"].max()))
    assert len(got) == kept["month"].nunique()


def test_sender_counts_add_up_to_the_summary(spark, odd):
    rows = jobs.sender_quality(spark, odd).collect()
    summary = jobs.cleaning_summary(spark, odd).first()
    assert sum(r.lines for r in rows) == summary.initial_rows
    assert sum(r.kept for r in rows) == summary.final_rows
    for cause in spec.REJECT_CAUSES:
        assert sum(r[cause] for r in rows) == summary[cause], cause


def test_duplicate_key_conflicts_match_a_brute_force(spark, odd):
    from salesmart.operators import cleaning

    tagged = cleaning.tag_lines(spark.read.parquet(os.path.join(odd, "order_feed.parquet")))
    valid = tagged.where("reason is null").select(*cleaning.CLEAN_COLUMNS).toPandas() \
        .drop_duplicates(["file_id", "line_no"])
    version_cols = ["order_date", "status", "product_code", "product_line", "customer_name", "country",
                    "quantity", "unit_price", "total_amount", "deal_size"]
    valid["_v"] = valid[version_cols].astype(str).agg("|".join, axis=1)
    want = {}
    for key, grp in valid.groupby(["order_number", "order_line_number"]):
        if grp["_v"].nunique() >= 2:
            first = grp.sort_values(["received_at", "file_id", "line_no"]).iloc[0]
            want[key] = (len(grp), grp["_v"].nunique(), first["file_id"], first["line_no"])
    got = {(r.order_number, r.order_line_number): (r.lines, r.versions, r.kept_file_id, r.kept_line_no)
           for r in jobs.duplicate_key_conflicts(spark, odd).collect()}
    assert got == want


def test_resend_conflicts_match_a_brute_force(spark, odd):
    kept = jobs.clean_feed(spark, odd).toPandas()
    stored = pd.read_parquet(os.path.join(odd, "order_lines.parquet"))
    merged = kept.merge(stored, on=["order_number", "order_line_number"], suffixes=("", "_s"))
    cols = ["order_date", "status", "product_code", "product_line", "customer_name", "country",
            "quantity", "unit_price", "total_amount", "deal_size"]

    def same(a, b):
        if pd.isna(a) and pd.isna(b):
            return True
        if pd.isna(a) or pd.isna(b):
            return False
        if isinstance(a, Decimal):
            return a.quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal(b)
        return a == b

    want = {}
    for r in merged.itertuples(index=False):
        row = r._asdict()
        diff = [c for c in cols if not same(row[c], row[c + "_s"])]
        if diff:
            want[(row["order_number"], row["order_line_number"])] = diff
    got = {(r.order_number, r.order_line_number): r.differing
           for r in jobs.resend_conflicts(spark, odd).collect()}
    assert got == want


def test_approximate_counts_are_within_five_percent(spark, odd):
    exact = {r.sales_month: (r.total_orders,) for r in jobs.monthly_sales(spark, odd).collect()}
    for r in jobs.approx_monthly_distinct(spark, odd).collect():
        assert abs(r.approx_orders - exact[r.sales_month][0]) <= 0.05 * exact[r.sales_month][0]
    by_country = {r.country: (r.unique_customers, r.total_orders)
                  for r in jobs.sales_by_country(spark, odd).collect()}
    for r in jobs.approx_distinct_by_country(spark, odd).collect():
        customers, orders = by_country[r.country]
        assert abs(r.approx_customers - customers) <= 0.05 * max(customers, 1)
        assert abs(r.approx_orders - orders) <= 0.05 * orders
