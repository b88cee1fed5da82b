"""Each report with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest

from salesmart import jobs
from salesmart.operators import sql

SCALES = ["sf0.001", "sf0.01", "odd"]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck_for(data_dir):
    cons = {}

    def get(scale):
        if scale not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for path in glob.glob(os.path.join(data_dir, scale, "*.parquet")):
                name = os.path.basename(path)[: -len(".parquet")]
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cons[scale] = con
        return cons[scale]

    return get


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql.names())
def test_report_equals_reference_sql(spark, data_dir, duck_for, scale, name):
    got = _rows(getattr(jobs, name)(spark, os.path.join(data_dir, scale)).collect())
    want = _rows(duck_for(scale).execute(sql.reference_sql(name)).fetchall())
    assert got == want


def test_ordered_reports_keep_their_order(spark, data_dir, duck_for):
    for name in ["monthly_sales", "top_products", "sales_by_country", "product_line_ranking"]:
        got = [tuple(_norm(x) for x in r)
               for r in getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")).collect()]
        want = [tuple(_norm(x) for x in r)
                for r in duck_for("sf0.01").execute(sql.reference_sql(name)).fetchall()]
        assert got == want, name
