"""The star schema gives the flat rows back, and the catalog equals a plain look at each column."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from salesmart.operators.catalog import data_catalog
from salesmart.plans.star_schema import read_star_schema, write_star_schema
from salesmart.session import new_work_dir
from salesmart.sources.tables import read_order_lines


def test_star_joins_back_to_the_flat_table(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        table = read_order_lines(spark, os.path.join(data_dir, scale))
        path = write_star_schema(spark, table, new_work_dir(spark, "star"))
        assert not {"product_code", "product_line", "customer_name", "country"} & set(spark.read.parquet(f"{path}/facts").columns)
        rows = read_star_schema(spark, path).collect()
        assert sorted(map(str, (r[:-2] for r in rows))) == sorted(str(tuple(r)) for r in table.collect())
        for key, columns in (("product_key", ("product_code", "product_line")), ("customer_key", ("customer_name", "country"))):
            pairs = {(r[key], *(r[c] for c in columns)) for r in rows}
            assert len(pairs) == len({p[0] for p in pairs}) == len({p[1:] for p in pairs})
            assert all(p[0] is not None for p in pairs)


def test_catalog_of_known_values(spark):
    schema = "k int, name string, price decimal(20,8), day date, seen timestamp, local timestamp_ntz, body binary, gone string"
    rows = [(-3, "é", Decimal("0.00000001"), dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 5), dt.datetime(2024, 1, 1, 5, 0, 0, 120), b"x", None),
            (12, "", Decimal("7"), None, dt.datetime(2024, 1, 1, 6), None, b"x", None), (12, "Z", None, None, None, None, b"y", None)]
    found = data_catalog({"t": spark.createDataFrame(rows, schema), "empty": spark.createDataFrame([], "a int")})
    assert [tuple(r)[1:] for r in found.orderBy("table_name", "ordinal_position").collect()] == [
        ("a", 1, "int", 0, 0, 0, None, None),
        ("k", 1, "int", 3, 0, 2, "-3", "12"), ("name", 2, "string", 3, 0, 3, "", "é"),
        ("price", 3, "decimal(20,8)", 3, 1, 2, "0.00000001", "7.00000000"), ("day", 4, "date", 3, 2, 1, "2024-02-29", "2024-02-29"),
        ("seen", 5, "timestamp", 3, 1, 2, "2024-01-01 05:00:00.000000", "2024-01-01 06:00:00.000000"),
        ("local", 6, "timestamp_ntz", 3, 2, 1, "2024-01-01 05:00:00.000120", "2024-01-01 05:00:00.000120"),
        ("body", 7, "binary", 3, 0, 2, None, None), ("gone", 8, "string", 3, 3, 0, None, None)]
