"""A fourteen-line feed covering every rejection cause, and its expected results.

The lines are made up for the tests.  NOTE holds each line's expected
outcome; the key (5, 3) is kept from its second appearance because the
first is out of range; the cancelled order still counts as revenue.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

GOLDEN_CSV = '''ORDERNUMBER,ORDERLINENUMBER,ORDERDATE,STATUS,PRODUCTCODE,PRODUCTLINE,CUSTOMERNAME,COUNTRY,QUANTITYORDERED,PRICEEACH,SALES,DEALSIZE,NOTE
1,1,1/6/2003 0:00,Shipped,P1,Cars,Acme,USA,10,10.00,100.00,Small,kept
1,2,1/6/2003,Shipped,P2,Ships,Acme,USA,4,25.00,100.00,Small,kept
2,1,2003-02-24,Cancelled,P1,Cars,"Café ""Sol"", SA",Spain,5,10.00,50.00,Small,kept
3,1,"Apr 2, 2003",,P3,,,NA,2,1.005,200.00,,kept
4,1,garbage,Shipped,,Cars,Acme,USA,1,1.00,1.00,Small,bad_date
4,2,,Shipped,P1,Cars,Acme,USA,1,1.00,1.00,Small,bad_date
4,3,2/30/2003,Shipped,P1,Cars,Acme,USA,1,1.00,1.00,Small,bad_date
5,1,5/1/2003,Shipped,,Cars,Bolt,USA,1,1.00,1.00,Small,null_critical
5,2,5/1/2003,Shipped,P1,Cars,Bolt,USA,abc,1.00,1.00,Small,bad_number
5,3,5/1/2003,Shipped,P1,Cars,Bolt,USA,0,1.00,1.00,Small,out_of_range
5,4,5/1/2003,Shipped,P1,Cars,Bolt,USA,1,-0.004,1.00,Small,out_of_range
1,1,1/7/2003,Shipped,P9,Cars,Acme,USA,99,9.00,891.00,Large,duplicate
5,3,5/1/2003,Shipped,P4,Trains,Bolt,USA,3.0,0,0,Small,kept
6,1,6/15/2003,Shipped,P2,Ships,Bolt,USA,2,25.00,50.00,Medium,kept
'''

EXPECTED = {
    "monthly_sales": [
        (dt.date(2003, 1, 1), 1, 14, D("200.00"), D("100.00"), 2),
        (dt.date(2003, 2, 1), 1, 5, D("50.00"), D("50.00"), 1),
        (dt.date(2003, 4, 1), 1, 2, D("200.00"), D("200.00"), 1),
        (dt.date(2003, 5, 1), 1, 3, D("0.00"), D("0.00"), 1),
        (dt.date(2003, 6, 1), 1, 2, D("50.00"), D("50.00"), 1),
    ],
    "top_products": [
        ("P3", "Uncategorized", 1, 2, D("200.00"), D("1.01"), D("100.00")),
        ("P1", "Cars", 2, 15, D("150.00"), D("10.00"), D("10.00")),
        ("P2", "Ships", 2, 6, D("150.00"), D("25.00"), D("25.00")),
        ("P4", "Trains", 1, 3, D("0.00"), D("0.00"), D("0.00")),
    ],
    "top_customers": [
        ("Acme", "USA", 1, 14, D("200.00"), D("100.00"), D("200.00")),
        ("Unknown Customer", "Unknown", 1, 2, D("200.00"), D("200.00"), D("200.00")),
        ("Bolt", "USA", 2, 5, D("50.00"), D("25.00"), D("25.00")),
        ('Café "Sol", SA', "Spain", 1, 5, D("50.00"), D("50.00"), D("50.00")),
    ],
    "sales_by_country": [
        ("USA", 3, 2, 19, D("250.00"), D("62.50"), D("50.00")),
        ("Unknown", 1, 1, 2, D("200.00"), D("200.00"), D("40.00")),
        ("Spain", 1, 1, 5, D("50.00"), D("50.00"), D("10.00")),
    ],
    "monthly_growth": [
        (dt.date(2003, 1, 1), D("200.00"), 1, None, None, None),
        (dt.date(2003, 2, 1), D("50.00"), 1, D("200.00"), D("-150.00"), D("-75.00")),
        (dt.date(2003, 4, 1), D("200.00"), 1, D("50.00"), D("150.00"), D("300.00")),
        (dt.date(2003, 5, 1), D("0.00"), 1, D("200.00"), D("-200.00"), D("-100.00")),
        (dt.date(2003, 6, 1), D("50.00"), 1, D("0.00"), D("50.00"), None),
    ],
    "deal_size_mix": [
        ("Small", 4, 3, 3, 22, D("250.00"), D("62.50"), D("50.00"), D("66.67")),
        ("Unknown", 1, 1, 1, 2, D("200.00"), D("200.00"), D("40.00"), D("16.67")),
        ("Medium", 1, 1, 1, 2, D("50.00"), D("50.00"), D("10.00"), D("16.67")),
    ],
    "product_line_ranking": [
        (1, "Uncategorized", 1, 1, 1, 2, D("200.00"), D("200.00"), D("40.00"), D("200.00")),
        (2, "Cars", 2, 2, 1, 15, D("150.00"), D("75.00"), D("30.00"), D("150.00")),
        (2, "Ships", 2, 2, 1, 6, D("150.00"), D("75.00"), D("30.00"), D("150.00")),
        (4, "Trains", 1, 1, 1, 3, D("0.00"), D("0.00"), D("0.00"), D("0.00")),
    ],
    "table_stats": [(6, dt.date(2003, 1, 6), dt.date(2003, 6, 15), D("500.00"), 4, 4)],
}


def golden_feed(spark):
    """The golden lines as a landed feed: one file, lines numbered from 1."""
    import csv
    import io

    from pyspark.sql import functions as F

    from salesmart import spec

    reader = csv.reader(io.StringIO(GOLDEN_CSV))
    header = next(reader)
    rows = []
    for i, rec in enumerate(reader, start=1):
        values = {h: (v if v != "" else None) for h, v in zip(header, rec)}
        rows.append((1, i, dt.datetime(2003, 7, 1), *[values.get(c) for c in spec.FEED_COLUMNS],
                     values["NOTE"]))
    schema = ("file_id bigint, line_no bigint, received_at timestamp, "
              + ", ".join(f"{c} string" for c in spec.FEED_COLUMNS) + ", NOTE string")
    return spark.createDataFrame(rows, schema).withColumn("received_at", F.col("received_at"))
