"""The fixed specification of the order-line feed and the stored table.

Everything that must hold its exact value for results to be right lives
here: header names, renames, defaults, null markers, date layouts, text
limits and the stored schema.  Operators take these as default arguments,
so callers with another feed can pass their own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 columns of a delivered feed file, in the order the landing step
# stores them.
FEED_COLUMNS = [
    "ORDERNUMBER", "QUANTITYORDERED", "PRICEEACH", "ORDERLINENUMBER", "SALES",
    "ORDERDATE", "STATUS", "QUARTER", "MONTHNUM", "YEARNUM", "PRODUCTLINE",
    "LISTPRICE", "PRODUCTCODE", "CUSTOMERNAME", "PHONENUMBER", "STREET1",
    "STREET2", "TOWN", "PROVINCE", "ZIPCODE", "COUNTRY", "SALESREGION",
    "CONTACTSURNAME", "CONTACTGIVENNAME", "DEALSIZE",
]

# The twelve feed headers the load needs, and the table column each becomes.
RENAMES = {
    "ORDERNUMBER": "order_number",
    "ORDERLINENUMBER": "order_line_number",
    "ORDERDATE": "order_date",
    "STATUS": "status",
    "PRODUCTCODE": "product_code",
    "PRODUCTLINE": "product_line",
    "CUSTOMERNAME": "customer_name",
    "COUNTRY": "country",
    "QUANTITYORDERED": "quantity",
    "PRICEEACH": "unit_price",
    "SALES": "total_amount",
    "DEALSIZE": "deal_size",
}
REQUIRED_COLUMNS = list(RENAMES)

# Strings that spreadsheet exports write for a missing value.  A field equal
# to one of them, exactly and case-sensitively, is read as null.
NULL_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "nan",
    "n/a", "null",
]

# Defaults for the optional text columns when the feed leaves them empty.
DEFAULTS = {
    "status": "Unknown",
    "product_line": "Uncategorized",
    "customer_name": "Unknown Customer",
    "country": "Unknown",
    "deal_size": "Unknown",
}
OPTIONAL_TEXT = list(DEFAULTS)

# A line missing any of these cannot be stored.
CRITICAL_COLUMNS = [
    "order_number", "order_line_number", "product_code",
    "quantity", "unit_price", "total_amount",
]
KEY = ["order_number", "order_line_number"]
WHOLE_NUMBER_COLUMNS = ["order_number", "order_line_number", "quantity"]
MONEY_COLUMNS = ["unit_price", "total_amount"]

# Rejection causes in the order the cleaning applies them; a line is charged
# to the first one it fails.
REJECT_CAUSES = [
    "bad_date", "null_critical", "fractional_integer", "bad_number",
    "out_of_range", "duplicate",
]

# Feed order: "first" always means first in this order.
FEED_ORDER = ["received_at", "file_id", "line_no"]

# Longest text, in characters, that each stored text column accepts.
TEXT_LIMITS = {
    "status": 50,
    "product_code": 50,
    "product_line": 100,
    "country": 100,
    "customer_name": 255,
    "deal_size": 20,
}

INT32_MIN = -2147483648
INT32_MAX = 2147483647
# decimal(10,2) holds values below 10^8.
MONEY_LIMIT = 100000000

# Order-date layouts, tried in this order.  Month comes first, so the
# day-first layout is reached only when month-first gives no real date.
DATE_LAYOUTS = [
    "M/d/yyyy H:mm",
    "M/d/yyyy",
    "yyyy-M-d",
    "M/d/yyyy H:mm:ss",
    "yyyy/M/d",
    "yyyyMMdd",
    "MMM d, yyyy",
    "d/M/yyyy",
    "iso-timestamp",
]

# Cleaned, still wide types: whole numbers as bigint, money exact.
WIDE_DECIMAL = T.DecimalType(38, 18)

# The stored fact table, in declared column order, with declared
# nullability.  Parquet does not enforce NOT NULL, so the flag is kept here
# and reported from here.
TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("order_number", T.IntegerType(), False),
    T.StructField("order_line_number", T.IntegerType(), False),
    T.StructField("order_date", T.DateType(), False),
    T.StructField("status", T.StringType(), True),
    T.StructField("product_code", T.StringType(), False),
    T.StructField("product_line", T.StringType(), True),
    T.StructField("customer_name", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(10, 2), True),
    T.StructField("total_amount", T.DecimalType(10, 2), True),
    T.StructField("deal_size", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
])
TABLE_COLUMNS = [f.name for f in TABLE_SCHEMA.fields]
# Columns a load supplies; id and created_at are generated.
LOAD_COLUMNS = [c for c in TABLE_COLUMNS if c not in ("id", "created_at")]
