"""The analytical reports over the stored order-line table.

Each report is a function from the table to a DataFrame.  Shorthand:
orders are distinct order numbers, customers distinct non-null customer
names, lines rows, units the sum of quantity and revenue the sum of
total_amount.  Every mean, ratio and share is exact and rounded half away
from zero to two places.  Text is grouped exactly, and a null forms its own
group.

Plans: each report is one scan with partial (map-side) aggregation; a
single distinct count is planned as a two-phase aggregate on
(group, order_number), so a group holding a large share of the rows still
spreads over many reducers.  Shares of the whole table use a window over
the grouped rows, whose number is bounded by the distinct values of the
grouping column (countries, deal sizes, product lines, months), so the
table is scanned once.  Final sorts name the tie-breakers so results are
fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.exact import exact_mean, exact_percentage, exact_ratio

MONEY = "decimal(20,2)"


def _orders() -> Column:
    return F.count_distinct("order_number").alias("total_orders")


def _revenue(name: str = "total_revenue") -> Column:
    return F.sum("total_amount").cast(MONEY).alias(name)


def _units(name: str = "total_units_sold") -> Column:
    return F.sum("quantity").cast("bigint").alias(name)


def _amounts() -> Column:
    # Rows with a non-null amount: the divisor of the mean line value.
    return F.count("total_amount").alias("_amounts")


def _mean(total: str, count: str) -> Column:
    return exact_mean(F.col(total), F.col(count))


def _whole_table() -> Window:
    return Window.partitionBy()


def month_of(c: str = "order_date") -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(c), "month")


# Aggregates are computed first under plain names, and ratios are then taken
# from those columns, so each ratio's integer arithmetic refers to columns
# rather than repeating the aggregate expressions.

def monthly_sales(df: DataFrame) -> DataFrame:
    """Orders, units, revenue, mean line value and lines per month with rows."""
    grouped = df.groupBy(month_of().alias("sales_month")).agg(
        _orders(), _units(), _revenue(), _amounts(),
        F.count(F.lit(1)).alias("total_order_lines"))
    return (grouped.select("sales_month", "total_orders", "total_units_sold", "total_revenue",
                           _mean("total_revenue", "_amounts").alias("avg_order_line_value"),
                           "total_order_lines")
            .orderBy("sales_month"))


def top_products(df: DataFrame, n: int = 10) -> DataFrame:
    """The n (code, line) groups with the most revenue."""
    grouped = df.groupBy("product_code", "product_line").agg(
        F.count_distinct("order_number").alias("times_ordered"),
        _units(), _revenue(),
        F.sum("unit_price").alias("_prices"), F.count("unit_price").alias("_priced"))
    out = grouped.select(
        "product_code", "product_line", "times_ordered", "total_units_sold", "total_revenue",
        _mean("_prices", "_priced").alias("avg_unit_price"),
        exact_ratio(F.col("total_revenue"), F.col("total_units_sold"), 2, 0)
        .alias("effective_price_per_unit"))
    return (out.orderBy(F.col("total_revenue").desc_nulls_first(),
                        F.col("product_code").asc_nulls_last(),
                        F.col("product_line").asc_nulls_last())
            .limit(n))


def top_customers(df: DataFrame, n: int = 10) -> DataFrame:
    """The n (customer, country) groups with the most revenue."""
    grouped = df.groupBy("customer_name", "country").agg(
        _orders(), _units("total_units_purchased"), _revenue(), _amounts())
    out = grouped.select(
        "customer_name", "country", "total_orders", "total_units_purchased", "total_revenue",
        _mean("total_revenue", "_amounts").alias("avg_order_line_value"),
        exact_ratio(F.col("total_revenue"), F.col("total_orders"), 2, 0).alias("avg_order_value"))
    return (out.orderBy(F.col("total_revenue").desc_nulls_first(),
                        F.col("customer_name").asc_nulls_last(),
                        F.col("country").asc_nulls_last())
            .limit(n))


def _with_share(grouped: DataFrame, col: str, name: str, scale_of_col: int = 2) -> DataFrame:
    whole = f"_whole_{col}"
    with_whole = grouped.withColumn(whole, F.sum(col).over(_whole_table()))
    return with_whole.withColumn(
        name, exact_percentage(F.col(col), F.col(whole), scale_of_col, scale_of_col)).drop(whole)


def sales_by_country(df: DataFrame) -> DataFrame:
    """Revenue by country with orders, customers, units, mean and share."""
    grouped = df.groupBy("country").agg(
        _orders(), F.count_distinct("customer_name").alias("unique_customers"),
        _units(), _revenue(), _amounts())
    shared = _with_share(grouped, "total_revenue", "revenue_percentage")
    return (shared.select("country", "total_orders", "unique_customers", "total_units_sold",
                          "total_revenue", _mean("total_revenue", "_amounts").alias("avg_order_line_value"),
                          "revenue_percentage")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("country").asc_nulls_last()))


def monthly_growth(df: DataFrame) -> DataFrame:
    """Each month's revenue beside the previous month with rows."""
    monthly = df.groupBy(month_of().alias("sales_month")).agg(
        _revenue("monthly_revenue"), F.count_distinct("order_number").alias("monthly_orders"))
    by_month = Window.orderBy("sales_month")
    with_prev = monthly.withColumn("previous_month_revenue", F.lag("monthly_revenue").over(by_month))
    change = (F.col("monthly_revenue") - F.col("previous_month_revenue")).cast(MONEY)
    return (with_prev.withColumn("revenue_change", change)
            .withColumn("growth_percentage",
                        exact_percentage(F.col("revenue_change"), F.col("previous_month_revenue")))
            .orderBy("sales_month"))


def deal_size_mix(df: DataFrame) -> DataFrame:
    """Revenue and line counts per deal size, with shares of revenue and lines."""
    grouped = df.groupBy("deal_size").agg(
        F.count(F.lit(1)).alias("total_transactions"), _orders(),
        F.count_distinct("customer_name").alias("unique_customers"),
        _units(), _revenue(), _amounts())
    shared = _with_share(_with_share(grouped, "total_revenue", "revenue_percentage"),
                         "total_transactions", "transaction_percentage", 0)
    return (shared.select("deal_size", "total_transactions", "total_orders", "unique_customers",
                          "total_units_sold", "total_revenue",
                          _mean("total_revenue", "_amounts").alias("avg_transaction_value"),
                          "revenue_percentage", "transaction_percentage")
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("deal_size").asc_nulls_last()))


def product_line_ranking(df: DataFrame) -> DataFrame:
    """Product lines ranked by revenue; ties share a rank and leave a gap."""
    grouped = df.groupBy("product_line").agg(
        _orders(), F.count_distinct("customer_name").alias("unique_customers"),
        F.count_distinct("product_code").alias("unique_products"),
        _units(), _revenue(), _amounts())
    rank = F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_first())).cast("bigint")
    ranked = (_with_share(grouped, "total_revenue", "revenue_percentage")
              .withColumn("revenue_rank", rank))
    return (ranked.select("revenue_rank", "product_line", "total_orders", "unique_customers",
                          "unique_products", "total_units_sold", "total_revenue",
                          _mean("total_revenue", "_amounts").alias("avg_transaction_value"),
                          "revenue_percentage",
                          exact_ratio(F.col("total_revenue"), F.col("unique_products"), 2, 0)
                          .alias("revenue_per_product"))
            .orderBy("revenue_rank", F.col("product_line").asc_nulls_last()))


def table_stats(df: DataFrame) -> DataFrame:
    """One row: rows, first and last order date, total sales, customers, lines."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("order_date").alias("earliest_date"),
        F.max("order_date").alias("latest_date"),
        _revenue("total_sales"),
        F.count_distinct("customer_name").alias("unique_customers"),
        F.count_distinct("product_line").alias("product_lines"),
    )


REPORTS = {
    "monthly_sales": monthly_sales,
    "top_products": top_products,
    "top_customers": top_customers,
    "sales_by_country": sales_by_country,
    "monthly_growth": monthly_growth,
    "deal_size_mix": deal_size_mix,
    "product_line_ranking": product_line_ranking,
}


def run_all(df: DataFrame) -> DataFrame:
    """The seven fixed reports in one run, one row per report row.

    Each row is kept whole as JSON beside the report's name and its position
    in the report's order.  Positions come from a window over one report's
    result, which is bounded by its number of groups or its row limit.
    """
    parts = []
    for name, report in REPORTS.items():
        out = report(df)
        order = [F.col(c) for c in out.columns]
        ranked = out.withColumn("_row", F.to_json(F.struct(*order), {"ignoreNullFields": "false"}))
        keys = _report_order()[name]
        w = Window.orderBy(*keys)
        parts.append(ranked.select(F.lit(name).alias("report"),
                                   F.row_number().over(w).alias("position"),
                                   F.col("_row").alias("row")))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return combined.orderBy("report", "position")


def _report_order() -> dict[str, list[Column]]:
    return {
        "monthly_sales": [F.col("sales_month")],
        "top_products": [F.col("total_revenue").desc_nulls_first(), F.col("product_code").asc_nulls_last(),
                         F.col("product_line").asc_nulls_last()],
        "top_customers": [F.col("total_revenue").desc_nulls_first(), F.col("customer_name").asc_nulls_last(),
                          F.col("country").asc_nulls_last()],
        "sales_by_country": [F.col("total_revenue").desc_nulls_first(), F.col("country").asc_nulls_last()],
        "monthly_growth": [F.col("sales_month")],
        "deal_size_mix": [F.col("total_revenue").desc_nulls_first(), F.col("deal_size").asc_nulls_last()],
        "product_line_ranking": [F.col("revenue_rank"), F.col("product_line").asc_nulls_last()],
    }
