"""Precomputed figures for dashboards: sales by every mix of dimensions, and products bought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleaning import computed_once

DIMENSIONS = ["sales_month", "country", "product_line", "deal_size"]
#: Each subset of the dimensions is the beginning of one of these.
SORT_ORDERS = [
    ["sales_month", "country", "product_line", "deal_size"], ["country", "product_line", "deal_size"],
    ["product_line", "deal_size", "sales_month"], ["deal_size", "sales_month", "country"],
    ["sales_month", "product_line"], ["country", "deal_size"],
]
#: Products of one order that are paired in one row; larger orders are cut into parts of about this size.
PART = 64


def dashboard_cube(table: DataFrame) -> DataFrame:
    """Sales figures for each subset of month, country, product line and deal size, subtotals included.

    `grouped_by` names the subset, which tells a subtotal from a null in the data.  Sums start from the
    finest groups.  For the distinct counts each order or customer is looked at once, with all groups it
    is in, so no rows are repeated for each subset before they are counted.
    """
    lines = table.withColumn("sales_month", F.trunc("order_date", "month"))
    subset = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]).alias("grouped_by")
    sums = lines.groupBy(*DIMENSIONS).agg(
        F.sum("quantity").alias("units"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue"), F.count("*").alias("lines")) \
        .cube(*DIMENSIONS).agg(subset, F.sum("units").alias("total_units_sold"),
                               F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"), F.sum("lines").alias("total_order_lines"))
    parts = sums.unionByName(distinct_counts(lines, "order_number", "total_orders"), allowMissingColumns=True) \
        .unionByName(distinct_counts(lines, "customer_name", "unique_customers"), allowMissingColumns=True)
    # One row of each part has the same key; a grouping treats nulls as equal, which a join doesn't.
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("total_orders", "unique_customers")]
    return parts.groupBy("grouped_by", *DIMENSIONS).agg(
        *counts, *[F.max(c).alias(c) for c in ("total_units_sold", "total_revenue", "total_order_lines")]).where("total_order_lines > 0")


def distinct_counts(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-null values of `column` in each group of each subset of the dimensions, where there are any.

    A value's finest groups are gathered and sorted.  In a sort order that begins with the subset, its groups
    of that subset are where the beginning changes.  A value is never in more groups than there are finest groups.
    """
    values = lines.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("groups"))
    for i, order in enumerate(SORT_ORDERS):
        values = values.withColumn(f"sorted_{i}", F.sort_array(F.transform("groups", _reordered(order))))
    values = computed_once(values.select(*[f"sorted_{i}" for i in range(len(SORT_ORDERS))]))
    found = {}
    for i, order in enumerate(SORT_ORDERS):
        for size in range(len(order) + 1):
            found.setdefault(frozenset(order[:size]), _beginnings(F.col(f"sorted_{i}"), order[:size]))
    return values.select(F.explode(F.flatten(F.array(*found.values()))).alias("group")).select("group.*") \
        .groupBy("grouped_by", *DIMENSIONS).agg(F.count("*").alias(name))


def _reordered(order: list[str]) -> Callable[[Column], Column]:
    return lambda group: F.struct(*[group[d].alias(d) for d in order])


def _beginnings(groups: Column, subset: list[str]) -> Column:
    """The different groups of a subset in an array of groups that is sorted by it first."""
    def changed(group: Column, at: Column) -> Column:
        before = F.get(groups, at - 1)
        same = at > 0
        for d in subset:
            same = same & group[d].eqNullSafe(before[d])
        return ~same

    name = F.lit(",".join(d for d in DIMENSIONS if d in subset)).alias("grouped_by")
    return F.transform(F.filter(groups, changed) if subset else F.slice(groups, 1, 1), lambda group: F.struct(
        name, *[(group[d] if d in subset else F.lit(None).cast("date" if d == "sales_month" else "string")).alias(d) for d in DIMENSIONS]))


def products_ordered_together(table: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of products found in one order, with their numbers of orders and the lift over chance.

    An order's products are gathered in parts of about `part` products.  Most orders are one part, whose
    pairs are formed in place.  Those of a very large order are formed for each two of its parts, dealt
    out over all tasks.
    """
    bought = table.select("order_number", "product_code").distinct()
    sizes = bought.groupBy("order_number").agg(F.ceil(F.count("*") / part).alias("parts"))
    parts = bought.join(sizes, "order_number").groupBy(
        "order_number", "parts", F.pmod(F.xxhash64("product_code"), F.col("parts")).alias("part")) \
        .agg(F.collect_list("product_code").alias("codes"))
    large = parts.where("parts > 1")
    across = large.select("order_number", "part", F.col("codes").alias("first")) \
        .join(large.select("order_number", F.col("part").alias("other"), F.col("codes").alias("second")), "order_number") \
        .where("part < other").repartition("order_number", "part", "other").select("first", "second")
    within = parts.select(F.col("codes").alias("first"), F.col("codes").alias("second"))

    def pairs(lists: DataFrame, condition: str) -> DataFrame:
        return lists.select(F.explode("first").alias("a"), "second").select("a", F.explode("second").alias("b")).where(condition) \
            .select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"))

    together = pairs(within, "a < b").unionByName(pairs(across, "a != b")) \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = bought.groupBy("product_code").agg(F.count("*").alias("orders"))
    total = sizes.agg(F.count("*").alias("all_orders"))
    return together.join(orders.select(F.col("product_code").alias("product_a"), F.col("orders").alias("orders_a")), "product_a") \
        .join(orders.select(F.col("product_code").alias("product_b"), F.col("orders").alias("orders_b")), "product_b") \
        .join(F.broadcast(total), F.lit(True)).select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
