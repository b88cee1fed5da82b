"""Customer cohorts and segments, and revenue alerts, over the stored table and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import spec
from salesmart.functions.exact import exact_percentage
from salesmart.operators import reports
from salesmart.operators.cleaning import materialize
from salesmart.operators.loading import ordinal
from salesmart.operators.quality import utc_date


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per (cohort_month, months_since): customers of the cohort active
    that month, their orders and revenue, the cohort's size and the share
    still active (exact, two places).  The first-order month comes from a
    per-customer aggregate (map-side partial), joined back by customer;
    Spark broadcasts that side when it is small and splits a customer
    holding many lines with skew-join handling otherwise.
    """
    named = df.where(F.col("customer_name").isNotNull()) \
        .withColumn("_month", reports.month_of())
    first = named.groupBy("customer_name").agg(F.min("_month").alias("cohort_month"))
    joined = named.join(first, "customer_name")
    active = joined.withColumn("months_since", F.months_between("_month", "cohort_month").cast("int"))
    grid = active.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("customer_name").alias("active_customers"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("total_amount").cast(reports.MONEY).alias("revenue"))
    size = grid.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return (grid.join(size, "cohort_month")
            .withColumn("retention_percentage",
                        exact_percentage(F.col("active_customers"), F.col("cohort_size"), 0, 0))
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    "retention_percentage", "orders", "revenue")
            .orderBy("cohort_month", "months_since"))


def _flag(series: DataFrame, period: str, value: str, kind: str, window: int, z_limit: float) -> DataFrame:
    # Trailing statistics over earlier periods only; one row per period, so
    # the window's single partition is bounded by the number of periods.
    trailing = Window.orderBy(period).rowsBetween(-window, -1)
    v = F.col(value).cast("double")
    stats = series.withColumn("baseline_mean", F.avg(v).over(trailing)) \
        .withColumn("baseline_std", F.stddev_samp(v).over(trailing)) \
        .withColumn("history", F.count(v).over(trailing))
    z = (v - F.col("baseline_mean")) / F.col("baseline_std")
    scored = stats.withColumn("z_score", F.when((F.col("history") >= 3) & (F.col("baseline_std") > 0), z))
    return scored.select(
        F.lit(kind).alias("kind"), F.col(period).alias("period"), v.alias("value"),
        "baseline_mean", "baseline_std", "z_score",
        F.coalesce(F.abs(F.col("z_score")) > z_limit,
                   (F.col("history") >= 3) & (F.col("baseline_std") == 0) & (v != F.col("baseline_mean")),
                   F.lit(False)).alias("is_anomaly"))


def revenue_anomalies(table: DataFrame, tagged_feed: DataFrame, window: int = 12,
                      z_limit: float = 3.0) -> DataFrame:
    """Monthly revenue and daily reject rates far from their trailing baseline.

    A period is flagged when its value lies more than `z_limit` standard
    deviations from the mean of the `window` periods before it (at least
    three needed), or differs at all from periods that were all the same.  Reject rate is the share of distinct feed lines a
    row-local rule removed, per UTC arrival day.
    """
    monthly = table.groupBy(reports.month_of().alias("period")).agg(
        F.sum("total_amount").alias("revenue"))
    daily = (tagged_feed.withColumn("period", utc_date(F.col("received_at")))
             .groupBy("period", "reason").agg(F.count_distinct("file_id", "line_no").alias("_n"))
             .groupBy("period").agg(
                 (F.sum(F.when(F.col("reason").isNotNull(), F.col("_n")).otherwise(0))
                  / F.sum("_n")).alias("reject_rate")))
    return (_flag(monthly, "period", "revenue", "monthly_revenue", window, z_limit)
            .unionByName(_flag(daily, "period", "reject_rate", "daily_reject_rate", window, z_limit))
            .orderBy("kind", "period"))


def customer_churn(df: DataFrame, single_order_days: int = 180, gap_factor: float = 2.0) -> DataFrame:
    """Customers scored by their risk of ordering no more.

    Per customer (non-null name): first and last order date, orders, the
    mean gap between orders, days since the last order (to the table's
    last order date), and risk = days since last order / mean gap.  A
    customer is flagged when that silence exceeds `gap_factor` mean gaps,
    or `single_order_days` for a customer with one order day.  One
    aggregate per customer (map-side partial), then one row of table-wide
    context broadcast by size; no per-customer window.
    """
    named = df.where(F.col("customer_name").isNotNull())
    per_customer = named.groupBy("customer_name").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("order_date").alias("order_days"),
        F.sum("total_amount").cast(reports.MONEY).alias("revenue"))
    as_of = df.agg(F.max("order_date").alias("as_of_date"))
    # as_of is a one-row aggregate: broadcasting it has a fixed size.
    scored = per_customer.withColumn("_one", F.lit(1)).join(
        F.broadcast(as_of.withColumn("_one", F.lit(1))), "_one").drop("_one")
    span = F.datediff("last_order_date", "first_order_date")
    gap = F.when(F.col("order_days") > 1, span / (F.col("order_days") - 1))
    silence = F.datediff("as_of_date", "last_order_date")
    out = (scored.withColumn("mean_gap_days", gap.cast("double"))
           .withColumn("days_since_last_order", silence)
           .withColumn("churn_risk", F.when(F.col("mean_gap_days") > 0,
                                            F.col("days_since_last_order") / F.col("mean_gap_days")))
           .withColumn("likely_churned", F.when(F.col("mean_gap_days").isNull(),
                                                F.col("days_since_last_order") > single_order_days)
                       .otherwise(F.col("days_since_last_order") > gap_factor * F.col("mean_gap_days"))))
    return out.select("customer_name", "first_order_date", "last_order_date", "orders", "revenue",
                      "mean_gap_days", "days_since_last_order", "churn_risk", "likely_churned") \
        .orderBy(F.col("churn_risk").desc_nulls_last(), "customer_name")


def sales_forecast(df: DataFrame, history: int = 12, horizon: int = 3) -> DataFrame:
    """Monthly revenue forecast by a least-squares trend over recent months.

    The trend is fitted on the last `history` months with rows and carried
    `horizon` months past the last one.  The monthly series has one row per
    month, so the fit runs on a bounded frame; the table is scanned once.
    """
    monthly = (df.groupBy(reports.month_of().alias("sales_month"))
               .agg(F.sum("total_amount").alias("revenue")))
    last = monthly.agg(F.max("sales_month").alias("_last"))
    # last is a one-row aggregate: broadcasting it has a fixed size.
    indexed = (monthly.withColumn("_one", F.lit(1))
               .join(F.broadcast(last.withColumn("_one", F.lit(1))), "_one")
               .withColumn("t", F.months_between("sales_month", "_last").cast("int"))
               .where(F.col("t") > -history))
    v = F.col("revenue").cast("double")
    fit = indexed.agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg(v).alias("mv"),
                      F.covar_pop(F.col("t").cast("double"), v).alias("c"),
                      F.var_pop(F.col("t").cast("double")).alias("vt"),
                      F.max("_last").alias("_last"))
    slope = F.when(F.col("vt") > 0, F.col("c") / F.col("vt")).otherwise(F.lit(0.0))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    forecast = steps.withColumn("slope", slope).select(
        F.add_months("_last", F.col("step")).alias("sales_month"),
        "step",
        (F.col("mv") + F.col("slope") * (F.col("step") - F.col("mt"))).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").alias("months_fitted"))
    return forecast.orderBy("sales_month")


def customer_segments(df: DataFrame) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought.

    A score says in which fifth of all customers one lies: 1 + the whole part of 5 x worse / customers,
    where worse counts those strictly worse, so equal values share a score.  Lines that name no customer
    are left out.  Places come from a distributed sort, not from a window over all customers.
    """
    latest = df.agg(F.max("order_date")).first()[0]
    named = df.where(F.col("customer_name") != spec.DEFAULTS["customer_name"])
    customers = materialize(named.groupBy("customer_name").agg(
        F.date_diff(F.lit(latest).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(reports.MONEY).alias("total_revenue")))
    n = customers.count()
    scored = customers.withColumn("_recency", -F.col("recency_days"))
    scores = {"recency_score": "_recency", "orders_score": "total_orders", "revenue_score": "total_revenue"}
    for score, measure in scores.items():
        worse = ordinal(scored.select(measure), [measure]).groupBy(measure).agg((F.min("ordinal") - 1).alias("_worse"))
        scored = scored.join(worse, measure).withColumn(score, F.floor(F.lit(5) * F.col("_worse") / F.lit(max(n, 1))).cast("int") + 1) \
            .drop("_worse")
    return scored.select(*customers.columns, *scores, F.concat(*[F.col(s).cast("string") for s in scores]).alias("segment"))
