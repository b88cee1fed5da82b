-- Revenue by country with orders, customers, units, exact mean and share.
WITH g AS (
    SELECT country,
           COUNT(DISTINCT order_number) AS total_orders,
           COUNT(DISTINCT customer_name) AS unique_customers,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           COUNT(total_amount) AS amounts
    FROM order_lines
    GROUP BY 1
), t AS (
    SELECT CAST(SUM(total_amount) * 100 AS HUGEINT) AS table_cents FROM order_lines
)
SELECT country, total_orders, unique_customers, total_units_sold, total_revenue,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + amounts) // (2 * NULLIF(amounts, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_line_value,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) * 10000 + table_cents) // (2 * NULLIF(table_cents, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_percentage
FROM g, t
ORDER BY total_revenue DESC NULLS FIRST, country ASC NULLS LAST
