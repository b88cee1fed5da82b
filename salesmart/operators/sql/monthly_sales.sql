-- Monthly trend: orders, units, revenue, exact mean line value, lines.
WITH g AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
           COUNT(DISTINCT order_number) AS total_orders,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           COUNT(total_amount) AS amounts,
           COUNT(*) AS total_order_lines
    FROM order_lines
    GROUP BY 1
)
SELECT sales_month, total_orders, total_units_sold, total_revenue,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + amounts) // (2 * NULLIF(amounts, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_line_value,
       total_order_lines
FROM g
ORDER BY sales_month
