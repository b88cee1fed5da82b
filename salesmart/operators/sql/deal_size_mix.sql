-- Revenue and lines per deal size, with exact shares of revenue and of lines.
WITH g AS (
    SELECT deal_size,
           COUNT(*) AS total_transactions,
           COUNT(DISTINCT order_number) AS total_orders,
           COUNT(DISTINCT customer_name) AS unique_customers,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           COUNT(total_amount) AS amounts
    FROM order_lines
    GROUP BY 1
), t AS (
    SELECT CAST(SUM(total_amount) * 100 AS HUGEINT) AS table_cents, COUNT(*) AS table_rows FROM order_lines
)
SELECT deal_size, total_transactions, total_orders, unique_customers, total_units_sold, total_revenue,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + amounts) // (2 * NULLIF(amounts, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_transaction_value,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) * 10000 + table_cents) // (2 * NULLIF(table_cents, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_percentage,
       CAST(CAST((2 * CAST(total_transactions AS HUGEINT) * 10000 + table_rows) // (2 * NULLIF(table_rows, 0))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS transaction_percentage
FROM g, t
ORDER BY total_revenue DESC NULLS FIRST, deal_size ASC NULLS LAST
