-- Product lines ranked by revenue (ties share a rank), with exact ratios.
WITH g AS (
    SELECT product_line,
           COUNT(DISTINCT order_number) AS total_orders,
           COUNT(DISTINCT customer_name) AS unique_customers,
           COUNT(DISTINCT product_code) AS unique_products,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           COUNT(total_amount) AS amounts
    FROM order_lines
    GROUP BY 1
), t AS (
    SELECT CAST(SUM(total_amount) * 100 AS HUGEINT) AS table_cents FROM order_lines
)
SELECT CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS BIGINT) AS revenue_rank,
       product_line, total_orders, unique_customers, unique_products, total_units_sold, total_revenue,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + amounts) // (2 * NULLIF(amounts, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_transaction_value,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) * 10000 + table_cents) // (2 * NULLIF(table_cents, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_percentage,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + unique_products) // (2 * NULLIF(unique_products, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_per_product
FROM g, t
ORDER BY revenue_rank, product_line ASC NULLS LAST
