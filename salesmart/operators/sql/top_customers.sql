-- Ten (customer_name, country) groups with the most revenue.
WITH g AS (
    SELECT customer_name, country,
           COUNT(DISTINCT order_number) AS total_orders,
           CAST(SUM(quantity) AS BIGINT) AS total_units_purchased,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           COUNT(total_amount) AS amounts
    FROM order_lines
    GROUP BY 1, 2
)
SELECT customer_name, country, total_orders, total_units_purchased, total_revenue,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + amounts) // (2 * NULLIF(amounts, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_line_value,
       CAST(CAST(sign(revenue_cents) * ((2 * abs(revenue_cents) + total_orders) // (2 * NULLIF(total_orders, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_order_value
FROM g
ORDER BY total_revenue DESC NULLS FIRST, customer_name ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10
