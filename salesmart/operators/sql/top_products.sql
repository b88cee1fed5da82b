-- Ten (product_code, product_line) groups with the most revenue.
WITH g AS (
    SELECT product_code, product_line,
           COUNT(DISTINCT order_number) AS times_ordered,
           CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(total_amount) * 100 AS HUGEINT) AS revenue_cents,
           CAST(SUM(unit_price) * 100 AS HUGEINT) AS price_cents,
           COUNT(unit_price) AS prices
    FROM order_lines
    GROUP BY 1, 2
)
SELECT product_code, product_line, times_ordered, total_units_sold, total_revenue,
       CAST(CAST(sign(price_cents) * ((2 * abs(price_cents) + prices) // (2 * NULLIF(prices, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS avg_unit_price,
       CAST(CAST(sign(revenue_cents) * sign(total_units_sold)
                 * ((2 * abs(revenue_cents) + abs(total_units_sold)) // (2 * NULLIF(abs(total_units_sold), 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS effective_price_per_unit
FROM g
ORDER BY total_revenue DESC NULLS FIRST, product_code ASC NULLS LAST, product_line ASC NULLS LAST
LIMIT 10
