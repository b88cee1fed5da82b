-- Each month's revenue beside the previous month with rows, change and growth.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month,
           CAST(SUM(total_amount) AS DECIMAL(20,2)) AS monthly_revenue,
           COUNT(DISTINCT order_number) AS monthly_orders
    FROM order_lines
    GROUP BY 1
), l AS (
    SELECT *, LAG(monthly_revenue) OVER (ORDER BY sales_month) AS previous_month_revenue FROM m
), c AS (
    SELECT *, CAST(monthly_revenue - previous_month_revenue AS DECIMAL(20,2)) AS revenue_change,
           CAST((monthly_revenue - previous_month_revenue) * 100 AS HUGEINT) AS change_cents,
           CAST(previous_month_revenue * 100 AS HUGEINT) AS prev_cents
    FROM l
)
SELECT sales_month, monthly_revenue, monthly_orders, previous_month_revenue, revenue_change,
       CAST(CAST(sign(change_cents) * ((2 * abs(change_cents) * 10000 + prev_cents) // (2 * NULLIF(prev_cents, 0)))
                 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(20,2)) AS growth_percentage
FROM c
ORDER BY sales_month
